"""List, extract and read lines from zip archives of beat files.

Archives are opened in Spark tasks. Members are streamed in chunks, so a task holds one compressed
archive in memory but never a fully decompressed member.
"""

from __future__ import annotations

import io
import lzma
import re
import shutil
import struct
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import IO, NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, substr, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from signalframe.datasets import DATASET_NAMES
from signalframe.runtime import materialize, spread
from signalframe.sources.extraction_ledger import ExtractionLedger
from signalframe.sources.files import HadoopFileSystem

READ_CHUNK_BYTES = 4 * 2**20
MAX_FILE_NAME_BYTES, NAME_END_BYTES = 255, 32
UTF8_NAME_FLAG = 0x800
PYARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Exceptions that zipfile raises on truncated, corrupt, encrypted or non-zip data.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

MEMBER_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "member_no": pa.int32(),
        "member_name": pa.string(),
        "dataset": pa.string(),
        "status": pa.string(),
        "n_bytes": pa.int64(),
        "stored_path": pa.string(),
    }
)
LINE_SCHEMA = pa.schema(
    {
        "dataset": pa.string(),
        "file_path": pa.string(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    }
)


class ArchiveMember(NamedTuple):
    """A file in an archive, identified by its 1-based ``number`` because names may not be unique."""

    archive_id: int
    number: int
    name: str
    n_bytes: int
    open: Callable[[], IO[bytes]]

    @property
    def dataset(self) -> str | None:
        """The first dataset whose name occurs anywhere in the member's path."""
        return next(
            (dataset for dataset in DATASET_NAMES if dataset in self.name), None
        )


# Writes a member to storage and returns its path relative to the target directory.
MemberWriter = Callable[[ArchiveMember], str]


def read_zip_folder(spark: SparkSession, directory: str) -> DataFrame:
    """Read the zip files under a directory as ``archive_id``, ``path`` and ``zip_bytes``.

    The ID is a hash of the path relative to the directory. Each file is limited to 2 GB.
    """
    fs = HadoopFileSystem(spark)
    fs.check_input(directory)
    zip_df = spark.read.load(
        directory,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.[zZ][iI][pP]",
    )
    relative_path = substr("path", lit(len(fs.qualified(directory)) + 1))
    archive_id = xxhash64(relative_path).alias("archive_id")
    return zip_df.select(archive_id, "path", col("content").alias("zip_bytes"))


def list_members(archives_df: DataFrame) -> DataFrame:
    """Return one row per archive member, with its dataset, status and uncompressed size.

    The status is ``extracted`` for a member that belongs to a dataset, otherwise ``skipped``. An archive
    with any corruption produces a single row with ``member_no`` 0 and the status ``unreadable``.
    """
    return (
        _repartition_archives(archives_df)
        .mapInArrow(_list_member_batches, from_arrow_schema(MEMBER_SCHEMA))
        .drop("stored_path")
    )


def extract_members(archives_df: DataFrame, target: str) -> DataFrame:
    """Extract each member that belongs to a dataset to ``target/dataset/archive_id/member_no/file name``.

    Directories inside an archive are not recreated, which prevents path traversal. Returns the rows
    of :func:`list_members`, which are also written to ``target/members`` with their ``stored_path``.

    A rerun overwrites the files of the current members. If an archive has changed or become unreadable,
    its other files from earlier runs are marked as superseded in the target's ledger and are no
    longer read. They are not deleted; :meth:`ExtractionLedger.superseded` lists them.
    """
    spark = archives_df.sparkSession
    extract_batches = partial(
        _list_member_batches,
        store=partial(
            _extract_member,
            *_resolve_task_file_system(HadoopFileSystem(spark).uri(target)),
        ),
    )
    members_df = _repartition_archives(archives_df).mapInArrow(
        extract_batches, from_arrow_schema(MEMBER_SCHEMA)
    )
    members_df = materialize(members_df, f"{target}/members")
    ExtractionLedger(spark, target).record(members_df)
    return members_df.drop("stored_path")


def read_member_lines(archives_df: DataFrame) -> DataFrame:
    """Read the lines of each member that belongs to a dataset, skipping unreadable archives.

    Each row includes its dataset. ``file_path`` is ``archive_id/member_no/member_name``, which
    distinguishes members with duplicate names.
    """
    return (
        read_members_and_lines(archives_df)
        .where(isnotnull("line_no"))
        .select(LINE_SCHEMA.names)
    )


def read_members_and_lines(archives_df: DataFrame) -> DataFrame:
    """Return the union of :func:`list_members` and :func:`read_member_lines` in a single pass."""
    schema = pa.unify_schemas([MEMBER_SCHEMA, LINE_SCHEMA])

    def align_to_schema(batch: pa.RecordBatch) -> pa.RecordBatch:
        null_columns = {
            field.name: pa.nulls(batch.num_rows, field.type) for field in schema
        }
        return pa.record_batch(
            null_columns | dict(zip(batch.schema.names, batch.columns)), schema=schema
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive_id, members in _open_archives(batches):
            yield align_to_schema(_build_member_batch(archive_id, members))
            for member in members or ():
                if member.dataset:
                    yield from map(align_to_schema, _iter_line_batches(member))

    return (
        _repartition_archives(archives_df)
        .mapInArrow(read_partition, from_arrow_schema(schema))
        .drop("stored_path")
    )


def _repartition_archives(archives_df: DataFrame) -> DataFrame:
    return spread(archives_df.select("archive_id", "zip_bytes"), "archive_id")


def _list_member_batches(
    batches: Iterator[pa.RecordBatch], store: MemberWriter | None = None
) -> Iterator[pa.RecordBatch]:
    return (
        _build_member_batch(archive_id, members, store)
        for archive_id, members in _open_archives(batches)
    )


def _build_member_batch(
    archive_id: int,
    members: list[ArchiveMember] | None,
    store: MemberWriter | None = None,
) -> pa.RecordBatch:
    rows = (
        [(archive_id, 0, None, None, "unreadable", None, None)]
        if members is None
        else []
    )
    for member in members or ():
        status = "extracted" if member.dataset else "skipped"
        path = store(member) if store and member.dataset else None
        rows.append(
            (
                archive_id,
                member.number,
                member.name,
                member.dataset,
                status,
                member.n_bytes,
                path,
            )
        )
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(MEMBER_SCHEMA)))


def _open_archives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, list[ArchiveMember] | None]]:
    for batch in batches:
        for archive_id, content in zip(
            batch["archive_id"].to_pylist(), batch["zip_bytes"]
        ):
            yield archive_id, _read_verified_members(archive_id, content.as_py() or b"")


def _read_verified_members(
    archive_id: int, content: bytes
) -> list[ArchiveMember] | None:
    """Return the archive's members if all of them pass checksum verification, otherwise None."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = []
        for entry in archive.infolist():
            if not entry.is_dir():
                opener = partial(archive.open, entry)
                with opener() as stream:
                    n_bytes = sum(
                        map(len, iter(partial(stream.read, READ_CHUNK_BYTES), b""))
                    )
                members.append(
                    ArchiveMember(
                        archive_id,
                        len(members) + 1,
                        _decode_member_name(entry),
                        n_bytes,
                        opener,
                    )
                )
    except CORRUPT_ARCHIVE_ERRORS:
        return None
    return members


def _decode_member_name(entry: zipfile.ZipInfo) -> str:
    """Decode a member name as UTF-8 where possible.

    Many tools write UTF-8 names without setting the UTF-8 flag, so zipfile decodes them as CP437.
    """
    if entry.flag_bits & UTF8_NAME_FLAG:
        return entry.filename
    try:
        return entry.filename.encode("cp437").decode()
    except UnicodeError:
        return entry.filename


def _resolve_task_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a PyArrow file system and path. Tasks write with their environment's credentials."""
    scheme, _, location = uri.partition(":")
    try:
        return FileSystem.from_uri(f"{PYARROW_SCHEMES.get(scheme, scheme)}:{location}")
    except (pa.ArrowException, OSError) as error:
        raise ValueError(f"files cannot be extracted to {uri}: {error}") from error


def _extract_member(system: FileSystem, target: str, member: ArchiveMember) -> str:
    """Extract via a hidden temporary file, so a failed or retried task never exposes partial output."""
    member_dir = f"{member.dataset}/{member.archive_id}/{member.number}"
    temp_path = f"{target}/{member_dir}/.{uuid.uuid4().hex}"
    path = f"{member_dir}/{_safe_file_name(member.name)}"
    system.create_dir(f"{target}/{member_dir}")
    with member.open() as source, system.open_output_stream(
        temp_path, compression=None
    ) as sink:
        shutil.copyfileobj(source, sink, READ_CHUNK_BYTES)
    system.move(temp_path, f"{target}/{path}")
    return path


def _safe_file_name(member_name: str) -> str:
    """Sanitize a member's file name, truncating overlong names in the middle to preserve extensions."""
    name = re.sub(r"[\\:\x00-\x1f]", "_", member_name.rpartition("/")[2])
    if len(name_bytes := name.encode()) > MAX_FILE_NAME_BYTES:
        parts = (
            name_bytes[: MAX_FILE_NAME_BYTES - NAME_END_BYTES],
            name_bytes[-NAME_END_BYTES:],
        )
        name = "".join(part.decode(errors="ignore") for part in parts)
    return name if name.strip(".") else "unnamed"


def _iter_line_batches(member: ArchiveMember) -> Iterator[pa.RecordBatch]:
    file_path = f"{member.archive_id}/{member.number}/{member.name}"
    next_line_no = 1
    with io.TextIOWrapper(
        member.open(), encoding="utf-8", errors="replace", newline="\n"
    ) as reader:
        while lines := reader.readlines(READ_CHUNK_BYTES):
            columns = [
                pa.repeat(member.dataset, len(lines)),
                pa.repeat(file_path, len(lines)),
                np.arange(next_line_no, next_line_no + len(lines)),
                [line.removesuffix("\n") for line in lines],
            ]
            yield pa.record_batch(columns, schema=LINE_SCHEMA)
            next_line_no += len(lines)
