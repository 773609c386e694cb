"""Tests for reading and extracting zip archives. Corrupt archives and malicious names are synthetic."""

import io
import zipfile

import pyarrow.parquet as pq
import pytest

from signalframe.plans.ingest import archive_ingest, parse_csv_lines, unpack_archives
from signalframe.sources.archives import (
    extract_members,
    list_members,
    read_member_lines,
    read_zip_folder,
)
from signalframe.sources.csv_files import read_csv_folders
from signalframe.sources.extraction_ledger import ExtractionLedger
from signalframe.sources.files import HadoopFileSystem
from signalframe.sources.tables import create_local_table
from tests.helpers import get_file_mtimes, sorted_rows, make_zip


def archives(spark, *contents):
    return create_local_table(
        spark, enumerate(contents), "archive_id bigint, zip_bytes binary"
    )


def read_extracted_files(folder):
    paths = [
        path
        for dataset in ("mitbih", "ptbdb")
        for path in get_file_mtimes(folder / dataset)
    ]
    return {str(path.relative_to(folder)): path.read_bytes() for path in paths}


def test_members_are_numbered_and_routed_by_first_matching_name(spark):
    members = [
        ("d/", ""),
        ("ptbdb/mitbih.csv", "a"),
        ("MITBIH.csv", "bb"),
        ("é/ptbdb", ""),
        ("é/ptbdb", "c"),
    ]
    content = make_zip(*members)
    assert sorted_rows(list_members(archives(spark, content, make_zip()))) == [
        (0, 1, "ptbdb/mitbih.csv", "mitbih", "extracted", 1),
        (0, 2, "MITBIH.csv", None, "skipped", 2),
        (0, 3, "é/ptbdb", "ptbdb", "extracted", 0),
        (0, 4, "é/ptbdb", "ptbdb", "extracted", 1),
    ]


def test_member_names_are_decoded_as_utf8_without_utf8_flag(spark):
    content = make_zip(("XXptbdb", "a")).replace(b"XX", "é".encode())
    assert list_members(archives(spark, content)).first().member_name == "éptbdb"


def test_corrupt_archive_is_marked_unreadable_and_leaves_no_files(spark, tmp_path):
    valid_zip = make_zip(("mitbih.csv", "fine"), ("notes.txt", "payload"))
    deflated_zip = make_zip(
        ("ptbdb.csv", "0.5," * 5000), compression=zipfile.ZIP_DEFLATED
    )
    corrupt_zips = [
        None,
        b"",
        b"no zip",
        valid_zip[:-30],
        valid_zip.replace(b"payload", b"paYload"),
    ]
    corrupt_zips.append(deflated_zip[:45] + b"\xff" * 8 + deflated_zip[53:])
    members_df = extract_members(archives(spark, *corrupt_zips), str(tmp_path))
    assert sorted_rows(members_df) == [
        (n, 0, None, None, "unreadable", None) for n in range(len(corrupt_zips))
    ]
    assert read_extracted_files(tmp_path) == {}


def test_extraction_prevents_path_traversal_and_overwrites_on_rerun(spark, tmp_path):
    target = tmp_path / "deep er" / "target"
    names = [
        "../../../../mitbih.csv",
        "/ptbdb.csv.gz",
        "mitbih/..",
        "..\\..\\ptbdb",
        "ptbdb" + "é" * 300,
    ]
    for text in ("old", "new"):
        extract_members(
            archives(spark, make_zip(*((name, text) for name in names))), str(target)
        )
    assert list(read_extracted_files(target).values()) == [b"new"] * len(names)
    assert "mitbih/0/1/mitbih.csv" in read_extracted_files(target)
    assert all(target in path.parents for path in get_file_mtimes(tmp_path))


def test_changed_smaller_or_corrupt_archive_supersedes_previous_files(
    spark, tmp_path, caplog
):
    members = [("mitbih_a.csv", "a"), ("mitbih_b.csv", "b")]
    extract_members(archives(spark, *[make_zip(*members)] * 4), str(tmp_path))
    (tmp_path / "mitbih" / "own.csv").write_text("mine")
    mtimes_before = get_file_mtimes(tmp_path / "mitbih")
    extract_members(
        archives(spark, make_zip(("x", ""), *members), make_zip(members[0]), b"cut"),
        str(tmp_path),
    )

    lines_df = read_csv_folders(spark, str(tmp_path / "mitbih"))
    current_paths = ["0/2/mitbih_a.csv", "0/3/mitbih_b.csv", "1/1/mitbih_a.csv"]
    untouched_paths = ["3/1/mitbih_a.csv", "3/2/mitbih_b.csv", "own.csv"]
    assert (
        sorted(row.file_path for row in lines_df.collect())
        == current_paths + untouched_paths
    )
    assert [
        path.name
        for path, _ in mtimes_before.items() - get_file_mtimes(tmp_path).items()
    ] == ["mitbih_a.csv"]
    assert (
        ExtractionLedger(spark, str(tmp_path)).superseded().count() == 5
        and "5 files" in caplog.text
    )


def test_truncated_names_keep_extension_and_stored_path_is_recorded(spark, tmp_path):
    max_length_name, too_long_name = (
        f"ptbdb{'x' * size}.csv.gz" for size in (243, 400)
    )
    extract_members(
        archives(spark, make_zip((max_length_name, "a"), (too_long_name, "b"))),
        str(tmp_path),
    )
    stored_paths = sorted(
        pq.read_table(tmp_path / "members")["stored_path"].to_pylist()
    )
    assert (
        stored_paths
        == sorted(read_extracted_files(tmp_path))
        == [f"ptbdb/0/{member_no}/{max_length_name}" for member_no in (1, 2)]
    )


def test_unsupported_target_filesystem_is_rejected_before_tasks_start(
    spark, monkeypatch
):
    monkeypatch.setattr(HadoopFileSystem, "uri", lambda self, path: f"unknown://{path}")
    with pytest.raises(ValueError, match="cannot be extracted to unknown://target"):
        extract_members(archives(spark, make_zip()), "target")


def test_members_are_split_on_line_feeds_only(spark):
    content = make_zip(
        ("mitbih.csv", b"a\r\n\nb\rc\n\xff"), ("mitbih.csv", "z\n"), ("other.csv", "y")
    )
    assert [
        row[1:]
        for row in sorted_rows(read_member_lines(archives(spark, content, b"cut")))
    ] == [
        ("0/1/mitbih.csv", 1, "a\r"),
        ("0/1/mitbih.csv", 2, ""),
        ("0/1/mitbih.csv", 3, "b\rc"),
        ("0/1/mitbih.csv", 4, "\N{REPLACEMENT CHARACTER}"),
        ("0/2/mitbih.csv", 1, "z"),
    ]


def test_line_numbers_are_preserved_across_chunks(spark):
    text = "".join(f"{line_no:01000}\n" for line_no in range(1, 10_001))
    lines_df = read_member_lines(
        archives(spark, make_zip(("ptbdb.csv", text), compression=zipfile.ZIP_DEFLATED))
    )
    assert lines_df.filter("line_no = CAST(line_text AS bigint)").count() == 10_000


def test_archive_table_and_zip_folder_both_extract_original_bytes(
    spark, sample_data, tmp_path
):
    table = pq.read_table(f"{sample_data}/archives.parquet").to_pydict()
    zip_bytes_by_id = dict(zip(table["archive_id"], table["zip_bytes"]))
    member_rows = unpack_archives(
        spark, sample_data, str(tmp_path / "from_table")
    ).collect()
    expected = {}
    for row in member_rows:
        if row.status == "extracted":
            archive = zipfile.ZipFile(io.BytesIO(zip_bytes_by_id[row.archive_id]))
            entry = [entry for entry in archive.infolist() if not entry.is_dir()][
                row.member_no - 1
            ]
            path = f"{row.dataset}/{row.archive_id}/{row.member_no}/{entry.filename.rpartition('/')[2]}"
            expected[path] = archive.read(entry)
    assert expected and read_extracted_files(tmp_path / "from_table") == expected

    (tmp_path / "zips").mkdir()
    for archive_id, content in zip_bytes_by_id.items():
        (tmp_path / "zips" / f"{archive_id}.zip").write_bytes(content or b"?")
    folder_members_df = unpack_archives(
        spark, str(tmp_path / "zips"), str(tmp_path / "from_folder")
    )
    assert folder_members_df.count() == len(member_rows)
    assert sorted(read_extracted_files(tmp_path / "from_folder").values()) == sorted(
        expected.values()
    )


def test_archive_ingest_matches_extract_then_parse(spark, sample_data, tmp_path):
    unpack_archives(spark, sample_data, str(tmp_path))
    ingested_df = archive_ingest(spark, sample_data)
    for dataset in ("mitbih", "ptbdb"):
        parsed_rows = sorted_rows(
            parse_csv_lines(spark, str(tmp_path / dataset)).drop("file_path")
        )
        dataset_df = ingested_df.filter(ingested_df.dataset == dataset).drop(
            "file_path", "dataset"
        )
        assert parsed_rows and sorted_rows(dataset_df) == parsed_rows


def test_missing_folder_error_includes_folder_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_zip_folder(spark, str(tmp_path / "nowhere"))
