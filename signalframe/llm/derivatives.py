"""Derive a metadata record and a plain-text conversion record from each archived HTTP response.

Both reference the source response via ``WARC-Refers-To``, and the metadata record references its conversion
via ``WARC-Concurrent-To``. The metadata is JSON containing all the source's WARC and HTTP headers, including
its digests, along with the digest verification results. No shuffle is required.

Responses are never truncated. For duplicate headers the first value is used, and headers missing from the
source are omitted from the derived records. Empty input yields no records.
"""

from __future__ import annotations

import codecs
import contextlib
import hashlib
import re
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    struct,
    to_json,
    when,
)

from signalframe.llm.columns import with_struct_fields
from signalframe.llm.markup import parse_page
from signalframe.llm.texts import as_bytes, make_text_udf
from signalframe.llm.warc import (
    BASE32_DIGITS,
    BASE32_LETTERS,
    HEADERS_TYPE,
    first_header_value,
    get_header,
    build_record,
    make_record_id,
    split_message,
)

MAX_DECOMPRESSED_BYTES = 2**28
DECOMPRESS_CHUNK_BYTES = 2**18
HTML_TYPES = ("text/html", "application/xhtml+xml")
# Content encodings handled by zlib, and those handled by Arrow (mapped to its codec names).
ZLIB_ENCODINGS = ("gzip", "x-gzip", "deflate")
ARROW_ENCODINGS = {"br": "brotli", "zstd": "zstd"}
# Browsers decode these charsets as their supersets, and pages rely on it (WHATWG Encoding Standard).
CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "euc_kr": "cp949",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "shift_jis": "cp932",
    "tis-620": "cp874",
}

RESPONSE_SCHEMA = (
    f"status int, http_headers {HEADERS_TYPE}, block_digest_ok boolean, payload_digest_ok boolean, "
    "title string, links array<string>, text string, problem string"
)
TO_BASE32_DIGITS = str.maketrans(BASE32_LETTERS, BASE32_DIGITS)
STATUS_LINE_PATTERN = re.compile(r"HTTP/\S+ +([0-9]{3})\b")
CHUNK_HEADER_PATTERN = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)


class UnreadableResponseError(ValueError):
    """Raised when text cannot be extracted from a response. The message gives the reason."""


def derive_records(records: DataFrame) -> DataFrame:
    """Return the records derived from each ``response`` as ``headers`` and ``block``, ignoring other types.

    Every response yields a ``metadata`` record. It also yields a (possibly empty) ``conversion`` record
    unless it is null, corrupt or not text, in which case the metadata reports the ``Problem``. Ids are
    derived from the source headers, so duplicate responses yield duplicate records. Other columns are dropped.
    """
    header_names = (
        "Type",
        "Record-ID",
        "Target-URI",
        "Date",
        "Block-Digest",
        "Payload-Digest",
    )
    header_fields = struct(
        *(get_header("headers", f"WARC-{name}").alias(name) for name in header_names)
    )
    responses_df = with_struct_fields(
        records.select("headers", "block"), header_fields
    ).filter(lower("Type") == "response")
    has_length_mismatch = get_header("headers", "Content-Length").try_cast(
        "bigint"
    ) != length("block")
    parsed_response = make_text_udf(_parse_responses, RESPONSE_SCHEMA)(
        "block", has_length_mismatch, "Block-Digest", "Payload-Digest"
    )

    def make_derived_id(record_type: str) -> Column:
        return make_record_id(
            lit(record_type), coalesce("Record-ID", to_json("headers"))
        )

    def build_derived_record(
        record_type: str, content_type: str, concurrent_id: Column
    ) -> Column:
        headers = {
            "WARC-Type": lit(record_type),
            "WARC-Record-ID": make_derived_id(record_type),
            "WARC-Date": col("Date"),
            "WARC-Target-URI": col("Target-URI"),
            "WARC-Refers-To": col("Record-ID"),
            "WARC-Concurrent-To": concurrent_id,
            "WARC-Source-Block-Digest": col("Block-Digest"),
            "WARC-Source-Payload-Digest": col("Payload-Digest"),
            "Content-Type": lit(content_type),
        }
        return when(isnotnull(record_type), build_record(headers, col(record_type)))

    blocks = struct(
        as_bytes(_build_metadata_json()).alias("metadata"),
        as_bytes("text").alias("conversion"),
    )
    conversion_id = when(isnotnull("conversion"), make_derived_id("conversion"))
    metadata = build_derived_record("metadata", "application/json", conversion_id)
    conversion = build_derived_record(
        "conversion", "text/plain; charset=utf-8", lit(None)
    )
    parsed_df = with_struct_fields(
        with_struct_fields(responses_df, parsed_response), blocks
    )
    return parsed_df.select(inline(array_compact(array(metadata, conversion))))


def _build_metadata_json() -> Column:
    fields = {
        "WARC-Headers": "headers",
        "Block-Digest-Verified": "block_digest_ok",
        "Payload-Digest-Verified": "payload_digest_ok",
        "HTTP-Status": "status",
        "HTTP-Headers": "http_headers",
        "Title": "title",
        "Links": "links",
        "Problem": "problem",
    }
    return to_json(
        struct(*(col(column).alias(name) for name, column in fields.items()))
    )


def _parse_responses(blocks: list[bytes], *others: pa.Array) -> list[tuple]:
    return list(
        zip(*map(_parse_response, blocks, *(column.to_pylist() for column in others)))
    )


def _parse_response(
    block: bytes, is_cut: bool, block_digest: str | None, payload_digest: str | None
) -> tuple:
    status_line, headers, body = split_message(block)
    if not (status_match := STATUS_LINE_PATTERN.match(status_line)):
        return (
            None,
            None,
            _verify_digest(block_digest, block),
            None,
            None,
            None,
            None,
            "not an HTTP response",
        )
    payload = (
        _decode_chunked_body(body)
        if "chunked" in first_header_value(headers, "transfer-encoding").lower()
        else body
    )
    # Crawlers disagree on whether the payload digest includes the chunk framing, so accept either.
    payload_digest_ok = _verify_digest(payload_digest, payload) or _verify_digest(
        payload_digest, body
    )
    base_fields = (
        int(status_match[1]),
        headers,
        _verify_digest(block_digest, block),
        payload_digest_ok,
    )
    try:
        if is_cut:
            raise UnreadableResponseError("the block does not have its declared length")
        content = _decompress_payload(
            payload, first_header_value(headers, "content-encoding").lower()
        )
        return (
            *base_fields,
            *_parse_content(
                content, first_header_value(headers, "content-type").lower()
            ),
            None,
        )
    except UnreadableResponseError as error:
        return *base_fields, None, None, None, str(error)


def _verify_digest(labelled_digest: str | None, content: bytes) -> bool | None:
    algorithm, _, value = (labelled_digest or "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    digest = hashlib.new(algorithm, content).digest()
    expected = value.upper().rstrip("=")
    padding_bits = 5 * len(expected) - 8 * len(digest)
    if 0 <= padding_bits < 5 and not expected.strip(BASE32_LETTERS):
        return (
            int(expected.translate(TO_BASE32_DIGITS), 32)
            == int.from_bytes(digest) << padding_bits
        )
    return expected == digest.hex().upper()


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body. Return unchunked bodies as is, since some crawlers decode but keep the header."""
    chunks, position = [], 0
    while (chunk_header := CHUNK_HEADER_PATTERN.match(body, position)) and (
        size := int(chunk_header[1], 16)
    ):
        position = min(chunk_header.end() + size, len(body))
        chunks.append(body[chunk_header.end() : position])
    return b"".join(chunks) if chunk_header or position == len(body) else body


def _decompress_payload(payload: bytes, encodings: str) -> bytes:
    """Decode the listed content encodings in reverse order. An empty payload is always returned as is."""
    for encoding in reversed(encodings.replace(",", " ").split() if payload else []):
        if encoding in ZLIB_ENCODINGS:
            payload = _decompress_with_zlib(payload)
        elif encoding in ARROW_ENCODINGS:
            payload = _decompress_with_arrow(payload, ARROW_ENCODINGS[encoding])
        elif encoding != "identity":
            raise UnreadableResponseError(f"unsupported content encoding: {encoding}")
        if payload is None:
            raise UnreadableResponseError("compressed content is damaged or too large")
    return payload


def _decompress_with_zlib(payload: bytes) -> bytes | None:
    for window_bits in (zlib.MAX_WBITS + 32, -zlib.MAX_WBITS):
        stream = zlib.decompressobj(window_bits)
        try:
            content = stream.decompress(payload, MAX_DECOMPRESSED_BYTES)
        except zlib.error:
            continue
        if stream.eof:
            return content
    return None


def _decompress_with_arrow(payload: bytes, codec: str) -> bytes | None:
    content = bytearray()
    with contextlib.suppress(OSError), pa.CompressedInputStream(
        pa.BufferReader(payload), codec
    ) as stream:
        while len(content) <= MAX_DECOMPRESSED_BYTES:
            if not (chunk := stream.read(DECOMPRESS_CHUNK_BYTES)):
                return bytes(content)
            content += chunk
    return None


def _parse_content(
    content: bytes, content_type: str
) -> tuple[str | None, list[str], str]:
    media_type = content_type.partition(";")[0].strip()
    is_html = media_type in HTML_TYPES or (
        not media_type and content.lstrip().startswith(b"<")
    )
    if not is_html and not media_type.startswith("text/"):
        raise UnreadableResponseError(f"not text: {media_type or 'unknown type'}")
    text = _decode_text(
        content, content_type.encode() + b" " + content[:1024] * is_html
    )
    if not is_html:
        return None, [], text
    page = parse_page(text)
    return page.title, page.links, "\n".join(block.text for block in page.blocks)


def _decode_text(content: bytes, charset_hints: bytes) -> str:
    """Decode using the byte order mark if present, then the first declared charset, falling back to UTF-8."""
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return content.decode("utf-16", "replace")
    charset_match = CHARSET_PATTERN.search(charset_hints)
    if (
        charset_match
        and charset_match[1].lower() != b"utf-8"
        and not content.startswith(codecs.BOM_UTF8)
    ):
        with contextlib.suppress(LookupError, UnicodeError):
            codec_name = codecs.lookup(charset_match[1].decode()).name
            # Ignore a UTF-16 declaration that appears as ASCII in the content, which then cannot be UTF-16.
            if not (codec_name.startswith("utf-16") and charset_match[0] in content):
                content = content.decode(
                    CHARSET_SUPERSETS.get(codec_name, codec_name), "replace"
                ).encode(errors="replace")
    return content.decode("utf-8-sig", "replace")
