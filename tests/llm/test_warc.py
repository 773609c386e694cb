"""Tests for WARC I/O and derived records. All responses, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import uuid

import pyarrow as pa

from signalframe.llm.derivatives import derive_records
from signalframe.llm.warc import HEADERS_TYPE, read_warc, write_warc
from signalframe.sources.tables import create_local_table
from tests.helpers import settings
from tests.llm.corpus import add_colliding_columns

PAGE_HTML = "<title>Café</title><script>x</script><h1>Héllo</h1><p>See <a href='/a?b=1&amp;c=2'>this</a>"
PAGE_TEXT = "Héllo\nSee this"
HTML_CONTENT_TYPE = "Content-Type: text/html"


def digest(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def compress(content, codec):
    return pa.compress(content, codec, asbytes=True)


def make_http_response(body, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def record(record_id, block, record_type="response", *extra_headers):
    headers = [
        ("WARC-Type", record_type),
        ("warc-record-id", record_id),
        ("WARC-Date", "2024-03-01T00:00:00Z"),
    ]
    headers += [("WARC-Target-URI", f"http://example.com/{record_id}"), *extra_headers]
    return [*headers, ("Content-Length", str(len(block)))], block


def serialize_warc_record(headers, block):
    return (
        "\r\n".join(["WARC/1.0", *map(": ".join, headers), "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def collect_records(records_df):
    return sorted(
        (list(map(tuple, row.headers)), row.block) for row in records_df.collect()
    )


def collect_derived_records(spark, records):
    """Return the derived (headers, block) pairs keyed by (source ID, record type), and the total record count."""
    df = add_colliding_columns(
        create_local_table(spark, records, f"headers {HEADERS_TYPE}, block binary"),
        "text",
        "Date",
    )
    derived = [(dict(row.headers), row.block) for row in derive_records(df).collect()]
    by_source = {
        (headers.get("WARC-Refers-To"), headers["WARC-Type"]): (headers, block)
        for headers, block in derived
    }
    return by_source, len(derived)


def test_derived_records_are_linked_and_preserve_source_headers_and_digests(spark):
    block = make_http_response(
        PAGE_HTML.encode(),
        HTML_CONTENT_TYPE,
        "Set-Cookie: a",
        "Set-Cookie: b,",
        " folded",
    )
    digests = [
        ("WARC-Block-Digest", digest(block)),
        ("WARC-Payload-Digest", digest(b"something else")),
    ]
    source = record("a", block, "response", *digests)
    derived, n_records = collect_derived_records(
        spark, [source, record("b", b"GET / HTTP/1.1", "request")]
    )
    (metadata_headers, metadata), (conversion_headers, text) = (
        derived["a", "metadata"],
        derived["a", "conversion"],
    )

    assert n_records == 2 and text.decode() == PAGE_TEXT
    assert (
        metadata_headers["WARC-Concurrent-To"]
        == conversion_headers["WARC-Record-ID"]
        != metadata_headers["WARC-Record-ID"]
    )
    for headers, derived_block in derived.values():
        assert uuid.UUID(headers["WARC-Record-ID"].strip("<>")).version == 3
        assert (headers["WARC-Block-Digest"], headers["Content-Length"]) == (
            digest(derived_block),
            str(len(derived_block)),
        )
        assert all(
            headers[name] == dict(source[0])[name]
            for name in ("WARC-Date", "WARC-Target-URI")
        )
        assert all(
            headers[name.replace("WARC", "WARC-Source")] == value
            for name, value in digests
        )
    metadata = json.loads(metadata)
    assert [tuple(header.values()) for header in metadata["WARC-Headers"]] == source[0]
    assert [header["value"] for header in metadata["HTTP-Headers"]] == [
        "text/html",
        "a",
        "b, folded",
    ]
    assert (metadata["Block-Digest-Verified"], metadata["Payload-Digest-Verified"]) == (
        True,
        False,
    )
    assert [metadata[name] for name in ("HTTP-Status", "Title", "Links")] == [
        200,
        "Café",
        ["/a?b=1&c=2"],
    ]


def test_decodes_transfer_content_and_character_encodings(spark):
    gzipped = gzip.compress(PAGE_HTML.encode())
    chunked = b"5;x=y\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    blocks = {
        "packed": make_http_response(
            chunked,
            HTML_CONTENT_TYPE,
            "Transfer-Encoding: chunked",
            "Content-Encoding: GZIP",
        ),
        "brotli": make_http_response(
            compress(PAGE_HTML.encode(), "brotli"),
            HTML_CONTENT_TYPE,
            "Content-Encoding: br",
        ),
        "twice": make_http_response(
            compress(gzipped, "zstd"), HTML_CONTENT_TYPE, "Content-Encoding: gzip, zstd"
        ),
        "not wide after all": make_http_response(
            f"<meta charset=utf-16>{PAGE_HTML}".encode(), HTML_CONTENT_TYPE
        ),
        "stored plain": make_http_response(
            PAGE_HTML.encode(), HTML_CONTENT_TYPE, "Transfer-Encoding: chunked"
        ),
        "header": make_http_response(
            PAGE_HTML.encode("latin-1"), f"{HTML_CONTENT_TYPE}; charset=ISO-8859-1"
        ),
        "meta": make_http_response(
            f'<meta charset="cp1252">{PAGE_HTML}'.encode("cp1252")
        ),
        "mark": make_http_response(PAGE_HTML.encode("utf-16"), HTML_CONTENT_TYPE),
        "plain": make_http_response(
            PAGE_TEXT.encode(), "Content-Type: text/plain; charset=nonsense"
        ),
    }
    derived, _ = collect_derived_records(
        spark, [record(*entry) for entry in blocks.items()]
    )
    assert {
        record_id: derived[record_id, "conversion"][1].decode() for record_id in blocks
    } == dict.fromkeys(blocks, PAGE_TEXT)


def test_charset_labels_resolve_to_browser_compatible_encodings(spark):
    cases = {
        "ISO-8859-1": ("“5 €”", "cp1252"),
        "gb2312": ("朱镕基", "gbk"),
        "Shift_JIS": ("①", "cp932"),
    }
    records = [
        record(
            label,
            make_http_response(
                text.encode(actual_encoding), f"{HTML_CONTENT_TYPE}; charset={label}"
            ),
        )
        for label, (text, actual_encoding) in cases.items()
    ]
    derived, _ = collect_derived_records(spark, records)
    assert all(
        derived[label, "conversion"][1].decode() == text
        for label, (text, _) in cases.items()
    )


def test_converts_complete_compressed_bodies_and_skips_truncated_ones(spark):
    text = " ".join(map(str, range(200_000))).encode()
    records = []
    for encoding, codec in {"gzip": "gzip", "br": "brotli", "zstd": "zstd"}.items():
        compressed = compress(text, codec)
        for case_name, body in {
            "whole": compressed,
            "cut": compressed[:-100],
            "empty": b"",
        }.items():
            block = make_http_response(
                body, HTML_CONTENT_TYPE, f"Content-Encoding: {encoding}"
            )
            records.append(record(f"{case_name} {encoding}", block))
    derived, _ = collect_derived_records(spark, records)
    for encoding in ("gzip", "br", "zstd"):
        assert derived[f"whole {encoding}", "conversion"][1] == text
        assert derived[f"empty {encoding}", "conversion"][1] == b""
        assert (f"cut {encoding}", "conversion") not in derived
        assert b"damaged" in derived[f"cut {encoding}", "metadata"][1]


def test_handles_edge_case_responses_and_reports_errors_in_metadata(spark):
    blocks_by_error = {
        "not text: image/png": make_http_response(
            b"\x89PNG", "Content-Type: image/png"
        ),
        "not an HTTP response": b"\xff\x00",
        "unsupported content encoding: compress": make_http_response(
            b"?", HTML_CONTENT_TYPE, "Content-Encoding: compress"
        ),
        "compressed content is damaged or too large": make_http_response(
            b"?", HTML_CONTENT_TYPE, "Content-Encoding: gzip"
        ),
    }
    empty_record = record("empty", make_http_response(b"", HTML_CONTENT_TYPE))
    long_record = record(
        "long", make_http_response(b"<p>ab" * 100_000, HTML_CONTENT_TYPE)
    )
    null_records = [(None, None), ([("WARC-Type", "Response"), (None, None)], None)]
    unreadable_records = [record(*entry) for entry in blocks_by_error.items()]
    truncated_record = record("cut", long_record[1])[0], long_record[1][:100]
    derived, n_records = collect_derived_records(
        spark,
        [
            *unreadable_records,
            empty_record,
            empty_record,
            long_record,
            truncated_record,
            *null_records,
        ],
    )
    assert b"declared length" in derived["cut", "metadata"][1]
    assert all(
        json.loads(derived[error, "metadata"][1])["Problem"] == error
        for error in blocks_by_error
    )
    assert (
        derived["empty", "conversion"][1] == b""
        and len(derived["long", "conversion"][1]) == 299_999
    )
    assert (None, "metadata") in derived and n_records == len(blocks_by_error) + 8
    assert collect_derived_records(spark, []) == ({}, 0)


def test_read_write_round_trip_across_file_splits_and_gzip_members(spark, tmp_path):
    plain_records = [
        record(f"{n:03}", bytes(range(n)) + b"\r\n" * (n % 3)) for n in range(256)
    ]
    nested_records = [
        record(
            "outer",
            b"".join(serialize_warc_record(*entry) for entry in plain_records[:3]),
        ),
        record("after", b""),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc").write_bytes(
        b"".join(serialize_warc_record(*entry) for entry in plain_records)
    )
    (tmp_path / "in" / "b.warc.gz").write_bytes(
        b"".join(
            gzip.compress(serialize_warc_record(*entry)) for entry in nested_records
        )
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 9000}):
        records_df = read_warc(spark, str(tmp_path / "in")).filter("is_whole")
        assert collect_records(records_df) == sorted(plain_records + nested_records)
        write_warc(records_df, str(tmp_path / "out"))
    assert collect_records(read_warc(spark, str(tmp_path / "out"))) == sorted(
        plain_records + nested_records
    )
    output_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "out").glob("*.gz")
    )
    assert (
        serialize_warc_record(*plain_records[255]).replace(b"WARC/1.0", b"WARC/1.1")
        in output_bytes
    )


def test_reader_flags_corrupt_records_and_continues(spark, tmp_path):
    a, b, c, d = (
        serialize_warc_record(*record(record_id, b"x" * 500)) for record_id in "abcd"
    )
    (tmp_path / "a.warc").write_bytes(a + b.replace(b"x" * 400, b"") + c + d[:-50])
    records = read_warc(spark, str(tmp_path)).collect()
    assert [(row.headers[1].value, row.is_whole) for row in records] == list(
        zip("abcd", [True, False] * 2)
    )
