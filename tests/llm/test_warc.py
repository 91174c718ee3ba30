"""Tests for writing, reading and assembling WARC records. Test data is synthetic and includes corrupt archives."""

import base64
import gzip
import hashlib
import zlib
from urllib.parse import unquote

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from fraudspark.llm import queries
from fraudspark.llm.queries_sql import ARCHIVED_PAGES
from fraudspark.llm.warc import (
    assemble_captures,
    extract_page_id,
    read_records,
    write_archives,
)
from fraudspark.llm.warc_format import compress_record, parse_archive
from fraudspark.runtime import create_local_dataframe
from tests.llm.support import collect_sorted_tuples, with_conflicting_columns
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(
    record_type: str, record_id: str, *concurrent_ids: str, block: bytes = b""
) -> bytes:
    concurrent_headers = "".join(
        f"warc-concurrent-to: {concurrent_id}\r\n" for concurrent_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID:\r\n {record_id}\r\n{concurrent_headers}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def assert_round_trip(spark, data_dir) -> None:
    with duckdb.connect() as connection:
        expected = pa.table(
            connection.register(
                "pages", pq.read_table(f"{data_dir}/pages.parquet")
            ).sql(ARCHIVED_PAGES)
        )
    assert_same_rows(queries.warc_round_trip(spark, str(data_dir)), expected)


def test_round_trip_matches_reference_sql(spark, corpus):
    assert_round_trip(spark, corpus.path)


def test_round_trip_handles_revisits_nulls_and_embedded_warc_records(spark, tmp_path):
    payloads = [
        None,
        "",
        "\0\r\n\r\n",
        make_warc_record("response", "inner").decode(),
        "x" * 3_000_000,
    ]
    payloads += ["é" * 500, "y" * 999] * 3 + ["z" * 2000] * 400
    urls = [None, "", "http://example.com/a b\r\nWARC-Type: é"]
    rows = [
        (page_id - 2, urls[page_id % 3], html) for page_id, html in enumerate(payloads)
    ]
    pq.write_table(
        with_conflicting_columns(
            create_local_dataframe(spark, rows, PAGES_SCHEMA)
        ).toArrow(),
        tmp_path / "pages.parquet",
    )
    assert_round_trip(spark, tmp_path)


def test_archives_have_one_gzip_member_per_record(spark, tmp_path):
    write_archives(
        create_local_dataframe(
            spark, [(1, "http://example.com/a?b#c", "<p>é")], PAGES_SCHEMA
        ),
        str(tmp_path / "out"),
    )
    (archive,) = (tmp_path / "out").glob("part-*.warc.gz")
    remaining, members = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    request, response, metadata = members
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )
    assert (
        b"GET /a?b HTTP/1.1\r\nHost: example.com" in request
        and b"page-id: 1" in metadata
    )
    assert (
        b"sha1:" + base64.b32encode(hashlib.sha1("<p>é".encode()).digest()) in response
    )


def test_compressed_record_ends_with_zero_byte_regardless_of_length():
    for block in (b"", b"x" * 2**24):
        compressed = compress_record({"WARC-Type": "resource"}, block)
        assert compressed[-1] == 0 and [
            record.block for record in parse_archive(compressed)
        ] == [block]


def test_rows_are_deduplicated_and_null_page_id_sorts_first(spark, tmp_path):
    rows = [
        (None, "http://a/", "x" * 1000),
        (1, "http://a/", "x" * 1000),
        (1, "http://a/", "x" * 1000),
    ]
    write_archives(
        create_local_dataframe(spark, rows, PAGES_SCHEMA), str(tmp_path / "out")
    )
    captures_df = assemble_captures(read_records(spark, str(tmp_path / "out")))
    actual = collect_sorted_tuples(
        captures_df,
        extract_page_id("metadata"),
        "response.record_type",
        "response.payload",
        "original.payload",
    )
    assert actual == [
        (None, "revisit", b"", b"x" * 1000),
        (1, "response", b"x" * 1000, None),
    ]


def test_captures_are_assembled_across_archives_regardless_of_link_direction(
    spark, tmp_path
):
    plain_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("response", "a"),
        make_warc_record("request", "b?"),
    ]
    plain_records += [make_warc_record("request", "lost", "absent")]
    gzip_records = [
        make_warc_record("request", "a?", "a"),
        make_warc_record("response", "b", "b?"),
        make_warc_record("metadata", "b!", "b?"),
    ]
    gzip_records += [
        make_warc_record("response", "a"),
        make_warc_record("resource", "c"),
        *(make_warc_record("metadata", f"c{i}", "c") for i in range(30)),
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    captures_df = assemble_captures(
        read_records(spark, str(tmp_path)), companions_per_row=10
    )
    actual = collect_sorted_tuples(
        captures_df,
        "capture_id",
        "response.record_id",
        "requests.record_id",
        "metadata.record_id",
    )
    assert actual[:2] + actual[5:] == [
        ("a", "a", ["a?"], []),
        ("b", "b", ["b?"], ["b!"]),
        ("lost", None, ["lost"], []),
    ]
    assert sorted(sum((row[3] for row in actual[2:5]), [])) == sorted(
        f"c{i}" for i in range(30)
    )


def test_reads_archives_with_hidden_or_special_character_paths(spark, tmp_path):
    names = [
        ".a.warc",
        ".cache/b.warc",
        "_2024/c.warc.gz",
        "_d.warc.gz",
        "e [1]%20+.warc",
        "year=1/f.warc",
    ]
    for name in [*names, "other.txt"]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        content = make_warc_record("resource", name)
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    actual = collect_sorted_tuples(
        read_records(spark, str(tmp_path)), "record_id", "archive"
    )
    assert [name for name, _ in actual] == names
    assert all(
        unquote(archive).endswith(f"{tmp_path}/{name}") for name, archive in actual
    )


def test_corruption_is_reported_and_preceding_records_are_kept(spark, tmp_path):
    valid_record = make_warc_record("resource", "good", block=b"content")
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-8])
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:30]
    )
    (tmp_path / "noise.warc").write_bytes(valid_record + b"noise")
    (tmp_path / "unsized.warc").write_bytes(
        valid_record + b"WARC/1.1\r\nContent-Length: -1\r\n\r\n"
    )
    assert (
        collect_sorted_tuples(read_records(spark, str(tmp_path)), "record_type")
        == [("damaged",)] * 4 + [("resource",)] * 4
    )
