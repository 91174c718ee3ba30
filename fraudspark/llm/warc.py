"""Write pages to WARC archives, read archives into records, and group records by capture."""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    isnotnull,
    length,
    lit,
    md5,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    sha1,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from fraudspark.llm.batches import BATCH_BYTES, Columns, map_batches, apply_to_columns
from fraudspark.llm.tables import count_by_key, salted_join, checkpoint_step
from fraudspark.llm.warc_format import (
    RECORD_TERMINATOR,
    Record,
    encode_uri,
    compress_record,
    parse_archive,
)
from fraudspark.operators.lookups import join_lookup
from fraudspark.sources import files

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_SUFFIXES = (".warc", ".warc.gz")
CAPTURE_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")
DAMAGED = "damaged"
COMPANIONS_PER_ROW = 10_000

_RECORD_COLUMNS = {
    "archive": "string",
    "record_type": "string",
    "record_id": "string",
    "concurrent_to": "array<string>",
    "refers_to": "string",
    "target_uri": "string",
    "date": "string",
    "declared_digest": "string",
    "http_head": "string",
    "payload": "binary",
}


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    pages_per_archive: int = 10_000,
    captured_at: datetime | None = None,
) -> None:
    """Write ``(page_id, url, html)`` rows as ``.warc.gz`` files to a new folder on any Spark-supported file system.

    Each page produces a request, a response and a metadata record containing its id. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` stores the payload and the rest become revisits.

    A null ``html`` is treated as empty, a null ``url`` becomes ``about:blank``, and a null ``page_id`` sorts first.
    Record ids are derived from the row, so task retries write identical bytes and duplicate rows map to the same
    capture. Other columns are ignored.
    """
    html = coalesce("html", lit(""))
    rows = pages.select(
        col("page_id").cast("long"),
        "url",
        html.alias("html"),
        sha2(html, 256).alias("digest"),
    )
    rows = rows.withColumn("capture", md5(to_json(struct("page_id", "url", "digest"))))
    by_digest = rows.filter(octet_length("html") >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.max(struct("page_id", "capture"))["capture"].alias("original"),
        count("*").alias("n"),
    )
    rows = join_lookup(
        rows, originals.filter("n > 1").drop("n"), ["digest"], spread_by="capture"
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    inputs = (
        "page_id",
        "url",
        col("html").cast("binary"),
        "capture",
        nullif("original", "capture"),
    )
    content = apply_to_columns(
        pages.sparkSession, partial(_serialize_captures, date), "binary", *inputs
    )
    # The text writer passes bytes through and commits each task once. lineSep restores the stripped trailing zero byte.
    lines = rows.select(content.cast("string"))
    lines.write.option("maxRecordsPerFile", pages_per_archive).text(
        folder, compression="none", lineSep="\0"
    )
    for name in files.list_directory(pages.sparkSession, folder):
        if name.endswith(".txt"):
            files.rename(
                pages.sparkSession,
                f"{folder}/{name}",
                f"{folder}/{name.removesuffix('.txt')}.warc.gz",
            )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read ``.warc`` and ``.warc.gz`` files into one row per record. Each file must be under 2 GB.

    ``payload`` is the content block without ``http_head``; ``payload_bytes`` and ``payload_sha1`` are computed from it.
    A corrupt archive is read up to the first error, which adds a ``damaged`` row with the message as its payload.
    Files and folders whose names start with a dot or an underscore are included.
    """
    uris = [uri for uri in files.walk(spark, folder) if uri.endswith(ARCHIVE_SUFFIXES)]
    archives = files.read_files(spark, uris, "binaryFile")
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RECORD_COLUMNS.items()
    )
    records = map_batches(archives.select("uri", "content"), _read_archives, schema)
    return records.withColumns(
        {
            "payload_bytes": length("payload").cast("long"),
            "payload_sha1": sha1("payload"),
        }
    )


def assemble_captures(
    records: DataFrame, companions_per_row: int = COMPANIONS_PER_ROW
) -> DataFrame:
    """Return one nested row per capture: ``capture_id``, ``response``, and ``requests`` and ``metadata`` sorted by id.

    A capture is a response, revisit or resource record. A companion (request or metadata record) belongs to it if
    either references the other in ``concurrent_to``, or if the companion references a record that is linked this
    way. Linked records may be in different archives. The structs contain all columns of ``records``, so drop
    ``payload`` first unless it is needed. A revisit also gets the ``original`` record it refers to and that record's
    ``original_metadata``, if present in the input.

    Records are deduplicated by id. Unmatched companions get their own row with a null ``response``. Records of
    other types or without an id are dropped. A capture with more than about ``companions_per_row`` companions is
    split across multiple rows, numbered by ``part``.
    """
    eligible = records.filter(
        col("record_type").isin(*CAPTURE_TYPES, *COMPANION_TYPES)
        & isnotnull("record_id")
    )
    records = checkpoint_step(
        eligible.groupBy(col("record_id").alias("id")).agg(
            F.min(struct("*")).alias("record")
        )
    )
    is_capture = col("record.record_type").isin(*CAPTURE_TYPES)
    responses = records.filter(is_capture).toDF("capture_id", "response")

    capture_ids = _resolve_capture_ids(
        records.select("id", explode("record.concurrent_to").alias("named")), responses
    )
    companions = records.filter(~is_capture).join(capture_ids, "id", "left")
    companions = checkpoint_step(
        companions.withColumn("capture_id", coalesce("capture_id", "id"))
    )
    hot_keys = count_by_key(companions, "capture_id", at_least=companions_per_row + 1)
    part = zeroifnull(
        pmod(xxhash64("id"), ceil(col("n_rows") / companions_per_row))
    ).alias("part")
    nested = salted_join(companions, hot_keys, ["capture_id"], ["id"], "left").groupBy(
        "capture_id", part
    )
    nested = nested.agg(
        _collect_records("request").alias("requests"),
        _collect_records("metadata").alias("metadata"),
    )

    array_cols = (
        coalesce(name, array()).alias(name) for name in ("requests", "metadata")
    )
    joined = responses.join(nested, "capture_id", "full")
    return _resolve_revisits(
        checkpoint_step(
            joined.select(
                "capture_id", zeroifnull("part").alias("part"), "response", *array_cols
            )
        )
    )


def extract_page_id(metadata_col: str) -> Column:
    """Extract the page id written by :func:`write_archives` from a capture's first metadata record."""
    fields = get(metadata_col, 0)["payload"].cast("string")
    return regexp_extract(fields, "page-id: (-?[0-9]+)", 1).try_cast("long")


def _resolve_capture_ids(references: DataFrame, responses: DataFrame) -> DataFrame:
    """Return ``(id, capture_id)`` for records one hop (in either direction) or two hops from a capture."""
    edges = references.union(references.select("named", "id")).toDF("id", "capture_id")
    direct = checkpoint_step(
        edges.join(responses, "capture_id", "semi").select("id", "capture_id")
    )
    indirect = references.join(direct, "id", "anti").join(
        direct.toDF("named", "capture_id"), "named"
    )
    return direct.union(indirect.select("id", "capture_id")).distinct()


def _collect_records(record_type: str) -> Column:
    entry = when(col("record.record_type") == record_type, struct("id", "record"))
    return sort_array(collect_list(entry))["record"]


def _resolve_revisits(captures: DataFrame) -> DataFrame:
    captures = captures.withColumn("target", col("response.refers_to"))
    revisits = captures.filter("target IS NOT NULL")
    candidates = captures.filter("part = 0").select(
        "capture_id", "response", "metadata"
    )
    candidates = candidates.toDF("target", "original", "original_metadata")
    originals = checkpoint_step(
        count_by_key(revisits, "target").join(candidates, "target", "left")
    )
    resolved = salted_join(revisits, originals, ["target"], ["capture_id"]).drop(
        "n_rows"
    )
    return (
        captures.filter("target IS NULL")
        .unionByName(resolved, allowMissingColumns=True)
        .drop("target")
    )


def _serialize_captures(date: str, *columns: pa.Array) -> pa.Array:
    rows = zip(*(column.to_pylist() for column in columns))
    return pa.array([_serialize_capture(date, *row)[:-1] for row in rows], pa.binary())


def _serialize_capture(
    date: str,
    page_id: int | None,
    url: str | None,
    html: bytes,
    capture_hash: str,
    original_hash: str | None,
) -> bytes:
    uri = encode_uri(url)
    response_id = _record_id(capture_hash, "response")

    def build_record(
        record_type: str, content_type: str, block: bytes, headers: dict[str, str]
    ) -> bytes:
        common = {
            "WARC-Type": record_type,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "Content-Type": content_type,
        }
        return compress_record(common | headers, block)

    def build_companion(record_type: str, content_type: str, text: str) -> bytes:
        link_headers = {
            "WARC-Record-ID": _record_id(capture_hash, record_type),
            "WARC-Concurrent-To": response_id,
        }
        return build_record(record_type, content_type, text.encode(), link_headers)

    digest = base64.b32encode(hashlib.sha1(html).digest()).decode()
    headers = {"WARC-Record-ID": response_id, "WARC-Payload-Digest": f"sha1:{digest}"}
    if original_hash:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original_hash, "response"),
        }
    http_head = (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}".encode()
        + RECORD_TERMINATOR
    )
    capture_type, block = (
        ("revisit", http_head) if original_hash else ("response", http_head + html)
    )
    host, _, path = uri.partition("#")[0].partition("://")[2].partition("/")
    return (
        build_companion(
            "request",
            "application/http; msgtype=request",
            f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n",
        )
        + build_record(
            capture_type, "application/http; msgtype=response", block, headers
        )
        + build_companion(
            "metadata",
            "application/warc-fields",
            "" if page_id is None else f"page-id: {page_id}\r\n",
        )
    )


def _record_id(capture_hash: str, record_type: str) -> str:
    return f"<{uuid.uuid5(uuid.UUID(capture_hash), record_type).urn}>"


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows, n_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["uri"], batch["content"]):
            for row in _rows(path.as_py(), content.as_py()):
                rows.append(row)
                n_bytes += sum(len(cell) for cell in row if cell)
                if n_bytes >= BATCH_BYTES:
                    yield dict(zip(_RECORD_COLUMNS, zip(*rows)))
                    rows, n_bytes = [], 0
    if rows:
        yield dict(zip(_RECORD_COLUMNS, zip(*rows)))


def _rows(path: str, content: bytes) -> Iterator[tuple]:
    try:
        yield from (_record_to_row(path, record) for record in parse_archive(content))
    except ValueError as error:
        yield _record_to_row(
            path, Record({"warc-type": [DAMAGED]}, str(error).encode())
        )


def _record_to_row(path: str, record: Record) -> tuple:
    http_head, payload = record.http_parts()
    return (
        path,
        *map(record.first, ("warc-type", "warc-record-id")),
        record.headers.get("warc-concurrent-to", []),
        *map(
            record.first,
            ("warc-refers-to", "warc-target-uri", "warc-date", "warc-payload-digest"),
        ),
        None if http_head is None else http_head.decode("latin-1"),
        payload,
    )
