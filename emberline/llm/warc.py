"""Write web pages to deduplicated WARC 1.1 archives, and read them back through the capture index.

An archive folder contains ``warc/*.warc.gz``, with one gzip member per record, and ``index/``. The index is written
last and references only files from successful tasks, so readers never see orphaned output from a lost executor.
"""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    floor,
    from_json,
    lit,
    min_by,
    octet_length,
    sha2,
    struct,
    substring_index,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from emberline.llm.capture_index import (
    BLOCK_LINES,
    percent_encode,
    search_index,
    url_key,
    write_index,
)
from emberline.llm.task_files import AtomicFileWriter, RangeReader
from emberline.llm.text import CHUNK_BYTES, text_chunks
from emberline.operators.skew import join_lookup_table
from emberline.session import get_shuffle_partitions
from emberline.sources import folders

# Defined by the WARC 1.1 specification.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
# Size of each contiguous range of records that a task reads sequentially.
_RUN_BYTES = 2**18
_LOCATION_TYPE = "struct<file: string, offset: long, length: long>"
_CAPTURES_SCHEMA = f"key string, page_id long, digest string, is_revisit boolean, record {_LOCATION_TYPE}"
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 of a payload in upper-case Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest} {date}').urn}>"


def _format_record(page: dict, payload: bytes, digest: str, date: str) -> bytes:
    block = _HTTP_HEAD % len(payload) + _BLANK_LINE
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": percent_encode(page["url"] or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page["page_id"],
    }
    if page["refers_to"] is None:
        block += payload
    else:
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["refers_to"], digest, date),
            "WARC-Refers-To-Target-URI": percent_encode(
                page["refers_to_url"] or "about:blank"
            ),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": page["refers_to"],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        _VERSION,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's WARC headers and the body of its HTTP message."""
    raw_headers, _, content = record.partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    return headers, content[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2]


def _write_files(
    folder: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def commit_file(writer: AtomicFileWriter, captures: list[tuple]) -> pa.RecordBatch:
        keys, page_ids, digests, revisit_flags, offsets, lengths = map(
            list, zip(*captures)
        )
        file_names = pa.repeat(writer.publish(".warc.gz"), len(keys))
        locations = pa.StructArray.from_arrays(
            [file_names, offsets, lengths], ["file", "offset", "length"]
        )
        columns = [
            keys,
            pa.array(page_ids, pa.int64()),
            digests,
            revisit_flags,
            locations,
        ]
        return pa.record_batch(
            columns, names=["key", "page_id", "digest", "is_revisit", "record"]
        )

    writer, captures = None, []
    for batch in batches:
        for rows, payloads in text_chunks(batch["html"]):
            for page, payload in zip(
                batch.drop_columns("html")[rows].to_pylist(), payloads
            ):
                writer, digest = writer or AtomicFileWriter(folder), payload_digest(
                    payload
                )
                span = writer.append(
                    gzip.compress(
                        _format_record(page, payload, digest, date), 3, mtime=0
                    )
                )
                captures.append(
                    (
                        url_key(page["url"]),
                        page["page_id"],
                        digest,
                        page["refers_to"] is not None,
                        *span,
                    )
                )
                if writer.size >= file_bytes:
                    yield commit_file(writer, captures)
                    writer, captures = None, []
    if writer:
        yield commit_file(writer, captures)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the original page's id and URL to each page with a duplicate payload, comparing digests only."""
    pages = pages.select(
        col("page_id").cast("long"), "url", coalesce("html", lit("")).alias("html")
    )
    # Deduplicate on SHA-256: a crafted SHA-1 collision could cause a distinct payload to be dropped.
    pages = pages.withColumn("content", unhex(sha2("html", 256)))
    digests = folders.materialize(
        pages.where(octet_length("html") >= min_revisit_bytes).drop("html"), "digests"
    )
    originals = digests.groupBy("content").agg(
        F.min("page_id").alias("refers_to"),
        min_by("url", "page_id").alias("refers_to_url"),
    )
    revisits = (
        join_lookup_table(digests.drop("url"), originals, ["content"], "inner")
        .where("page_id > refers_to")
        .distinct()
    )
    return pages.join(
        folders.materialize(revisits, "revisits"), ["page_id", "content"], "left"
    ).drop("content")


def _index_line_prefix(key: Column, page_id: Column | str) -> Column:
    return concat(key, lit(" "), coalesce(concat(page_id), lit("-")), lit(" "))


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 2**28,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Write one record for each row of ``pages`` (``page_id``, ``url``, ``html``) to a new or empty folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response
    record and its duplicates become revisit records. Records are dated ``captured_at``, which defaults to now.

    A null ``html`` is written as an empty payload, and a null or empty URL as ``about:blank``. A row with a null id
    is always a response, and duplicate rows each get their own record. Other columns are ignored, and an empty
    DataFrame produces an archive with no records.
    """
    spark = pages.sparkSession
    if folders.list_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    folder = folders.qualify_path(spark, folders.ensure_folder(spark, f"{path}/warc"))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with folders.scratch_scope():
        records = _with_originals(pages, min_revisit_bytes)
        write = partial(_write_files, folder, date, file_bytes)
        captures = folders.materialize(
            records.mapInArrow(write, _CAPTURES_SCHEMA), "captures"
        )
        responses = captures.where("NOT is_revisit")
        originals = responses.groupBy("digest").agg(F.min("record").alias("original"))
        revisits = join_lookup_table(
            captures.where("is_revisit"), originals, ["digest"]
        )
        line = concat(
            _index_line_prefix(col("key"), "page_id"),
            to_json(struct("record", "original")),
        )
        index_lines = revisits.unionByName(responses, allowMissingColumns=True).select(
            line.alias("line")
        )
        write_index(index_lines, f"{path}/index", block_lines)


def capture_prefix(url: Column | str, page_id: Column | str | None = None) -> Column:
    """Return the index ``prefix`` that matches all captures of a URL, or only that of ``page_id`` if given."""

    @arrow_udf("string")
    def key_udf(urls: pa.Array) -> pa.Array:
        return pa.array(map(url_key, urls.to_pylist()), pa.string())

    return (
        concat(key_udf(url), lit(" "))
        if page_id is None
        else _index_line_prefix(key_udf(url), page_id)
    ).alias("prefix")


def _read_records(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with RangeReader(folder) as record_reader, RangeReader(folder) as original_reader:

        @lru_cache(1)
        def read_original_payload(file: str, offset: int, length: int) -> bytes:
            return _parse_record(
                gzip.decompress(original_reader.read(file, offset, length))
            )[1]

        def read_record(record: dict, original: dict | None) -> dict:
            headers, payload = _parse_record(
                gzip.decompress(record_reader.read(*record.values()))
            )
            if headers["WARC-Type"] == "revisit":
                payload = read_original_payload(**original)
            digest = payload_digest(payload)
            if headers["WARC-Payload-Digest"] != f"sha1:{digest}":
                raise OSError(f"the payload of {record} does not match its digest")
            page_id, refers_to = (
                headers.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
            )
            return {
                "page_id": page_id and int(page_id),
                "url": headers["WARC-Target-URI"],
                "record_type": headers["WARC-Type"],
                "refers_to": refers_to and int(refers_to),
                "payload_digest": digest,
                "payload": payload,
            }

        for batch in batches:
            records, buffered_bytes = [], 0
            for capture in batch.to_pylist():
                records.append(read_record(**capture))
                buffered_bytes += len(records[-1]["payload"])
                if buffered_bytes >= 4 * CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)
                    records, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)


def read_archive(prefixes: DataFrame, path: str) -> DataFrame:
    """Look up each ``prefix`` in an archive's index, and read only the byte ranges of the matching records.

    A prefix comes from :func:`capture_prefix`, or is the start of a key: ``com,example)`` matches a host,
    ``com,example,`` its subdomains, and the empty string all records. Returns ``page_id``, ``url``, ``record_type``,
    ``refers_to``, ``payload_digest`` and ``payload``. Revisit records resolve to the payload of the original
    response. Each payload is verified against its digest.
    """
    locations = from_json(
        substring_index("line", " ", -1),
        f"record {_LOCATION_TYPE}, original {_LOCATION_TYPE}",
    )
    captures = (
        search_index(prefixes, f"{path}/index")
        .select(locations.alias("places"))
        .select("places.*")
    )
    # Index rows are far smaller than the records they point to, so Spark must not coalesce partitions by size.
    range_id = floor(col("record.offset") / _RUN_BYTES)
    partitioned = captures.repartition(
        get_shuffle_partitions(prefixes.sparkSession), "record.file", range_id
    )
    read = partial(
        _read_records, folders.qualify_path(prefixes.sparkSession, f"{path}/warc")
    )
    return partitioned.sortWithinPartitions("record").mapInArrow(
        read, from_arrow_schema(_RECORDS_SCHEMA)
    )
