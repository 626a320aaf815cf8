"""Test that archives round-trip exactly and conform to the WARC standard. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from datetime import UTC, datetime
from email.parser import BytesHeaderParser
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import format_string

from emberline.llm.capture_index import search_index, url_key, write_index
from emberline.llm.warc import capture_prefix, read_archive, write_archive
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, with_conflicting_columns

EDGE_CASE_URLS = [
    None,
    "",
    "not a url",
    "http://[broken",
    "http://a.test:port/",
    "http://ü.test/a b\r\nWARC-Type: forged",
]
EMBEDDED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def make_pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def make_prefixes(spark, *prefixes):
    return spark.createDataFrame([(prefix,) for prefix in prefixes], "prefix string")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    urls = [f"http://{host}.test/{n}" for host in ("a", "x.a", "b") for n in (1, 2)]
    urls += EDGE_CASE_URLS + ["https://hot.test/"] * 6
    return [
        (
            n * 7 - 50,
            rng.choice(urls),
            rng.choice([*EDGE_CASE_TEXTS, EMBEDDED_WARC_HEADER, *[f"<p>{n}</p>"] * 8]),
        )
        for n in range(200)
    ]


@pytest.fixture(scope="module")
def archive(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("archive") / "with space")
    pages = with_conflicting_columns(make_pages(spark, rows))
    write_archive(
        pages, path, datetime(2025, 3, 9, tzinfo=UTC), file_bytes=5000, block_lines=7
    )
    return path


def test_pages_round_trip_with_payload_record_type_and_revisit_reference(
    spark, rows, archive
):
    records_by_id = collect_by_id(
        read_archive(
            make_pages(spark, rows).select(capture_prefix("url", "page_id")), archive
        ),
        "page_id",
    )
    assert len(records_by_id) == len(rows)
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, other_html in rows
            if (other_html or "") == (html or "")
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert records_by_id[page_id][2:] == (
            *(
                ("response", None)
                if original_id == page_id
                else ("revisit", original_id)
            ),
            digest,
            payload,
        )


def test_records_are_well_formed_when_read_sequentially(rows, archive):
    records = []
    for path in Path(archive, "warc").iterdir():
        stream = io.BytesIO(gzip.decompress(path.read_bytes()))
        while version := stream.readline():
            headers = BytesHeaderParser().parsebytes(
                b"".join(iter(stream.readline, b"\r\n"))
            )
            records.append(
                (
                    headers,
                    stream.read(int(headers["Content-Length"])).partition(b"\r\n\r\n")[
                        2
                    ],
                )
            )
            assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
    headers_by_id = {headers["WARC-Record-ID"]: headers for headers, _ in records}
    assert len(headers_by_id) == len(records) == len(rows)
    for headers, body in records:
        assert headers["WARC-Date"] == "2025-03-09T00:00:00Z"
        if headers.get_all("WARC-Type") != ["response"]:
            original = headers_by_id[headers["WARC-Refers-To"]]
            assert (body, original["WARC-Type"]) == (b"", "response")
            assert original["WARC-Payload-Digest"] == headers["WARC-Payload-Digest"]


@pytest.mark.parametrize(
    "prefix", ["test,a)", "test,a,", "test,hot)/ ", "", "test,c", "!", "~"]
)
def test_prefix_lookup_matches_host_subdomains_or_url(spark, rows, archive, prefix):
    expected = {
        page_id for page_id, url, _ in rows if f"{url_key(url)} ".startswith(prefix)
    }
    assert (
        set(
            collect_by_id(
                read_archive(make_prefixes(spark, prefix, prefix, None), archive),
                "page_id",
            )
        )
        == expected
    )


def test_index_lookup_reads_only_matching_shard_and_blocks(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = spark.range(400).select(format_string("key%03d", "id").alias("line"))
    write_index(lines, str(tmp_path), block_lines=10)
    assert (
        sorted(search_index(lines.toDF("prefix"), str(tmp_path)).collect())
        == lines.collect()
    )

    shards = list(tmp_path.glob("*.cdx.gz"))
    assert len(shards) > 1
    for path in shards:
        data = path.read_bytes()
        path.write_bytes(
            data[: len(data) // 2]
            if gzip.decompress(data).startswith(b"key000")
            else b""
        )
    assert (
        sorted(search_index(make_prefixes(spark, "key01"), str(tmp_path)).collect())
        == lines.collect()[10:20]
    )


def test_url_keys_are_canonical():
    assert (
        url_key("https://www.Blog.Example.com:443/A?y=2&x=1#top")
        == "com,example,blog)/a?x=1&y=2"
    )
    assert url_key(" http://user@example.com.:8080") == "com,example:8080)/"
    assert all(
        key.isascii() and key.split() == [key] for key in map(url_key, EDGE_CASE_URLS)
    )


def test_small_payloads_duplicate_rows_and_null_ids_are_response_records(
    spark, tmp_path
):
    rows = [(page_id, "http://a.test", "long") for page_id in (1, 1, None, 2, 2)] + [
        (n, None, "ab") for n in (3, 4)
    ]
    write_archive(make_pages(spark, rows), str(tmp_path), min_revisit_bytes=3)
    records = read_archive(
        make_pages(spark, rows).select(capture_prefix("url", "page_id")), str(tmp_path)
    )
    expected = [
        (None, None),
        (1, None),
        (1, None),
        (2, 1),
        (2, 1),
        (3, None),
        (4, None),
    ]
    assert (
        records.orderBy("page_id").select("page_id", "refers_to").collect() == expected
    )


def test_rejects_corrupt_payload_and_archive_overwrite(spark, tmp_path):
    pages = make_pages(spark, [(1, "http://a.test", "1234567890")])
    write_archive(pages, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_archive(pages, str(tmp_path))
    (path,) = tmp_path.glob("warc/*")
    path.write_bytes(
        gzip.compress(
            gzip.decompress(path.read_bytes()).replace(b"1234567890", b"0000000000")
        )
    )
    with pytest.raises(PythonException, match="does not match its digest"):
        read_archive(make_prefixes(spark, ""), str(tmp_path)).collect()
