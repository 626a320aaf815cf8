"""A two-level index of web captures: sorted lines in compressed blocks, and a sparse directory of those blocks.

Each line begins with a URL key in which the host is reversed, so that a site and its subdomains sort together. A
lookup binary-searches the directory, reads only the byte range of each block that may contain the key, and
binary-searches that block. Spark sorts the lines into shards, each with its own blocks and directory.
"""

import gzip
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import batched, chain
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from emberline.llm.task_files import AtomicFileWriter, RangeReader
from emberline.sources import folders

BLOCK_LINES = 1000
_SHARDS_SCHEMA = "first_line string, blocks string, directory string"
_BLOCK_LOCATIONS_SCHEMA = "prefix string, file string, offset long, length long"
# Sorts after any character that can appear in a line.
_PREFIX_UPPER_BOUND = "\x7f"
_DEFAULT_PORTS = {("http", 80), ("https", 443)}
# Salt factor: the lookups for one block are spread across up to this many tasks.
_TASKS_PER_BLOCK = 4
_ROWS_PER_BATCH = 10_000


def percent_encode(url: str) -> str:
    """Percent-encode whitespace, control characters and non-ASCII characters."""
    return quote(url, safe="!\"#$%&'()*+,/:;<=>?@[\\]^`{|}")


def url_key(url: str | None) -> str:
    """Return the key of a URL: ``https://www.Blog.Example.com/A?y=2&x=1#top`` gives ``com,example,blog)/a?x=1&y=2``.

    What has no host or cannot be parsed is its own key, and a null or blank URL has the key ``-``.
    """
    url = percent_encode((url or "").strip()).lower()
    try:
        parts = urlsplit(url)
        host, port = parts.hostname, parts.port
    except ValueError:
        return url
    if not host:
        return url or "-"
    labels = re.sub(r"^www\d*\.", "", host).strip(".").split(".")
    port = "" if port is None or (parts.scheme, port) in _DEFAULT_PORTS else f":{port}"
    query = "?" + "&".join(sorted(parts.query.split("&"))) if parts.query else ""
    return f"{','.join(reversed(labels))}{port}){parts.path or '/'}{query}"


def _write_shard(
    folder: str, block_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_writer = directory_writer = first_line = None
    for lines in batched(
        chain.from_iterable(batch["line"].to_pylist() for batch in batches), block_lines
    ):
        if block_writer is None:
            block_writer = AtomicFileWriter(folder)
            directory_writer = AtomicFileWriter(folder)
            first_line = lines[0]
        offset, length = block_writer.append(
            gzip.compress("".join(f"{line}\n" for line in lines).encode(), 6, mtime=0)
        )
        directory_writer.append(f"{lines[0]}\t{offset}\t{length}\n".encode())
    if block_writer is not None:
        file_names = {
            "blocks": [block_writer.publish(".cdx.gz")],
            "directory": [directory_writer.publish(".idx")],
        }
        yield pa.record_batch({"first_line": [first_line], **file_names})


def write_index(lines: DataFrame, path: str, block_lines: int = BLOCK_LINES) -> None:
    """Sort ``lines`` (``line``, printable ASCII) into a new index. Lines that share a key may span many shards."""
    folder = folders.qualify_path(
        lines.sparkSession, folders.ensure_folder(lines.sparkSession, path)
    )
    sorted_lines = lines.repartitionByRange("line").sortWithinPartitions("line")
    sorted_lines.mapInArrow(
        partial(_write_shard, folder, block_lines), _SHARDS_SCHEMA
    ).write.parquet(f"{path}/shards")


def _prefix_range(first_lines: list[str], prefix: str) -> slice:
    """Return the slice of shards or blocks, given their first lines, that may contain lines with this prefix."""
    return slice(
        max(0, bisect_left(first_lines, prefix) - 1),
        bisect_left(first_lines, prefix + _PREFIX_UPPER_BOUND),
    )


def _find_blocks(
    folder: str, shards: list[tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_starts = [first_line for first_line, _, _ in shards]
    with RangeReader(folder) as reader:

        @lru_cache(4)
        def load_directory(directory_file: str) -> tuple[list[str], list[list[str]]]:
            entries = [
                entry.split("\t")
                for entry in reader.read(directory_file).decode().splitlines()
            ]
            return [entry[0] for entry in entries], entries

        def locate(prefix: str) -> Iterator[dict]:
            for _, blocks_file, directory_file in shards[
                _prefix_range(shard_starts, prefix)
            ]:
                block_starts, entries = load_directory(directory_file)
                for _, offset, length in entries[_prefix_range(block_starts, prefix)]:
                    yield {
                        "prefix": prefix,
                        "file": blocks_file,
                        "offset": int(offset),
                        "length": int(length),
                    }

        prefixes = chain.from_iterable(batch["prefix"].to_pylist() for batch in batches)
        yield from map(
            pa.RecordBatch.from_pylist,
            batched(chain.from_iterable(map(locate, prefixes)), _ROWS_PER_BATCH),
        )


def _search_blocks(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with RangeReader(folder) as reader:

        @lru_cache(1)
        def load_block(file: str, offset: int, length: int) -> list[str]:
            return (
                gzip.decompress(reader.read(file, offset, length)).decode().splitlines()
            )

        def search_block(prefix: str, **location) -> list[str]:
            lines = load_block(**location)
            return lines[
                bisect_left(lines, prefix) : bisect_left(
                    lines, prefix + _PREFIX_UPPER_BOUND
                )
            ]

        matches = (
            line
            for batch in batches
            for request in batch.to_pylist()
            for line in search_block(**request)
        )
        yield from (
            pa.record_batch({"line": list(lines)})
            for lines in batched(matches, _ROWS_PER_BATCH)
        )


def search_index(prefixes: DataFrame, path: str) -> DataFrame:
    """Return each index ``line`` once per distinct ``prefix`` that it starts with; null prefixes match nothing.

    Only the shard list, one row per task that wrote the index, is collected to the driver. When a prefix spans many
    blocks, they are searched in parallel across tasks.
    """
    spark = prefixes.sparkSession
    folder = folders.qualify_path(spark, path)
    shards = sorted(
        map(
            tuple, spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards").collect()
        )
    )
    lookups = (
        prefixes.select("prefix")
        .dropna()
        .distinct()
        .repartitionByRange("prefix")
        .sortWithinPartitions("prefix")
    )
    locations = lookups.mapInArrow(
        partial(_find_blocks, folder, shards), _BLOCK_LOCATIONS_SCHEMA
    )
    by_block = locations.repartition(
        "file", "offset", pmod(xxhash64("prefix"), lit(_TASKS_PER_BLOCK))
    )
    return by_block.sortWithinPartitions("file", "offset").mapInArrow(
        partial(_search_blocks, folder), "line string"
    )
