"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "É é İ K \U0001f600\x00\x1c x",
    "!!!",
    "x" * 70_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "score fingerprint size word count matches spans doc row id copies label hits tokens a.b".split()


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate random words of one to three syllables. Shorter words repeat more often."""
    syllables = ["ba", "ke", "li", "mo", "nu", "ra", "sé", "ti", "Vo", "zu", "an", "or"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def tokenize(text: str | None) -> list[str]:
    """Lowercase A-Z and split on ASCII whitespace."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def make_documents(spark: SparkSession, rows: Iterable[str | None | dict]) -> DataFrame:
    """Build a documents DataFrame from texts or partial row dicts. Ids default to the zero-based row index."""
    rows = [row if isinstance(row, dict) else {"text": row} for row in rows]
    records = [
        {"doc_id": i, "n_chars": len(row["text"] or ""), **row}
        for i, row in enumerate(rows)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names could collide with an operator's internal columns."""
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def make_edge_case_documents(spark: SparkSession, text: str) -> DataFrame:
    """Return four copies of ``text`` with ids 1, 1, null and 2, plus conflicting columns."""
    return with_conflicting_columns(
        make_documents(
            spark, [{"doc_id": doc_id, "text": text} for doc_id in (1, 1, None, 2)]
        )
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that it is unique."""
    rows = df.collect()
    assert len(rows) == len({row[key] for row in rows})
    return {row[key]: row for row in rows}


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to its connected component id using a simple union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
