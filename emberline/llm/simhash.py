"""Near-duplicate detection using the Hamming distance between SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, count, expr, min_by, struct

from emberline.llm.pigeonhole import BITS, hamming_links
from emberline.llm.text import text_chunks
from emberline.operators.components import connected_components
from emberline.operators.skew import join_lookup_table
from emberline.sources.folders import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Matches the seed of Spark's built-in xxhash64, so fingerprints can be reproduced in SQL.
_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of a text as a long: the bits that are set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts. A text shorter
    than a shingle is treated as one shingle, and a null or blank text has fingerprint zero.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _fingerprint(text, shingle_words)
            for _, chunk in text_chunks(texts)
            for text in chunk
        ]
        return pa.array(fingerprints, pa.int64())

    return simhash(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents match when their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest id in the connected component. No match is missed. Texts are read once and never shuffled, and
    fingerprints are deduplicated before the search.

    Null and blank texts are matched like any others. Duplicate rows are preserved. Rows with a null id are matched
    but never supply the ``component_id``, which is null for a group containing only such rows. Other columns are
    ignored, and empty input produces an empty result.
    """
    hashed = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")),
        "prints",
    )
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct-prints",
    )
    roots = connected_components(
        hamming_links(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    nodes = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    components = join_lookup_table(
        nodes,
        nodes.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )
    return join_lookup_table(hashed, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each group from :func:`near_duplicate_groups`, with all its columns.

    If several rows share a retained id, the one with the smallest text is kept. Rows with a null id are dropped
    because they cannot represent a group.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    retained_ids = groups.groupBy("doc_id").agg(
        count("*").alias("rows"), expr("any(doc_id = component_id) AS kept")
    )
    retained_ids = materialize(retained_ids.where("kept"), "keepers")
    doc_structs = docs.select("doc_id", struct("*").alias("doc"))
    deduplicated = doc_structs.join(
        retained_ids.where("rows = 1"), "doc_id", "left_semi"
    )
    duplicate_ids = retained_ids.where("rows > 1")
    if not duplicate_ids.isEmpty():
        duplicates = doc_structs.join(duplicate_ids, "doc_id", "left_semi")
        deduplicated = deduplicated.union(
            duplicates.groupBy("doc_id").agg(min_by("doc", struct("doc.text")))
        )
    return deduplicated.select("doc.*")
