"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Each batch is one folder of three Parquet tables: ``added`` (new counts), ``retracted`` (negated previous counts)
and the updated ``totals``. The folder is staged under a hidden name and then renamed, so commits are atomic and
idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from emberline.sources import folders

_GROUP_KEYS = ("source", "lang", "tokenizer")
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, documents long, tokens long"
)
_ENTRIES_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"
_BATCH_PREFIX = "batch-"


def _sum_deltas(deltas: DataFrame, *keys: str) -> DataFrame:
    """Sum signed deltas by key, dropping groups whose net document count is zero."""
    sums = deltas.groupBy(*keys).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    )
    return sums.where("documents != 0")


class TokenRollup:
    """Token totals stored under ``path``. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def batches(self) -> list[int]:
        """Return the ids of the committed batches, in order."""
        names = folders.list_names(self._spark, self._path)
        return sorted(
            int(name.removeprefix(_BATCH_PREFIX))
            for name in names
            if name.startswith(_BATCH_PREFIX)
        )

    def totals(self, as_of: int | None = None) -> DataFrame:
        """Return ``documents`` and ``tokens`` by group at batch ``as_of`` (default: latest); empty before any batch."""
        batches = [batch for batch in self.batches() if as_of is None or batch <= as_of]
        return self._read(
            _TOTALS_SCHEMA, *(f"{self._folder(batch)}/totals" for batch in batches[-1:])
        )

    def apply(
        self,
        batch_id: int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Commit a batch and return True, or return False if it is already committed. Batch ids must increase.

        ``counts``, as returned by ``count_tokens``, are upserted by id and tokenizer, even if the source or
        language has changed. The ``doc_id`` values in ``deleted`` are removed for all tokenizers before the upsert.
        Deleting an unknown id is a no-op.

        A null source or language forms its own group. Rows with a duplicate id within a batch are all counted, and
        are later replaced or deleted together; null is treated as one id. An empty batch is committed and leaves
        the totals unchanged.
        """
        committed = self.batches()
        if batch_id in committed:
            return False
        if committed and batch_id < committed[-1]:
            raise ValueError(f"batch {batch_id} comes after batch {committed[-1]}")
        empty_df = self._read(_ENTRIES_SCHEMA)
        counts, deleted = (empty_df if df is None else df for df in (counts, deleted))

        with folders.staging_folder(
            self._spark, self._folder(batch_id)
        ) as staging_path:

            def stage(df: DataFrame, name: str) -> DataFrame:
                df.write.parquet(f"{staging_path}/{name}")
                return self._spark.read.schema(df.schema).parquet(
                    f"{staging_path}/{name}"
                )

            added = stage(
                counts.withColumn("documents", lit(1))
                .to(empty_df.schema)
                .fillna(0, "tokens"),
                "added",
            )
            retracted = stage(self._retractions(committed, added, deleted), "retracted")
            stage(
                _sum_deltas(
                    added.union(retracted).drop("doc_id").union(self.totals()),
                    *_GROUP_KEYS,
                ),
                "totals",
            )
        return True

    def _retractions(
        self, committed: list[int], added: DataFrame, deleted: DataFrame
    ) -> DataFrame:
        """Return the negated current counts of upserted or deleted documents. Their old texts are not needed."""
        changed_keys = added.selectExpr("doc_id AS id", "tokenizer AS only").union(
            deleted.selectExpr("doc_id", "NULL")
        )
        min_id, max_id = changed_keys.agg(F.min("id"), F.max("id")).first()
        paths = (
            f"{self._folder(batch)}/{name}"
            for batch in committed
            for name in ("added", "retracted")
        )
        # The range filter is pushed down to the scan, so a batch of new, higher ids reads no existing entries.
        history = self._read(_ENTRIES_SCHEMA, *paths).where(
            col("doc_id").between(min_id, max_id) | col("doc_id").isNull()
        )
        matched = history.join(
            changed_keys,
            expr("doc_id <=> id AND (only IS NULL OR only = tokenizer)"),
            "left_semi",
        )
        return _sum_deltas(matched, "doc_id", *_GROUP_KEYS).withColumns(
            {name: -col(name) for name in ("documents", "tokens")}
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/{_BATCH_PREFIX}{batch_id}"

    def _read(self, schema: str, *paths: str) -> DataFrame:
        df = self._spark.read.schema(schema).parquet(*paths)
        return df if paths else df.limit(0)
