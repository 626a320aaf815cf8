"""Dashboard layers that cover all data received so far, including open windows and late readings."""

from pyspark.sql import DataFrame, SparkSession

from emberline import schemas
from emberline.operators.cleansing import cleanse
from emberline.operators.repairs import touched_windows
from emberline.operators.reports import build_dashboard, register_views
from emberline.operators.windows import GOLD_KEY, get_nearby_periods
from emberline.sources.batches import BatchLog
from emberline.sources.folders import cached
from emberline.sources.stored import partition_by_hour, read_stored, upsert
from emberline.streaming.runner import MicroBatchWriter


class DashboardLayers(MicroBatchWriter):
    """Appends each micro-batch to Bronze and its cleansed readings to Silver, then upserts the affected Gold windows.

    Silver and Gold are partitioned by hour, and a batch reads and rewrites only the partitions its readings affect.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.bronze = BatchLog(
            spark, self._table("bronze"), schemas.TABLES["bronze_readings"]
        )
        self.silver = BatchLog(
            spark,
            self._table("silver"),
            schemas.TABLES["silver_readings"],
            partition_by_hour("event_time"),
        )
        self.gold_path = self._table("gold")

    def prepare(self, source: DataFrame) -> DataFrame:
        return source

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.bronze.append(batch_df, batch_id)
        with cached(cleanse(batch_df)) as clean_df:
            self.silver.append(clean_df, batch_id)
            history_df = self.silver.read(
                before=batch_id,
                partitions=partition_by_hour("period").folders_of(
                    get_nearby_periods(clean_df)
                ),
            )
            with cached(
                touched_windows(history_df, clean_df).drop("previous_alert_status")
            ) as windows_df:
                upsert(
                    windows_df,
                    self.gold_path,
                    GOLD_KEY,
                    partition_by_hour("window_start"),
                )

    def refresh(self) -> dict[str, DataFrame]:
        """Register SQL views over all committed data, and return the report and widget DataFrames built from them."""
        gold = read_stored(self.spark, self.gold_path, schemas.GOLD)
        register_views(bronze=self.bronze.read(), silver=self.silver.read(), gold=gold)
        return build_dashboard(self.spark)
