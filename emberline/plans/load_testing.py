"""Jobs that generate data for load testing and fault injection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from emberline.operators import synthetic
from emberline.schemas import READING_COLUMNS
from emberline.sources.tables import read_table


def synthetic_readings(
    spark: SparkSession, data_dir: str, per_device: int = 1000, seed: int = 0
) -> DataFrame:
    """Generate deterministic raw readings with known fault rates for all registered devices."""
    roster = read_table(spark, data_dir, "device_roster")
    return synthetic.synthetic_readings(roster, per_device * roster.count(), seed=seed)


def inject_faults(
    spark: SparkSession,
    data_dir: str,
    overheat_every: int = 20,
    corrupt_every: int = 33,
) -> DataFrame:
    """Return all Bronze readings, injecting overheating or null humidity into a subset to test alerting."""
    bronze = read_table(spark, data_dir, "bronze_readings").select(
        "seq", *READING_COLUMNS
    )
    return synthetic.inject_faults(
        bronze, col("seq") % overheat_every == 0, col("seq") % corrupt_every == 0
    )
