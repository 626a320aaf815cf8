"""Helpers for comparing Spark results with each other and with DuckDB."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET timezone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    ordered: bool = False,
    tolerance: float = 0.0,
) -> None:
    """Assert equal column names, types and rows. Doubles must match exactly unless a tolerance is given."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types

    def to_comparable_df(table: pa.Table) -> pd.DataFrame:
        sort_fields = sorted(
            table.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        table = (
            table
            if ordered
            else table.sort_by([(field.name, "ascending") for field in sort_fields])
        )
        return table.to_pandas(integer_object_nulls=True)

    compare_options = (
        {"rtol": tolerance, "atol": tolerance} if tolerance else {"check_exact": True}
    )
    pd.testing.assert_frame_equal(
        to_comparable_df(actual), to_comparable_df(expected), **compare_options
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame, or the given columns, as sorted tuples with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    return [tuple(row.values()) for row in table.to_pylist()]


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a small DataFrame to pandas, with timestamps in UTC."""
    return df.toArrow().to_pandas()
