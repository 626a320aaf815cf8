"""Exact means and temperature status expressions.

Means of rounded measures often land exactly on a rounding tie, where a floating-point sum would round up or
down depending on how the rows were partitioned. Measures are therefore summed in fixed point (ten-thousandths).
In doubles that is exact up to a total of 100 billion degrees per group. Unlike decimals, doubles
stay in Spark's fast hash aggregate, and an outlier cannot cause an overflow error that fails a stream.

The arithmetic is written as SQL strings so that DataFrame operators and SQL reports share one definition.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, when

from emberline.rules import OVERHEAT_THRESHOLD, WARM_THRESHOLD

_EXACT_DECIMALS = 4
UNITS_PER_DEGREE = 10**_EXACT_DECIMALS


def _fixed_point_sql(measure: str) -> str:
    scaled = f"{measure} * {UNITS_PER_DEGREE}D"
    return f"if(rint({scaled}) / {UNITS_PER_DEGREE}D = {measure}, rint({scaled}), {scaled})"


def _ratio_sql(sum_expr: str, count_expr: str, scale: int) -> str:
    # rint is far cheaper than round but rounds half to even; scaling by 1 + one ULP pushes ties away from zero.
    # Adding zero normalizes negative zero.
    scaled_mean = f"{sum_expr} / ({count_expr} * {10 ** (_EXACT_DECIMALS - scale)}D)"
    return f"rint({scaled_mean} * {math.nextafter(1, 2)}D) / {10**scale}D + 0D"


def mean_sql(measure: str, scale: int) -> str:
    """Return the SQL aggregate for the mean of a column, rounded half away from zero to ``scale`` decimal places."""
    return _ratio_sql(f"sum({_fixed_point_sql(measure)})", f"count({measure})", scale)


def mean(measure: str, scale: int | None = None) -> Column:
    """Aggregate a column's non-null values into a mean that is independent of partitioning; unrounded by default."""
    if scale is None:
        return F.sum(to_fixed_point(measure)) / (
            count(measure) * float(UNITS_PER_DEGREE)
        )
    return expr(mean_sql(measure, scale))


def to_fixed_point(measure: str) -> Column:
    """Scale a measure to ten-thousandths, to be summed for :func:`fixed_point_mean`. Extra precision is preserved."""
    return expr(_fixed_point_sql(measure))


def fixed_point_mean(sum_col: str, count_col: str, scale: int) -> Column:
    """Compute the rounded mean from the sum and count of :func:`to_fixed_point` values."""
    return expr(_ratio_sql(sum_col, count_col, scale))


def exceeds(
    temperature: Column, threshold: Column | float = OVERHEAT_THRESHOLD
) -> Column:
    """Return whether a temperature is strictly above the threshold; a null temperature gives false."""
    return coalesce(temperature > threshold, lit(False))


def alert_status(
    max_temperature: Column, threshold: float = OVERHEAT_THRESHOLD
) -> Column:
    """Return CRITICAL above the threshold, otherwise NORMAL (including for a null temperature)."""
    return when(max_temperature > threshold, "CRITICAL").otherwise("NORMAL")


def health_status(
    temperature: Column, warm: float = WARM_THRESHOLD, hot: float = OVERHEAT_THRESHOLD
) -> Column:
    """OVERHEAT ALERT above ``hot``, WARM above ``warm``, else OK, also without a temperature."""
    return (
        when(temperature > hot, "OVERHEAT ALERT")
        .when(temperature > warm, "WARM")
        .otherwise("OK")
    )
