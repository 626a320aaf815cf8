"""Find groups of devices at a site that overheat together, which suggests a shared cooling fault.

Bitmaps avoid enumerating device pairs. A site's devices are numbered and split into *banks* of 64, so any
subset of a bank fits in one ``bigint`` bitmap. A device joins to one row per bank that overheats in the same
minute, which is a single row for a typical site. A very large site has many banks and spreads over many tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    struct,
    when,
)

from emberline.functions.clock import MINUTE, floor_time
from emberline.operators.components import connected_components
from emberline.operators.devices import with_limits
from emberline.operators.skew import join_lookup_table
from emberline.operators.timeline import Timeline
from emberline.operators.windows import (
    aggregate_windows,
    flatten_window,
    filter_overheating,
)
from emberline.rules import OVERHEAT_THRESHOLD
from emberline.sources.folders import materialize

_BITMAP_WIDTH = 64
_BITMAPS_PER_TILE = 16


def _bitmaps_overlap(left: Column, right: Column) -> Column:
    return left.bitwiseAND(right) != 0


def _bits_set_in_at_least(bitmaps: Column, min_count: int) -> Column:
    """Return the bits set in at least ``min_count`` bitmaps. ``acc[k]`` holds the bits seen at least k times."""
    all_bits = lit(-1).cast("long")
    no_bits = lit(0).cast("long")

    def update_counts(acc: Column, bitmap: Column) -> Column:
        return array(
            all_bits,
            *(
                acc[k].bitwiseOR(acc[k - 1].bitwiseAND(bitmap))
                for k in range(1, min_count + 1)
            ),
        )

    return aggregate(bitmaps, array(all_bits, *[no_bits] * min_count), update_counts)[
        min_count
    ]


def _merge_overlapping_bitmaps(bitmaps: Column) -> Column:
    """Merge bitmaps that overlap, directly or transitively, into disjoint components."""

    def merge_bitmap(acc: Column, bitmap: Column) -> Column:
        merged = aggregate(
            F.filter(acc, lambda component: _bitmaps_overlap(component, bitmap)),
            bitmap,
            lambda a, b: a.bitwiseOR(b),
        )
        return array_append(
            F.filter(acc, lambda component: ~_bitmaps_overlap(component, bitmap)),
            merged,
        )

    return aggregate(bitmaps, array().cast("array<bigint>"), merge_bitmap)


def _assign_bit_positions(overheat_minutes: DataFrame, roster: DataFrame) -> DataFrame:
    """Assign a ``bank`` and a ``bit`` within it to each overheating device with a known site."""
    device_sites = roster.where(col("site").isNotNull()).select("device_id", "site")
    devices = materialize(
        device_sites.join(overheat_minutes, "device_id", "left_semi"), "hot-devices"
    )
    numbered = (
        Timeline.of(devices, "site", ["device_id"]).with_running_count("number").rows()
    )
    return numbered.selectExpr(
        "device_id",
        "site",
        f"(number - 1) div {_BITMAP_WIDTH} AS bank",
        f"shiftleft(1L, int((number - 1) % {_BITMAP_WIDTH})) AS bit",
    )


def _build_adjacency_bitmaps(
    overheat_minutes: DataFrame, min_minutes: int
) -> DataFrame:
    """Return each device's neighbours as one ``partners`` bitmap per bank, omitting empty bitmaps."""
    # Salt the join by tile to avoid skew when all devices at a very large site overheat at once.
    salted = overheat_minutes.withColumn("tile", expr(f"bank div {_BITMAPS_PER_TILE}"))
    overheat_bitmaps = (
        salted.groupBy("site", "minute", "tile", col("bank").alias("partner_bank"))
        .agg(bit_or("bit").alias("hot"))
        .withColumn(
            "hot_tiles", collect_set("tile").over(Window.partitionBy("site", "minute"))
        )
        .select(
            "site", "minute", explode("hot_tiles").alias("tile"), "partner_bank", "hot"
        )
    )
    self_mask = when(col("bank") == col("partner_bank"), col("bit")).otherwise(0)
    # collect_list holds one entry per minute in which a device overheats, so the time range bounds its size.
    return (
        salted.join(overheat_bitmaps, ["site", "minute", "tile"])
        .withColumn("hot", col("hot").bitwiseXOR(self_mask))
        .where(col("hot") != 0)
        .groupBy("device_id", "site", "bank", "bit", "partner_bank")
        .agg(_bits_set_in_at_least(collect_list("hot"), min_minutes).alias("partners"))
        .where(col("partners") != 0)
    )


def co_overheat_groups(
    silver: DataFrame,
    roster: DataFrame,
    min_minutes: int = 5,
    threshold: float = OVERHEAT_THRESHOLD,
) -> DataFrame:
    """Return the connected components of same-site devices that overheat together in at least ``min_minutes`` minutes.

    Each linked device is returned with its component's minimum device ID, the component size and its own degree.
    """
    overheat_minutes = filter_overheating(silver, threshold).select(
        "device_id", floor_time("event_time", MINUTE).alias("minute")
    )
    overheat_minutes = materialize(overheat_minutes.distinct(), "hot-minutes")
    adjacency = materialize(
        _build_adjacency_bitmaps(
            overheat_minutes.join(
                _assign_bit_positions(overheat_minutes, roster), "device_id"
            ),
            min_minutes,
        ),
        "partners",
    )

    # Each ``part`` is a connected component within one bank. For a single-bank site, it is the entire group.
    same_bank = col("bank") == col("partner_bank")
    neighbourhood = col("bit").bitwiseOR(when(same_bank, col("partners")).otherwise(0))
    local_components = (
        adjacency.groupBy("site", "bank")
        .agg(collect_set(neighbourhood).alias("circles"))
        .select(
            "site",
            "bank",
            explode(_merge_overlapping_bitmaps(col("circles"))).alias("part"),
        )
    )

    def join_local_components(
        df: DataFrame, bitmap_column: str, output_column: str
    ) -> DataFrame:
        matched = df.join(local_components, ["site", "bank"]).where(
            _bitmaps_overlap(col("part"), col(bitmap_column))
        )
        return matched.withColumn(output_column, struct("site", "bank", "part")).drop(
            "part"
        )

    cross_bank_edges = join_local_components(adjacency.where(~same_bank), "bit", "node")
    by_target_bank = cross_bank_edges.groupBy(
        "node", "site", col("partner_bank").alias("bank")
    )
    component_edges = join_local_components(
        by_target_bank.agg(bit_or("partners").alias("reached")), "reached", "right"
    )
    roots = connected_components(component_edges.withColumnRenamed("node", "left"))

    degrees = adjacency.groupBy("device_id", "site", "bank", "bit").agg(
        F.sum(bit_count("partners")).alias("link_count")
    )
    members = join_local_components(degrees, "bit", "node").join(roots, "node", "left")
    members = members.withColumn("root", coalesce("root", "node"))
    groups = members.groupBy("root").agg(
        F.min("device_id").alias("group_id"), count("*").alias("group_size")
    )
    return join_lookup_table(members, groups, ["root"]).select(
        "device_id", "site", "group_id", "group_size", "link_count"
    )


def detect_cooling_failures(
    silver: DataFrame, roster: DataFrame, min_devices: int = 2
) -> DataFrame:
    """Return each site and window where more than half of the reporting devices, and at least ``min_devices``, overheat.

    Each device is compared with its own limit. Readings are first aggregated to one row per device and window, which
    shrinks the roster join and avoids a distinct count. Supports batch input and watermarked streams.
    """
    peaks = aggregate_windows(silver, [F.max("temperature").alias("peak")])
    # Filtering on site would turn this into an inner join, where Spark may broadcast either side. It estimates zero
    # rows for the windows emitted by a no-data micro-batch, and would broadcast them all through the driver.
    is_overheating = col("site").isNotNull() & (col("peak") > col("temperature_limit"))
    site_stats = (
        with_limits(peaks, roster)
        .groupBy("site", "window")
        .agg(
            count("peak").alias("reporting_devices"),
            count_if(is_overheating).alias("hot_devices"),
            F.max(when(is_overheating, col("peak"))).alias("max_temperature"),
        )
    )
    overheating_count = col("hot_devices")
    return flatten_window(
        site_stats.where(
            (overheating_count >= min_devices)
            & (2 * overheating_count > col("reporting_devices"))
        )
    )
