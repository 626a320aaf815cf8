"""Mix sources to target weights when a document may belong to several sources.

Documents with the same set of sources, their *pattern*, are interchangeable, so planning needs only one total per
pattern. A minimum-cost flow allocates words from patterns to source quotas, with each additional pass over a
pattern costing more than the previous one. Spark then orders each pattern's documents by a seeded hash and assigns
consecutive intervals of that order to the pattern's sources, wrapping around for repeated passes.
"""

import itertools
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from emberline.operators.skew import join_lookup_table
from emberline.session import get_shuffle_partitions
from emberline.sources.folders import materialize

Source = str | None
Pattern = tuple[Source, ...]

MAX_REPEATS = 3
# The marginal cost of sampling from a pattern increases this many times per pass.
COST_STEPS = 4


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_repeats: int,
) -> dict[Source, float]:
    """Split ``total`` by weight, capping each source at ``max_repeats`` times its size and redistributing excess."""
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = [source for source in sizes if weights.get(source, 0) > 0]
    weighted_sources.sort(key=lambda source: sizes[source] / weights[source])
    remaining_weights = list(
        itertools.accumulate(weights[source] for source in reversed(weighted_sources))
    )
    for source in weighted_sources:
        targets[source] = float(
            min(
                max_repeats * sizes[source],
                total * weights[source] / remaining_weights.pop(),
            )
        )
        total -= targets[source]
    return targets


class _ResidualNetwork:
    """The residual network between patterns with unallocated supply (``spare``) and sources with unmet demand."""

    def __init__(self, patterns: Iterable[Pattern], quotas: Mapping[Source, int]):
        self.spare = dict.fromkeys(patterns, 0)
        self.flows: dict[Source, dict[Pattern, int]] = {}
        for pattern in self.spare:
            for source in pattern:
                self.flows.setdefault(source, {})[pattern] = 0
        self._lacking = {source: quotas.get(source, 0) for source in self.flows}
        # Residual capacity: words that can be reassigned to each source from another. Path search visits only sources.
        self._claims = {source: defaultdict(int) for source in self.flows}

    def saturate(self) -> None:
        """Push flow until no source with unmet demand has an augmenting path."""
        exhausted, dead_ends = set(), set()
        for source in self.flows:
            while self._lacking[source] and (
                path := self._path_to_spare_words(source, exhausted, dead_ends)
            ):
                self._push(path)

    def _path_to_spare_words(
        self, start: Source, exhausted: set[Source], dead_ends: set[Source]
    ) -> list[Source]:
        """Find the shortest augmenting path from ``start`` to a source with unallocated supply, using BFS."""
        paths, queue = {start: [start]}, deque([start])
        while queue:
            source = queue.popleft()
            if source not in exhausted and any(
                self.spare[pattern] for pattern in self.flows[source]
            ):
                return paths[source]
            exhausted.add(source)
            for donor, capacity in self._claims[source].items():
                if capacity and donor not in paths and donor not in dead_ends:
                    paths[donor] = [*paths[source], donor]
                    queue.append(donor)
        dead_ends.update(paths)
        return []

    def _push(self, path: list[Source]) -> None:
        edges = list(itertools.pairwise(path))
        last_source = path[-1]
        available = {
            pattern: self.spare[pattern] for pattern in self.flows[last_source]
        }
        capacities = (self._claims[recipient][donor] for recipient, donor in edges)
        amount = min(self._lacking[path[0]], sum(available.values()), *capacities)
        for recipient, donor in edges:
            shared_flows = {
                pattern: words
                for pattern, words in self.flows[donor].items()
                if recipient in pattern
            }
            for pattern, words in _allocate_greedily(amount, shared_flows):
                self._draw(donor, pattern, -words)
                self._draw(recipient, pattern, words)
        for pattern, words in _allocate_greedily(amount, available):
            self.spare[pattern] -= words
            self._draw(last_source, pattern, words)
        self._lacking[path[0]] -= amount

    def _draw(self, source: Source, pattern: Pattern, delta: int) -> None:
        self.flows[source][pattern] += delta
        for recipient in pattern:
            self._claims[recipient][source] += delta


def _allocate_greedily(
    amount: int, capacities: Mapping[Pattern, int]
) -> Iterator[tuple[Pattern, int]]:
    """Allocate up to ``amount`` words from ``capacities``, in iteration order."""
    for pattern, capacity in capacities.items():
        if allocated := min(amount, capacity):
            amount -= allocated
            yield pattern, allocated


def solve_min_cost_flow(
    supplies: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Source, dict[Pattern, int]]:
    """Return the words allocated to each source from each pattern, as a min-cost max-flow with convex costs.

    Only the arcs into the patterns have costs, so the shortest augmenting paths use the cheapest cost step with
    remaining capacity. Steps are added in order of cost, and the network is saturated before adding the next.
    """
    network = _ResidualNetwork(supplies, quotas)
    for step in range(COST_STEPS * max_repeats):
        for pattern, size in supplies.items():
            network.spare[pattern] += (
                size * (step + 1) // COST_STEPS - size * step // COST_STEPS
            )
        network.saturate()
    return network.flows


@dataclass(frozen=True)
class CorpusStats:
    """Materialized document sizes and their totals by pattern."""

    rows: DataFrame
    supplies: dict[Pattern, int]

    def source_sizes(self) -> dict[Source, int]:
        """Return sizes by source, in code point order with null last. A document counts toward all its sources."""
        sizes = defaultdict(int)
        for pattern, size in self.supplies.items():
            for source in pattern:
                sizes[source] += size
        return {source: sizes[source] for source in sorted(sizes, key=_null_last)}


def _null_last(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def compute_corpus_stats(
    docs: DataFrame, sources: Column, size: Column, max_patterns: int = 200_000
) -> CorpusStats:
    """Compute corpus statistics in one scan of ``docs``, given each row's ``sources`` array and ``size``.

    A null element is a valid source, a null array means no sources, and a null or negative size counts as 0. Only
    the totals by pattern are collected to the driver. Raises ``ValueError`` if there are more than ``max_patterns``.
    """
    pattern = sort_array(
        array_distinct(coalesce(sources.cast("array<string>"), array()))
    )
    size = greatest(size.cast("long"), lit(0))
    doc_sizes = materialize(
        docs.select("doc_id", size.alias("size"), pattern.alias("sources")), "sizes"
    )
    totals = doc_sizes.groupBy("sources").sum("size").take(max_patterns + 1)
    if len(totals) > max_patterns:
        raise ValueError(
            f"over {max_patterns} combinations of sources: group the sources or raise max_patterns"
        )
    totals.sort(key=lambda row: list(map(_null_last, row.sources)))
    return CorpusStats(doc_sizes, {tuple(pattern): size for pattern, size in totals})


def _with_offsets(df: DataFrame, seed: int) -> DataFrame:
    """Add each row's word offset in its pattern's seeded order, using a prefix sum partitioned by hash range."""
    # Use more ranges than tasks to avoid skew, even if one pattern has every row. Offsets do not depend on the count.
    bits = (8 * get_shuffle_partitions(df.sparkSession)).bit_length()
    df = df.withColumn("draw", xxhash64(lit(seed), "doc_id"))
    df = df.withColumn("range", shiftright("draw", 64 - bits))
    pattern_window = Window.partitionBy("pattern").orderBy("range")
    ranges = df.groupBy("pattern", "range").agg(F.sum("size").alias("words"))
    ranges = ranges.select(
        "pattern",
        "range",
        (F.sum("words").over(pattern_window) - col("words")).alias("base"),
    )
    range_window = Window.partitionBy("pattern", "range").orderBy(
        "draw", "doc_id", "size"
    )
    running_total = F.sum("size").over(
        range_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    df = join_lookup_table(
        df.withColumn("so_far", running_total), ranges, ["pattern", "range"]
    )
    return df.withColumn("offset", expr("base + so_far - size"))


_ALLOCATION_TYPE = pa.struct(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "start": pa.int64(),
        "stop": pa.int64(),
    }
)


def sample_mixture(
    stats: CorpusStats,
    weights: Mapping[Source, float],
    budget: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Sample whole documents, splitting ``budget`` times the corpus size across sources according to ``weights``.

    Returns one row per row of ``stats.rows``: ``doc_id``, ``size``, ``copies`` (0 to ``max_repeats``) and ``shares``,
    which holds ``source``, ``source_size``, ``target`` and ``copies`` for each of the document's sources.

    A source's sampled size differs from its allocation by at most one document per pattern. Overlapping sources fall
    short of their targets only if no allocation can meet them all. Sources without a weight, documents without a
    source and empty documents are not sampled. Rows with null or duplicate ids count as separate documents. Sampling
    is deterministic for a given seed regardless of partitioning, and an empty corpus gives an empty result.
    """
    sizes = stats.source_sizes()
    targets = capped_targets(
        sizes, weights, budget * sum(stats.supplies.values()), max_repeats
    )
    flows = solve_min_cost_flow(
        stats.supplies,
        {source: round(target) for source, target in targets.items()},
        max_repeats,
    )

    def build_allocations(pattern: Pattern) -> list[tuple]:
        intervals = itertools.pairwise(
            itertools.accumulate(
                (flows[source][pattern] for source in pattern), initial=0
            )
        )
        return [
            (source, sizes[source], targets[source], *interval)
            for source, interval in zip(pattern, intervals)
        ]

    plan = pa.table(
        {
            "pattern": pa.array(range(len(stats.supplies)), pa.int32()),
            "sources": pa.array(list(stats.supplies), pa.list_(pa.string())),
            "supply": pa.array(stats.supplies.values(), pa.int64()),
            "stretches": pa.array(
                map(build_allocations, stats.supplies), pa.list_(_ALLOCATION_TYPE)
            ),
        }
    )
    plan = broadcast(stats.rows.sparkSession.createDataFrame(plan))
    docs = stats.rows.join(plan.select("sources", "pattern"), "sources").drop("sources")
    docs = _with_offsets(docs, seed).join(plan.drop("sources"), "pattern")

    def count_passes(bound: Column) -> Column:
        """Count how many times a document's midpoint occurs in the first ``bound`` sampled words."""
        return call_function(
            "div", bound + expr("supply - 1 - offset - size DIV 2"), col("supply")
        )

    def to_share(allocation: Column) -> Column:
        copies = when(
            col("size") > 0,
            count_passes(allocation.stop) - count_passes(allocation.start),
        ).otherwise(0)
        return allocation.dropFields("start", "stop").withField(
            "copies", copies.cast("int")
        )

    doc_shares = docs.select(
        "doc_id", "size", transform("stretches", to_share).alias("shares")
    )
    copies = aggregate("shares.copies", lit(0), lambda acc, x: acc + x)
    return doc_shares.select("doc_id", "size", copies.alias("copies"), "shares")


def repeat_documents(docs: DataFrame, mixture: DataFrame) -> DataFrame:
    """Return the mixed corpus: one row per document copy in ``mixture``, with all original columns plus ``epoch``.

    ``epoch`` numbers the copies from 1 and replaces any existing column of that name. Rows with duplicate or null
    ids each get the rounded mean copy count for that id.
    """
    copies = mixture.groupBy(col("doc_id").alias("id")).agg(
        F.round(avg("copies")).cast("int").alias("copies")
    )
    packed = docs.select("doc_id", struct("*").alias("doc"))
    sampled = packed.join(
        copies.where("copies > 0").hint("rebalance"), expr("doc_id <=> id")
    )
    doc_cols = [
        col("doc")[name].alias(name) for name in docs.columns if name.lower() != "epoch"
    ]
    return sampled.select(*doc_cols, explode(sequence(lit(1), "copies")).alias("epoch"))
