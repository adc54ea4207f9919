"""Mix possibly overlapping sources to target weights.

Documents are aggregated by membership pattern, the set of sources they belong to. A min-cost flow
allocates each pattern's words to the source quotas, with an increasing cost for repeating a
pattern. Each pattern's documents are then ordered by a seeded hash, repeated once per epoch, and
every source is assigned one contiguous range of that sequence.

The sampling plan holds only these ranges and is broadcast-joined, so texts are never shuffled.
"""

from collections import defaultdict, deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    broadcast,
    col,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from sunledger.llm.documents import NON_WHITESPACE_PATTERN, key_columns, text
from sunledger.sources.folders import materialize

Source = str | None
SourceSet = tuple[Source, ...]
WeightFunction = Callable[[Sequence[Source]], Mapping[Source, float]]

# A document's draw is its pseudorandom position in an epoch. Draws are pre-aggregated into bands.
EPOCH_WIDTH = 1 << 48
BAND_WIDTH = 1 << 36

# The convex repetition cost is piecewise linear, with this many segments per epoch.
STEPS_PER_EPOCH = 16

_PLAN_SCHEMA = """pattern array<string>, source_size long, target double,
    stretches array<struct<source string, first long, last long>>"""


def round_robin_weights(*weights: float) -> WeightFunction:
    """Assign the weights round-robin to the sources, which are sorted by code point, nulls last."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def named_weights(weights: Mapping[Source, float]) -> WeightFunction:
    """Look up weights by source name, defaulting to 0."""
    return lambda sources: {source: weights.get(source, 0) for source in sources}


@dataclass(frozen=True)
class MixConfig:
    """Settings for sampling ``volume`` times the corpus word count, in up to ``max_epochs`` epochs.

    ``sources`` names a column with one source or an array of sources per document. The flow is
    solved on the driver, so more than ``max_patterns`` membership patterns raises an error.
    """

    weights: WeightFunction
    volume: float = 1.0
    max_epochs: int = 1
    sources: str = "source"
    seed: int = 0
    max_patterns: int = 100_000


def build_mix_report(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, copies`` for each input row.

    Sizes are word counts. Documents are never split, so a source meets its target to within about
    one document per pattern. For a document in multiple sources, ``source_size`` and ``target`` are
    summed over those sources.

    A null or empty text has size 0, and long texts are not truncated. Null is treated as a separate
    source, which also covers null and empty arrays. Rows with the same id (including null) and text
    are counted separately but sampled together. Empty input returns no rows, and extra columns are
    ignored.
    """
    doc_sizes = _compute_doc_sizes(docs, config)
    copies = F.size(_assign_copies_to_ranges(config)).cast("long")
    return doc_sizes.join(_build_sampling_plan(doc_sizes, config), "pattern").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
    )


def mix_corpus(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, with each row repeated as reported by :func:`build_mix_report`."""
    keyed_docs = docs.select(*_placement(docs, config), struct("*").alias("row"))
    docs_with_plan = keyed_docs.join(
        _build_sampling_plan(_compute_doc_sizes(docs, config), config), "pattern"
    )
    return docs_with_plan.select(
        "row", explode(_assign_copies_to_ranges(config))
    ).select("row.*")


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: Fraction,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a source's epoch cap."""
    targets = dict.fromkeys(sizes, Fraction(0))
    positive_weights = {
        source: Fraction(weights[source]) for source in sizes if weights[source] > 0
    }
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            total * positive_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        total -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def solve_min_cost_flow(
    supply: Mapping[SourceSet, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Source, dict[SourceSet, int]]:
    """Fill the quotas as far as possible at minimum cost; return words per source and pattern.

    Uses the successive shortest path algorithm. Only the arcs that supply a pattern have a cost,
    which increases with each repetition step. A shortest path therefore starts at the lowest step
    with remaining capacity and continues along zero-cost forward or reverse arcs.
    """
    flow: dict[Source, dict[SourceSet, int]] = {
        source: defaultdict(int) for source in quotas
    }
    remaining_quota = dict(quotas)
    saturated: set[Source] = set()

    def find_augmenting_path(start: SourceSet) -> list[tuple[SourceSet, Source]]:
        """Return the arcs from ``start`` to an unfilled quota, using breadth-first search.

        Each arc after the first reroutes its pattern's flow away from the previous arc's source.
        """
        paths = {
            source: [(start, source)] for source in start if source not in saturated
        }
        queue = deque(paths)
        while queue:
            source = queue.popleft()
            if remaining_quota[source]:
                return paths[source]
            for pattern in (
                pattern for pattern, n_words in flow[source].items() if n_words
            ):
                for neighbour in pattern:
                    if neighbour not in paths and neighbour not in saturated:
                        paths[neighbour] = [*paths[source], (pattern, neighbour)]
                        queue.append(neighbour)
        saturated.update(paths)
        return []

    for step in range(max_epochs * STEPS_PER_EPOCH):
        for start, size in supply.items():
            capacity = (
                size * (step + 1) // STEPS_PER_EPOCH - size * step // STEPS_PER_EPOCH
            )
            while capacity and (path := find_augmenting_path(start)):
                reverse_arcs = [
                    (next_pattern, prev_source)
                    for (_, prev_source), (next_pattern, _) in zip(path, path[1:])
                ]
                bottleneck = min(
                    capacity,
                    remaining_quota[path[-1][1]],
                    *(flow[s][p] for p, s in reverse_arcs),
                )
                for pattern, source in path:
                    flow[source][pattern] += bottleneck
                for pattern, source in reverse_arcs:
                    flow[source][pattern] -= bottleneck
                remaining_quota[path[-1][1]] -= bottleneck
                capacity -= bottleneck
    return flow


def _placement(docs: DataFrame, config: MixConfig) -> list[Column]:
    """Return the membership ``pattern`` and seeded ``draw`` column expressions."""
    sources = col(config.sources)
    if dict(docs.dtypes)[config.sources].startswith("array"):
        sorted_sources = array_sort(array_distinct(sources.cast("array<string>")))
        pattern = when(F.size(sources) > 0, sorted_sources).otherwise(array(lit(None)))
    else:
        pattern = array(sources.cast("string"))
    draw = pmod(
        xxhash64(lit(config.seed), key_columns()[0], F.hash(text())), lit(EPOCH_WIDTH)
    )
    return [pattern.alias("pattern"), draw.alias("draw")]


def _compute_doc_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    size = regexp_count(text(), lit(f"{NON_WHITESPACE_PATTERN}+")).cast("long")
    return materialize(
        docs.select("doc_id", size.alias("size"), *_placement(docs, config))
    )


def _assign_copies_to_ranges(config: MixConfig) -> Column:
    """Return an array with one element per sampled copy of a document: the range containing it."""

    def find_matching_ranges(epoch: Column) -> Column:
        position = epoch * EPOCH_WIDTH + col("draw")
        return F.filter(
            "stretches", lambda span: position.between(span.first, span.last)
        )

    return flatten(
        transform(sequence(lit(0), lit(config.max_epochs - 1)), find_matching_ranges)
    )


def _build_sampling_plan(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Build one row per pattern with its sources' total size, total target and assigned ranges."""

    def source_sort_key(source: Source) -> tuple[bool, str]:
        return source is None, source or ""

    pattern_sizes = (
        doc_sizes.groupBy("pattern").agg(F.sum("size")).take(config.max_patterns + 1)
    )
    if len(pattern_sizes) > config.max_patterns:
        raise ValueError(
            f"the sources overlap in more than {config.max_patterns} patterns"
        )
    pattern_sizes.sort(key=lambda row: [source_sort_key(source) for source in row[0]])
    supply = {tuple(pattern): size for pattern, size in pattern_sizes}

    source_sizes: dict[Source, int] = defaultdict(int)
    for pattern, size in supply.items():
        for source in pattern:
            source_sizes[source] += size
    weights = config.weights(sorted(source_sizes, key=source_sort_key))
    word_budget = Fraction(config.volume) * sum(supply.values())
    targets = compute_source_targets(
        source_sizes, weights, word_budget, config.max_epochs
    )
    flow = solve_min_cost_flow(
        supply, {s: round(target) for s, target in targets.items()}, config.max_epochs
    )

    word_offsets = {pattern: [0] for pattern in supply}
    for pattern, bounds in word_offsets.items():
        for source in pattern:
            bounds.append(bounds[-1] + flow[source][pattern])
    positions = _word_offsets_to_positions(doc_sizes, supply, word_offsets)
    rows = [
        (
            list(pattern),
            sum(source_sizes[source] for source in pattern),
            float(sum(targets[source] for source in pattern)),
            [
                (source, start, end - 1)
                for source, start, end in zip(pattern, bounds, bounds[1:])
            ],
        )
        for pattern, bounds in positions.items()
    ]
    return broadcast(doc_sizes.sparkSession.createDataFrame(rows, _PLAN_SCHEMA))


def _word_offsets_to_positions(
    doc_sizes: DataFrame,
    supply: Mapping[SourceSet, int],
    word_offsets: Mapping[SourceSet, list[int]],
) -> dict[SourceSet, list[int]]:
    """Convert cumulative word offsets to positions in each pattern's sampling sequence."""
    epoch_offsets = {
        pattern: [divmod(offset, size or 1) for offset in word_offsets[pattern]]
        for pattern, size in supply.items()
    }
    partial_offsets = {
        (pattern, n_words)
        for pattern, pairs in epoch_offsets.items()
        for _, n_words in pairs
        if n_words
    }
    cutoffs = _find_cutoff_draws(doc_sizes, partial_offsets)
    return {
        pattern: [
            epochs * EPOCH_WIDTH + cutoffs.get((pattern, n_words), 0)
            for epochs, n_words in pairs
        ]
        for pattern, pairs in epoch_offsets.items()
    }


def _find_cutoff_draws(
    doc_sizes: DataFrame, word_offsets: set[tuple[SourceSet, int]]
) -> dict[tuple, int]:
    """For each pattern and word offset, find the draw with the closest word count below it.

    Only the band containing an offset is sorted, and only one row per offset is broadcast.
    """

    def filter_containing_offset(
        df: DataFrame, order_col: str, base_offset: Column
    ) -> DataFrame:
        running_total = F.sum("size").over(
            Window.partitionBy("pattern", "mark").orderBy(order_col)
        )
        with_start = df.withColumn("before", base_offset + running_total - col("size"))
        return with_start.filter((col("mark") - col("before")).between(1, col("size")))

    offsets_df = doc_sizes.sparkSession.createDataFrame(
        [(list(pattern), n_words) for pattern, n_words in word_offsets],
        "pattern array<string>, mark long",
    )
    banded_docs = doc_sizes.withColumn("band", expr(f"draw div {BAND_WIDTH}"))
    band_sizes = banded_docs.groupBy("pattern", "band").agg(F.sum("size").alias("size"))
    cutoff_bands = filter_containing_offset(
        band_sizes.join(broadcast(offsets_df), "pattern"), "band", lit(0)
    )
    draw_sizes = (
        banded_docs.join(broadcast(cutoff_bands.drop("size")), ["pattern", "band"])
        .groupBy("pattern", "mark", "before", "draw")
        .agg(F.sum("size").alias("size"))
    )
    should_round_up = 2 * (col("mark") - col("before")) >= col("size")
    cutoffs = filter_containing_offset(draw_sizes, "draw", col("before")).select(
        "pattern", "mark", col("draw") + should_round_up.cast("long")
    )
    return {
        (tuple(pattern), offset): draw for pattern, offset, draw in cutoffs.collect()
    }
