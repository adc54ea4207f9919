import itertools
import random
import statistics

import pytest
from pyspark.sql.functions import col, desc

from sunledger.operators import ordering
from tests.support.tables import make_df, tuples


def test_prefix_sum_carries_across_range_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(3)
    rows = [(rng.choice("aaabc"), i % 3, i, rng.randint(-9, 9)) for i in range(500)]
    df = make_df("key string, tied int, id int, value int", rows)
    totals_df = ordering.with_exclusive_prefix_sum(
        df, "before", col("value"), ["key"], ["tied", "id"]
    )

    expected = []
    for _, group in itertools.groupby(sorted(rows), key=lambda row: row[0]):
        group = list(group)
        prefix_sums = itertools.accumulate((row[-1] for row in group), initial=0)
        expected += [(*row, prefix_sum) for row, prefix_sum in zip(group, prefix_sums)]
    assert tuples(totals_df) == expected


def test_row_number_is_global_without_partition_keys(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = ordering.with_row_number(
        spark.range(300), "position", [], [desc("id")]
    )
    assert tuples(numbered_df) == [(i, 300 - i) for i in range(300)]


def test_median_is_exact_across_value_distributions(spark):
    rng = random.Random(4)
    groups = {
        "single": [5.0],
        "across zero": [-3.0, -0.0, 0.0, 5e-324, 1e-300, 1e300],
        "negative": [-1e300, -2.0, -1.0, -5e-324],
        "repeats": [1.0] * 5 + [2.0] * 5,
        "one band": [1 + rng.random() * 1e-9 for _ in range(100)],
        "wide": [rng.gauss(0, 1) * 10 ** rng.randint(-5, 5) for _ in range(301)],
    }
    df = make_df(
        "key string, value double", [(key, v) for key in groups for v in groups[key]]
    )
    assert tuples(ordering.exact_median(df, ["key"], "value")) == [
        (key, len(values), pytest.approx(statistics.median(values), rel=1e-15, abs=0))
        for key, values in sorted(groups.items())
    ]
