"""Tests that operators for groups too large for a single task match naive per-group implementations."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from punctuality.operators.ordered import OrderedGroups
from punctuality.operators.percentiles import compute_exact_percentiles
from tests.support.inputs import create_df_from_rows
from tests.support.results import collect_sorted_rows

SCHEMA = {"key": "string", "step": "bigint", "value": "bigint"}


def make_skewed_rows() -> list[tuple]:
    """Build skewed rows with one hot key that has a run of nulls longer than a slice."""
    rng = random.Random(3)
    keys = rng.choices(["hub", "a", "b", ""], weights=[12, 3, 1, 1], k=400)
    values = [
        None if 100 < step < 250 or rng.random() < 0.3 else rng.randint(-50, 50)
        for step in range(400)
    ]
    return rng.sample(list(zip(keys, range(400), values, strict=True)), 400)


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("keys", [["key"], []], ids=["grouped", "one_group"])
def test_running_aggregates_match_native_window_functions(spark, keys):
    df = create_df_from_rows(spark, SCHEMA, make_skewed_rows())
    value_col = F.col("value")
    ordered_groups = (
        OrderedGroups.of(df, keys, ["step"])
        .with_previous("previous", value_col)
        .with_earlier_max("highest", value_col)
        .with_running_total("total", value_col)
    )
    ordered_window = Window.partitionBy(*keys).orderBy("step")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "step",
        F.last(value_col, ignorenulls=True).over(preceding_window),
        F.max(value_col).over(preceding_window),
        F.zeroifnull(F.sum(value_col).over(ordered_window)),
    )
    assert collect_sorted_rows(
        ordered_groups.rows, "step", "previous", "highest", "total"
    ) == collect_sorted_rows(expected_df)


def test_exact_percentiles_use_nearest_rank(spark):
    rows = make_skewed_rows()
    percentiles = {"lowest": 1, "median": 50, "tail": 90, "highest": 100}
    expected = []
    for key in sorted({row[0] for row in rows}):
        values = sorted(
            value for row_key, _, value in rows if row_key == key and value is not None
        )
        percentile_values = (
            values[math.ceil(percentile * len(values) / 100) - 1]
            for percentile in percentiles.values()
        )
        expected.append((key, len(values), *percentile_values))
    assert (
        collect_sorted_rows(
            compute_exact_percentiles(
                create_df_from_rows(spark, SCHEMA, rows), ["key"], "value", percentiles
            )
        )
        == expected
    )
