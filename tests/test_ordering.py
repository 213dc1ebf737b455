"""Test running totals, quantiles and lookup joins against in-memory references, including on heavily skewed data."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from holdfast.operators.lookups import fits_broadcast, join_lookup
from holdfast.operators.ordering import (
    with_running_totals,
    with_shuffled_positions,
    sort_with_salt,
)
from holdfast.operators.quantiles import (
    collect_column_quantiles,
    group_statistics,
    with_percentile_rank,
)
from tests.helpers import NAN, column, physical_plan, rows


def test_running_totals_handle_skewed_and_null_group_keys(frame, at_any_size):
    data = [
        (i, "hot" if i % 3 else None if i % 2 else "cold", i % 7) for i in range(300)
    ]
    totals = with_running_totals(
        frame("id int, g string, n int", data), ["-id"], {"n": "n"}, ["g"]
    )
    assert column(totals, "n_so_far") == [
        sum(n for j, h, n in data if h == g and j >= i) for i, g, _ in data
    ]
    assert column(totals, "n_total") == [
        sum(n for _, h, n in data if h == g) for _, g, _ in data
    ]


def test_running_totals_break_ties_without_single_partition_shuffle(frame):
    data = [(f"customer-{i:04d}", float(i % 10 == 0)) for i in range(1000)]
    ranked = with_running_totals(
        frame("id string, score double", data), ["-score", "id"], {"rank": "1"}
    )
    assert column(ranked, "id", "rank_so_far") == [
        name for name, _ in sorted(data, key=lambda r: (-r[1], r[0]))
    ]
    assert "SinglePartition" not in physical_plan(ranked)


def test_running_totals_handle_empty_input(frame):
    assert with_running_totals(frame("id int", []), ["id"], {"n": "1"}).count() == 0


def test_shuffled_positions_form_permutation_independent_of_partitioning(spark):
    positions = column(with_shuffled_positions(spark.range(500), "id", 1), "_position")
    assert sorted(positions) == list(range(500)) != positions
    assert (
        column(
            with_shuffled_positions(spark.range(499, -1, -1).repartition(3), "id", 1),
            "_position",
        )
        == positions
    )
    assert (
        column(with_shuffled_positions(spark.range(500), "id", 2), "_position")
        != positions
    )


def test_quantiles_interpolate_and_ignore_missing_values(frame, at_any_size):
    df = frame(
        "x double, empty double", [(x, None) for x in (1.0, 2.0, 4.0, 10.0, None, NAN)]
    )
    result = collect_column_quantiles(df, ["x", "empty"], [0, 0.25, 0.5, 0.75, 1])
    assert result == {"x": [1, 1.75, 3, 5.5, 10], "empty": [None] * 5}


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    st.lists(
        st.floats(-1e9, 1e9) | st.sampled_from([0.0, -0.0, 1.0]),
        min_size=1,
        max_size=80,
    ),
    st.floats(0, 1),
)
def test_quantiles_match_numpy(frame, as_if_huge, values, quantile):
    result = collect_column_quantiles(
        frame("x double", [[value] for value in values]), ["x"], [quantile]
    )
    assert result["x"] == pytest.approx(
        [np.quantile(values, quantile)], rel=1e-9, abs=1e-6
    )


def test_percentile_ranks_average_ties(frame, at_any_size):
    df = frame("id int, x double", enumerate([1.0, 2.0, 2.0, 5.0, None]))
    assert column(with_percentile_rank(df, "x", "rank"), "rank") == [
        0.25,
        0.625,
        0.625,
        1,
        None,
    ]


def test_group_statistics_match_pandas(frame, at_any_size):
    data = [("hot", float(i * i % 17)) for i in range(40)] + [
        ("one", 3.0),
        ("gaps", None),
        ("gaps", NAN),
    ]
    agg_funcs = ["count", "sum", "mean", "std", "min", "max", "median"]
    result = group_statistics(
        frame("g string, x double", data), ["g"], {f: (f, "x") for f in agg_funcs}
    )
    expected = pd.DataFrame(data, columns=["g", "x"]).groupby("g").x.agg(agg_funcs)
    pd.testing.assert_frame_equal(
        result.toPandas().set_index("g").sort_index(), expected
    )


@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_join_does_not_drop_or_duplicate_rows(frame, at_any_size, nulls_match):
    keys = [7] * 60 + [None] * 20 + list(range(20))
    lookup_df = frame(
        "key bigint, name string", [(7, "hot"), (1, "cold"), (None, "none")]
    )
    result = join_lookup(
        frame("id int, key int", enumerate(keys)).repartition(4),
        lookup_df,
        ["key"],
        nulls_match=nulls_match,
    )
    names = {7: "hot", 1: "cold", None: "none" if nulls_match else None}
    assert rows(result) == sorted(
        ((i, key, names.get(key)) for i, key in enumerate(keys)), key=repr
    )


@pytest.fixture
def fixed_tasks(spark):
    """Disable adaptive query execution so Spark does not coalesce small test partitions."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def get_partition_sizes(df):
    return Counter(df.selectExpr("spark_partition_id()").collect()).values()


def test_lookup_join_distributes_duplicate_hot_key_rows_across_partitions(
    spark, as_if_huge, fixed_tasks
):
    skewed = spark.range(0, 8000, 1, 8).selectExpr("IF(id % 2 = 0, 0, id) AS key")
    sizes = get_partition_sizes(
        join_lookup(
            skewed, spark.range(8000).selectExpr("id AS key", "id"), ["key"], "inner"
        )
    )
    assert sum(sizes) == 8000
    assert max(sizes) < 2500


def test_lookup_join_rebalances_skewed_input_partitioned_by_join_key(
    spark, as_if_huge, fixed_tasks
):
    skewed = (
        spark.range(8000)
        .selectExpr("IF(id % 2 = 0, 0, id) AS key", "id AS row")
        .repartition(8, "key")
    )
    sizes = get_partition_sizes(
        join_lookup(
            skewed, spark.range(8000).selectExpr("id AS key", "id"), ["key"], "inner"
        )
    )
    assert sum(sizes) == 8000
    assert max(sizes) < 1600


def test_salted_sort_distributes_duplicate_rows_across_partitions(spark):
    sorted_df = sort_with_salt(
        spark.range(0, 8000, 1, 8).selectExpr("IF(id % 2 = 0, 0, id) AS key"), ["key"]
    )
    assert [key for (key,) in sorted_df.collect()] == [0] * 4000 + list(
        range(1, 8000, 2)
    )
    assert max(get_partition_sizes(sorted_df)) < 2500


def test_broadcast_size_check_accounts_for_string_length(spark):
    assert fits_broadcast(spark.range(1000).selectExpr("repeat('x', 10) AS text"))
    assert not fits_broadcast(
        spark.range(1000).selectExpr("repeat('x', 100000) AS text")
    )
