"""Check that the skew-resistant operators return exactly the same results as their naive equivalents."""

from __future__ import annotations

import statistics
from collections import defaultdict
from contextlib import ExitStack
from itertools import accumulate
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from pricetide.functions.times import DAY
from pricetide.scaling.background import alongside
from pricetide.scaling.checkpoints import checkpoint_with_metrics, get_shared_dir
from pricetide.scaling.components import label_components
from pricetide.scaling.joins import (
    BROADCAST_THRESHOLD_KEY,
    prepare_lookup,
    matching,
    tiled_join,
)
from pricetide.scaling.medians import grouped_median
from pricetide.scaling.numbering import add_row_numbers, add_running_total
from pricetide.scaling.periods import add_window_totals
from pricetide.scaling.series import (
    MIN_CHUNK_ROWS_SETTING,
    Series,
    WindowFrame,
    WindowAggregate,
)
from pricetide.session import setting
from tests.support import (
    at,
    connected_components,
    get_executed_plan,
    collect_sorted,
    df_from_tuples,
)

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def skewed(spark):
    rng = Random(7)
    rows = [
        (
            rng.choice(["hot"] * 4 + [None, "a", f"rare{i % 20}"]),
            at(rng.randrange(0, 96, 3)),
            i,
            rng.choice([None, *range(9)]),
        )
        for i in range(400)
    ]
    return df_from_tuples(
        spark, "key string, dt timestamp_ntz, id bigint, value bigint", rows
    )


@pytest.mark.parametrize("piece_rows", [1, 30, 10_000])
def test_series_matches_native_window(skewed, configure, piece_rows):
    configure({MIN_CHUNK_ROWS_SETTING: str(piece_rows)})
    value = col("value")
    window_fns = {
        "far_back": lag(value, 11).over,
        "ahead": lead(value, 2).over,
        "around": lambda window: F.sum(value).over(window.rowsBetween(-11, 2)),
    }
    series = Series.of(skewed, ["key"], ["dt", "id"]).neighbours(
        before=11, after=2, **window_fns
    )
    actual = series.where(col("id") % 3 > 0).totals(
        so_far=WindowAggregate(F.sum, value),
        to_come=WindowAggregate(F.min, value, WindowFrame.FROM_HERE),
        overall=WindowAggregate(F.sum, value, WindowFrame.WHOLE),
    )

    window_spec = Window.partitionBy("key").orderBy("dt", "id")
    expected_df = skewed.withColumns(
        {name: fn(window_spec) for name, fn in window_fns.items()}
    ).where(col("id") % 3 > 0)
    expected_df = expected_df.select(
        "*",
        F.sum(value).over(window_spec),
        F.min(value).over(window_spec.rowsBetween(0, Window.unboundedFollowing)),
        F.sum(value).over(Window.partitionBy("key")),
    )
    assert collect_sorted(actual.rows) == collect_sorted(expected_df)


def test_series_distributes_hot_key_with_identical_timestamps(spark, configure):
    configure({MIN_CHUNK_ROWS_SETTING: "100", **NO_COALESCE_SETTINGS})
    df = spark.range(30_000).select(
        "id",
        when(col("id") % 3 > 0, -1).otherwise(col("id")).alias("key"),
        lit(0).alias("dt"),
    )
    lagged_df = (
        Series.of(df, ["key"], ["dt", "id"])
        .neighbours(before=1, previous=lag("id").over)
        .rows
    )
    partition_counts = [
        n
        for _, n in lagged_df.groupBy(spark_partition_id())
        .agg(count("previous"))
        .collect()
    ]
    assert sum(partition_counts) == 19_999
    assert max(partition_counts) < 20_000 / 3


@pytest.mark.parametrize("ahead", [False, True])
def test_window_totals_match_brute_force(skewed, as_if_large, ahead):
    df = skewed.where("key IS NOT NULL")
    aggregates = {
        "n": WindowAggregate(F.sum, lit(1)),
        "top": WindowAggregate(F.max, col("id")),
    }
    actual_df = add_window_totals(
        df, df.where("id % 2 = 0"), "key", DAY, ahead, **aggregates
    )

    def is_in_window(probe, event) -> bool:
        if ahead:
            return probe.dt < event.dt <= probe.dt + DAY
        return event.dt > probe.dt - DAY and (event.dt, event.id) <= (
            probe.dt,
            probe.id,
        )

    events = df.collect()
    ids_by_probe = {
        p.id: [e.id for e in events if e.key == p.key and is_in_window(p, e)]
        for p in events
        if p.id % 2 == 0
    }
    assert collect_sorted(actual_df, "id", "n", "top") == sorted(
        (probe_id, len(ids) or None, max(ids, default=None))
        for probe_id, ids in ids_by_probe.items()
    )


def test_medians_are_exact(skewed, as_if_large):
    groups = defaultdict(list)
    for row in skewed.where("value IS NOT NULL").collect():
        groups[row.key].append(row.value)
    actual = {
        key: (median, n)
        for key, median, n in grouped_median(
            skewed, ["key"], "value", "median"
        ).collect()
    }
    assert actual == {
        key: (statistics.median(values), len(values)) for key, values in groups.items()
    }


def test_row_numbers_and_running_totals_span_partitions(spark, configure):
    configure(NO_COALESCE_SETTINGS)
    df = spark.range(100, numPartitions=7).where("id < 20 OR id > 60")
    ids = sorted((row.id for row in df.collect()), reverse=True)
    assert collect_sorted(
        add_row_numbers(df, "n", [desc("id")], after=10), "n", "id"
    ) == list(enumerate(ids, 11))
    assert collect_sorted(add_row_numbers(df, "n"), "n") == [
        (n + 1,) for n in range(len(ids))
    ]
    assert dict(
        add_running_total(df, "sum", col("id"), [desc("id")]).collect()
    ) == dict(zip(ids, accumulate(ids)))


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    rng = Random(3)
    names = [f"n{i}" for i in rng.sample(range(1000), 330)]
    edges = [
        *zip(names[:149], names[1:150]),
        *((names[150], leaf) for leaf in names[151:260]),
    ]
    edges += [tuple(rng.choices(names[260:], k=2)) for _ in range(30)] * 2
    rng.shuffle(edges)
    nodes_df = df_from_tuples(spark, "name string", [(name,) for name in names])
    components = defaultdict(set)
    for name, component in label_components(
        nodes_df, "name", df_from_tuples(spark, "a string, b string", edges), 120
    ).collect():
        components[component].add(name)
    assert all(component in members for component, members in components.items())
    assert set(map(frozenset, components.values())) == connected_components(
        names, edges
    )


def test_tiled_join_matches_native_join_and_balances_partitions(skewed):
    left_df = skewed.select("key", "id")
    right_df = skewed.where("id < 60").select("key", col("id").alias("other"))
    joined_df = tiled_join(left_df, right_df, "key", tile_rows=10)
    assert collect_sorted(joined_df) == collect_sorted(left_df.join(right_df, "key"))
    partition_counts = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_counts) < sum(partition_counts) / 4


def test_lookup_is_broadcast_only_below_threshold(spark, configure):
    configure({BROADCAST_THRESHOLD_KEY: "4KB"})
    df = spark.range(10)
    for width, join_strategy in ((10, "BroadcastHashJoin"), (5000, "SortMergeJoin")):
        assert join_strategy in get_executed_plan(
            df.join(
                prepare_lookup(df.withColumn("text", repeat(lit("x"), width))), "id"
            )
        )


def test_large_lookup_allows_aqe_skew_join(spark, as_if_large, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    join_key = when(col("id") % 9 > 0, -1).otherwise(col("id"))
    df = spark.range(40_000, numPartitions=8).withColumn("key", join_key)
    counts_df = prepare_lookup(df.groupBy("key").count())
    for joined_df in (
        df.join(counts_df, "key"),
        matching(df, counts_df, "key").groupBy("key").agg(F.max("id")),
    ):
        joined_df.collect()
        assert "skew=true" in get_executed_plan(joined_df)


def test_checkpoint_is_written_to_shared_dir(spark):
    checkpointed_df, n_rows, max_id = checkpoint_with_metrics(
        spark.range(5), count("*"), F.max("id")
    )
    assert (n_rows, max_id) == (5, 4)
    assert (
        checkpointed_df._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
        .get()
        .startswith(get_shared_dir(spark))
    )


def test_metrics_are_recomputed_after_observation_timeout(spark, monkeypatch):
    monkeypatch.setattr("pricetide.scaling.checkpoints._FIGURES_TIMEOUT", 0)
    assert checkpoint_with_metrics(spark.range(5), count("*"), F.max("id"))[1:] == (
        5,
        4,
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_background_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError), alongside(spark, lambda: 1 / 0):
        pass


def test_setting_is_restored_when_last_overlapping_override_exits(spark):
    config_key = "spark.pricetide.held"
    first = setting(spark, config_key, "on")
    second = setting(spark, config_key, "on")
    with ExitStack() as stack:
        with first:
            stack.enter_context(second)
        assert spark.conf.get(config_key, None) == "on"
    assert spark.conf.get(config_key, None) is None
