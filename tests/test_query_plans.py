"""Check that the core transformations produce efficient query plans."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from pricetide import schemas
from pricetide.analytics.bargains import price_drop_episodes
from pricetide.analytics.sketches import approx_frequent_title_tokens
from pricetide.operators import mart, quarantine, responses, signals
from pricetide.plans.mart import publish_mart
from pricetide.queries import monitoring
from pricetide.scaling import checkpoints
from pricetide.scaling.components import label_components
from pricetide.sources.files import read_input
from tests.support import (
    make_arrow_table,
    count_jobs,
    item,
    get_executed_plan,
    make_response,
    collect_sorted,
)


@pytest.fixture
def plan(spark, rough_folder, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return lambda transform, table: get_executed_plan(
        transform(read_input(spark, rough_folder, table))
    )


@pytest.fixture
def pinned(monkeypatch) -> list:
    """Record the DataFrames checkpointed through `checkpoints.pin` during the test."""
    checkpointed_dfs = []
    original_pin = checkpoints.pin
    monkeypatch.setattr(
        checkpoints, "pin", lambda df: checkpointed_dfs.append(df) or original_pin(df)
    )
    return checkpointed_dfs


@pytest.mark.parametrize(
    ("transform", "table", "columns"),
    [
        (
            mart.price_mart,
            "offer_history",
            "id dt keyword_type keyword link lprice productid title",
        ),
        (price_drop_episodes, "offer_history", "id dt lprice productid"),
        (signals.moving_average, "price_observations", "id dt lprice product_id"),
    ],
)
def test_plan_has_one_pruned_scan_with_pushdown_and_one_shuffle(
    plan, transform, table, columns
):
    executed_plan = plan(transform, table)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", executed_plan)
    assert re.findall(r"(\w+):", read_schema) == columns.split()
    assert "PushedFilters: [IsNotNull" in executed_plan
    assert executed_plan.count("Exchange") == 1
    assert not re.search("Python|Cartesian|NestedLoop", executed_plan)


@pytest.mark.parametrize(
    "transform",
    [responses.response_items, responses.top_items, quarantine.quarantine_rows],
)
def test_valid_body_is_parsed_once_and_not_used_as_shuffle_key(
    spark, rough_folder, transform
):
    parsed_df = transform(read_input(spark, rough_folder, "search_responses"))
    optimized_plan = parsed_df._jdf.queryExecution().optimizedPlan().toString()
    assert (
        len(
            re.findall(
                r"from_json\(StructField\(documents[^ ]*StructField\(items",
                optimized_plan,
            )
        )
        == 1
    )
    assert not re.search(
        r"Exchange \w+partitioning\([^\n]*body", get_executed_plan(parsed_df)
    )


def test_responses_in_many_files_are_shuffled_only_when_duplicated(spark, tmp_path):
    def write_response(file_index: int, response_id: int) -> None:
        arrow_table = make_arrow_table(
            schemas.SEARCH_RESPONSE, [make_response(response_id, [item("1")])]
        )
        pq.write_table(arrow_table, tmp_path / f"{file_index}.parquet")

    for i in range(8):
        write_response(i, i)
    assert "Exchange" not in get_executed_plan(
        responses.response_items(spark.read.parquet(str(tmp_path)))
    )
    write_response(8, 3)
    items_df = responses.response_items(spark.read.parquet(str(tmp_path)))
    assert collect_sorted(items_df, "response_id") == [(i,) for i in range(8)]


@pytest.mark.parametrize("n_files", [2, 8])
def test_response_deduplication_is_independent_of_file_count(spark, tmp_path, n_files):
    for attempt in range(n_files):
        arrow_table = make_arrow_table(
            schemas.SEARCH_RESPONSE,
            [make_response(1, [item(str(n_files - attempt))], attempt=attempt)],
        )
        pq.write_table(arrow_table, tmp_path / f"{attempt}.parquet")
    assert collect_sorted(
        responses.response_items(spark.read.parquet(str(tmp_path))), "product_id"
    ) == [("1",)]


def test_buy_signals_job_count_is_bounded(spark, data_dir):
    assert (
        count_jobs(
            spark,
            lambda: monitoring.buy_signals(spark, str(data_dir / "sf0.01")).collect(),
        )
        <= 15
    )


def test_frequent_tokens_shuffle_counters_only(plan):
    assert re.findall(
        r"Exchange \w+\((\w+)", plan(approx_frequent_title_tokens, "price_observations")
    ) == ["token"]


def test_recent_price_stats_applies_window_limit_before_shuffle(plan):
    assert re.search(
        r"WindowGroupLimit .* 12, Partial",
        plan(signals.recent_price_stats, "price_observations"),
    )


def test_new_mart_is_written_without_checkpointing(spark, store, rough_folder, pinned):
    assert (
        publish_mart(store, read_input(spark, rough_folder, "offer_history")).count()
        > 0
    )
    assert pinned == []


def test_single_pass_connected_components_are_checkpointed_once(spark, pinned):
    components_df = label_components(
        spark.range(6), "id", spark.range(4).selectExpr("id", "id + 1")
    )
    assert components_df.select("component").distinct().count() == 2
    assert len(pinned) == 1
