"""Tests for batch job guarantees: idempotent reruns, restarts and incremental loads."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from pricetide import schemas
from pricetide.plans import alerts, end_to_end, ingest, layouts, mart, merges, signals
from pricetide.queries import (
    collection_sql,
    monitoring,
    monitoring_sql,
    storage,
    storage_sql,
)
from pricetide.sources.chat import RateLimitPolicy
from pricetide.sources.files import input_path, read_input
from pricetide.sources.tables import Store
from pricetide.sources.writes import KeyViolationError
from tests.support import (
    START,
    assert_matches_sql,
    at,
    df_from_dicts,
    item,
    observed,
    make_offers,
    collect_sorted,
    run_sql,
)

NO_BACKOFF_POLICY = RateLimitPolicy(retry_pause=0)


@pytest.mark.parametrize(
    ("profile", "sql"),
    [
        (ingest.UTC_HOURLY, collection_sql.INGEST_UTC_HOURLY),
        (ingest.BY_MINUTE, collection_sql.INGEST_BY_MINUTE),
    ],
    ids=["replacing", "ignoring"],
)
def test_overlapping_loads_match_single_load(spark, store, rough_folder, profile, sql):
    responses, watch_lists = (
        read_input(spark, rough_folder, name)
        for name in ("search_responses", "watch_lists")
    )
    ingest.ingest(store, responses.where("run_id <= 30"), watch_lists, profile)
    report = ingest.ingest(store, responses, watch_lists, profile)
    stored_df = (
        store.ensure_table(profile.table).read().select(*schemas.OBSERVATION.names)
    )
    assert assert_matches_sql(stored_df, rough_folder, sql) == report.total_rows
    for layout in (layouts.QUARANTINE, layouts.REJECTED_RUNS):
        assert set(
            Counter(collect_sorted(store.ensure_table(layout).read())).values()
        ) <= {1}


def test_warehouse_load_appends_all_rows_with_sequential_ids(spark, rough_folder):
    existing_rows = collect_sorted(read_input(spark, rough_folder, "offer_history"))
    result = storage.warehouse_load(spark, rough_folder, loaded_at=START)
    assert (
        collect_sorted(result.where(col("id") <= existing_rows[-1][0])) == existing_rows
    )
    appended_df = result.where(col("id") > existing_rows[-1][0])
    n_appended = assert_matches_sql(
        appended_df.drop("id", "inserted_at"),
        rough_folder,
        storage_sql.STAGED_WITH_DEFAULTS,
    )
    assert collect_sorted(appended_df, "id", "inserted_at") == [
        (existing_rows[-1][0] + 1 + n, START) for n in range(n_appended)
    ]


def test_upsert_handles_late_and_replayed_batches(spark, store, rough_folder):
    store = Store(
        spark,
        store.root,
        merged_observations=input_path(rough_folder, "price_observations"),
    )
    for batch_filter in ("batch_id > 25", "batch_id < 35"):
        merges.upsert_by_key(
            store,
            read_input(spark, rough_folder, "observation_batches").where(batch_filter),
        )
    assert_matches_sql(
        store.ensure_table(layouts.MERGED_OBSERVATIONS).read(),
        rough_folder,
        storage_sql.REPLACE_BY_KEY,
    )
    key_counts = Counter(
        collect_sorted(
            read_input(spark, rough_folder, "observation_batches"), "batch_id", "id"
        )
    )
    rejected_df = store.ensure_table(layouts.REJECTED_BATCHES).read()
    assert collect_sorted(rejected_df, "batch_id", "detail") == sorted(
        key for key, n in key_counts.items() if n > 1
    )


def test_change_feed_updates_incrementally_and_idempotently(spark, store, rough_folder):
    history = read_input(spark, rough_folder, "offer_history")
    before_noon = col("inserted_at").cast("string") < "2025-03-30 12"
    for load_id, load_filter in (
        ("first", before_noon),
        ("second", ~before_noon),
        ("first", before_noon),
    ):
        mart.update_change_feed(store, history.where(load_filter), load_id)
    feed = store.ensure_table(layouts.MART_CHANGES).read()
    assert_matches_sql(feed, rough_folder, monitoring_sql.PRICE_MART_CHANGE_FEED)


def test_refresh_removes_stale_signals(spark, store):
    prices = [1000] * 12 + [900]
    signals.publish_signals(
        store, df_from_dicts(spark, schemas.OBSERVATION, observed(1, prices))
    )
    changes = signals.refresh_signals(
        store, df_from_dicts(spark, schemas.OBSERVATION, observed(1, [*prices, 1000]))
    )
    assert collect_sorted(changes) == [(1, "ended", 900, None, -10.0, None)]
    assert store.ensure_table(layouts.SIGNALS).read().isEmpty()


@pytest.mark.parametrize(
    ("job", "history", "stopped_at", "sql"),
    [
        (
            "responses_to_drop_alerts",
            "offer_history",
            "update_mart",
            monitoring_sql.PRICE_DROP_FIGURES_AFTER_RESPONSES,
        ),
        (
            "responses_to_buy_signals",
            "price_observations",
            "update_signals",
            monitoring_sql.RESPONSES_TO_BUY_SIGNALS,
        ),
        (
            "responses_to_anomalies",
            None,
            "KeywordModels",
            monitoring_sql.RESPONSES_TO_ANOMALIES,
        ),
    ],
    ids=["drop_alerts", "buy_signals", "anomalies"],
)
def test_job_can_restart_after_interruption_between_stages(
    spark, store, rough_folder, monkeypatch, job, history, stopped_at, sql
):
    def interrupt(*_):
        raise InterruptedError

    inputs = (
        name and input_path(rough_folder, name)
        for name in ("watch_lists", "search_responses", history)
    )
    paths = end_to_end.JobPaths(store.root, *inputs)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, stopped_at, interrupt)
        getattr(end_to_end, job)(spark, paths, START)
    assert store.ensure_table(layouts.OUTBOX).is_new
    assert_matches_sql(
        getattr(end_to_end, job)(spark, paths, START).drop("message"), rough_folder, sql
    )


def test_each_run_enqueues_every_alert_once(spark, rough_folder):
    outbox = collect_sorted(
        monitoring.alert_outbox_delivery(spark, rough_folder, run_at=START)
    )
    sql_by_rule = {
        "price_drop": monitoring_sql.PRICE_DROP_FIGURES,
        "discount": monitoring_sql.DISCOUNT_FIGURES,
        "digest": monitoring_sql.DIGEST_FIGURES,
    }
    keys = [
        (rule, str(row[0]))
        for rule, sql in sql_by_rule.items()
        for row in run_sql(rough_folder, sql)[1]
    ]
    assert [row[:3] for row in outbox] == sorted(
        (at(hour), *key) for hour in (0, 1) for key in keys
    )
    assert all(
        delivered and list(json.loads(payload)) == ["text"]
        for *_, payload, delivered in outbox
    )


def test_delivery_skips_already_delivered_alerts(spark, store, tmp_path):
    chat_log = tmp_path / "chat.jsonl"

    def make_failing_transport(fail_on: str):
        def send(payload: str) -> None:
            if fail_on in payload:
                raise ConnectionError("try later")
            with Path(chat_log).open("a") as log_file:
                log_file.write(payload + "\n")

        return send

    history = make_offers("a", [10, 1], 1, title="kettle") + make_offers(
        "b", [10, 1], 3, title="heater"
    )
    mart.publish_mart(store, df_from_dicts(spark, schemas.WAREHOUSE_OFFER, history))
    alerts.enqueue_alerts(store, alerts.PRICE_DROP_ALERTS, START)
    assert (
        alerts.deliver(store, make_failing_transport(""), days=[date(2025, 6, 10)]) == 0
    )
    for fail_on, n_failed in (("heater", 1), ("kettle", 0), ("nothing", 0)):
        assert (
            alerts.deliver(
                store,
                make_failing_transport(fail_on),
                connections=2,
                record_every=1,
                pacing=NO_BACKOFF_POLICY,
            )
            == n_failed
        )
    first_lines = [
        json.loads(line)["text"].splitlines()[0]
        for line in chat_log.read_text().splitlines()
    ]
    assert first_lines == ["Price drop: kettle", "Price drop: heater"]


def test_failed_discount_alert_blocks_only_its_own_run(spark, store, tmp_path):
    def make_failing_transport(failing_key: tuple | None):
        def send(post) -> None:
            if post.key == failing_key:
                raise ConnectionError("try later")
            with (tmp_path / f"hour{post.key[0].hour}").open("a") as log_file:
                log_file.write(f"{post.rank} ")

        return send

    def read_delivered_ranks(hour: int) -> list[int]:
        return list(map(int, (tmp_path / f"hour{hour}").read_text().split()))

    prices = [
        row
        for product in range(12)
        for row in observed(product, [1000] * 12 + [500 + product])
    ]
    signals.publish_signals(store, df_from_dicts(spark, schemas.OBSERVATION, prices))
    for hour in (0, 1):
        alerts.enqueue_alerts(store, alerts.DISCOUNT_ALERTS, at(hour))
    assert (
        alerts.deliver(
            store,
            make_failing_transport((at(0), "discount", "3")),
            record_every=10,
            pacing=NO_BACKOFF_POLICY,
        )
        == 10
    )
    assert (read_delivered_ranks(0), read_delivered_ranks(1)) == (
        [1, 2],
        [*range(1, 13)],
    )
    assert (
        alerts.deliver(store, make_failing_transport(None), pacing=NO_BACKOFF_POLICY)
        == 0
    )
    assert read_delivered_ranks(0) == read_delivered_ranks(1) == [*range(1, 13)]


def test_discount_alerts_are_delivered_in_rank_order_despite_retries(
    spark, rough_folder
):
    ranked_alerts = collect_sorted(
        monitoring.discount_alerts(spark, rough_folder),
        "alert_rank",
        "product_id",
        "message",
    )
    deliveries = monitoring.ordered_alert_delivery(spark, rough_folder, START).drop(
        "price_diff_pct"
    )
    assert len(ranked_alerts) > 2 and [
        (*row[:-1], json.loads(row[-1])) for row in collect_sorted(deliveries)
    ] == [
        (at(hour), rank, rank, 2 - rank % 2, product, {"text": message})
        for hour in (0, 1)
        for rank, product, message in ranked_alerts
    ]
