"""Queries for the price mart, buy signals, keyword anomalies and alerts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, from_json, inline, lit

from pricetide import cli
from pricetide.functions.times import DAY, HOUR, MINUTE, time_literal
from pricetide.operators import signals
from pricetide.operators.filters import filter_not_null, filter_valid_prices
from pricetide.operators.mart import label_upsert_actions
from pricetide.plans import alerts, end_to_end, layouts, mart, merges, models, stages
from pricetide.plans.signals import publish_signals, refresh_signals
from pricetide.queries import DEFAULT_RUN_AT, create_store
from pricetide.scaling.background import alongside
from pricetide.scaling.picks import collect_scalar
from pricetide.scaling.series import Series, WindowAggregate
from pricetide.sources.chat import (
    REHEARSAL_RECEIPT,
    ChatTransport,
    RateLimitPolicy,
    DryRunTransport,
    dry_run,
)
from pricetide.sources.files import input_path, read_input


def price_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lifetime price summary for each product whose price has changed."""
    return mart.publish_mart(
        create_store(spark), read_input(spark, folder, "offer_history")
    )


def changed_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return all warehouse rows for products whose price has changed."""
    return mart.publish_changed_history(
        create_store(spark), read_input(spark, folder, "offer_history")
    )


def mart_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the last day's summary into a mart built from earlier rows, and label each row with its `action`."""
    store = create_store(spark)
    history = read_input(spark, folder, "offer_history")
    is_recent = _in_trailing_period(DAY, history)
    mart_before = mart.publish_mart(store, history.where(~is_recent))
    mart_after = mart.publish_mart(store, history.where(is_recent))
    return label_upsert_actions(mart_before, mart_after)


def price_mart_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mart metrics inserted or updated by each day's loads."""
    store = create_store(spark)
    mart.update_change_feed(
        store, read_input(spark, folder, "offer_history"), "history"
    )
    return store.ensure_table(layouts.MART_CHANGES).read()


def price_drop_alerts(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Return an alert for each product priced at least 20% below its peak or average."""
    store = create_store(spark)
    mart.publish_mart(store, read_input(spark, folder, "offer_history"))
    return alerts.enqueue_alerts(store, alerts.PRICE_DROP_ALERTS, run_at)


def price_change_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the price change rate between consecutive observations of each product."""
    return signals.compute_price_change_rates(
        read_input(spark, folder, "price_observations")
    )


def moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each observed price with the product's 12-observation moving average."""
    return signals.moving_average(read_input(spark, folder, "price_observations"))


def buy_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Return current buy signals, with one row for each distinct description a product has had."""
    return publish_signals(
        create_store(spark), read_input(spark, folder, "price_observations")
    )


def buy_signals_one_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return current buy signals based on valid prices only, using each product's latest description."""
    return signals.buy_signals(
        filter_valid_prices(read_input(spark, folder, "price_observations")),
        mode="latest",
    )


def buy_rule_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each buy rule condition for every product with enough recent prices."""
    return signals.evaluate_buy_rule(read_input(spark, folder, "price_observations"))


def signal_table_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the signals with the last hour of observations and label each `began`, `stayed` or `ended`."""
    store = create_store(spark)
    observations = read_input(spark, folder, "price_observations")
    publish_signals(store, observations.where(~_in_trailing_period(HOUR, observations)))
    return refresh_signals(store, observations)


def buy_signal_digest(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Batch all buy signals into digest messages of at most 20 entries."""
    store = create_store(spark)
    publish_signals(store, read_input(spark, folder, "price_observations"))
    return alerts.enqueue_alerts(store, alerts.DIGEST_ALERTS, run_at)


def discount_alerts(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Return an alert for each buy signal with a price drop of at least 10%, ranked by largest discount."""
    store = create_store(spark)
    publish_signals(store, read_input(spark, folder, "price_observations"))
    return alerts.enqueue_alerts(store, alerts.DISCOUNT_ALERTS, run_at)


def alert_outbox_delivery(
    spark: SparkSession,
    folder: str,
    run_at: datetime = DEFAULT_RUN_AT,
    transport: ChatTransport = dry_run,
) -> DataFrame:
    """Return the outbox status after delivering alerts for a run, its retry and the next hourly run."""
    store = create_store(spark)
    with alongside(
        spark,
        lambda: mart.publish_mart(store, read_input(spark, folder, "offer_history")),
    ):
        publish_signals(store, read_input(spark, folder, "price_observations"))
    for scheduled_at in (run_at, run_at, run_at + HOUR):
        alerts.enqueue_all_alerts(store, scheduled_at)
    alerts.deliver(store, transport)
    return alerts.get_outbox_status(store)


def ordered_alert_delivery(
    spark: SparkSession,
    folder: str,
    run_at: datetime = DEFAULT_RUN_AT + 10 * MINUTE,
    transport: ChatTransport = DryRunTransport(),
) -> DataFrame:
    """Return the delivery order of discount alerts from two runs when the chat service rejects some requests."""
    store = create_store(spark)
    publish_signals(store, read_input(spark, folder, "price_observations"))
    for scheduled_at in (run_at, run_at + HOUR):
        ranked_alerts = alerts.enqueue_alerts(
            store, alerts.DISCOUNT_ALERTS, scheduled_at
        )
    alerts.deliver(store, transport, pacing=RateLimitPolicy(retry_pause=0))

    receipts = filter_not_null(
        store.ensure_table(layouts.DELIVERIES).read(), "receipt"
    ).select(
        "run_at",
        col("rank").alias("alert_rank"),
        inline(array(from_json("receipt", REHEARSAL_RECEIPT))),
    )
    arrivals = Series.of(receipts, ["run_at"], ["task", "turn"]).totals(
        arrival_no=WindowAggregate(F.sum, lit(1))
    )
    return arrivals.rows.join(ranked_alerts, "alert_rank").select(
        "run_at",
        "alert_rank",
        "arrival_no",
        "n_posts",
        "product_id",
        "price_diff_pct",
        "payload",
    )


def stages_on_stored_tables(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Run the mart, keyword model and discount CLI stages on stored tables only, and return control totals."""
    seed_inputs = {"warehouse": "offer_history", "observations": "price_observations"}
    store = create_store(
        spark,
        **{table: input_path(folder, name) for table, name in seed_inputs.items()},
    )
    store.ensure_table(layouts.WAREHOUSE)
    publish_signals(store, store.ensure_table(layouts.OBSERVATIONS).read())
    for name in ("mart", "keyword-models", "discounts"):
        if cli.main(
            ["stage", name, "--store", store.root, "--run-at", run_at.isoformat()],
            spark,
        ):
            raise RuntimeError(f"the stage {name} failed")
    return stages.compute_control_totals(store)


def keyword_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average, minimum and maximum price per keyword and snapshot."""
    return models.KeywordModels(create_store(spark)).summarise(
        read_input(spark, folder, "price_observations")
    )


def keyword_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return all keyword snapshots, flagging hour-over-hour average price changes of at least 5%."""
    return models.KeywordModels(create_store(spark)).rebuild(
        read_input(spark, folder, "price_observations")
    )


def anomalies_after_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the anomaly rows added, removed or changed by the pending batches."""
    store = create_store(
        spark, merged_observations=input_path(folder, "price_observations")
    )
    models.KeywordModels(store).update(store.ensure_table(layouts.MERGED_OBSERVATIONS))
    return models.apply_corrections(
        store, read_input(spark, folder, "observation_batches")
    )


def keyword_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Build the keyword summary and running totals incrementally: older history, last day, then pending batches."""
    store = create_store(spark)
    observations = read_input(spark, folder, "price_observations")
    table = store.ensure_table(layouts.MERGED_OBSERVATIONS)
    keyword_models = models.KeywordModels(store, models.HOURLY)
    is_recent = _in_trailing_period(DAY, observations)
    for batch_df in (observations.where(~is_recent), observations.where(is_recent)):
        table.append_scan(batch_df)
        keyword_models.update_summary(table)
    merges.upsert_by_key(store, read_input(spark, folder, "observation_batches"))
    keyword_models.update_summary(table)
    return keyword_models.summary.read().withColumn(
        "price_sum", col("price_sum").try_cast("long")
    )


def two_hourly_summary_models(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate keyword prices into two-hour buckets by search service time, flagging changes of at least 5%."""
    responses = read_input(spark, folder, "search_responses")
    watch_lists = read_input(spark, folder, "watch_lists")
    return models.load_and_summarise(create_store(spark), responses, watch_lists)


def responses_to_drop_alerts(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_AT + DAY
) -> DataFrame:
    """Load the landed responses into the warehouse and return the price-drop alerts."""
    return end_to_end.responses_to_drop_alerts(
        spark, _build_job_paths(spark, folder, "offer_history"), run_at
    )


def responses_to_buy_signals(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_AT + DAY
) -> DataFrame:
    """Load the landed responses into the observations table and return the buy signals."""
    return end_to_end.responses_to_buy_signals(
        spark, _build_job_paths(spark, folder, "price_observations"), run_at
    )


def responses_to_anomalies(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_AT + DAY
) -> DataFrame:
    """Compute keyword anomalies in Seoul time, using only the landed responses."""
    return end_to_end.responses_to_anomalies(
        spark, _build_job_paths(spark, folder), run_at
    )


def _in_trailing_period(period: timedelta, df: DataFrame) -> Column:
    return col("dt") > time_literal(collect_scalar(df, F.max("dt"))) - period


def _build_job_paths(
    spark: SparkSession, folder: str, history_name: str | None = None
) -> end_to_end.JobPaths:
    return end_to_end.JobPaths(
        store=create_store(spark).root,
        watch_lists=input_path(folder, "watch_lists"),
        responses=input_path(folder, "search_responses"),
        history=history_name and input_path(folder, history_name),
    )
