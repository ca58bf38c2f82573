"""Test delivery, which runs as one Spark job whose tasks checkpoint their progress. All messages are synthetic."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from pricetide.functions.times import DAY, HOUR, time_literal
from pricetide.plans import alerts, layouts, upkeep
from pricetide.sources.chat import RateLimitPolicy, send_alerts, dry_run
from pricetide.sources.journal import Journal
from pricetide.sources.tables import Store, Table
from tests.support import START, delete_obsolete_files, count_jobs, collect_sorted

NO_RETRY_POLICY = RateLimitPolicy(retries=0)


def make_outbox_df(spark, n_runs: int, n_ranks: int):
    run_index = col("id") % n_runs
    rank = (col("id") / n_runs).cast("long") + 1
    columns = (
        time_literal(START) + lit(HOUR) * run_index,
        lit("discount"),
        rank.cast("string"),
        rank,
        lit("{}"),
    )
    return (
        spark.range(n_runs * n_ranks)
        .select(*columns)
        .toDF(*layouts.OUTBOX.schema.names)
    )


def chat(
    log_path: Path, dies_at: int | None = None, refuses: tuple[int, int] | None = None
):
    """Return a fake sender that logs each accepted message's hour and rank, and kills its process at rank `dies_at`."""

    def send(message) -> None:
        if message.rank == dies_at:
            os._exit(1)
        if (message.key[0].hour, message.rank) == refuses:
            raise ConnectionError("try later")
        with log_path.open("a") as log_file:
            log_file.write(f"{message.key[0].hour} {message.rank}\n")

    return send


def read_delivery_log(log_path: Path) -> list[tuple[int, ...]]:
    return [tuple(map(int, line.split())) for line in log_path.read_text().splitlines()]


def test_job_count_is_independent_of_message_count(spark, tmp_path):
    job_counts = []
    for n_ranks in (500, 5000):
        store = Store(spark, str(tmp_path / str(n_ranks)))
        store.ensure_table(layouts.OUTBOX).append(make_outbox_df(spark, 4, n_ranks))
        job_counts.append(
            count_jobs(spark, lambda store=store: alerts.deliver(store, dry_run))
        )
        assert collect_sorted(
            alerts.get_outbox_status(store).groupBy("delivered").count()
        ) == [(True, 4 * n_ranks)]
    assert job_counts[0] == job_counts[1] < 8


def test_crash_recovery_resends_only_messages_since_last_checkpoint(spark, tmp_path):
    store = Store(spark, str(tmp_path / "a store 100%"))
    log_path = tmp_path / "chat"
    store.ensure_table(layouts.OUTBOX).append(make_outbox_df(spark, 1, 30))
    for dies_at, n_checkpointed in ((13, 10), (22, 20)):
        with pytest.raises(Exception, match="crashed"):
            alerts.deliver(store, chat(log_path, dies_at), record_every=5)
        upkeep.run_store_maintenance(store)
        delete_obsolete_files(store)
        assert (
            alerts.get_outbox_status(store).where("delivered").count() == n_checkpointed
        )
    assert (
        alerts.deliver(store, chat(log_path), record_every=5)
        == alerts.deliver(store, chat(log_path, dies_at=1))
        == 0
    )
    assert [rank for _, rank in read_delivery_log(log_path)] == [
        *range(1, 13),
        *range(11, 22),
        *range(21, 31),
    ]
    upkeep.run_store_maintenance(store)
    delete_obsolete_files(store)
    assert collect_sorted(store.ensure_table(layouts.DELIVERIES).read(), "rank") == [
        (rank,) for rank in range(1, 31)
    ]
    assert not list(Path(store.root).glob("deliveries/_journals/**/*.parquet"))


def test_delivery_reads_only_partitions_with_new_or_pending_messages(
    spark, store, tmp_path, monkeypatch
):
    outbox = store.ensure_table(layouts.OUTBOX)
    log_path = tmp_path / "chat"
    original_read = Table.read
    days_read = []

    def spy_read(table, days=None, *args, **kwargs):
        days_read.append(
            None if days is None else sorted((day - START.date()).days for day in days)
        )
        return original_read(table, days, *args, **kwargs)

    def deliver(
        new_day: int | None = None, refuses: tuple[int, int] | None = None, **kwargs
    ):
        """Run a delivery and return the pending message count and the days read. The run for day N is at hour N."""
        if new_day is not None:
            outbox.append(
                make_outbox_df(spark, 1, 2).withColumn(
                    "run_at", time_literal(START + new_day * (DAY + HOUR))
                )
            )
        with monkeypatch.context() as patch:
            patch.setattr(Table, "read", spy_read)
            n_pending = alerts.deliver(
                store,
                chat(log_path, refuses=refuses),
                1,
                pacing=NO_RETRY_POLICY,
                **kwargs,
            )
        assert days_read[-2] == days_read[-1]
        return n_pending, days_read[-1]

    assert deliver(1) == (0, None)
    assert deliver(2, refuses=(2, 2)) == (1, [2])
    upkeep.run_store_maintenance(store)
    delete_obsolete_files(store)
    assert deliver(0, days=[]) == (0, [])
    assert deliver(3) == (0, [0, 2, 3])
    assert deliver() == (0, [])
    assert read_delivery_log(log_path) == [
        (1, 1),
        (1, 2),
        (2, 1),
        (0, 1),
        (0, 2),
        (2, 2),
        (3, 1),
        (3, 2),
    ]


def test_retried_task_resumes_from_checkpoint_and_keeps_failed_message_group_blocked(
    spark, tmp_path
):
    journal = Journal(f"file:{tmp_path}/journal", every=3)
    log_path = tmp_path / "chat"
    outbox_df = make_outbox_df(spark, 2, 9)
    with pytest.raises(Exception, match="crashed"):
        send_alerts(
            outbox_df,
            chat(log_path, dies_at=2, refuses=(0, 1)),
            journal,
            1,
            NO_RETRY_POLICY,
        ).collect()
    for _ in range(2):
        attempts = collect_sorted(
            send_alerts(outbox_df, chat(log_path), journal, 1, NO_RETRY_POLICY),
            "run_at",
            "rank",
            "error",
        )
        assert [
            (run_at.hour, rank, bool(error)) for run_at, rank, error in attempts
        ] == [(0, 1, True), *((1, rank, False) for rank in range(1, 10))]
    assert Counter(read_delivery_log(log_path)) == {
        (1, rank): 1 + (rank == 1) for rank in range(1, 10)
    }


def test_sends_nothing_when_journal_is_unwritable(spark, tmp_path):
    with pytest.raises(Exception, match="nowhere"):
        send_alerts(
            make_outbox_df(spark, 1, 2),
            chat(tmp_path / "chat"),
            Journal("nowhere://journal"),
            1,
        ).collect()
    assert not (tmp_path / "chat").exists()
