"""Enqueue alerts in an outbox table and deliver them.

Alerts are not deduplicated across runs: every run sends all qualifying alerts. Within a run,
enqueueing is idempotent. Delivery is at-least-once.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from pricetide.functions.messages import chat_payload
from pricetide.functions.times import time_literal
from pricetide.operators.alerts import (
    buy_signal_digest,
    discount_alerts,
    price_drop_alerts,
)
from pricetide.plans import layouts
from pricetide.plans.reports import make_load_id
from pricetide.scaling.checkpoints import checkpoint_with_metrics
from pricetide.sources.chat import ChatTransport, RateLimitPolicy, send_alerts
from pricetide.sources.files import FileSystem, scan_table
from pricetide.sources.journal import Journal
from pricetide.sources.tables import DateFilter, TableSpec, Store, Table, day_of

log = logging.getLogger(__name__)

_MESSAGE_KEY = list(layouts.OUTBOX.key)


@dataclass(frozen=True)
class AlertType:
    """An alert rule with its source table, its builder function and the column that identifies each message."""

    rule: str
    source: TableSpec
    make: Callable[[DataFrame], DataFrame]
    key: str
    key_is_rank: bool = False


PRICE_DROP_ALERTS = AlertType(
    "price_drop", layouts.MART, price_drop_alerts, "productid"
)
DISCOUNT_ALERTS = AlertType(
    "discount", layouts.SIGNALS, discount_alerts, "alert_rank", key_is_rank=True
)
DIGEST_ALERTS = AlertType(
    "digest", layouts.SIGNALS, buy_signal_digest, "digest_no", key_is_rank=True
)


def enqueue_alerts(store: Store, alert_type: AlertType, run_at: datetime) -> DataFrame:
    """Append a run's alerts of the given type to the outbox and return them."""
    alerts = alert_type.make(store.ensure_table(alert_type.source).read())
    messages = alerts.select(
        time_literal(run_at).alias("run_at"),
        lit(alert_type.rule).alias("rule"),
        col(alert_type.key).cast("string").alias("alert_key"),
        (col(alert_type.key) if alert_type.key_is_rank else lit(None)).alias("rank"),
        chat_payload(col("message")).alias("payload"),
    )
    queued = store.ensure_table(layouts.OUTBOX).append(
        messages, make_load_id(alert_type.rule, run_at)
    )
    log.info(
        "outbox: %d %s messages for the run of %s",
        queued.n_rows,
        alert_type.rule,
        run_at,
    )
    return alerts


def enqueue_all_alerts(
    store: Store,
    run_at: datetime,
    alert_types: Sequence[AlertType] = (
        PRICE_DROP_ALERTS,
        DISCOUNT_ALERTS,
        DIGEST_ALERTS,
    ),
) -> None:
    """Enqueue each alert type, skipping those already enqueued for this run."""
    outbox = store.ensure_table(layouts.OUTBOX)
    for alert_type in alert_types:
        if not outbox.holds(make_load_id(alert_type.rule, run_at)):
            enqueue_alerts(store, alert_type, run_at)


def deliver(
    store: Store,
    transport: ChatTransport,
    connections: int = 8,
    record_every: int = Journal.every,
    days: DateFilter = None,
    pacing: RateLimitPolicy = RateLimitPolicy(),
) -> int:
    """Send all messages not recorded as delivered in one Spark job, and return the number still pending.

    A run's discount alerts and digests are each sent in rank order: a message that exhausts its retries stays
    queued and blocks later messages of the same run and rule. The next call resumes from it. Each connection journals
    its attempts, so an executor loss or interruption resends at most `record_every` messages per connection.

    Runs with pending messages are tracked in `open_runs`. The next call reads only their date partitions and those
    appended to since, so the cost does not grow with the outbox history. Pass `days` to read those partitions instead.
    """
    outbox, deliveries, open_runs = map(
        store.ensure_table, (layouts.OUTBOX, layouts.DELIVERIES, layouts.OPEN_RUNS)
    )
    if (uncommitted := _read_uncommitted_attempts(deliveries)) is not None:
        log.info(
            "recovered %d tries of a delivery that was stopped",
            deliveries.append(uncommitted).n_rows,
        )
    version = outbox.version
    scan_days = _get_pending_days(outbox, open_runs) if days is None else days
    unsent = outbox.read(scan_days).join(
        _get_delivered_keys(deliveries.read(scan_days)), _MESSAGE_KEY, "anti"
    )
    pending, n_pending = checkpoint_with_metrics(unsent, count("*"))
    n_delivered, incomplete_runs = 0, pending.limit(0)
    if n_pending:
        attempts = send_alerts(
            pending,
            transport,
            _get_journal(deliveries, every=record_every),
            connections,
            pacing,
        )
        delivered = _get_delivered_keys(deliveries.append(attempts).rows)
        if (n_delivered := delivered.count()) < n_pending:
            incomplete_runs = (
                pending.join(delivered, _MESSAGE_KEY, "anti")
                .select("run_at")
                .distinct()
            )
    if days is None:
        # Written once per outbox version. A run that completes later is scanned once more, which is harmless.
        open_runs.replace(incomplete_runs, version, scan_days)
    log.info("delivered %d of %d messages", n_delivered, n_pending)
    if n_delivered < n_pending:
        log.warning(
            "%d messages remain queued; the errors are in %s",
            n_pending - n_delivered,
            deliveries.path,
        )
    return n_pending - n_delivered


def get_outbox_status(store: Store) -> DataFrame:
    """Return all outbox messages with a `delivered` flag that also reflects in-progress deliveries."""
    deliveries = store.ensure_table(layouts.DELIVERIES)
    uncommitted = _read_uncommitted_attempts(deliveries)
    attempts = deliveries.read()
    delivered = _get_delivered_keys(
        attempts if uncommitted is None else attempts.union(uncommitted)
    ).distinct()
    outbox = store.ensure_table(layouts.OUTBOX).read().drop("rank")
    return outbox.join(
        delivered.withColumn("delivered", lit(True)), _MESSAGE_KEY, "left"
    ).fillna(False, "delivered")


def list_committed_journal_files(deliveries: Table) -> list[str]:
    """List the journal files whose attempts are already committed to the table."""
    fs = FileSystem(deliveries.spark, deliveries.path)
    return sorted(
        {*fs.matches(_get_journal(deliveries, "*").pattern)}
        - {*fs.matches(_get_journal(deliveries).pattern)}
    )


def _get_pending_days(outbox: Table, open_runs: Table) -> DateFilter:
    if (changed_days := outbox.days_changed_for(open_runs)) is None:
        return None
    return {*changed_days, *map(day_of, open_runs.files())}


def _get_journal(
    deliveries: Table, version: str | None = None, every: int = Journal.every
) -> Journal:
    """Return the journal for a table version. Committing its attempts changes the version, which closes it."""
    journal_dir = FileSystem(deliveries.spark, deliveries.path).absolute(
        f"{deliveries.path}/_journals"
    )
    return Journal(f"{journal_dir}/{version or deliveries.version}", every)


def _read_uncommitted_attempts(deliveries: Table) -> DataFrame | None:
    """Read the delivery attempts in the open journal, or return None if there are none."""
    pattern = _get_journal(deliveries).pattern
    if FileSystem(deliveries.spark, deliveries.path).matches(pattern):
        return scan_table(
            deliveries.spark, pattern.rpartition("/")[0], deliveries.layout.schema
        )
    return None


def _get_delivered_keys(attempts: DataFrame) -> DataFrame:
    return attempts.where(col("error").isNull()).select(*_MESSAGE_KEY)
