"""Sink that delivers alerts to the chat service."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import to_arrow_schema

from pricetide.schemas import TEXT, columns
from pricetide.session import register_pickle_by_value
from pricetide.sources.journal import Journal

register_pickle_by_value(__name__)

# Schema of `DryRunTransport` JSON receipts. Within one Spark application, `task` and `turn` give the delivery order.
REHEARSAL_RECEIPT = "task long, turn long, n_posts int, payload string"


class ChatPayload(str):
    """A JSON payload that carries its message's `key` and `rank` so a service can detect duplicates."""

    key: tuple
    rank: int | None


# Sends one payload and raises if the service does not accept it. A returned string is stored as the receipt.
ChatTransport = Callable[[ChatPayload], object]


@dataclass(frozen=True)
class RateLimitPolicy:
    """Delays in seconds before each message and its first retry. The backoff doubles on each further retry."""

    pause: float = 0.0
    retries: int = 1
    retry_pause: float = 1.0


@dataclass(frozen=True)
class WebhookTransport:
    """A transport that posts each payload to a chat webhook. Treat the URL as a secret."""

    url: str = field(repr=False)
    timeout: float = 10.0

    def __call__(self, payload: str) -> None:
        request = Request(
            self.url,
            data=payload.encode(),
            headers={"Content-Type": "application/json"},
        )
        urlopen(request, timeout=self.timeout).close()


def dry_run(payload: str) -> None:
    """Accept any payload without sending it (a no-op transport)."""


class DryRunTransport:
    """A dry-run transport that sends nothing and simulates a failure on the first attempt for every `every`-th rank."""

    def __init__(self, every: int = 2):
        self._every = every
        self._key = None
        self._n_posts = 0
        self._n_accepted = 0

    def __call__(self, payload: ChatPayload) -> str:
        self._key, self._n_posts = payload.key, (
            self._n_posts + 1 if payload.key == self._key else 1
        )
        if self._n_posts == 1 and payload.rank and payload.rank % self._every == 0:
            raise ConnectionError("rehearsed refusal")
        self._n_accepted += 1
        task_attempt_id = TaskContext.get().taskAttemptId()
        return json.dumps(
            {
                "task": task_attempt_id,
                "turn": self._n_accepted,
                "n_posts": self._n_posts,
                "payload": payload,
            }
        )


def send_alerts(
    messages_df: DataFrame,
    transport: ChatTransport,
    journal: Journal,
    connections: int = 8,
    pacing: RateLimitPolicy = RateLimitPolicy(),
) -> DataFrame:
    """Send materialized outbox rows and return those attempted, with an `error` (null on success) and any `receipt`.

    Ranked messages are grouped by run and rule. A single task sends each group in order and skips the rest of the
    group once a message exhausts its retries. Groups and unranked messages are distributed across `connections`
    tasks. Sending is lazy and happens when the result is computed. Each task checkpoints its results to `journal`
    as it runs, so a retried task replays them and resumes from the last checkpoint.
    """
    schema = columns(messages_df.drop("payload").schema, error=TEXT, receipt=TEXT)
    arrow_schema = to_arrow_schema(schema)

    def send_with_retries(row: dict) -> dict:
        payload = ChatPayload(row["payload"])
        payload.key, payload.rank = (*_ordering_key(row), row["alert_key"]), row["rank"]
        for attempt in range(pacing.retries + 1):
            if delay := (
                pacing.retry_pause * 2 ** (attempt - 1) if attempt else pacing.pause
            ):
                time.sleep(delay)
            try:
                receipt = transport(payload)
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
            else:
                return row | {
                    "error": None,
                    "receipt": receipt if isinstance(receipt, str) else None,
                }
        return row | {"error": error}

    def send_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id, n_processed, last_result = (
            TaskContext.get().partitionId(),
            0,
            None,
        )
        for n_processed, saved_results in journal.entries(partition_id):
            [last_result] = saved_results[-1:].to_pylist()
            yield from saved_results.to_batches()
        pending_rows = islice(
            (row for batch in batches for row in batch.to_pylist()), n_processed, None
        )
        while chunk := list(islice(pending_rows, journal.every)):
            attempted_rows = [
                last_result := send_with_retries(row)
                for row in chunk
                if not _blocks_message(last_result, row)
            ]
            n_processed += len(chunk)
            if attempted_rows:
                journal.add(
                    partition_id,
                    n_processed,
                    results := pa.Table.from_pylist(attempted_rows, arrow_schema),
                )
                yield from results.to_batches()

    unranked_key = when(col("rank").isNull(), col("alert_key"))
    partitioned_df = messages_df.repartition(
        connections, "run_at", "rule", unranked_key
    )
    return partitioned_df.sortWithinPartitions(
        "run_at", "rule", "rank", "alert_key"
    ).mapInArrow(send_partition, schema)


def _ordering_key(message: dict) -> tuple:
    return message["run_at"], message["rule"]


def _blocks_message(last_result: dict | None, message: dict) -> bool:
    return bool(
        last_result and last_result["error"] and last_result["rank"]
    ) and _ordering_key(last_result) == _ordering_key(message)
