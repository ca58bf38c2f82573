"""Data source for the shopping search service.

A search service takes a DataFrame of request attempts, with `run_id`, `keyword`, `attempt` and the request's
`parameters` as JSON. It appends the columns `response_id`, `status`, `fetched_at`, `body` and `error`. An attempt
that gets no response has a null status, with the reason in `error`.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, raise_error, struct, to_json, when

from pricetide.scaling.joins import prepare_lookup
from pricetide.scaling.picks import first_per_key
from pricetide.schemas import INT, TEXT, TIME, columns
from pricetide.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Default search options: 100 items sorted by relevance, excluding used, cross-border and rental offers.
SEARCH_OPTIONS = {"display": "100", "sort": "sim", "exclude": "used:cbshop:rental"}

SearchService = Callable[[DataFrame], DataFrame]
SearchTransport = Callable[[Mapping[str, str]], tuple[int, str]]

_TRY = ("run_id", "keyword", "attempt")

# A live response id is `<run><keyword position, 6 digits><attempt, 2 digits>`.
_MAX_KEYWORDS = 10**6
_MAX_ATTEMPTS = 10**2

# Response bodies are large, so each task yields them in small batches.
_ANSWERS_PER_BATCH = 64


def build_search_parameters(
    keyword: Column, options: Mapping[str, str] = SEARCH_OPTIONS
) -> Column:
    """Build the search request parameters for a keyword as a JSON object."""
    option_cols = (lit(value).alias(name) for name, value in options.items())
    return to_json(struct(coalesce(keyword, lit("")).alias("query"), *option_cols))


@dataclass(frozen=True)
class HttpSearch:
    """A transport that sends a GET request to `url`. Pass credentials in `headers`."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout: float = 10.0

    def __call__(self, parameters: Mapping[str, str]) -> tuple[int, str]:
        request = Request(
            f"{self.url}?{urlencode(parameters)}", headers=dict(self.headers)
        )
        try:
            with urlopen(request, timeout=self.timeout) as response:
                return response.status, response.read().decode(errors="replace")
        except HTTPError as http_error:
            return http_error.code, http_error.read().decode(errors="replace")


@dataclass(frozen=True)
class LiveSearchService:
    """Fetches `(status, body)` by calling `transport(parameters)` from `connections` parallel tasks.

    Each task sleeps `pause` seconds after a call to limit the request rate. The input also needs a
    `keyword_pos` column: response ids increase with run, keyword position and attempt, regardless of task timing.
    An exception raised by the transport fails only that attempt.
    """

    transport: SearchTransport
    connections: int = 8
    pause: float = 0.0

    def __call__(self, tries: DataFrame) -> DataFrame:
        within_limits = (col("keyword_pos") < _MAX_KEYWORDS) & (
            col("attempt") < _MAX_ATTEMPTS
        )
        response_id = (
            col("run_id") * _MAX_KEYWORDS + col("keyword_pos")
        ) * _MAX_ATTEMPTS + col("attempt")
        overflow_error = raise_error(
            "too many keywords or attempts in one run to number the responses"
        )
        requests_df = tries.withColumn(
            "response_id", when(within_limits, response_id).otherwise(overflow_error)
        )
        output_schema = columns(
            requests_df.schema, status=INT, fetched_at=TIME, body=TEXT, error=TEXT
        )
        fetch_partition = partial(
            _fetch_responses, transport=self.transport, pause=self.pause
        )
        return requests_df.repartition(self.connections, "response_id").mapInArrow(
            fetch_partition, output_schema
        )


class ReplaySearchService:
    """Replays recorded responses to test a retry policy or a job without network access.

    Each attempt is joined to the first response that matches on the `matched_on` columns. Unmatched attempts
    are reported as timeouts.
    """

    def __init__(self, responses: DataFrame, matched_on: Sequence[str] = _TRY):
        recorded_df = responses.select(
            *matched_on, "response_id", "status", "fetched_at", "body"
        )
        self._keys = {name: f"_{name}" for name in matched_on}
        self._answers = prepare_lookup(
            first_per_key(recorded_df, matched_on, ["response_id"]).withColumnsRenamed(
                self._keys
            )
        )

    def __call__(self, tries: DataFrame) -> DataFrame:
        join_conditions = [
            col(key).eqNullSafe(col(lookup_key))
            for key, lookup_key in self._keys.items()
        ]
        joined_df = tries.join(self._answers, join_conditions, "left").drop(
            *self._keys.values()
        )
        return joined_df.withColumn(
            "error",
            when(col("status").isNull(), "TimeoutError: no answer was recorded"),
        )


def _fetch_responses(
    batches: Iterable[pa.RecordBatch], transport: SearchTransport, pause: float
) -> Iterator[pa.RecordBatch]:
    def fetch_response(
        parameters: str,
    ) -> tuple[int | None, datetime, str | None, str | None]:
        try:
            status, body = transport(json.loads(parameters))
            status, body, error = (
                pa.scalar(status, pa.int32()).as_py(),
                pa.scalar(body, pa.string()).as_py(),
                None,
            )
        except Exception as exc:
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        fetched_at = datetime.now(timezone.utc).replace(tzinfo=None)
        time.sleep(pause)
        return status, fetched_at, body, error

    for batch in batches:
        for start in range(0, batch.num_rows, _ANSWERS_PER_BATCH):
            request_batch = batch.slice(start, _ANSWERS_PER_BATCH)
            statuses, timestamps, bodies, errors = zip(
                *map(fetch_response, request_batch["parameters"].to_pylist())
            )
            yield (
                request_batch.append_column("status", pa.array(statuses, pa.int32()))
                .append_column("fetched_at", pa.array(timestamps, pa.timestamp("us")))
                .append_column("body", pa.array(bodies, pa.string()))
                .append_column("error", pa.array(errors, pa.string()))
            )
