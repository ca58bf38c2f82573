"""Check that each stream produces the same table when its input is split into batches and it restarts after failures."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pricetide import schemas
from pricetide.plans import layouts
from pricetide.sources.files import input_path, read_input, stream_table
from pricetide.sources.tables import TableSpec, Store, Table
from pricetide.streaming import loads, products, windows
from tests.support import (
    make_arrow_table,
    at,
    collect_sorted,
    row_counts_per_write,
    run_checks_concurrently,
    df_from_tuples,
)


@dataclass(frozen=True)
class StreamCase:
    start: Callable
    source: str
    result: TableSpec | None
    ordered_by: str | None = None
    seed: str | None = None


CASES = {
    "stream_ingest": StreamCase(
        loads.stream_ingest, "search_responses", layouts.OBSERVATIONS
    ),
    "stream_insert_ignore": StreamCase(
        loads.stream_insert_ignore,
        "observation_batches",
        loads.ARRIVED_OBSERVATIONS,
        ordered_by="arrival_id",
        seed="price_observations",
    ),
    "stream_warehouse_append": StreamCase(
        loads.stream_warehouse_append,
        "staged_offers",
        layouts.WAREHOUSE,
        seed="offer_history",
    ),
    "stream_price_mart": StreamCase(
        products.stream_price_mart, "offer_history", layouts.MART
    ),
    "stream_buy_signals": StreamCase(
        products.stream_buy_signals, "price_observations", layouts.SIGNALS
    ),
    "stream_drop_alerts": StreamCase(
        products.stream_drop_alerts, "offer_history", products.DROP_OUTBOX, "id"
    ),
    "stream_listing_sessions": StreamCase(
        products.stream_listing_sessions, "price_observations", products.SESSIONS
    ),
    "stream_keyword_anomalies": StreamCase(
        windows.stream_keyword_anomalies, "price_observations", None
    ),
    "stream_closed_hours": StreamCase(
        windows.stream_closed_hours, "offer_history", windows.CLOSED_HOURS
    ),
    "stream_poll_health": StreamCase(
        windows.stream_poll_health, "search_responses", windows.POLL_HEALTH
    ),
}


class FaultInjectingStore(Store):
    """Table store that fails the job after each new, non-empty write, before Spark can commit the micro-batch."""

    def ensure_table(self, spec: TableSpec) -> Table:
        table = super().ensure_table(spec)

        def inject_failure(write: Callable) -> Callable:
            def write_then_fail(*args, **kwargs):
                previous_version = table.version
                write_result = write(*args, **kwargs)
                if table.version != previous_version and write_result.n_rows:
                    raise InterruptedError("power cut")
                return write_result

            return write_then_fail

        table.append, table.replace = inject_failure(table.append), inject_failure(
            table.replace
        )
        return table


def run_with_restarts(spark, input_dir: str, work_dir: Path, case: StreamCase) -> Store:
    """Process three batches in separate runs, failing and restarting the second after each of its writes."""
    arrow_table = pq.read_table(input_path(input_dir, case.source))
    arrow_table = (
        arrow_table.sort_by(case.ordered_by)
        if case.ordered_by
        else arrow_table.take(
            Random(5).sample(range(len(arrow_table)), len(arrow_table))
        )
    )
    seeds = {case.result.name: input_path(input_dir, case.seed)} if case.seed else {}
    static_dfs = (
        [read_input(spark, input_dir, "watch_lists")]
        if case.start is loads.stream_ingest
        else []
    )
    landing_dir = work_dir / "landing"
    batch_size = len(arrow_table) // 3 + 1
    landing_dir.mkdir()

    def try_run_stream(store_cls: type[Store]) -> bool:
        stream_df = stream_table(spark, str(landing_dir), schemas.INPUTS[case.source])
        queries = case.start(
            store_cls(spark, str(work_dir / "store"), **seeds), stream_df, *static_dfs
        )
        failures = []
        for query in queries if isinstance(queries, tuple) else [queries]:
            try:
                query.awaitTermination()
            except StreamingQueryException as exc:
                assert "power cut" in str(exc), exc
                failures.append(exc)
        return not failures

    for batch_index, store_cls in enumerate([Store, FaultInjectingStore, Store]):
        pq.write_table(
            arrow_table.slice(batch_index * batch_size, batch_size),
            landing_dir / f"{batch_index}.parquet",
        )
        n_failures = next(attempt for attempt in range(10) if try_run_stream(store_cls))
        assert (n_failures > 0) == (store_cls is FaultInjectingStore)
    return Store(spark, str(work_dir / "store"))


@pytest.fixture(scope="module")
def stores(request, spark, rough_folder, tmp_path_factory):
    work_dirs = {name: tmp_path_factory.mktemp(name) for name in CASES}
    yield from run_checks_concurrently(
        request,
        lambda name: run_with_restarts(
            spark, rough_folder, work_dirs[name], CASES[name]
        ),
    )


@pytest.mark.parametrize(
    ("name", "state"),
    [
        ("stream_price_mart", layouts.MART),
        ("stream_drop_alerts", products.PEAKS),
        ("stream_listing_sessions", products.SESSIONS),
    ],
)
def test_micro_batch_writes_only_changed_state(spark, store, tmp_path, name, state):
    def make_price_rows(product: int, hours: list[int]) -> list[dict]:
        id_type = str if case.source == "price_observations" else int
        listing = {"productid": str(product), "product_id": product, "keyword": "히터"}
        return [
            {
                "id": id_type(100 * hour + product),
                "dt": at(hour),
                "lprice": 9 + hour,
                **listing,
            }
            for hour in hours
        ]

    case = CASES[name]
    landing_dir = tmp_path / "landing"
    schema = schemas.INPUTS[case.source]
    landing_dir.mkdir()
    for batch_index, rows in enumerate(
        [
            [row for i in range(5) for row in make_price_rows(i, [30 * i, 30 * i + 1])],
            make_price_rows(0, [2]),
        ]
    ):
        pq.write_table(
            make_arrow_table(schema, rows), landing_dir / f"{batch_index}.parquet"
        )
        case.start(
            store, stream_table(spark, str(landing_dir), schema)
        ).awaitTermination()
    assert row_counts_per_write(store.ensure_table(state)) == [5, 1]


def test_late_observation_merges_two_sessions(spark):
    spans = [(0, 20, 9), (1, 1, 1), (23, 23, 1), (26, 27, 2), (30.5, 30.5, 1)]
    rows = [
        ("히터", 1, at(first), at(last), n_rows, 5, 5) for first, last, n_rows in spans
    ]
    merged_df = products.merge_sessions(
        df_from_tuples(spark, products.SESSIONS.schema.toDDL(), rows)
    )
    assert collect_sorted(merged_df, "first_seen", "last_seen", "n_rows") == [
        (at(0), at(27), 13),
        (at(30.5), at(30.5), 1),
    ]
