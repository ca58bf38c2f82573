"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetide import schemas
from pricetide.plans import layouts
from pricetide.scaling.joins import BROADCAST_THRESHOLD_KEY
from pricetide.scaling.series import MIN_CHUNK_ROWS_SETTING
from pricetide.sources.files import FileSystem
from pricetide.sources.tables import Store, Table

START = datetime(2025, 6, 9)

# Force the large-input code paths on small inputs: split groups into chunks and disable broadcast joins.
LARGE_INPUT_SETTINGS = {MIN_CHUNK_ROWS_SETTING: "1", BROADCAST_THRESHOLD_KEY: "-1"}

_DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "string": "VARCHAR",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from rows, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def df_from_dicts(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def df_from_tuples(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return df_from_dicts(spark, schema, (dict(zip(schema.names, row)) for row in rows))


def write_inputs(input_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in schemas.INPUTS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())),
            input_dir / f"{name}.parquet",
        )
    return str(input_dir)


def make_offers(
    product_id: str, prices: Sequence[int | None], first_id: int = 1, **more
) -> list[dict]:
    """Build hourly warehouse rows beginning at `START`."""
    return [
        {
            "id": first_id + hour,
            "productid": product_id,
            "dt": at(hour),
            "inserted_at": at(hour),
            "lprice": price,
            **more,
        }
        for hour, price in enumerate(prices)
    ]


def observed(
    product_id: int, prices: Sequence[int | None], last_hour: int = 48, **more
) -> list[dict]:
    """Build hourly observations ending at `last_hour`."""
    return [
        {
            "id": f"{product_id}_{hour:04d}",
            "product_id": product_id,
            "dt": at(hour),
            "lprice": price,
            **more,
        }
        for hour, price in enumerate(prices, last_hour - len(prices) + 1)
    ]


def make_response(response_id: int, items: Sequence[Mapping] = (), **more) -> dict:
    body = json.dumps(
        {"lastBuildDate": "Mon, 09 Jun 2025 09:05:33 +0900", "items": list(items)}
    )
    request = {
        "run_id": 1,
        "list_id": 1,
        "run_at": START,
        "keyword": "제습기",
        "attempt": 1,
    }
    return {
        "response_id": response_id,
        **request,
        "status": 200,
        "fetched_at": at(0.1),
        "body": body,
        **more,
    }


def item(product_id: str | None, lprice: str | None = "1000", **more) -> dict:
    return {"productId": product_id, "lprice": lprice, **more}


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def row_counts_per_write(table: Table) -> list[int]:
    """Return the Parquet row count of each committed write, oldest first."""
    write_dirs = sorted(
        (marker.parent for marker in Path(table.path).rglob("_SUCCESS")),
        key=lambda write_dir: write_dir.name,
    )
    return [
        sum(pq.read_metadata(file).num_rows for file in write_dir.rglob("*.parquet"))
        for write_dir in write_dirs
    ]


def run_with_injected_failures(
    monkeypatch: pytest.MonkeyPatch,
    job: Callable,
    before_marker: bool = False,
    most: int = 20,
    run_to_completion: bool = True,
) -> int:
    """Retry a job with injected failures, letting one more write commit per attempt, and return the failure count.

    Each failure is raised right after that commit. With `before_marker`, it is instead raised during the next write,
    after its data files are written but before its `_SUCCESS` marker. Up to `most` failures are injected.
    """
    original_write_text = FileSystem.write_text

    def failing_write_text(fs: FileSystem, path: str, text: str) -> None:
        is_marker = path.endswith("/_SUCCESS")
        if is_marker and next(marker_counter):
            raise InterruptedError("power cut")
        original_write_text(fs, path, text)
        if is_marker and not before_marker:
            raise InterruptedError("power cut")

    for n_failures in range(most):
        marker_counter = count(before_marker and not n_failures)
        try:
            with monkeypatch.context() as patch:
                patch.setattr(FileSystem, "write_text", failing_write_text)
                job()
            return n_failures
        except Exception as error:
            assert "power cut" in str(error), error
    if run_to_completion:
        job()
    return most


def delete_obsolete_files(store: Store) -> dict[Path, int]:
    """Delete the files that maintenance marked obsolete in a test's store, and return their byte sizes by path."""
    report = collect_sorted(
        store.ensure_table(layouts.OBSOLETE_FILES).read(), "path", "n_bytes"
    )
    file_sizes = {Path(path.removeprefix("file:")): n_bytes for path, n_bytes in report}
    for file in file_sizes:
        assert file.is_relative_to(store.root)
        file.unlink()
    return file_sizes


def count_jobs(spark: SparkSession, action: Callable) -> int:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def run_sql(input_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over a directory of input tables and return its schema and sorted rows."""
    with duckdb.connect() as connection:
        for name in schemas.INPUTS:
            path = Path(input_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        columns = [
            (name, data_type)
            for name, data_type, *_ in connection.sql(f"DESCRIBE {sql}").fetchall()
        ]
        return columns, _sort_rows(connection.sql(sql).fetchall())


def assert_matches_sql(result_df: DataFrame, input_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match the DuckDB query result, and return the row count."""
    columns, expected = run_sql(input_dir, sql)
    assert [
        (name, _DUCKDB_TYPES[data_type]) for name, data_type in result_df.dtypes
    ] == columns
    assert_same_rows(collect_sorted(result_df), expected)
    return len(expected)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of a small graph."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Run `check(name)` concurrently for every selected test that uses the calling module-scoped fixture.

    Planning and scheduling dominate query time on small inputs, so this makes the suite several times faster.
    """
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {name: pool.submit(check, name) for name in dict.fromkeys(names)}
    pool.shutdown(cancel_futures=True)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_operators_after_scans(plan: str, column: str) -> list[list[str]]:
    """Return the downstream operators, in execution order, of each FileScan that reads `column`."""
    operator_chains, ancestors = [], []
    for line in plan.splitlines():
        if node_match := re.match(r"([ :+-]*)(?:\*\(\d+\) )?(\w+)", line):
            ancestors = [
                (depth, name) for depth, name in ancestors if depth < len(node_match[1])
            ]
            if node_match[2] == "FileScan" and re.search(rf"\b{column}#", line):
                operator_chains.append([name for _, name in reversed(ancestors)])
            ancestors.append((len(node_match[1]), node_match[2]))
    return operator_chains


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (
                value is not None,
                float(f"{value:.6g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (float, int)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=2e-9)
    return got == wanted
