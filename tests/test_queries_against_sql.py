"""Compare every query that has a SQL equivalent against that SQL on dirty, sample and empty input."""

from __future__ import annotations

from functools import partial

import pytest

from pricetide import queries
from pricetide.queries import (
    analysis_sql,
    collection_sql,
    matching_sql,
    monitoring_sql,
    storage_sql,
    streams_sql,
)
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_matches_sql,
    run_checks_concurrently,
    write_inputs,
)

QUERIES = queries.get_query_registry()
DECLARED_SQL = {
    name: getattr(module, name.upper())
    for module in (
        analysis_sql,
        collection_sql,
        matching_sql,
        monitoring_sql,
        storage_sql,
        streams_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}
ALERT_METRICS_SQL = {
    "price_drop_alerts": monitoring_sql.PRICE_DROP_FIGURES,
    "responses_to_drop_alerts": monitoring_sql.PRICE_DROP_FIGURES_AFTER_RESPONSES,
    "discount_alerts": monitoring_sql.DISCOUNT_FIGURES,
    "buy_signal_digest": monitoring_sql.DIGEST_FIGURES,
}
REFERENCE_SQL = DECLARED_SQL | ALERT_METRICS_SQL


def checked_size(spark, folder: str, name: str) -> int:
    """Run the query, assert that it matches its reference SQL (if any) and return the row count."""
    result = QUERIES[name](spark, folder)
    return (
        assert_matches_sql(result.drop("message"), folder, REFERENCE_SQL[name])
        if name in REFERENCE_SQL
        else result.count()
    )


@pytest.fixture(scope="module")
def on_rough_input(request, spark, rough_folder):
    session = spark.newSession()
    for setting, value in LARGE_INPUT_SETTINGS.items():
        session.conf.set(setting, value)
    yield from run_checks_concurrently(
        request, partial(checked_size, session, rough_folder)
    )


@pytest.fixture(scope="module")
def on_sample_data(request, spark, data_dir):
    yield from run_checks_concurrently(
        request, partial(checked_size, spark, str(data_dir / "sf0.01"))
    )


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    yield from run_checks_concurrently(
        request,
        partial(checked_size, spark, write_inputs(tmp_path_factory.mktemp("empty"))),
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_sql_on_dirty_input_with_large_input_plans(on_rough_input, name):
    assert on_rough_input[name].result() > 0


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_sql_on_sample_data(on_sample_data, name):
    assert on_sample_data[name].result() > 0


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(on_empty_tables, name):
    assert on_empty_tables[name].result() == {
        "observation_checks": 8,
        "stages_on_stored_tables": 5,
    }.get(name, 0)
