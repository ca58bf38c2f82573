"""Test the search service, chat webhook and database connectors without network access."""

from __future__ import annotations

import io
import json
import sqlite3
from pathlib import Path
from urllib.error import HTTPError
from uuid import uuid4

import pytest
from hypothesis import example
from hypothesis import strategies as st
from pricetide.plans import layouts, polling
from pricetide.queries import collection
from pricetide.sources import chat, search
from tests.support import START, at, collect_sorted, df_from_tuples


def make_flaky_transport(calls_dir: Path):
    """Return a fake transport that logs each call to a file, throttles "busy" once and always times out on "dead"."""

    def transport(parameters):
        keyword = parameters["query"]
        (calls_dir / f"{keyword}.{uuid4().hex}").write_text(json.dumps(parameters))
        if keyword == "dead":
            raise TimeoutError
        if keyword == "busy" and len(list(calls_dir.glob("busy.*"))) == 1:
            return 429, "{}"
        return 200, json.dumps(
            {"items": [{"productId": "1", "lprice": "500", "title": keyword}]}
        )

    return transport


def test_polling_retries_records_every_attempt_and_is_idempotent(
    spark, store, tmp_path
):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()
    catalog_df = df_from_tuples(
        spark,
        "list_id bigint, keyword_pos int, keyword string",
        [(7, 1, "fan"), (7, 2, "busy"), (7, 3, "fan"), (9, 1, "dead")],
    )
    service = search.LiveSearchService(make_flaky_transport(calls_dir), connections=2)
    for _ in range(2):
        outcomes_df = polling.poll(store, catalog_df, service, START, retry_pause=0)
        assert collect_sorted(
            outcomes_df, "run_id", "keyword", "tries", "outcome", "status"
        ) == [
            (1, "busy", 2, "ok", 200),
            (1, "fan", 1, "ok", 200),
            (2, "dead", 3, "skipped", None),
        ]
    landing_rows = collect_sorted(
        store.ensure_table(layouts.LANDING).read(), "response_id", "keyword"
    )
    assert [keyword for _, keyword in landing_rows] == [
        "fan",
        "busy",
        "busy",
        "dead",
        "dead",
        "dead",
    ]
    assert len(list(calls_dir.iterdir())) == 6
    request_parameters = json.loads(next(calls_dir.glob("fan.*")).read_text())
    assert request_parameters == {
        "query": "fan",
        "display": "100",
        "sort": "sim",
        "exclude": "used:cbshop:rental",
    }
    assert collect_sorted(
        polling.poll(store, catalog_df.where("list_id = 7"), service, at(1)), "run_id"
    ) == [(3,), (3,)]


def test_transport_errors_are_isolated_per_keyword(spark, store):
    def transport(parameters):
        if parameters["query"] == "broken":
            raise ValueError("no such thing")
        return ("fine", {}) if parameters["query"] == "garbled" else (200, "{}")

    keywords = [(1, 1, "fan"), (1, 2, "broken"), (1, 3, "garbled"), (1, 4, "heater")]
    catalog_df = df_from_tuples(
        spark, "list_id bigint, keyword_pos int, keyword string", keywords
    )
    outcomes_df = polling.poll(
        store,
        catalog_df,
        search.LiveSearchService(transport, connections=1),
        START,
        max_tries=1,
    )
    assert [
        outcome for _, outcome in collect_sorted(outcomes_df, "response_id", "outcome")
    ] == ["ok", "skipped", "skipped", "ok"]
    landing_df = store.ensure_table(layouts.LANDING).read()
    assert collect_sorted(landing_df.where("keyword = 'broken'"), "error") == [
        ("ValueError: no such thing",)
    ]


def test_replay_query_passes_search_options_to_injected_service(spark, rough_folder):
    echo_service = search.LiveSearchService(
        lambda parameters: (200, json.dumps(parameters))
    )
    for keyword, body in collect_sorted(
        collection.search_with_retries(spark, rough_folder, echo_service),
        "keyword",
        "body",
    ):
        assert json.loads(body) == {"query": keyword or "", **search.SEARCH_OPTIONS}


def test_http_search_returns_http_errors_as_responses(monkeypatch):
    sent_requests = []

    def throttled_urlopen(request, timeout):
        sent_requests.append(request)
        raise HTTPError(
            request.full_url, 429, "slow down", {}, io.BytesIO("나중에".encode())
        )

    monkeypatch.setattr(search, "urlopen", throttled_urlopen)
    # The API key is a dummy value.
    transport = search.HttpSearch(
        "https://search.example/shop", {"Api-key": "not-a-key"}
    )
    assert transport({"query": "a&b"}) == (429, "나중에")
    assert (sent_requests[0].full_url, sent_requests[0].get_header("Api-key")) == (
        "https://search.example/shop?query=a%26b",
        "not-a-key",
    )
    assert "not-a-key" not in repr(transport)


def test_webhook_posts_json(monkeypatch):
    sent_requests = []
    monkeypatch.setattr(
        chat,
        "urlopen",
        lambda request, timeout: sent_requests.append(request) or io.BytesIO(),
    )
    chat.WebhookTransport("https://chat.example/hook")('{"text":"히터"}')
    assert (sent_requests[0].get_method(), json.loads(sent_requests[0].data)) == (
        "POST",
        {"text": "히터"},
    )


NULLABLE_LONGS = (
    st.none() | st.integers(-2, 40) | st.integers(-(2**63), 2**63 - 1) | st.just(7)
)
