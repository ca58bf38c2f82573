from __future__ import annotations

import json

import pytest

from pricetide import cli, queries
from pricetide.plans import layouts, stages
from pricetide.sources.files import input_path
from tests.support import at, item, observed, make_offers, collect_sorted, write_inputs


def test_list_prints_every_query_with_description(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == queries.get_query_registry().keys()


def test_query_writes_result(spark, rough_folder, tmp_path):
    output_path = str(tmp_path / "checks")
    assert (
        cli.main(
            [
                "query",
                "observation_checks",
                "--input",
                rough_folder,
                "--output",
                output_path,
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 8


def test_job_fails_without_prior_poll(spark, store):
    with pytest.raises(LookupError, match="no poll"):
        cli.main(
            [
                "job",
                "anomalies",
                "--store",
                store.root,
                "--watch-lists",
                "lists",
                "--run-at",
                "2025-06-09",
            ],
            spark,
        )


def test_price_drop_between_polls_triggers_alert(spark, store, tmp_path, monkeypatch):
    input_dir = write_inputs(
        tmp_path, watch_lists=[{"list_id": 1, "map_json": '{"히터": "겨울"}'}]
    )
    for run_at, price in (
        ("2025-06-09T00:00", "1000"),
        ("2025-06-09T10:00+09:00", "700"),
    ):
        body = json.dumps({"items": [item("42", price)]})
        monkeypatch.setattr(
            cli,
            "HttpSearch",
            lambda url, headers, body=body: lambda parameters: (200, body),
        )
        common_args = [
            "--store",
            store.root,
            "--watch-lists",
            input_path(input_dir, "watch_lists"),
            "--run-at",
            run_at,
        ]
        service_args = [
            "--url",
            "https://search.example",
            "--setting",
            "map_json",
            "--pause",
            "0",
        ]
        assert cli.main(["poll", *service_args, *common_args], spark) == 0
        assert cli.main(["job", "drop-alerts", *common_args], spark) == 0
    assert collect_sorted(
        store.ensure_table(layouts.WAREHOUSE).read(), "id", "keyword_type", "lprice"
    ) == [(1, "겨울", 1000), (2, "겨울", 700)]
    assert collect_sorted(
        store.ensure_table(layouts.OUTBOX).read(), "run_at", "rule", "alert_key"
    ) == [(at(1), "price_drop", "42")]


@pytest.fixture(scope="module")
def histories(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("histories"),
        offer_history=make_offers("a", [1000, 700]) + make_offers("b", [5, 6], 3),
        price_observations=observed(1, [1000] * 12 + [800], keyword="히터"),
    )


def stage(spark, store, name: str, *extra_args: str) -> int:
    return cli.main(
        ["stage", name, "--store", store.root, "--run-at", "2025-06-12", *extra_args],
        spark,
    )


def test_stages_require_only_stored_tables(spark, histories):
    assert collect_sorted(
        queries.get_query_registry()["stages_on_stored_tables"](spark, histories)
    ) == [
        ("discounts", "discount_alerts", 1, None, None),
        ("keyword_models", "keyword_anomalies", 13, 1, at(48)),
        ("keyword_models", "keyword_summary", 13, 12_800, at(48)),
        ("mart", "price_drop_alerts", 1, None, None),
        ("mart", "price_mart", 2, 706, at(10)),
    ]


def test_stages_are_idempotent(spark, store, histories):
    control_totals = []
    for _ in range(2):
        assert (
            stage(
                spark,
                store,
                "keyword-models",
                "--history",
                input_path(histories, "price_observations"),
            )
            == 0
        )
        assert (
            stage(
                spark,
                store,
                "mart",
                "--history",
                input_path(histories, "offer_history"),
            )
            == 0
        )
        control_totals.append(collect_sorted(stages.compute_control_totals(store)))
    assert control_totals[0] == control_totals[1]
