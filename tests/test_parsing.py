"""Tests for parsing watch lists and response bodies. The malformed documents are synthetic."""

from __future__ import annotations

import json

from pricetide import schemas
from pricetide.operators import catalog, quarantine, responses
from tests.support import at, df_from_dicts, item, make_response, collect_sorted


def lists(spark, column: str, documents):
    return df_from_dicts(
        spark,
        schemas.WATCH_LIST,
        ({"list_id": n, column: text} for n, text in enumerate(documents)),
    )


def make_responses_df(spark, bodies):
    return df_from_dicts(
        spark,
        schemas.SEARCH_RESPONSE,
        (make_response(n, body=body) for n, body in enumerate(bodies)),
    )


def test_duplicate_group_keeps_first_position_and_last_keywords(spark):
    document = ' {"여름": ["x"], "겨울" :[null, "히터", "", "히터"], "빈": [], "없음": null,\n"여름": ["\\uc81c\\uc2b5\\uae30"]} '
    assert collect_sorted(
        catalog.keywords_from_groups(lists(spark, "groups_json", [document]))
    ) == [
        (0, 1, "제습기", "여름"),
        (0, 2, "히터", "겨울"),
        (0, 3, "", "겨울"),
        (0, 4, "히터", "겨울"),
    ]


def test_duplicate_keyword_keeps_first_position_and_last_type(spark):
    watch_lists = lists(spark, "map_json", ['{"Fan": "a", "fan": "b", "Fan": null}'])
    assert collect_sorted(catalog.keywords_from_map(watch_lists)) == [
        (0, 1, "Fan", None),
        (0, 2, "fan", "b"),
    ]


def test_invalid_settings_yield_no_keywords_and_are_reported(spark):
    malformed = [
        "",
        "[]",
        '{"a": "b"',
        '{"a": "b"} x',
        "{'a': 'b'}",
        '{"a": "b",}',
        '{"a": ["b"]}',
        '{"a": "\\u12"}',
    ]
    watch_lists = lists(spark, "map_json", [*malformed, None, "{}"])
    assert catalog.keywords_from_map(watch_lists).isEmpty()
    problems = collect_sorted(
        catalog.unreadable_settings(watch_lists, "map_json"), "list_id", "problem"
    )
    assert problems == list(enumerate(["malformed"] * len(malformed) + ["missing"]))


def test_large_watch_list_is_fully_parsed(spark):
    document = json.dumps(
        {"여름": [f"제습기 {n}" for n in range(50_000)], "겨울": ["히" * 50_000]}
    )
    assert (
        catalog.keywords_from_groups(lists(spark, "groups_json", [document])).count()
        == 50_001
    )


def test_body_must_be_single_complete_json_object(spark):
    valid_bodies = [
        "{}",
        ' {"items": null}\n',
        '{"items": "x"}',
        '{"items": {"title": "x"}}',
        '{"items": "[{}]"}',
        '{"flaw": 1}',
    ]
    invalid_bodies = [
        None,
        "",
        "null",
        "[{}]",
        "<html>",
        '{"items": [{}',
        "{} junk",
        "{}}",
        "{},{}",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    parsed_df = responses.parse_responses(
        make_responses_df(spark, valid_bodies + invalid_bodies)
    )
    assert collect_sorted(parsed_df.where("usable"), "response_id") == [
        (n,) for n in range(len(valid_bodies))
    ]
    assert responses.response_items(
        make_responses_df(spark, valid_bodies + invalid_bodies)
    ).isEmpty()


def test_item_positions_are_preserved_among_non_object_elements(spark):
    items = [
        7,
        {"title": " <b>é</b> ", "lprice": 1200, "Title": "no"},
        None,
        "{}",
        [{}],
        {},
    ]
    items_df = responses.response_items(
        make_responses_df(spark, [json.dumps({"items": items})])
    )
    assert collect_sorted(items_df, "item_pos", "title", "lprice") == [
        (2, " <b>é</b> ", "1200"),
        (6, None, None),
    ]


def test_item_values_are_preserved_verbatim_regardless_of_sibling_elements(spark):
    item_json = '{"lprice": 1200.0, "hprice":1.50, "productId":12345678.5, "brand":-0,"maker":1E3, "title":"a\\": 2.0,"'
    item_json += ', "x": 1, "x": 2}'
    documents = [
        f'{{"items": [{item_json}{siblings}]}}'
        for siblings in ("", ", 7", ', "\\u007b}", [1.0], true')
    ]
    items_df = responses.response_items(make_responses_df(spark, documents))
    fields = ["item_pos", "lprice", "hprice", "product_id", "brand", "maker", "title"]
    assert (
        collect_sorted(items_df, *fields)
        == [(1, "1200.0", "1.50", "12345678.5", "-0", "1E3", 'a": 2.0,')] * 3
    )


def test_rejects_json_wrapper_injection_and_malformed_numbers(spark):
    valid_body = '{"items":[{"productId":"1"}]}'
    injection_bodies = [
        f'{valid_body}],"complete":true}} junk',
        f'{valid_body}],"x":[{{}}',
        f'{{}}],"documents":[{{}},{valid_body}',
    ]
    bad_number_bodies = [
        '{"a": 1.0, 2: 3}',
        '{"a": 01.5}',
        '{"a": 1.}',
        '{"a": 1.5.5}',
        '{"a": 1.5 2}',
    ]
    assert (
        collect_sorted(
            responses.parse_responses(
                make_responses_df(spark, injection_bodies + bad_number_bodies)
            ).where("usable")
        )
        == []
    )


def test_top_items_uses_latest_usable_response_even_if_empty(spark):
    page = [item(str(n)) for n in range(5)]
    raw_responses = [
        make_response(1, page, keyword="a"),
        make_response(2, [], keyword="a"),
        make_response(3, page, keyword="b"),
        make_response(4, keyword="b", body="<html>", fetched_at=at(5)),
    ]
    top_items_df = responses.top_items(
        df_from_dicts(spark, schemas.SEARCH_RESPONSE, raw_responses), n=2
    )
    assert collect_sorted(top_items_df, "keyword", "item_pos", "product_id") == [
        ("b", 1, "0"),
        ("b", 2, "1"),
    ]


def test_each_item_is_accepted_or_quarantined_exactly_once(spark):
    page = [
        item("1"),
        item(" ", "x"),
        item("3", "1,200", hprice="x"),
        item("4", None, hprice="12.5"),
        item("05", ""),
    ]
    raw_responses = [
        make_response(1, page),
        make_response(1, page),
        make_response(2, page, status=None),
        make_response(3, body="{"),
    ]
    validated_df = quarantine.quarantine_rows(
        df_from_dicts(spark, schemas.SEARCH_RESPONSE, raw_responses)
    )
    assert collect_sorted(
        quarantine.valid_items(validated_df), "response_id", "item_pos"
    ) == [(1, 1), (1, 5)]
    assert collect_sorted(
        quarantine.get_rejected_rows(validated_df),
        "response_id",
        "item_pos",
        "reason",
        "bad_value",
    ) == [
        (1, 2, "bad_product_id", " "),
        (1, 3, "bad_lprice", "1,200"),
        (1, 4, "bad_hprice", "12.5"),
        (2, 0, "failed_request", None),
        (3, 0, "bad_body", None),
    ]
