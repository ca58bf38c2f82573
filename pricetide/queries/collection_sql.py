"""DuckDB reference SQL for the results of the `collection` queries."""

_SPACE = r"[ \t\n\r\f\v]*"


def is_blank_sql(text: str) -> str:
    """Return SQL that checks whether `text` is null, empty or only whitespace."""
    return f"({text} IS NULL OR regexp_full_match({text}, '{_SPACE}'))"


def number(text: str) -> str:
    """Return SQL that parses `text` as an integer, yielding null if it is invalid."""
    return f"TRY_CAST(regexp_extract({text}, '^{_SPACE}([+-]?[0-9]{{1,18}}){_SPACE}$', 1) AS BIGINT)"


def parse_amount_sql(text: str) -> str:
    """Return SQL that parses `text` like `number`, but treats blank text as 0."""
    return f"(CASE WHEN {is_blank_sql(text)} THEN 0 ELSE {number(text)} END)"


def _json_members_sql(setting: str, allowed_type: str) -> str:
    return f"""
    WITH members AS (
        SELECT list_id, m.key AS name, m.value, m.type, m.id AS place
        FROM (SELECT list_id, CASE WHEN json_valid({setting}) THEN {setting} END AS doc FROM watch_lists),
             json_each(CASE WHEN json_type(doc) = 'OBJECT' THEN doc END) m
    )
    SELECT list_id, name, min(place) AS place, arg_max_null(value, place) AS value
    FROM members
    WHERE list_id NOT IN (SELECT list_id FROM members WHERE type NOT IN ('NULL', '{allowed_type}'))
    GROUP BY list_id, name
    """


KEYWORDS_FROM_GROUPS = f"""
SELECT list_id, CAST(row_number() OVER (PARTITION BY list_id ORDER BY place, e.id) AS INT) AS keyword_pos,
       e.value ->> '$' AS keyword, name AS keyword_type
FROM ({_json_members_sql("groups_json", "ARRAY")}) g, json_each(g.value) e
WHERE e.type <> 'NULL'
"""

KEYWORDS_FROM_MAP = f"""
SELECT list_id, CAST(row_number() OVER (PARTITION BY list_id ORDER BY place) AS INT) AS keyword_pos,
       name AS keyword, value ->> '$' AS keyword_type
FROM ({_json_members_sql("map_json", "VARCHAR")})
"""

CLASSIFY_KEYWORDS = f"""
WITH types AS (
    SELECT * FROM ({KEYWORDS_FROM_GROUPS})
    QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY list_id, keyword_pos) = 1
)
SELECT id, o.keyword, o.keyword_type AS stored_type, coalesce(t.keyword_type, '기타') AS keyword_type,
       o.keyword_type IS DISTINCT FROM coalesce(t.keyword_type, '기타') AS changed
FROM price_observations o LEFT JOIN types t ON o.keyword = t.keyword
"""

SEARCH_WITH_RETRIES = """
WITH answers AS (
    SELECT * FROM search_responses
    QUALIFY row_number() OVER (PARTITION BY run_id, keyword, attempt ORDER BY response_id) = 1
), requests AS (
    SELECT run_id, keyword, coalesce(min(attempt) FILTER (status = 200 AND attempt BETWEEN 1 AND 3), 3) AS tries
    FROM answers GROUP BY run_id, keyword
)
SELECT r.run_id, r.keyword, tries, CASE WHEN status = 200 THEN 'ok' ELSE 'skipped' END AS outcome,
       response_id, status, fetched_at, body
FROM requests r
LEFT JOIN answers a ON a.run_id = r.run_id AND a.keyword IS NOT DISTINCT FROM r.keyword AND a.attempt = r.tries
"""

PARSED_RESPONSES = """
SELECT * EXCLUDE (valid), CASE WHEN json_type(valid) = 'OBJECT' THEN valid END AS doc
FROM (SELECT DISTINCT *, CASE WHEN status = 200 AND json_valid(body) THEN body END AS valid FROM search_responses)
"""

RESPONSE_ITEMS = f"""
SELECT response_id, CAST(place AS INT) AS item_pos, run_id, list_id, run_at, keyword, fetched_at,
       item ->> 'title' AS title, item ->> 'link' AS link, item ->> 'image' AS image,
       item ->> 'lprice' AS lprice, item ->> 'hprice' AS hprice, item ->> 'mallName' AS mall_name,
       item ->> 'productId' AS product_id, item ->> 'productType' AS product_type,
       item ->> 'brand' AS brand, item ->> 'maker' AS maker,
       item ->> 'category1' AS category1, item ->> 'category2' AS category2,
       item ->> 'category3' AS category3, item ->> 'category4' AS category4
FROM (
    SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (SELECT * EXCLUDE (body, doc), json_extract(doc, '$.items[*]') AS items FROM ({PARSED_RESPONSES}))
)
WHERE json_type(item) = 'OBJECT'
"""

TOP_ITEMS = f"""
SELECT keyword, item_pos, response_id, fetched_at, product_id, title, lprice, mall_name
FROM ({RESPONSE_ITEMS})
WHERE item_pos <= 100 AND response_id IN (
    SELECT response_id FROM ({PARSED_RESPONSES}) WHERE doc IS NOT NULL AND keyword IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY fetched_at DESC, response_id DESC) = 1
)
"""

QUARANTINE_ITEMS = f"""
SELECT response_id, item_pos, run_id, keyword, reason,
       CASE reason WHEN 'bad_product_id' THEN product_id WHEN 'bad_lprice' THEN lprice ELSE hprice END AS bad_value
FROM (
    SELECT *, CASE WHEN {number("product_id")} IS NULL THEN 'bad_product_id'
                   WHEN {parse_amount_sql("lprice")} IS NULL THEN 'bad_lprice'
                   WHEN {parse_amount_sql("hprice")} IS NULL THEN 'bad_hprice' END AS reason
    FROM ({RESPONSE_ITEMS})
)
WHERE reason IS NOT NULL
UNION ALL
SELECT response_id, 0, run_id, keyword, CASE WHEN status = 200 THEN 'bad_body' ELSE 'failed_request' END, NULL
FROM ({PARSED_RESPONSES}) WHERE doc IS NULL
"""


def _priced_items_sql(catalog_sql: str, unlisted: str = "NULL") -> str:
    return f"""
    SELECT i.* REPLACE ({parse_amount_sql("lprice")} AS lprice, {parse_amount_sql("hprice")} AS hprice),
           CASE WHEN c.keyword IS NULL THEN {unlisted} ELSE c.keyword_type END AS keyword_type
    FROM ({RESPONSE_ITEMS}) i
    LEFT JOIN (
        SELECT * FROM ({catalog_sql}) QUALIFY row_number() OVER (PARTITION BY list_id, keyword ORDER BY keyword_pos) = 1
    ) c ON c.list_id = i.list_id AND c.keyword = i.keyword
    WHERE {parse_amount_sql("i.lprice")} IS NOT NULL AND {parse_amount_sql("i.hprice")} IS NOT NULL
    """


OFFER_COLUMNS = "dt, keyword_type, keyword, brand, category1, category2, category3, category4, hprice, image, link, lprice, maker"
OBSERVATION_COLUMNS = f"id, {OFFER_COLUMNS}, mall_name, product_id, product_type, title"

OFFERS_OF_ALL_RUNS = f"""
SELECT run_id, list_id, response_id, item_pos, {OFFER_COLUMNS}, mall_name AS mallname, product_id AS productid,
       producttype, title
FROM (
    SELECT *, date_trunc('millisecond', fetched_at) AS dt, TRY_CAST({number("product_type")} AS INT) AS producttype
    FROM ({_priced_items_sql(KEYWORDS_FROM_MAP)})
)
WHERE product_type IS NULL OR producttype IS NOT NULL
"""

STAGING_LOAD = f"""
SELECT * EXCLUDE (run_id) FROM ({OFFERS_OF_ALL_RUNS}) QUALIFY run_id = max(run_id) OVER (PARTITION BY list_id)
"""


def observations(
    dt: str,
    catalog_sql: str = KEYWORDS_FROM_GROUPS,
    unlisted: str = "NULL",
    id_format: str = "%Y-%m-%d_%H",
    product: str = number("i.product_id"),
) -> str:
    """Return SQL that converts each valid item to an observation. `dt` is an expression over `PARSED_RESPONSES`."""
    return f"""
    SELECT i.* REPLACE ({product} AS product_id), dt, i.product_id || '_' || strftime(dt, '{id_format}') AS id
    FROM ({_priced_items_sql(catalog_sql, unlisted)}) i
    JOIN (SELECT response_id, {dt} AS dt FROM ({PARSED_RESPONSES})) USING (response_id)
    WHERE i.product_id IS NOT NULL AND {product} IS NOT NULL AND dt IS NOT NULL
    """


def _latest_valid_run_sql(rows: str, columns: str = OBSERVATION_COLUMNS) -> str:
    return f"""
    WITH offered AS ({rows})
    SELECT {columns} FROM offered
    WHERE run_id NOT IN (SELECT run_id FROM offered GROUP BY run_id, id HAVING count(*) > 1)
      AND run_id NOT IN (SELECT run_id FROM ({PARSED_RESPONSES}) GROUP BY run_id, keyword HAVING count(doc) = 0)
    QUALIFY run_id = max(run_id) OVER (PARTITION BY id)
    """


def _first_item_per_id_sql(rows: str, columns: str = OBSERVATION_COLUMNS) -> str:
    return f"""
    SELECT {columns} FROM ({rows})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY response_id, item_pos) = 1
    """


_SERVICE_TIME = r"""date_trunc('minute', try_strptime(
    regexp_extract(doc ->> 'lastBuildDate', '^\w+, (\d\d? \w+ \d{4} \d\d:\d\d:\d\d) ', 1), '%d %b %Y %H:%M:%S'
))"""
_BY_UTC_HOUR = observations("run_at", product=parse_amount_sql("i.product_id"))
_BY_SERVICE_TIME = observations(_SERVICE_TIME, unlisted="'기타'")
_BY_MINUTE = observations(
    "date_trunc('minute', min(fetched_at) OVER (PARTITION BY run_id))",
    KEYWORDS_FROM_MAP,
    unlisted="'알수없음'",
    id_format="%Y-%m-%d_%H-%M",
)

INGEST_UTC_HOURLY = _latest_valid_run_sql(_BY_UTC_HOUR)

INGEST_SEOUL_HOURLY = _latest_valid_run_sql(
    observations("run_at + INTERVAL 9 HOUR", product=parse_amount_sql("i.product_id"))
)

REFUSED_RUNS = f"""
SELECT run_id, 'repeated_id' AS reason, id AS detail FROM ({_BY_UTC_HOUR}) GROUP BY run_id, id HAVING count(*) > 1
UNION ALL
SELECT run_id, 'unanswered_keyword', keyword FROM ({PARSED_RESPONSES}) GROUP BY run_id, keyword HAVING count(doc) = 0
"""

INGEST_BY_MINUTE = _first_item_per_id_sql(_BY_MINUTE)

INGEST_BY_RESPONSE_TIME = _first_item_per_id_sql(_BY_SERVICE_TIME)

POLL_WATCH_LISTS = f"""
WITH asked AS MATERIALIZED (
    SELECT run_id, list_id, keyword, keyword_type, response_id, status, doc
    FROM (SELECT DISTINCT run_id, list_id FROM search_responses) JOIN ({KEYWORDS_FROM_MAP}) USING (list_id)
    LEFT JOIN (
        FROM ({PARSED_RESPONSES}) WHERE attempt = 1
        QUALIFY response_id = min(response_id) OVER (PARTITION BY run_id, list_id, keyword)
    ) USING (run_id, list_id, keyword)
),
polled AS MATERIALIZED ({RESPONSE_ITEMS}),
bad AS MATERIALIZED (FROM ({QUARANTINE_ITEMS}) WHERE item_pos > 0),
won AS MATERIALIZED ({_first_item_per_id_sql(f"FROM ({_BY_MINUTE}) SEMI JOIN asked USING (response_id)", "response_id")})
SELECT run_id, list_id, keyword, keyword_type,
       CASE WHEN status IS NULL THEN 'error' WHEN status <> 200 THEN 'failed_request'
            WHEN doc IS NULL THEN 'bad_body' ELSE 'ok' END AS outcome,
       (SELECT count(*) FROM polled WHERE response_id = asked.response_id) AS n_items,
       (SELECT count(*) FROM bad WHERE response_id = asked.response_id) AS n_bad,
       (SELECT count(*) FROM won WHERE response_id = asked.response_id) AS n_stored
FROM asked
"""


def _item_outcomes_sql(
    collector: str,
    is_invalid: str,
    stored_sql: str,
    extra_when: str = "WHEN false THEN ''",
) -> str:
    return f"""
    SELECT '{collector}' AS collector, run_id, CASE
        WHEN item_pos IS NULL THEN NULL
        WHEN {is_invalid} OR {parse_amount_sql("lprice")} IS NULL OR {parse_amount_sql("hprice")} IS NULL THEN 'bad'
        {extra_when} WHEN won THEN 'stored' ELSE 'superseded' END AS fate
    FROM polled LEFT JOIN (SELECT response_id, item_pos, true AS won FROM ({stored_sql})) USING (response_id, item_pos)
    """


_BAD_ID = f"{number('product_id')} IS NULL"
_BAD_TYPE = (
    f"product_type IS NOT NULL AND TRY_CAST({number('product_type')} AS INT) IS NULL"
)
_HOURLY_FATE = (
    f"product_id IS NULL OR {parse_amount_sql('product_id')} IS NULL",
    _latest_valid_run_sql(_BY_UTC_HOUR, "*"),
    "WHEN run_id IN (SELECT run_id FROM refused) THEN 'refused'",
)
_UNDATED = "WHEN undated THEN 'undated'"

SHARED_STORE_LEDGER = f"""
WITH refused AS MATERIALIZED ({REFUSED_RUNS}), polled AS MATERIALIZED (
    FROM (SELECT response_id, run_id, {_SERVICE_TIME} IS NULL AS undated FROM ({PARSED_RESPONSES}))
    LEFT JOIN ({RESPONSE_ITEMS}) USING (response_id, run_id)
)
SELECT collector, run_id, count(fate) AS n_items, count(*) FILTER (fate = 'bad') AS n_bad,
       count(*) FILTER (fate = 'undated') AS n_undated, count(*) FILTER (fate = 'refused') AS n_refused,
       count(*) FILTER (fate = 'stored') AS n_stored, count(*) FILTER (fate = 'superseded') AS n_superseded
FROM (
    {_item_outcomes_sql("staging_load", _BAD_TYPE, STAGING_LOAD)}
    UNION ALL {_item_outcomes_sql("ingest_utc_hourly", *_HOURLY_FATE)}
    UNION ALL {_item_outcomes_sql("ingest_seoul_hourly", *_HOURLY_FATE)}
    UNION ALL {_item_outcomes_sql("ingest_by_minute", _BAD_ID, _first_item_per_id_sql(_BY_MINUTE, "*"))}
    UNION ALL {_item_outcomes_sql("ingest_by_response_time", _BAD_ID, _first_item_per_id_sql(_BY_SERVICE_TIME, "*"), _UNDATED)}
)
GROUP BY collector, run_id
"""
