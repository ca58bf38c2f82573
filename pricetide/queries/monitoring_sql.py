"""DuckDB SQL equivalents of the `monitoring` queries. Alert queries omit the message payload."""

from pricetide.queries.collection_sql import (
    INGEST_BY_RESPONSE_TIME,
    INGEST_SEOUL_HOURLY,
    INGEST_UTC_HOURLY,
    OFFERS_OF_ALL_RUNS,
)
from pricetide.queries.storage_sql import REPLACE_BY_KEY

_DESCRIPTION_ORDER = (
    "title NULLS FIRST, link NULLS FIRST, keyword NULLS FIRST, keyword_type NULLS FIRST"
)


def mart_sql(history: str) -> str:
    """Return SQL that builds the price mart from the `history` query."""
    return f"""
    SELECT *, last_price - first_price AS price_diff,
           CASE WHEN first_price = 0 THEN 0
                ELSE round_even((last_price - first_price) / first_price * 100 * 100, 0) / 100 END AS price_diff_pct
    FROM (
        SELECT productid, regexp_replace(last(title ORDER BY seen, id), '<[^>]+>', '', 'g') AS title, max(seen) AS dt,
               last(link ORDER BY seen, id) AS link, last(keyword ORDER BY seen, id) AS keyword,
               last(keyword_type ORDER BY seen, id) AS keyword_type,
               first(lprice ORDER BY seen, id) AS first_price, min(seen) AS first_price_dt,
               last(lprice ORDER BY seen, id) AS last_price,
               min(lprice) AS min_price, first(seen ORDER BY lprice, seen DESC) AS min_price_dt,
               max(lprice) AS max_price, last(seen ORDER BY lprice, seen) AS max_price_dt,
               CAST(sum(lprice) // count(*) AS BIGINT) AS avg_price
        FROM (SELECT *, dt + INTERVAL 9 HOUR AS seen FROM ({history}))
        WHERE productid IS NOT NULL AND lprice IS NOT NULL
        GROUP BY productid HAVING count(DISTINCT lprice) > 1
    )
    """


def _price_drops_sql(mart: str) -> str:
    return f"""
    SELECT *, last_price - max_price AS max_drop, (last_price - max_price) / nullif(max_price, 0) * 100 AS max_drop_pct
    FROM ({mart}) WHERE last_price <= 0.8 * max_price OR last_price <= 0.8 * avg_price
    """


PRICE_MART = mart_sql("FROM offer_history")

PRICE_DROP_FIGURES = _price_drops_sql(PRICE_MART)

PRICE_DROP_FIGURES_AFTER_RESPONSES = _price_drops_sql(mart_sql(f"""
        FROM offer_history
        UNION ALL BY NAME
        SELECT *, (SELECT coalesce(max(id), 0) FROM offer_history)
                  + row_number() OVER (ORDER BY response_id, item_pos) AS id
        FROM ({OFFERS_OF_ALL_RUNS})
        """))

CHANGED_PRICE_HISTORY = """
SELECT * FROM offer_history
WHERE productid IS NOT NULL
QUALIFY min(lprice) OVER (PARTITION BY productid) <> max(lprice) OVER (PARTITION BY productid)
"""

_A_DAY_AGO = "(SELECT max(dt) - INTERVAL 24 HOUR FROM offer_history)"

MART_UPSERT = f"""
WITH older AS ({mart_sql(f"FROM offer_history WHERE dt <= {_A_DAY_AGO}")}),
     newer AS ({mart_sql(f"FROM offer_history WHERE dt > {_A_DAY_AGO}")})
SELECT *, CASE WHEN productid IN (SELECT productid FROM older) THEN 'updated' ELSE 'inserted' END AS action FROM newer
UNION ALL
SELECT *, 'kept' FROM older WHERE productid NOT IN (SELECT productid FROM newer)
"""

PRICE_MART_CHANGE_FEED = """
WITH loaded AS (
    SELECT *, CAST(inserted_at AS DATE) AS load_day FROM offer_history
    WHERE productid IS NOT NULL AND lprice IS NOT NULL
)
SELECT d.productid, d.load_day,
       CASE WHEN d.load_day = min(d.load_day) OVER (PARTITION BY d.productid) THEN 'insert' ELSE 'update' END AS action,
       count(*) AS n_rows, first(lprice ORDER BY dt, id) AS first_price, last(lprice ORDER BY dt, id) AS last_price,
       min(lprice) AS min_price, max(lprice) AS max_price, CAST(sum(lprice) // count(*) AS BIGINT) AS avg_price
FROM (SELECT DISTINCT productid, load_day FROM loaded) d
JOIN loaded l ON l.productid = d.productid AND l.load_day <= d.load_day
GROUP BY d.productid, d.load_day HAVING count(DISTINCT lprice) > 1
"""


def price_changes_sql(observations: str) -> str:
    """Return SQL that selects rows of the `observations` query with a defined price change rate."""
    return f"""
    SELECT id, product_id, dt, lprice, lag(lprice) OVER (PARTITION BY product_id ORDER BY dt, id) AS prev_lprice
    FROM ({observations}) WHERE product_id IS NOT NULL
    QUALIFY lprice IS NOT NULL AND prev_lprice IS NOT NULL AND NOT (lprice = 0 AND prev_lprice = 0)
    """


PRICE_CHANGE_RATES = f"""
SELECT *, change_rate * 100 AS change_pct FROM (
    SELECT *, CASE WHEN prev_lprice = 0 THEN sign(lprice) * CAST('inf' AS DOUBLE)
                   ELSE (lprice - prev_lprice) / prev_lprice END AS change_rate
    FROM ({price_changes_sql("FROM price_observations")})
)
"""

MOVING_AVERAGE = """
SELECT *, lprice < ma12 AS below_average FROM (
    SELECT id, product_id, dt, lprice, CASE WHEN count(lprice) OVER recent = 12 THEN avg(lprice) OVER recent END AS ma12
    FROM price_observations WHERE product_id IS NOT NULL
    WINDOW recent AS (PARTITION BY product_id ORDER BY dt, id ROWS 11 PRECEDING)
)
"""


def _buy_rule_sql(observations: str) -> str:
    return f"""
    WITH changes AS ({price_changes_sql(observations)}), windows AS (
        SELECT product_id, max(dt) AS dt, list(lprice ORDER BY dt, id) AS prices
        FROM changes WHERE dt > (SELECT max(dt) - INTERVAL 24 HOUR FROM changes)
        GROUP BY product_id HAVING count(*) >= 12
    )
    SELECT product_id, len(prices) AS n_points, dt, prices[1] AS first_price, prices[-1] AS last_price,
           list_min(prices) AS min_price, list_max(prices) AS max_price, list_avg(prices) AS avg_price,
           list_avg(prices[-12:]) AS moving_average, last_price - first_price AS price_diff,
           price_diff / nullif(first_price, 0) * 100 AS price_diff_pct,
           last_price < moving_average AS below_average, last_price <= 1.05 * min_price AS near_lowest,
           coalesce(price_diff_pct <= -5, false) AS has_fallen, below_average AND near_lowest AND has_fallen AS signals
    FROM windows
    """


def _signals_sql(observations: str, dedup_clause: str = "") -> str:
    return f"""
    WITH seen AS ({observations})
    SELECT product_id, title, dt, link, keyword, keyword_type, first_price, last_price, min_price, max_price,
           avg_price, price_diff, price_diff_pct
    FROM ({_buy_rule_sql("FROM seen")})
    JOIN (SELECT DISTINCT product_id, title, link, keyword, keyword_type FROM seen {dedup_clause}) USING (product_id)
    WHERE signals
    """


BUY_RULE_SCREEN = _buy_rule_sql("FROM price_observations")

BUY_SIGNALS = _signals_sql("FROM price_observations")

BUY_SIGNALS_ONE_PER_PRODUCT = _signals_sql(
    "FROM price_observations WHERE lprice > 0",
    "QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY dt DESC, id DESC) = 1",
)

RESPONSES_TO_BUY_SIGNALS = _signals_sql(f"""
    WITH fresh AS ({INGEST_UTC_HOURLY})
    FROM fresh UNION ALL FROM price_observations WHERE id NOT IN (SELECT id FROM fresh)
    """)

_UNTIL_AN_HOUR_AGO = "FROM price_observations WHERE dt <= (SELECT max(dt) - INTERVAL 1 HOUR FROM price_observations)"

SIGNAL_TABLE_REFRESH = f"""
SELECT DISTINCT coalesce(o.product_id, n.product_id) AS product_id,
       CASE WHEN o.product_id IS NULL THEN 'began' WHEN n.product_id IS NULL THEN 'ended' ELSE 'stayed' END AS change,
       o.last_price AS old_last_price, n.last_price AS new_last_price,
       o.price_diff_pct AS old_price_diff_pct, n.price_diff_pct AS new_price_diff_pct
FROM ({_signals_sql(_UNTIL_AN_HOUR_AGO)}) o FULL JOIN ({BUY_SIGNALS}) n ON o.product_id = n.product_id
"""

DIGEST_FIGURES = f"""
SELECT digest_no, CAST(count(*) AS INT) AS n_entries,
       min(product_id) AS first_product_id, max(product_id) AS last_product_id
FROM (
    SELECT product_id, (row_number() OVER (ORDER BY product_id, {_DESCRIPTION_ORDER}) + 19) // 20 AS digest_no
    FROM ({BUY_SIGNALS})
)
GROUP BY digest_no
"""

DISCOUNT_FIGURES = f"""
SELECT row_number() OVER (ORDER BY price_diff_pct, product_id, {_DESCRIPTION_ORDER}) AS alert_rank, *,
       first_price - last_price AS first_drop, first_drop / nullif(first_price, 0) * 100 AS first_drop_pct,
       max_price - last_price AS max_drop, max_drop / nullif(max_price, 0) * 100 AS max_drop_pct
FROM ({BUY_SIGNALS}) WHERE price_diff_pct <= -10
"""


def keyword_summary_sql(
    observations: str, snapshot_expr: str = "date_trunc('second', dt)"
) -> str:
    """Return SQL that aggregates prices from the `observations` query by keyword and snapshot."""
    return f"""
    SELECT {snapshot_expr} AS dt, keyword,
           CAST(sign(sum(lprice)) * ((2 * abs(sum(lprice)) + count(lprice)) // (2 * count(lprice))) AS BIGINT)
           AS avg_price,
           min(lprice) AS min_price, max(lprice) AS max_price
    FROM ({observations}) WHERE keyword IS NOT NULL GROUP BY 1, 2
    """


def keyword_anomalies_sql(summary: str, hours: int = 1) -> str:
    """Return SQL that adds anomaly flags to the rows of the `summary` query."""
    return f"""
    SELECT dt, keyword, avg_price, min_price, max_price, CASE WHEN move >= 0.05 THEN 1 ELSE 0 END AS anomal,
           move AS diff_pct
    FROM (
        SELECT *, max(avg_price) OVER exactly_before AS earlier,
               CASE WHEN earlier IS NULL THEN 0 WHEN earlier <> 0 THEN abs(avg_price - earlier) / earlier END AS move
        FROM ({summary})
        WINDOW exactly_before AS (
            PARTITION BY keyword ORDER BY dt
            RANGE BETWEEN INTERVAL {hours} HOUR PRECEDING AND INTERVAL {hours} HOUR PRECEDING
        )
    )
    """


KEYWORD_SUMMARY = keyword_summary_sql("FROM price_observations")

KEYWORD_ANOMALIES = keyword_anomalies_sql(KEYWORD_SUMMARY)

RESPONSES_TO_ANOMALIES = keyword_anomalies_sql(keyword_summary_sql(INGEST_SEOUL_HOURLY))

KEYWORD_TOTALS = f"""
FROM ({keyword_summary_sql(REPLACE_BY_KEY, "date_trunc('hour', dt)")}) JOIN (
    SELECT date_trunc('hour', dt) AS dt, keyword, TRY_CAST(sum(lprice) AS BIGINT) AS price_sum,
           count(lprice) AS n_prices, count(*) AS n_rows
    FROM ({REPLACE_BY_KEY}) GROUP BY 1, 2
) USING (dt, keyword)
"""

TWO_HOURLY_SUMMARY_MODELS = keyword_anomalies_sql(
    keyword_summary_sql(INGEST_BY_RESPONSE_TIME, "time_bucket(INTERVAL 2 HOUR, dt)"), 2
)

ANOMALIES_AFTER_CORRECTIONS = f"""
SELECT dt, keyword, n.avg_price, n.min_price, n.max_price, n.anomal, n.diff_pct,
       CASE WHEN o.anomal IS NULL THEN 'added' WHEN n.anomal IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.avg_price AS old_avg_price, o.anomal AS old_anomal
FROM ({KEYWORD_ANOMALIES}) o FULL JOIN ({keyword_anomalies_sql(keyword_summary_sql(REPLACE_BY_KEY))}) n USING (dt, keyword)
WHERE (o.avg_price, o.min_price, o.max_price, o.anomal, o.diff_pct)
      IS DISTINCT FROM (n.avg_price, n.min_price, n.max_price, n.anomal, n.diff_pct)
"""
