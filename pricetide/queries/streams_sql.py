"""DuckDB SQL equivalents of the `streams` queries, computing each final table from the full input."""

from pricetide.queries.collection_sql import OBSERVATION_COLUMNS, observations
from pricetide.queries.monitoring_sql import (
    BUY_SIGNALS,
    PRICE_MART,
    keyword_anomalies_sql,
    keyword_summary_sql,
)

STREAM_PRICE_MART = PRICE_MART

STREAM_BUY_SIGNALS = BUY_SIGNALS

STREAM_KEYWORD_ANOMALIES = keyword_anomalies_sql(
    keyword_summary_sql("FROM price_observations", "date_trunc('hour', dt)")
)

STREAM_INGEST = f"""
SELECT {OBSERVATION_COLUMNS}, response_id FROM ({observations("run_at")})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY response_id DESC, item_pos) = 1
"""

STREAM_INSERT_IGNORE = """
SELECT * FROM observation_batches WHERE id NOT IN (SELECT id FROM price_observations)
QUALIFY arrival_id = min(arrival_id) OVER (PARTITION BY id)
"""

_ARRIVALS = f"""
SELECT *, date_trunc('hour', dt) + INTERVAL 3 HOUR <= (SELECT max(dt) FROM price_observations) AS late
FROM ({STREAM_INSERT_IGNORE})
"""
_IN_TIME = f"FROM price_observations UNION ALL BY NAME FROM ({_ARRIVALS}) WHERE late IS NOT TRUE"

STREAM_FINAL_ANOMALIES = f"""
SELECT * REPLACE (coalesce(n_late, 0) AS n_late)
FROM ({keyword_anomalies_sql(keyword_summary_sql(_IN_TIME, "date_trunc('hour', dt)"))}) FULL JOIN (
    SELECT date_trunc('hour', dt) AS dt, keyword, count(*) AS n_late
    FROM ({_ARRIVALS}) WHERE late AND keyword IS NOT NULL GROUP BY 1, 2
) USING (dt, keyword)
"""

_LATE = "inserted_at > date_trunc('hour', dt) + INTERVAL 3 HOUR"

STREAM_CLOSED_HOURS = f"""
SELECT keyword, dt AS hour_start, n_rows, n_late, avg_price, min_price, max_price
FROM (
    SELECT keyword, date_trunc('hour', dt) AS dt, count(*) FILTER (NOT late) AS n_rows, count(*) FILTER (late) AS n_late
    FROM (SELECT *, {_LATE} AS late FROM offer_history) WHERE keyword IS NOT NULL GROUP BY 1, 2
)
LEFT JOIN ({keyword_summary_sql(f"FROM offer_history WHERE NOT {_LATE}", "date_trunc('hour', dt)")}) USING (keyword, dt)
"""

STREAM_DROP_ALERTS = """
WITH states AS (
    SELECT id, productid, dt, (max({'dt': dt, 'id': id, 'price': lprice}) OVER so_far).price AS last_price,
           max(lprice) OVER so_far AS peak_price
    FROM offer_history WHERE productid IS NOT NULL AND lprice > 0
    WINDOW so_far AS (PARTITION BY productid ORDER BY id)
)
SELECT * FROM states
QUALIFY last_price <= 0.8 * peak_price
    AND NOT lag(last_price <= 0.8 * peak_price, 1, false) OVER (PARTITION BY productid ORDER BY id)
"""

STREAM_LISTING_SESSIONS = """
WITH steps AS (
    SELECT *, dt > lag(dt) OVER (PARTITION BY keyword, product_id ORDER BY dt, id) + INTERVAL 3 HOUR AS starts
    FROM price_observations WHERE keyword IS NOT NULL AND product_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY keyword, product_id ORDER BY dt, id) AS session_no FROM steps
)
SELECT keyword, product_id, min(dt) AS first_seen, max(dt) AS last_seen, count(*) AS n_rows,
       min(lprice) FILTER (lprice > 0) AS min_price, max(lprice) FILTER (lprice > 0) AS max_price
FROM numbered GROUP BY keyword, product_id, session_no
"""

STREAM_POLL_HEALTH = """
SELECT list_id, date_trunc('hour', fetched_at) - to_hours(back) AS window_start, count(*) AS n_tries,
       count(*) FILTER (status IS DISTINCT FROM 200) AS n_failed, count(*) FILTER (status = 429) AS n_throttled,
       count(*) FILTER (status IS NULL) AS n_timeouts, count(*) FILTER (attempt > 1) AS n_retries,
       n_failed / n_tries AS failure_rate
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM (SELECT DISTINCT * FROM search_responses)) GROUP BY 1, 2
"""
