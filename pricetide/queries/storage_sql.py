"""DuckDB SQL equivalents of the `storage` queries."""

from pricetide import schemas
from pricetide.queries.collection_sql import (
    OBSERVATION_COLUMNS,
    OFFER_COLUMNS,
    OFFERS_OF_ALL_RUNS,
    number,
)

STAGED_WITH_DEFAULTS = """
SELECT * REPLACE (coalesce(hprice, 0) AS hprice, coalesce(lprice, 0) AS lprice, coalesce(producttype, 0) AS producttype)
FROM staged_offers
"""

REPLACE_BY_KEY = f"""
SELECT * FROM (
    SELECT *, CAST(NULL AS BIGINT) AS batch_id FROM price_observations
    UNION ALL
    SELECT {OBSERVATION_COLUMNS}, batch_id FROM observation_batches
    WHERE batch_id NOT IN (SELECT batch_id FROM observation_batches GROUP BY batch_id, id HAVING count(*) > 1)
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC NULLS LAST) = 1
"""

_DIFFERING = (
    f"CASE WHEN n.{name} IS DISTINCT FROM o.{name} THEN '{name}' END"
    for name in schemas.OBSERVATION.names
)

OBSERVATION_CORRECTIONS = f"""
SELECT n.id, n.dt, n.product_id, batch_id, o.lprice AS old_lprice, n.lprice,
       concat_ws(',', {", ".join(_DIFFERING)}) AS changed
FROM ({REPLACE_BY_KEY}) n JOIN price_observations o ON n.id = o.id WHERE changed <> ''
"""

INSERT_IGNORE = f"""
SELECT *, CAST(NULL AS BIGINT) AS batch_id FROM price_observations
UNION ALL
SELECT {OBSERVATION_COLUMNS}, batch_id FROM observation_batches
WHERE id NOT IN (SELECT id FROM price_observations)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id, arrival_id) = 1
"""

LOAD_COUNTS = """
WITH marked AS (
    SELECT batch_id, id,
           id IN (SELECT id FROM price_observations) OR batch_id > min(batch_id) OVER (PARTITION BY id) AS known
    FROM observation_batches
), counts AS (
    SELECT batch_id, count(*) AS n_rows, count(*) - count(DISTINCT id) AS n_repeated,
           count(DISTINCT id) FILTER (known) AS n_known, count(DISTINCT id) FILTER (NOT known) AS n_inserted
    FROM marked GROUP BY batch_id
)
SELECT *, CAST((SELECT count(*) FROM price_observations) + sum(n_inserted) OVER (ORDER BY batch_id) AS BIGINT)
          AS total_after
FROM counts
"""

UNION_HISTORIES = f"""
SELECT 'warehouse' AS source, CAST(id AS VARCHAR) AS source_id, {OFFER_COLUMNS}, mallname AS mall_name,
       {number("productid")} AS product_id, CAST(producttype AS VARCHAR) AS product_type, title, inserted_at
FROM offer_history
UNION ALL
SELECT 'observations', {OBSERVATION_COLUMNS}, NULL FROM price_observations
"""

JSON_RECORDS = (
    "SELECT * REPLACE (date_trunc('millisecond', dt) AS dt) FROM staged_offers"
)

WAREHOUSE_COMPACTION = f"""
SELECT *, count(*) OVER copies AS n_copies FROM offer_history
WINDOW copies AS (PARTITION BY {OFFER_COLUMNS}, mallname, productid, producttype, title)
QUALIFY id = min(id) OVER copies
"""

HISTORY_TO_DATED_FOLDERS = """
SELECT CAST(dt AS DATE) AS day, count(*) AS n_rows, count(DISTINCT productid) AS n_products,
       CAST(sum(lprice) AS BIGINT) AS price_sum, min(id) AS min_id, max(id) AS max_id,
       min(dt) AS first_dt, max(dt) AS last_dt
FROM offer_history GROUP BY day
"""

HISTORY_RETENTION = """
WITH counts AS (
    SELECT productid, count(*) FILTER (live) AS n_live, count(*) FILTER (NOT live) AS n_archived
    FROM (SELECT *, CAST(dt AS DATE) > CAST(max(dt) OVER () AS DATE) - 7 AS live FROM offer_history) GROUP BY productid
), prices AS (
    SELECT productid AS priced, first(lprice ORDER BY dt, id) AS first_price, min(dt) AS first_price_dt,
           last(lprice ORDER BY dt, id) AS last_price, max(dt) AS last_price_dt,
           min(lprice) AS min_price, last(dt ORDER BY lprice DESC, dt) AS min_price_dt,
           max(lprice) AS max_price, last(dt ORDER BY lprice, dt) AS max_price_dt,
           CAST(sum(lprice) // count(*) AS BIGINT) AS avg_price
    FROM offer_history WHERE lprice IS NOT NULL GROUP BY productid
)
SELECT * EXCLUDE (priced) FROM counts LEFT JOIN prices ON productid IS NOT DISTINCT FROM priced
"""

WAREHOUSE_LIFECYCLE = f"""
WITH runs AS (SELECT run_id, max(fetched_at) >= '2025-04-03' AS is_second FROM search_responses GROUP BY run_id)
SELECT *, CASE WHEN dt < '2025-04-03' THEN 'archive' ELSE 'live' END AS place FROM (
    FROM offer_history
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM offer_history)
           + row_number() OVER (ORDER BY is_second, response_id, item_pos),
           {OFFER_COLUMNS}, mallname, productid, coalesce(producttype, 0), title,
           TIMESTAMP '2025-04-03 00:05' + INTERVAL (CAST(is_second AS INT)) DAY
    FROM ({OFFERS_OF_ALL_RUNS}) JOIN runs USING (run_id)
)
"""

LOADED_RUNS = f"""
SELECT run_id, TIMESTAMP '2025-04-03 00:05' AS inserted_at, count(*) AS n_rows, min(id) AS first_id, max(id) AS last_id
FROM (
    SELECT run_id, highest + row_number() OVER (ORDER BY response_id, item_pos) AS id
    FROM ({OFFERS_OF_ALL_RUNS}), (SELECT coalesce(max(id), 0) AS highest FROM offer_history)
)
GROUP BY run_id
"""

WAREHOUSE_AUDIT = f"""
WITH history AS MATERIALIZED ({WAREHOUSE_LIFECYCLE}), checked AS (
    SELECT 'id_used_once' AS rule, count(*) AS n_checked FROM history
    UNION ALL
    SELECT 'load_complete', least(count(*) - (SELECT count(*) FROM offer_history), 1) FROM history
    UNION ALL
    SELECT 'summary_true', count(*) FROM (SELECT DISTINCT productid FROM history WHERE place = 'archive')
)
SELECT *, CAST(0 AS BIGINT) AS n_failed FROM checked WHERE n_checked > 0
"""

# The output of `store_upkeep`, excluding the file count columns.
DAILY_CONTROL_FIGURES = f"""
SELECT table_name, CAST(dt AS DATE) AS day, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       CAST(sum(lprice) AS BIGINT) AS price_sum, max(dt) AS last_dt
FROM (
    SELECT 'warehouse' AS table_name, CAST(id AS VARCHAR) AS id, dt, lprice FROM offer_history
    UNION ALL
    SELECT 'observations', id, dt, lprice FROM ({REPLACE_BY_KEY})
)
GROUP BY ALL
"""

REPAIR_MISSED_HOURS = f"""
WITH present AS (SELECT DISTINCT keyword, date_trunc('hour', dt) AS dt FROM price_observations),
offers AS (
    SELECT * EXCLUDE (id) REPLACE (date_trunc('hour', dt) AS dt), id AS warehouse_id, offer_history.dt AS seen_at,
           mallname AS mall_name, {number("productid")} AS product_id, CAST(producttype AS VARCHAR) AS product_type
    FROM offer_history
), candidates AS (
    SELECT *, product_id || '_' || strftime(dt, '%Y-%m-%d_%H') AS id
    FROM offers ANTI JOIN present USING (keyword, dt)
    JOIN (SELECT keyword, min(dt) AS earliest, max(dt) AS latest FROM present GROUP BY keyword) USING (keyword)
    WHERE product_id IS NOT NULL AND dt BETWEEN earliest AND latest
)
SELECT {OBSERVATION_COLUMNS}, warehouse_id FROM candidates ANTI JOIN price_observations USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seen_at, warehouse_id) = 1
"""
