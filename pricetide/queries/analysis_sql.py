"""DuckDB reference SQL for the exact results of the `analysis` queries."""

from pricetide.queries.collection_sql import (
    KEYWORDS_FROM_GROUPS,
    KEYWORDS_FROM_MAP,
    PARSED_RESPONSES,
    RESPONSE_ITEMS,
)
from pricetide.queries.monitoring_sql import KEYWORD_ANOMALIES, price_changes_sql

PRODUCT_DESCRIPTIONS = """
SELECT product_id, title, link, keyword, keyword_type, count(*) AS n_rows, min(dt) AS first_seen,
       max(dt) AS last_seen, min(age) = 1 AS is_current
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY dt DESC, id DESC) AS age FROM price_observations)
WHERE product_id IS NOT NULL
GROUP BY product_id, title, link, keyword, keyword_type
"""

PRICE_SPELLS = """
WITH numbered AS (
    SELECT productid, dt, lprice, row_number() OVER (PARTITION BY productid ORDER BY dt, id) AS place,
           row_number() OVER (PARTITION BY productid, lprice ORDER BY dt, id) AS place_at_price
    FROM offer_history WHERE productid IS NOT NULL AND lprice IS NOT NULL
)
SELECT productid, row_number() OVER spells AS spell_no, lprice, count(*) AS n_rows, min(dt) AS valid_from,
       max(dt) AS last_seen, lead(min(dt)) OVER spells AS valid_to
FROM numbered GROUP BY productid, lprice, place - place_at_price
WINDOW spells AS (PARTITION BY productid ORDER BY min(place))
"""

TIME_WEIGHTED_PRICES = """
SELECT productid, sum(held) / 3600e6 AS hours_observed, sum(until_next - held) / 3600e6 AS hours_unseen,
       sum(CAST(held AS HUGEINT) * lprice) / sum(held) AS mean_by_time,
       avg(lprice) AS mean_by_rows, max(lprice) AS max_price,
       coalesce(sum(held) FILTER (lprice = peak), 0) / sum(held) AS share_at_peak
FROM (
    SELECT *, epoch_us(lead(dt, 1, dt) OVER (PARTITION BY productid ORDER BY dt, id)) - epoch_us(dt) AS until_next,
           least(until_next, 7200000000) AS held, max(lprice) OVER (PARTITION BY productid) AS peak
    FROM offer_history WHERE productid IS NOT NULL AND lprice > 0
)
GROUP BY productid HAVING sum(held) > 0
"""

DAILY_PRICE_BARS = """
WITH bars AS (
    SELECT productid, CAST(dt + INTERVAL 9 HOUR AS DATE) AS day, first(lprice ORDER BY dt, id) AS open_price,
           max(lprice) AS high_price, min(lprice) AS low_price, last(lprice ORDER BY dt, id) AS close_price,
           avg(lprice) AS mean_price, count(*) AS n_rows
    FROM offer_history WHERE productid IS NOT NULL AND lprice > 0 GROUP BY 1, 2
)
SELECT b.*, p.close_price AS prev_close
FROM bars b LEFT JOIN bars p ON p.productid = b.productid AND p.day = b.day - 1
"""

HOURLY_PRICE_GRID = """
WITH observed AS (
    SELECT product_id, date_trunc('hour', dt) AS seen, last(lprice ORDER BY dt, id) AS lprice
    FROM price_observations WHERE product_id IS NOT NULL AND lprice > 0 GROUP BY 1, 2
), hours AS (
    SELECT product_id, unnest(generate_series(min(seen), max(seen), INTERVAL 1 HOUR)) AS hour_start
    FROM observed GROUP BY product_id
)
SELECT h.product_id, hour_start, lprice, CAST(date_diff('hour', seen, hour_start) AS INT) AS age_hours
FROM hours h ASOF JOIN observed o ON o.product_id = h.product_id AND hour_start >= seen
WHERE age_hours <= 24
"""

STAGED_PRICE_MOVES = """
WITH known AS (
    SELECT productid, dt, arg_max(lprice, id) AS lprice FROM offer_history WHERE lprice IS NOT NULL GROUP BY 1, 2
)
SELECT s.productid, s.dt, s.keyword, s.lprice, k.dt AS known_dt, k.lprice AS known_price,
       s.lprice - k.lprice AS price_diff
FROM staged_offers s ASOF LEFT JOIN known k ON k.productid = s.productid AND s.dt > k.dt
"""

PRICE_TRENDS = """
SELECT product_id, n_rows, mean_price, CASE WHEN abs(slope) < 0.000001 THEN 0 ELSE slope END AS slope_per_day,
       slope_per_day / mean_price * 100 AS pct_per_day
FROM (
    SELECT product_id, count(*) AS n_rows, avg(lprice) AS mean_price,
           86400e6 * (count(*) * sum(x * lprice) - sum(x) * sum(lprice)) / (count(*) * sum(x * x) - sum(x) * sum(x))
           AS slope
    FROM (
        SELECT product_id, lprice, CAST(epoch_us(dt) - epoch_us(min(dt) OVER (PARTITION BY product_id)) AS HUGEINT) AS x
        FROM price_observations WHERE product_id IS NOT NULL AND lprice > 0
    )
    GROUP BY product_id HAVING count(*) >= 12 AND max(x) > 0
)
"""

PRICE_OUTLIERS = """
SELECT id, productid, dt, lprice, median(lprice) OVER product AS median_price, lprice / median_price AS ratio,
       CASE WHEN lprice >= 3 * median_price THEN 'high' WHEN 3 * lprice <= median_price THEN 'low' END AS side
FROM offer_history WHERE productid IS NOT NULL AND lprice > 0
WINDOW product AS (PARTITION BY productid)
QUALIFY count(*) OVER product >= 12 AND side IS NOT NULL
"""

BUY_SIGNAL_BACKFILL = f"""
WITH changes AS ({price_changes_sql("FROM price_observations")}), windows AS (
    SELECT c.id, c.product_id, c.dt, list(e.lprice ORDER BY e.dt, e.id) AS prices
    FROM changes c
    JOIN changes e ON e.product_id = c.product_id AND e.dt > c.dt - INTERVAL 24 HOUR
                  AND (e.dt < c.dt OR (e.dt = c.dt AND e.id <= c.id))
    GROUP BY c.id, c.product_id, c.dt HAVING count(*) >= 12
)
SELECT id, product_id, dt, len(prices) AS n_points, prices[1] AS first_price, prices[-1] AS last_price,
       list_min(prices) AS min_price, list_avg(prices[-12:]) AS ma12,
       (last_price - first_price) / nullif(first_price, 0) * 100 AS price_diff_pct
FROM windows WHERE last_price < ma12 AND last_price <= 1.05 * min_price AND price_diff_pct <= -5
"""

BUY_SIGNAL_OUTCOMES = f"""
SELECT s.id, s.product_id, s.dt, s.last_price, count(o.id) AS n_later, min(o.lprice) AS min_later,
       last(o.lprice ORDER BY o.dt, o.id) AS end_price,
       CASE WHEN n_later = 0 THEN 'unseen' WHEN min_later < s.last_price THEN 'cheaper_later' ELSE 'good_buy' END
       AS outcome
FROM ({BUY_SIGNAL_BACKFILL}) s
LEFT JOIN (FROM price_observations WHERE lprice > 0) o
       ON o.product_id = s.product_id AND o.dt > s.dt AND o.dt <= s.dt + INTERVAL 24 HOUR
WHERE s.last_price > 0
GROUP BY s.id, s.product_id, s.dt, s.last_price
"""

PRICE_DROP_EPISODES = """
WITH peaks AS (
    SELECT productid, dt, id, lprice, max(lprice) OVER series AS peak, lead(dt) OVER series AS next_dt
    FROM offer_history WHERE productid IS NOT NULL AND lprice > 0
    WINDOW series AS (PARTITION BY productid ORDER BY dt, id)
), lows AS (
    SELECT *, count(*) FILTER (lprice > 0.8 * peak) OVER (PARTITION BY productid ORDER BY dt, id) AS n_high
    FROM peaks QUALIFY lprice <= 0.8 * peak
)
SELECT productid, row_number() OVER (PARTITION BY productid ORDER BY n_high) AS episode_no, min(dt) AS started_at,
       last(next_dt ORDER BY dt, id) AS ended_at, max(peak) AS peak_price, min(lprice) AS low_price, count(*) AS n_rows
FROM lows GROUP BY productid, n_high
"""

CHEAPEST_HOURS = """
WITH closes AS (
    SELECT *, timezone('Asia/Seoul', timezone('UTC', dt)) AS local_dt FROM price_observations
    WHERE product_id IS NOT NULL AND keyword IS NOT NULL AND lprice > 0
    QUALIFY row_number() OVER (PARTITION BY product_id, date_trunc('hour', local_dt) ORDER BY dt DESC, id DESC) = 1
), compared AS (
    SELECT *, median(CAST(lprice AS DECIMAL(30, 1))) OVER own_day AS usual FROM closes
    WINDOW own_day AS (PARTITION BY product_id, CAST(local_dt AS DATE)) QUALIFY count(*) OVER own_day >= 12
), hours AS (
    SELECT keyword, CAST(hour(local_dt) AS INT) AS hour_of_day, count(*) AS n_rows,
           count(DISTINCT product_id) AS n_products, count(*) FILTER (lprice < usual) AS n_cheaper,
           count(*) FILTER (lprice > usual) AS n_dearer, (n_cheaper - n_dearer) / n_rows AS net_cheaper
    FROM compared GROUP BY 1, 2
)
SELECT *, CAST(rank() OVER (PARTITION BY keyword ORDER BY net_cheaper DESC) AS INT) AS hour_rank FROM hours
"""

TOP_DROPS_PER_KEYWORD = """
WITH products AS (
    SELECT productid, last(keyword ORDER BY dt, id) AS keyword, last(lprice ORDER BY dt, id) AS last_price,
           max(lprice) AS max_price, median(lprice) AS median_price,
           (max_price - last_price) / max_price * 100 AS drop_pct
    FROM offer_history WHERE productid IS NOT NULL AND lprice > 0 GROUP BY productid
)
SELECT keyword, CAST(row_number() OVER (PARTITION BY keyword ORDER BY drop_pct DESC, productid) AS INT) AS drop_rank,
       productid, last_price, max_price, median_price, drop_pct, 5 * last_price <= 4 * median_price AS below_usual
FROM products WHERE keyword IS NOT NULL AND last_price <= 0.8 * max_price
QUALIFY drop_rank <= 10
"""

ANOMALY_DRIVERS = f"""
WITH prices AS (
    SELECT keyword, date_trunc('second', dt) AS dt, product_id, last(lprice ORDER BY o.dt, id) AS price
    FROM price_observations o WHERE keyword IS NOT NULL AND product_id IS NOT NULL AND lprice IS NOT NULL
    GROUP BY 1, 2, 3
), moves AS (
    SELECT keyword, dt, product_id, price, earlier, price - earlier AS change
    FROM prices
    FULL JOIN (SELECT keyword, dt + INTERVAL 1 HOUR AS dt, product_id, price AS earlier FROM prices)
    USING (keyword, dt, product_id)
)
SELECT dt, keyword, diff_pct, count(price) FILTER (earlier IS NULL) AS n_entered,
       count(earlier) FILTER (price IS NULL) AS n_left,
       count(*) FILTER (change <> 0) AS n_repriced, count(*) FILTER (change = 0) AS n_same,
       first(product_id ORDER BY abs(change) DESC, product_id) FILTER (change <> 0) AS top_product_id,
       first(change ORDER BY abs(change) DESC, product_id) FILTER (change <> 0) AS top_change
FROM ({KEYWORD_ANOMALIES}) LEFT JOIN moves USING (keyword, dt)
WHERE anomal = 1 GROUP BY dt, keyword, diff_pct
"""

MATCHED_PRICE_INDEX = """
WITH prices AS (
    SELECT keyword, date_trunc('hour', dt) AS hour_start, product_id, last(lprice ORDER BY dt, id) AS price
    FROM price_observations WHERE keyword IS NOT NULL AND product_id IS NOT NULL AND lprice > 0 GROUP BY 1, 2, 3
), ratios AS (
    SELECT n.keyword, n.hour_start, count(o.price) AS n_matched,
           coalesce(exp(avg(ln(n.price / o.price))), 1) AS hourly_ratio
    FROM prices n LEFT JOIN prices o
      ON o.keyword = n.keyword AND o.product_id = n.product_id AND o.hour_start = n.hour_start - INTERVAL 1 HOUR
    GROUP BY 1, 2
)
SELECT *, 100 * product(hourly_ratio) OVER (PARTITION BY keyword ORDER BY hour_start) AS price_index FROM ratios
"""

SEASONAL_PRICE_LEVELS = """
WITH closes AS (
    SELECT keyword_type, CAST(dt + INTERVAL 9 HOUR AS DATE) AS day, lprice,
           first(lprice) OVER (PARTITION BY product_id ORDER BY dt, id) AS base
    FROM price_observations WHERE product_id IS NOT NULL AND lprice > 0
    QUALIFY row_number() OVER (PARTITION BY product_id, day ORDER BY dt DESC, id DESC) = 1
)
SELECT keyword_type, day, count(*) AS n_products, count(*) FILTER (lprice < base) AS n_cheaper,
       count(*) FILTER (lprice > base) AS n_dearer, median(lprice / base) AS median_ratio
FROM closes GROUP BY keyword_type, day
"""

CATEGORY_PRICE_ROLLUP = """
WITH products AS (
    SELECT *, max(lprice) OVER (PARTITION BY product_id) AS peak
    FROM price_observations WHERE product_id IS NOT NULL AND lprice > 0
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY dt DESC, id DESC) = 1
)
SELECT depth,
       CASE WHEN depth >= 1 THEN coalesce(category1, '') END AS category1,
       CASE WHEN depth >= 2 THEN coalesce(category2, '') END AS category2,
       CASE WHEN depth >= 3 THEN coalesce(category3, '') END AS category3,
       CASE WHEN depth >= 4 THEN coalesce(category4, '') END AS category4,
       count(*) AS n_products, min(lprice) AS min_price, max(lprice) AS max_price, avg(lprice) AS mean_price,
       count(*) FILTER (lprice <= 0.8 * peak) AS n_dropped
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS depth FROM products) GROUP BY 1, 2, 3, 4, 5
"""

MALL_PRICE_POSITION = """
WITH offers AS (
    SELECT mall_name, keyword, lprice / median(lprice) OVER market AS ratio, lprice = min(lprice) OVER market AS wins
    FROM price_observations WHERE keyword IS NOT NULL AND lprice > 0
    WINDOW market AS (PARTITION BY keyword, date_trunc('hour', dt))
    QUALIFY count(*) OVER market >= 2
)
SELECT mall_name, count(*) AS n_rows, count(DISTINCT keyword) AS n_keywords, count(*) FILTER (wins) AS n_cheapest,
       median(ratio) AS median_ratio
FROM offers WHERE mall_name IS NOT NULL GROUP BY mall_name
"""

SEARCH_RANK_MOVES = f"""
WITH polls AS (
    SELECT response_id, list_id, keyword, fetched_at,
           lag(response_id) OVER (PARTITION BY list_id, keyword ORDER BY fetched_at, response_id) AS previous_id
    FROM ({PARSED_RESPONSES}) WHERE doc IS NOT NULL AND keyword IS NOT NULL QUALIFY previous_id IS NOT NULL
), places AS (
    SELECT response_id, product_id, min(item_pos) AS pos FROM ({RESPONSE_ITEMS}) WHERE product_id <> '' GROUP BY 1, 2
), moves AS (
    SELECT response_id, product_id, o.pos AS old_pos, n.pos AS new_pos
    FROM (SELECT polls.response_id, product_id, pos FROM polls JOIN places ON places.response_id = previous_id) o
    FULL JOIN places n USING (response_id, product_id)
)
SELECT response_id, product_id, list_id, keyword, fetched_at, old_pos, new_pos,
       CASE WHEN old_pos IS NULL THEN 'entered' WHEN new_pos IS NULL THEN 'left'
            WHEN new_pos < old_pos THEN 'up' ELSE 'down' END AS change
FROM moves JOIN polls USING (response_id) WHERE old_pos IS DISTINCT FROM new_pos
"""

KEYWORD_RESULT_CHURN = """
WITH seen AS (
    SELECT DISTINCT keyword, product_id, CAST(dt AS DATE) AS day
    FROM price_observations WHERE keyword IS NOT NULL AND product_id IS NOT NULL
), marked AS (
    SELECT *, list(day) OVER (PARTITION BY keyword, product_id) AS days FROM seen
), gone AS (
    SELECT keyword, day + 1 AS day, count(*) AS n FROM marked WHERE NOT list_contains(days, day + 1) GROUP BY 1, 2
)
SELECT keyword, day, count(*) AS n_products, count(*) FILTER (day = list_min(days)) AS n_new,
       count(*) FILTER (list_contains(days, day - 1)) AS n_stayed,
       count(*) FILTER (day > list_min(days) AND NOT list_contains(days, day - 1)) AS n_returned,
       coalesce(max(n), 0) AS n_gone
FROM marked LEFT JOIN gone USING (keyword, day) GROUP BY keyword, day
"""

_FOUND = "SELECT DISTINCT keyword, product_id FROM price_observations WHERE keyword <> '' AND product_id IS NOT NULL"

KEYWORD_OVERLAP = f"""
WITH found AS (SELECT *, count(*) OVER (PARTITION BY keyword) AS n FROM ({_FOUND}))
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, a.n AS n_a, b.n AS n_b, count(*) AS n_shared,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM found a JOIN found b ON a.product_id = b.product_id AND a.keyword < b.keyword GROUP BY 1, 2, 3, 4
"""

KEYWORD_FAMILIES = f"""
WITH RECURSIVE found AS ({_FOUND}), links AS (
    SELECT DISTINCT a.keyword AS one, b.keyword AS other FROM found a JOIN found b USING (product_id)
), reached AS (
    SELECT keyword, keyword AS other FROM found
    UNION
    SELECT keyword, links.other FROM reached JOIN links ON links.one = reached.other
), members AS (
    SELECT keyword, min(other) AS family_id FROM reached GROUP BY keyword
)
SELECT keyword, family_id, n_keywords, n_products FROM members JOIN (
    SELECT family_id, count(DISTINCT keyword) AS n_keywords, count(DISTINCT product_id) AS n_products
    FROM members JOIN found USING (keyword) GROUP BY family_id
) USING (family_id)
"""

POLL_GAPS = """
WITH present AS (SELECT DISTINCT keyword, date_trunc('hour', dt) AS seen FROM price_observations), gaps AS (
    SELECT keyword, seen + INTERVAL 1 HOUR AS gap_start,
           lead(seen) OVER (PARTITION BY keyword ORDER BY seen) - INTERVAL 1 HOUR AS gap_end
    FROM present WHERE keyword IS NOT NULL QUALIFY gap_end >= gap_start
)
SELECT *, date_diff('hour', gap_start, gap_end) + 1 AS n_hours,
       NOT EXISTS (FROM present WHERE seen BETWEEN gap_start AND gap_end) AS general_outage
FROM gaps
"""

HISTORY_RECONCILIATION = """
WITH warehouse AS (
    SELECT productid, date_trunc('hour', dt) AS hour_start, last(lprice ORDER BY dt, id) AS stored
    FROM offer_history WHERE productid IS NOT NULL AND lprice IS NOT NULL GROUP BY 1, 2
), observations AS (
    SELECT CAST(product_id AS VARCHAR) AS productid, date_trunc('hour', dt) AS hour_start,
           last(lprice ORDER BY dt, id) AS observed
    FROM price_observations WHERE product_id IS NOT NULL AND lprice IS NOT NULL GROUP BY 1, 2
)
SELECT hour_start, count(*) FILTER (stored = observed) AS n_equal, count(*) FILTER (stored <> observed) AS n_different,
       count(*) FILTER (observed IS NULL) AS n_only_warehouse, count(*) FILTER (stored IS NULL) AS n_only_observations,
       max(abs(stored - observed)) AS max_gap
FROM warehouse FULL JOIN observations USING (productid, hour_start) GROUP BY hour_start
"""

WATCH_LIST_COVERAGE = f"""
WITH grouped AS (
    SELECT list_id, keyword, arg_min(keyword_type, keyword_pos) AS grouped_type
    FROM ({KEYWORDS_FROM_GROUPS}) GROUP BY 1, 2
), searched AS (
    SELECT list_id, keyword, count(DISTINCT run_id) AS runs, count(DISTINCT run_id) FILTER (status = 200) AS answered
    FROM search_responses WHERE keyword IS NOT NULL GROUP BY 1, 2
)
SELECT list_id, keyword, grouped_type, keyword_type AS flat_type, coalesce(runs, 0) AS n_runs,
       coalesce(answered, 0) AS n_answered,
       CASE WHEN grouped_type IS NULL AND keyword_pos IS NULL THEN 'not_listed' WHEN runs IS NULL THEN 'not_polled'
            WHEN answered = 0 THEN 'never_answered' WHEN grouped_type = keyword_type THEN 'ok'
            ELSE 'settings_differ' END AS finding
FROM grouped FULL JOIN ({KEYWORDS_FROM_MAP}) USING (list_id, keyword) FULL JOIN searched USING (list_id, keyword)
WHERE list_id IN (SELECT list_id FROM search_responses)
"""

_DEFECTS = {
    "product_missing": "product_id IS NULL",
    "keyword_missing": "keyword IS NULL OR keyword = ''",
    "title_missing": "title IS NULL OR title = ''",
    "price_null": "lprice IS NULL",
    "price_not_positive": "lprice <= 0",
    "high_below_low": "hprice > 0 AND hprice < lprice",
    "off_the_hour": "dt <> date_trunc('hour', dt)",
    "product_hour_repeated": "count(product_id) OVER (PARTITION BY product_id, date_trunc('hour', dt)) > 1",
}

OBSERVATION_CHECKS = "UNION ALL".join(f"""
    SELECT '{check_name}' AS check_name, count(*) AS n_rows, count(*) FILTER (fails) AS n_failed,
           min(id) FILTER (fails) AS first_id, n_failed = 0 AS passed
    FROM (SELECT id, {failure_condition} AS fails FROM price_observations)
    """ for check_name, failure_condition in _DEFECTS.items())
