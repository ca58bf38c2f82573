"""DuckDB reference SQL for the exact results of the `matching` queries. Titles are joined on every shared token."""

from pricetide.queries.monitoring_sql import PRICE_MART


def _current_titles_sql(history: str, product: str) -> str:
    return f"""
    SELECT {product} AS listing, regexp_replace(last(title ORDER BY dt, id), '<[^>]+>', '', 'g') AS text
    FROM {history} WHERE {product} IS NOT NULL GROUP BY 1
    """


def _term_counts_sql(titles_table: str) -> str:
    return rf"""
    SELECT listing, token, CAST(count(*) AS INT) AS n_times
    FROM (SELECT listing, unnest(regexp_extract_all(lower(text), '[\pL\pN_]{{2,}}')) AS token FROM {titles_table})
    GROUP BY listing, token
    """


def _weights(titles_table: str) -> str:
    """Return SQL for the TF-IDF token weights of `titles_table`, using document frequencies from the `known` table."""
    return f"""
    SELECT * EXCLUDE (raw), raw / sqrt(sum(raw * raw) OVER (PARTITION BY listing)) AS weight FROM (
        SELECT listing, token, n_times, coalesce(n, 0) AS df,
               n_times * (ln((1 + (SELECT count(*) FROM known)) / (1 + coalesce(n, 0))) + 1) AS raw
        FROM ({_term_counts_sql(titles_table)})
        LEFT JOIN (SELECT token, count(*) AS n FROM ({_term_counts_sql("known")}) GROUP BY token) USING (token)
    )
    """


_SIMILAR = "round(sum(x.weight * y.weight), 9)"


def _clusters_cte_sql(titles_sql: str) -> str:
    return f"""
    WITH RECURSIVE known AS ({titles_sql}), weights AS ({_weights("known")}), links AS (
        SELECT x.listing AS a, y.listing AS b, {_SIMILAR} AS cosine
        FROM weights x JOIN weights y USING (token) GROUP BY 1, 2 HAVING cosine >= 0.8
    ), reached AS (
        SELECT listing, listing AS other FROM known
        UNION
        SELECT listing, b FROM reached JOIN links ON a = other
    ), clusters AS (
        SELECT listing, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY listing
    )
    """


_OBSERVED = _clusters_cte_sql(_current_titles_sql("price_observations", "product_id"))

TITLE_TFIDF = (
    f"{_OBSERVED} SELECT listing AS product_id, token, n_times, df, weight FROM weights"
)

SIMILAR_TITLES = (
    f"{_OBSERVED} SELECT a AS product_a, b AS product_b, cosine FROM links WHERE a < b"
)

TITLE_CLUSTERS = (
    f"{_OBSERVED} SELECT listing AS product_id, cluster_id, cluster_size FROM clusters"
)

PRICE_CUT_FOLLOWERS = f"""
{_OBSERVED}, steps AS MATERIALIZED (
    SELECT id, product_id, cluster_id, mall_name, dt, lprice,
           lag(lprice) OVER (PARTITION BY product_id ORDER BY dt, id) AS prev_price,
           100 * CAST(lprice AS HUGEINT) <= 95 * CAST(prev_price AS HUGEINT) AS is_cut
    FROM price_observations JOIN clusters ON listing = product_id WHERE lprice > 0
)
SELECT c.* EXCLUDE (is_cut), count(DISTINCT r.mall_name) FILTER (r.dt > c.dt) AS n_rivals,
       count(DISTINCT r.mall_name) FILTER (r.dt > c.dt AND r.is_cut) AS n_followers,
       min(r.dt) FILTER (r.dt > c.dt AND r.is_cut) AS first_follow_dt,
       count(*) FILTER (r.dt <= c.dt AND r.is_cut) = 0 AS led
FROM steps c LEFT JOIN steps r
ON r.cluster_id = c.cluster_id AND r.product_id <> c.product_id AND r.mall_name <> c.mall_name
   AND r.dt BETWEEN c.dt - INTERVAL 24 HOUR AND c.dt + INTERVAL 24 HOUR
WHERE c.is_cut AND c.mall_name IS NOT NULL
GROUP BY ALL
"""

CHEAPER_TWIN_LISTINGS = f"""
{_OBSERVED}, offers AS (
    SELECT * FROM price_observations WHERE lprice > 0
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY dt DESC, id DESC) = 1
)
SELECT product_id, cluster_id, lprice, mall_name, first(product_id) OVER cheapest AS best_product_id,
       first(lprice) OVER cheapest AS best_price, first(mall_name) OVER cheapest AS best_mall,
       lprice - best_price AS saving, saving / lprice * 100 AS saving_pct
FROM offers JOIN clusters ON listing = product_id
WHERE dt > (SELECT max(dt) - INTERVAL 24 HOUR FROM price_observations)
WINDOW cheapest AS (PARTITION BY cluster_id ORDER BY lprice, product_id)
QUALIFY saving > 0
"""

DEDUPE_LISTINGS = f"""
{_clusters_cte_sql(f"SELECT productid AS listing, title AS text FROM ({PRICE_MART})")}
SELECT mart.*, cluster_id, cluster_size FROM ({PRICE_MART}) mart JOIN clusters ON listing = productid
QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY last_price, productid) = 1
"""

MATCH_NEW_LISTINGS = f"""
WITH known AS ({_current_titles_sql("offer_history", "productid")}), fresh AS (
    SELECT DISTINCT productid, title, [productid, title] AS listing, regexp_replace(title, '<[^>]+>', '', 'g') AS text
    FROM staged_offers WHERE productid IS NOT NULL AND productid NOT IN (SELECT listing FROM known)
), matches AS (
    SELECT x.listing, y.listing AS match_id, {_SIMILAR} AS cosine
    FROM ({_weights("fresh")}) x JOIN ({_weights("known")}) y USING (token) GROUP BY 1, 2 HAVING cosine >= 0.8
    QUALIFY row_number() OVER (PARTITION BY x.listing ORDER BY cosine DESC, match_id) = 1
)
SELECT productid, title, match_id, cosine
FROM fresh LEFT JOIN matches ON matches.listing IS NOT DISTINCT FROM fresh.listing
"""
