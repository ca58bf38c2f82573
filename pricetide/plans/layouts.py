"""Table definitions for the batch jobs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql.types import ArrayType, StructType

from pricetide import schemas
from pricetide.functions.times import day_in_observation_id
from pricetide.operators.responses import ITEM_FIELDS
from pricetide.schemas import DATE, INT, LONG, TEXT, TIME, WIDE_DECIMAL, columns
from pricetide.sources.tables import TableSpec


def _daily_layout(
    name: str, schema: StructType, key: tuple[str, ...], date_col: str = "dt"
) -> TableSpec:
    return TableSpec(name, schema, key, date_col, key_fixes_day=True)


# Data collection.
LANDING = TableSpec(
    "landing",
    columns(schemas.SEARCH_RESPONSE, keyword_pos=INT, parameters=TEXT, error=TEXT),
    dated_by="run_at",
)
INVALID_SETTINGS = TableSpec(
    "unreadable_settings", columns(list_id=LONG, setting=TEXT, problem=TEXT)
)
# Validation rules differ between collectors, so rejected rows and runs are keyed by collector.
QUARANTINE = _daily_layout(
    "quarantine",
    columns(schemas.REJECT, run_at=TIME, collector=TEXT),
    ("collector", "response_id", "item_pos"),
    "run_at",
)
VALID_ITEMS = _daily_layout(
    "valid_items",
    columns(
        columns(
            response_id=LONG,
            item_pos=INT,
            run_id=LONG,
            list_id=LONG,
            run_at=TIME,
            keyword=TEXT,
            fetched_at=TIME,
        ),
        **dict.fromkeys(ITEM_FIELDS.values(), TEXT),
    ),
    ("response_id", "item_pos"),
    "run_at",
)
REJECTED_RUNS = TableSpec(
    "refused_runs",
    columns(run_id=LONG, reason=TEXT, detail=TEXT, collector=TEXT),
    ("collector", "run_id"),
)
REJECTED_BATCHES = TableSpec(
    "refused_batches", columns(batch_id=LONG, reason=TEXT, detail=TEXT), ("batch_id",)
)

# Warehouse and downstream tables.
STAGING = TableSpec(
    "staging",
    columns(
        columns(list_id=LONG, response_id=LONG, item_pos=INT),
        schemas.STAGED_OFFER,
        run_id=LONG,
    ),
)
WAREHOUSE = TableSpec(
    "warehouse",
    columns(schemas.WAREHOUSE_OFFER, response_id=LONG, run_id=LONG),
    dated_by="dt",
)
LOADED_RUNS = TableSpec(
    "loaded_runs",
    columns(run_id=LONG, inserted_at=TIME, n_rows=LONG, first_id=LONG, last_id=LONG),
    ("run_id",),
)
COMPACTED_WAREHOUSE = TableSpec(
    "compacted_warehouse",
    columns(schemas.WAREHOUSE_OFFER, n_copies=LONG),
    dated_by="dt",
)
ARCHIVE = TableSpec(
    "archive",
    schemas.WAREHOUSE_OFFER,
    dated_by="dt",
    sorted_by=("productid", "dt", "id"),
)
# Only retention writes to the archive, which holds the sole copy of its rows. Live partitions are copied here instead.
DATED_HISTORY = replace(ARCHIVE, name="dated_history")
CHANGED_HISTORY = TableSpec("changed_history", schemas.WAREHOUSE_OFFER)
MART = TableSpec("mart", schemas.MART, ("productid",), patched=True)
LIFETIMES = TableSpec("lifetimes", schemas.LIFETIME, ("productid",), patched=True)
ARCHIVED_LIFETIMES = TableSpec(
    "archived_lifetimes", columns(schemas.LIFETIME, n_archived=LONG)
)
DEDUPED_MART = TableSpec(
    "deduped_mart", columns(schemas.MART, cluster_id=TEXT, cluster_size=LONG)
)
MART_STATE = TableSpec(
    "mart_state",
    columns(
        productid=TEXT,
        load_day=DATE,
        changed_on=DATE,
        n_rows=LONG,
        price_sum=WIDE_DECIMAL,
        min_price=LONG,
        max_price=LONG,
        first=schemas.WAREHOUSE_PRICE,
        last=schemas.WAREHOUSE_PRICE,
    ),
    ("productid",),
)
MART_CHANGES = _daily_layout(
    "mart_changes",
    columns(
        productid=TEXT,
        load_day=DATE,
        action=TEXT,
        n_rows=LONG,
        first_price=LONG,
        last_price=LONG,
        min_price=LONG,
        max_price=LONG,
        avg_price=LONG,
    ),
    ("productid", "load_day"),
    "load_day",
)

# Observations and downstream tables. Collectors with different timestamp sources or time zones never share a table.
OBSERVATIONS = TableSpec(
    "observations",
    columns(schemas.OBSERVATION, response_id=LONG, run_id=LONG, warehouse_id=LONG),
    ("id",),
    "dt",
    key_fixes_day=True,
    day_in_key=day_in_observation_id,
    by_hour=True,
)
SEOUL_OBSERVATIONS = replace(OBSERVATIONS, name="seoul_observations")
MINUTE_OBSERVATIONS = replace(OBSERVATIONS, name="minute_observations")
SERVICE_OBSERVATIONS = replace(OBSERVATIONS, name="service_observations")
# Ids generated during ingestion encode their date; ids from externally supplied batches may not.
MERGED_OBSERVATIONS = TableSpec(
    "merged_observations",
    columns(schemas.OBSERVATION, batch_id=LONG),
    ("id",),
    "dt",
    by_hour=True,
)
CORRECTIONS = TableSpec(
    "corrections",
    columns(
        id=TEXT,
        dt=TIME,
        product_id=LONG,
        batch_id=LONG,
        old_lprice=LONG,
        lprice=LONG,
        changed=TEXT,
    ),
    dated_by="dt",
)
MISSED_HOURS = TableSpec("missed_hours", columns(keyword=TEXT, dt=TIME, n_added=LONG))
SIGNALS = TableSpec("signals", schemas.SIGNAL)
CLOSING_PRICES = TableSpec(
    "closing_prices",
    columns(product_id=LONG, points=ArrayType(columns(dt=TIME, id=TEXT, lprice=LONG))),
    ("product_id",),
    patched=True,
)
DESCRIPTIONS = TableSpec(
    "product_descriptions",
    columns(product_id=LONG, description=schemas.DESCRIPTION, n_rows=LONG),
    ("product_id", "description"),
    patched=True,
)
KEYWORD_SUMMARY = _daily_layout(
    "keyword_summary", schemas.SNAPSHOT_TOTALS, ("dt", "keyword")
)
KEYWORD_ANOMALIES = _daily_layout(
    "keyword_anomalies", schemas.KEYWORD_ANOMALY, ("dt", "keyword")
)
DAILY_TYPE_SUMMARY = TableSpec(
    "daily_type_summary",
    columns(
        day=DATE,
        keyword_type=TEXT,
        n_rows=LONG,
        n_products=LONG,
        avg_price=LONG,
        min_price=LONG,
        max_price=LONG,
    ),
    dated_by="day",
)

# Alerts.
_MESSAGE_KEY = columns(run_at=TIME, rule=TEXT, alert_key=TEXT)
OUTBOX = _daily_layout(
    "outbox",
    columns(_MESSAGE_KEY, rank=LONG, payload=TEXT),
    tuple(_MESSAGE_KEY.names),
    "run_at",
)
DELIVERIES = TableSpec(
    "deliveries",
    columns(_MESSAGE_KEY, rank=LONG, error=TEXT, receipt=TEXT),
    dated_by="run_at",
)
OPEN_RUNS = TableSpec("open_runs", columns(run_at=TIME), dated_by="run_at")

# Maintenance.
AUDIT_FINDINGS = TableSpec("audit_findings", columns(rule=TEXT, subject=TEXT))
OBSOLETE_FILES = TableSpec(
    "obsolete_files", columns(table_name=TEXT, path=TEXT, n_bytes=LONG)
)
