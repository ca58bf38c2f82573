"""Schema definitions for the inputs and the main outputs.

Prices are integer amounts in Korean won. Timestamps are timezone-naive and in UTC unless a job specifies otherwise.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()
DATE = DateType()
BYTES = BinaryType()
WIDE_DECIMAL = DecimalType(38, 0)


def columns(*parts: StructType, **field_types: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by one nullable field per keyword argument."""
    base_fields = [field for schema in parts for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in field_types.items()]
    )


WATCH_LIST = columns(list_id=LONG, groups_json=TEXT, map_json=TEXT)

SEARCH_RESPONSE = columns(
    response_id=LONG,
    run_id=LONG,
    list_id=LONG,
    run_at=TIME,
    keyword=TEXT,
    attempt=INT,
    status=INT,
    fetched_at=TIME,
    body=TEXT,
)

_OFFER = columns(
    dt=TIME,
    keyword_type=TEXT,
    keyword=TEXT,
    brand=TEXT,
    category1=TEXT,
    category2=TEXT,
    category3=TEXT,
    category4=TEXT,
    hprice=LONG,
    image=TEXT,
    link=TEXT,
    lprice=LONG,
    maker=TEXT,
)

STAGED_OFFER = columns(
    _OFFER, mallname=TEXT, productid=TEXT, producttype=INT, title=TEXT
)
WAREHOUSE_OFFER = columns(columns(id=LONG), STAGED_OFFER, inserted_at=TIME)
WAREHOUSE_PRICE = columns(dt=TIME, id=LONG, lprice=LONG)
OBSERVATION = columns(
    columns(id=TEXT),
    _OFFER,
    mall_name=TEXT,
    product_id=LONG,
    product_type=TEXT,
    title=TEXT,
)
OBSERVATION_BATCH = columns(columns(arrival_id=LONG, batch_id=LONG), OBSERVATION)

REJECT = columns(
    response_id=LONG,
    item_pos=INT,
    run_id=LONG,
    keyword=TEXT,
    reason=TEXT,
    bad_value=TEXT,
)

_LISTING = columns(title=TEXT, dt=TIME, link=TEXT, keyword=TEXT, keyword_type=TEXT)

DESCRIPTION = columns(title=TEXT, link=TEXT, keyword=TEXT, keyword_type=TEXT)

LIFETIME = columns(
    productid=TEXT,
    first=WAREHOUSE_PRICE,
    last=columns(WAREHOUSE_PRICE, DESCRIPTION),
    lowest=columns(cheapness=LONG, dt=TIME, lprice=LONG),
    highest=columns(lprice=LONG, dt=TIME),
    price_sum=WIDE_DECIMAL,
    n_rows=LONG,
)

MART = columns(
    columns(productid=TEXT),
    _LISTING,
    first_price=LONG,
    first_price_dt=TIME,
    last_price=LONG,
    min_price=LONG,
    min_price_dt=TIME,
    max_price=LONG,
    max_price_dt=TIME,
    avg_price=LONG,
    price_diff=LONG,
    price_diff_pct=DOUBLE,
)

SIGNAL = columns(
    columns(product_id=LONG),
    _LISTING,
    first_price=LONG,
    last_price=LONG,
    min_price=LONG,
    max_price=LONG,
    avg_price=DOUBLE,
    price_diff=LONG,
    price_diff_pct=DOUBLE,
)

KEYWORD_SUMMARY = columns(
    dt=TIME, keyword=TEXT, avg_price=LONG, min_price=LONG, max_price=LONG
)
SNAPSHOT_TOTALS = columns(
    KEYWORD_SUMMARY, price_sum=WIDE_DECIMAL, n_prices=LONG, n_rows=LONG
)
KEYWORD_ANOMALY = columns(KEYWORD_SUMMARY, anomal=INT, diff_pct=DOUBLE)

INPUTS = {
    "watch_lists": WATCH_LIST,
    "search_responses": SEARCH_RESPONSE,
    "staged_offers": STAGED_OFFER,
    "offer_history": WAREHOUSE_OFFER,
    "price_observations": OBSERVATION,
    "observation_batches": OBSERVATION_BATCH,
}
