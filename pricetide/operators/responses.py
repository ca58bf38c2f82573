"""Parse landed search responses into item rows."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    struct,
    transform,
    when,
    zip_with,
)

from pricetide.scaling.picks import last_per_key
from pricetide.scaling.repeats import deduplicate_by_key

OK_STATUS = 200
PAGE_SIZE = 100

# Maps the search service's item fields to column names.
ITEM_FIELDS = {
    "title": "title",
    "link": "link",
    "image": "image",
    "lprice": "lprice",
    "hprice": "hprice",
    "mallName": "mall_name",
    "productId": "product_id",
    "productType": "product_type",
    "brand": "brand",
    "maker": "maker",
    "category1": "category1",
    "category2": "category2",
    "category3": "category3",
    "category4": "category4",
}

_ITEM_SCHEMA = "struct<" + ",".join(f"{field}:string" for field in ITEM_FIELDS) + ">"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}

_FEW_SPLITS_THRESHOLD = 4

# Random, so that a response body cannot spoof the wrapper it is parsed in.
_SENTINEL = uuid4().hex

# Spark reformats JSON numbers that are not plain integers: 1.50 is read as 1.5. The first pattern detects bodies
# that may contain one. The second skips strings and captures the next number so that it can be quoted.
_NON_CANONICAL_NUMBER_PATTERN = r":\s*+(?:-0|-?\d++[.eE])"
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])'


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response, replacing its body with `usable`, `build_date` and an `items` array.

    A response is usable if its status is 200 and its body is one complete JSON object. Other
    responses have no items. Responses are deduplicated by `response_id`.
    """
    raw_body = when(col("status") == OK_STATUS, col("body"))
    body = col("body")
    quoted_body = when(
        raw_body.rlike(_NON_CANONICAL_NUMBER_PATTERN),
        regexp_replace(raw_body, _NEXT_NUMBER_PATTERN, '$1"$2"'),
    ).otherwise(raw_body)
    # Nearly every body matches the item schema and is parsed once. The rest are parsed again without
    # `items`, to distinguish malformed JSON from items that do not match the schema.
    parsed = (
        _deduplicate_responses(responses)
        .withColumn("body", quoted_body)
        .withColumn("_typed", _parse_document(body, f"items:array<{_ITEM_SCHEMA}>"))
        .withColumn("_typed", _unwrap_if_valid(col("_typed")))
        .withColumn("_loose", _parse_document(when(col("_typed").isNull(), body)))
        .withColumn("_loose", _unwrap_if_valid(col("_loose")))
    )
    return parsed.withColumns(
        {
            "usable": col("_typed").isNotNull() | col("_loose").isNotNull(),
            "build_date": coalesce("_typed.lastBuildDate", "_loose.lastBuildDate"),
            "items": coalesce(
                "_typed.items",
                _parse_item_objects(when(col("_loose").isNotNull(), body)),
            ),
        }
    ).drop("body", "_typed", "_loose")


def explode_responses(parsed: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per item, plus a header row per response with `item_pos` 0.

    The header row lets downstream steps see failed and empty responses without parsing again.
    """
    header = array(lit(None).cast(_ITEM_SCHEMA))
    explode_expr = posexplode(coalesce(concat(header, "items"), header)).alias(
        "item_pos", "_item"
    )
    response_columns = [name for name in parsed.columns if name != "items"]
    exploded = parsed.select(*response_columns, explode_expr).where(
        ~is_item() | col("_item").isNotNull()
    )
    item_columns = [
        col("_item")[field].alias(name) for field, name in ITEM_FIELDS.items()
    ]
    return exploded.select(*response_columns, "item_pos", *item_columns)


def is_item() -> Column:
    """Return a predicate that matches item rows from `explode_responses` and excludes header rows."""
    return col("item_pos") > 0


def response_items(responses: DataFrame) -> DataFrame:
    """Return each item of every usable response with its 1-based position, request metadata and raw string fields."""
    request_columns = ["run_id", "list_id", "run_at", "keyword", "fetched_at"]
    items = explode_responses(parse_responses(responses)).where(is_item())
    return items.select(
        "response_id", "item_pos", *request_columns, *ITEM_FIELDS.values()
    )


def top_items(responses: DataFrame, n: int = PAGE_SIZE) -> DataFrame:
    """Return the `n` most relevant items from each keyword's latest usable response."""
    successful = responses.where(
        col("keyword").isNotNull() & (col("status") == OK_STATUS)
    )
    output_fields = ["productId", "title", "lprice", "mallName"]
    page = transform(
        F.slice("items", 1, n),
        lambda item: when(
            item.isNotNull(),
            struct(*(item[field].alias(ITEM_FIELDS[field]) for field in output_fields)),
        ),
    )
    order_by = ["usable", "fetched_at", "response_id"]
    latest = last_per_key(
        parse_responses(successful).select("keyword", *order_by, page.alias("page")),
        ["keyword"],
        order_by,
    )
    items = latest.select("*", posexplode_outer("page").alias("index", "item")).where(
        col("item").isNotNull()
    )
    return items.select(
        "keyword",
        (col("index") + 1).alias("item_pos"),
        "response_id",
        "fetched_at",
        "item.*",
    )


def in_few_splits(responses: DataFrame) -> bool:
    """Check whether the input has so few partitions that most cores would be idle during parsing."""
    n_cores = responses.sparkSession.sparkContext.defaultParallelism
    return responses.rdd.getNumPartitions() <= min(n_cores // 2, _FEW_SPLITS_THRESHOLD)


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate by `response_id`, shuffling response bodies only if `in_few_splits` is true."""
    if in_few_splits(responses):
        n_cores = responses.sparkSession.sparkContext.defaultParallelism
        return last_per_key(
            responses.repartition(n_cores, "response_id"), ["response_id"], ["attempt"]
        )
    return deduplicate_by_key(responses, "response_id", ["attempt"])


def _parse_document(body: Column, *extra_fields: str) -> Column:
    # `from_json` stops after the first value. Sentinels on both sides detect a body that is not one complete value.
    sentinel_json = f'{{"seal":"{_SENTINEL}"}}'
    wrapped = concat(
        lit(f'{{"documents":[{sentinel_json},'), body, lit(f",{sentinel_json}]}}")
    )
    document_fields = ",".join(["seal:string", "lastBuildDate:string", *extra_fields])
    return from_json(
        wrapped,
        f"documents array<struct<{document_fields}>>, flaw string",
        _STRICT_JSON_OPTIONS,
    )


def _unwrap_if_valid(wrapper: Column) -> Column:
    leading, document, trailing = (get(wrapper.documents, index) for index in range(3))
    return when(
        wrapper.flaw.isNull()
        & (leading.seal == _SENTINEL)
        & (trailing.seal == _SENTINEL),
        document,
    )


def _parse_item_objects(body: Column) -> Column:
    """Parse `items` from a valid body, replacing non-objects with null. Return null if `items` is not an array."""
    # Parsed as strings, objects and JSON-encoded strings look the same. Prefix the latter with a space in a second copy.
    padded_body = regexp_replace(body, r'"(?=\{|\\u007[bB])', '" ')
    raw_items, padded_items = (
        from_json(json_col, "items array<string>")["items"]
        for json_col in (body, padded_body)
    )
    return zip_with(
        raw_items,
        padded_items,
        lambda raw, padded: from_json(when(padded.startswith("{"), raw), _ITEM_SCHEMA),
    )
