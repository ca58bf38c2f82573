"""Keyword catalogs: the keywords each watch list polls, with their order and type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    struct,
    when,
)

from pricetide.scaling.joins import prepare_lookup

# Fallback types for keywords missing from the catalog: "other" and "unknown".
OTHER_TYPE = "기타"
UNKNOWN_TYPE = "알수없음"

# Spark's JSON parser coerces any value to a string and ignores trailing content. Both settings
# have a fixed nesting depth, so a regex can validate their structure exactly.
_JSON_WHITESPACE = r"[ \t\r\n]*+"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_STRING_OR_NULL = f"(?:{_JSON_STRING}|null)"


def _comma_separated_pattern(element: str) -> str:
    return f"{_JSON_WHITESPACE}(?:{element}{_JSON_WHITESPACE}(?:,{_JSON_WHITESPACE}{element}{_JSON_WHITESPACE})*+)?+"


def _json_object_pattern(value: str) -> str:
    members = _comma_separated_pattern(
        f"{_JSON_STRING}{_JSON_WHITESPACE}:{_JSON_WHITESPACE}{value}"
    )
    return rf"\A{_JSON_WHITESPACE}\{{{members}\}}{_JSON_WHITESPACE}\z"


_SETTING_PATTERNS = {
    "groups_json": _json_object_pattern(
        rf"(?:\[{_comma_separated_pattern(_JSON_STRING_OR_NULL)}\]|null)"
    ),
    "map_json": _json_object_pattern(_JSON_STRING_OR_NULL),
}


def keywords_from_groups(watch_lists: DataFrame) -> DataFrame:
    """Parse `groups_json` (`{type: [keyword, ...]}`) into catalog rows. Duplicate keywords are preserved."""
    groups = _explode_json_members(watch_lists, "groups_json", "array<string>")
    keywords = groups.select(
        "list_id",
        "place",
        col("name").alias("keyword_type"),
        posexplode("value").alias("index", "keyword"),
    )
    return _add_keyword_position(
        keywords.where(col("keyword").isNotNull()), "place", "index"
    )


def keywords_from_map(watch_lists: DataFrame) -> DataFrame:
    """Parse `map_json` (`{keyword: type}`) into catalog rows."""
    members = _explode_json_members(watch_lists, "map_json", "string")
    return _add_keyword_position(
        members.withColumnsRenamed({"name": "keyword", "value": "keyword_type"}),
        "place",
    )


CATALOG_READERS = {"groups_json": keywords_from_groups, "map_json": keywords_from_map}


def unreadable_settings(watch_lists: DataFrame, setting: str) -> DataFrame:
    """Return the watch lists whose `setting` (`groups_json` or `map_json`) is missing or malformed."""
    problem = when(col(setting).isNull(), "missing").when(
        ~_is_valid_setting(setting), "malformed"
    )
    flagged = watch_lists.select(
        "list_id", lit(setting).alias("setting"), problem.alias("problem")
    )
    return flagged.where(col("problem").isNotNull())


def build_keyword_type_lookup(catalog: DataFrame, per_list: bool = False) -> DataFrame:
    """Build a lookup table with the type of each keyword's first catalog entry, globally or per watch list."""
    key_cols = ["list_id", "keyword"] if per_list else ["keyword"]
    first_entry = min_by(struct("keyword_type"), struct("list_id", "keyword_pos"))
    return prepare_lookup(catalog.groupBy(*key_cols).agg(first_entry.alias("entry")))


def classify_keywords(
    df: DataFrame, type_lookup: DataFrame, default: str | None = None
) -> DataFrame:
    """Set `keyword_type` from `build_keyword_type_lookup` output, even if null. Unmatched keywords get `default`."""
    keyword_type = when(col("entry").isNull(), default).otherwise(
        col("entry.keyword_type")
    )
    return (
        df.join(type_lookup, type_lookup.drop("entry").columns, "left")
        .withColumn("keyword_type", keyword_type)
        .drop("entry")
    )


def compare_keyword_types(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare each observation's stored keyword type with its current type in the catalog."""
    stored = observations.select(
        "id", "keyword", col("keyword_type").alias("stored_type")
    )
    changed = ~col("stored_type").eqNullSafe(col("keyword_type"))
    return classify_keywords(
        stored, build_keyword_type_lookup(catalog), OTHER_TYPE
    ).select("id", "keyword", "stored_type", "keyword_type", changed.alias("changed"))


def _is_valid_setting(setting: str) -> Column:
    return col(setting).rlike(_SETTING_PATTERNS[setting])


def _explode_json_members(
    watch_lists: DataFrame, setting: str, value_type: str
) -> DataFrame:
    """Explode each watch list's JSON object into members. Duplicate keys keep their first position and last value."""
    parsed = from_json(
        when(_is_valid_setting(setting), col(setting)), f"map<string,{value_type}>"
    )
    members = watch_lists.select(
        "list_id", posexplode(parsed).alias("place", "name", "value")
    )
    # A watch list is a single JSON value, so it fits in one task. Later steps reuse this partitioning.
    return (
        members.repartition("list_id")
        .groupBy("list_id", "name")
        .agg(max_by("value", "place").alias("value"), F.min("place").alias("place"))
    )


def _add_keyword_position(keywords: DataFrame, *order_cols: str) -> DataFrame:
    position = row_number().over(Window.partitionBy("list_id").orderBy(*order_cols))
    return keywords.select(
        "list_id", position.alias("keyword_pos"), "keyword", "keyword_type"
    )
