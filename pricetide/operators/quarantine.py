"""Validate items and quarantine invalid ones, so that one bad row never fails a load."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from pricetide.functions.numbers import parse_amount, parse_number
from pricetide.functions.times import response_time
from pricetide.operators.responses import (
    OK_STATUS,
    is_item,
    parse_responses,
    explode_responses,
)


@dataclass(frozen=True)
class ValidationRule:
    """A rule that quarantines a row with `reason` if the string in `column` fails the `accepts` predicate."""

    reason: str
    column: str
    accepts: Callable[[Column], Column]


PRODUCT_ID_RULE = ValidationRule(
    "bad_product_id", "product_id", lambda text: parse_number(text).isNotNull()
)
PRODUCT_ID_OR_BLANK_RULE = ValidationRule(
    "bad_product_id",
    "product_id",
    lambda text: text.isNotNull() & parse_amount(text).isNotNull(),
)
LOWEST_PRICE_RULE = ValidationRule(
    "bad_lprice", "lprice", lambda text: parse_amount(text).isNotNull()
)
HIGHEST_PRICE_RULE = ValidationRule(
    "bad_hprice", "hprice", lambda text: parse_amount(text).isNotNull()
)
PRODUCT_TYPE_RULE = ValidationRule(
    "bad_product_type",
    "product_type",
    lambda text: text.isNull() | parse_number(text).try_cast("int").isNotNull(),
)
BUILD_DATE_RULE = ValidationRule(
    "bad_date", "build_date", lambda text: response_time(text).isNotNull()
)

ITEM_RULES = (PRODUCT_ID_RULE, LOWEST_PRICE_RULE, HIGHEST_PRICE_RULE)


def quarantine_rows(
    responses: DataFrame,
    item_rules: Sequence[ValidationRule] = ITEM_RULES,
    response_rules: Sequence[ValidationRule] = (),
) -> DataFrame:
    """Explode responses and tag each row with the `reason` and `bad_value` of its first rule violation.

    Failed requests and malformed bodies are always quarantined. A quarantined response is rejected
    as a whole and produces no item rows.
    """
    parsed = parse_responses(responses).withColumn(
        "_fault",
        coalesce(
            _fault(~col("status").eqNullSafe(OK_STATUS), "failed_request"),
            _fault(~col("usable"), "bad_body"),
            *map(_rule_violation, response_rules),
        ),
    )
    exploded = explode_responses(
        parsed.withColumn("items", when(col("_fault").isNull(), col("items")))
    )
    first_violation = coalesce(
        "_fault", *(when(is_item(), _rule_violation(rule)) for rule in item_rules)
    )
    return (
        exploded.withColumn("_fault", first_violation)
        .select("*", "_fault.*")
        .drop("_fault")
    )


def valid_items(validated: DataFrame) -> DataFrame:
    """Return the items from `quarantine_rows` that passed validation."""
    return validated.where(is_item() & col("reason").isNull())


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the items and responses from `quarantine_rows` that failed validation."""
    return validated.where(col("reason").isNotNull())


def _rule_violation(rule: ValidationRule) -> Column:
    return _fault(~rule.accepts(col(rule.column)), rule.reason, rule.column)


def _fault(condition: Column, reason: str, column: str | None = None) -> Column:
    value = col(column) if column else lit(None).cast("string")
    return when(
        condition, struct(lit(reason).alias("reason"), value.alias("bad_value"))
    )
