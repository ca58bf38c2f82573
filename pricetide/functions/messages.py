"""Alert message formatting. Each alert type has a default template and accepts a custom one with the same `{fields}`."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_number,
    lit,
    replace,
    struct,
    to_json,
)

from pricetide.functions.times import DAY, HOUR, SECOND, format_time

MISSING = "n/a"

PRICE_DROP_TEMPLATE = (
    "Price drop: {title}\n"
    "Now {last_price} won, as of {dt} h.\n"
    "That is {max_drop} won ({max_drop_pct}%) against the peak of {max_price} won at {max_price_dt} h,\n"
    "and {price_diff} won ({price_diff_pct}%) against the first price of {first_price} won at {first_price_dt} h.\n"
    "It has averaged {avg_price} won, with a low of {min_price} won at {min_price_dt} h.\n"
    "Found under {keyword} ({keyword_type}): {link}"
)

BUY_SIGNAL_TEMPLATE = (
    "Good time to buy: {title}\n"
    "Now {last_price} won, on {dt}.\n"
    "That is {price_diff} won ({price_diff_pct}%) against the opening price of {first_price} won,\n"
    "and {max_drop} won against the high of {max_price} won, or {max_drop_pct}% off.\n"
    "It has averaged {avg_price} won, with a low of {min_price} won.\n"
    "Found under {keyword} ({keyword_type}): {link}"
)

DISCOUNT_TEMPLATE = (
    "Deep discount: {title}\n"
    "Now {last_price} won, as of {dt}.\n"
    "Save {first_drop} won ({first_drop_pct}%) on the opening price of {first_price} won,\n"
    "and {max_drop} won ({max_drop_pct}%) on the high of {max_price} won.\n"
    "It has averaged {avg_price} won, with a low of {min_price} won.\n"
    "Found under {keyword} ({keyword_type}): {link}"
)


def format_amount(amount: Column) -> Column:
    """Format an amount with thousands separators and no decimals, e.g. `-3,000`."""
    return format_number(amount, 0)


def format_mean(mean: Column) -> Column:
    """Format a mean with thousands separators and two decimals, e.g. `1,234.50`."""
    return format_number(mean, 2)


def format_percent(percent: Column) -> Column:
    """Format a percentage with two decimals and no thousands separators, e.g. `-25.00`."""
    return replace(format_mean(percent), lit(","))


def render(template: str, fields: Mapping[str, Column]) -> Column:
    """Substitute the template's `{fields}`. Nulls render as `n/a`, so the result is never null."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name is None:
            continue
        if name not in fields:
            raise ValueError(
                f"unknown template field {name!r}; choose from {sorted(fields)}"
            )
        parts.append(coalesce(fields[name], lit(MISSING)))
    return concat(*parts)


def price_drop_message(template: str = PRICE_DROP_TEMPLATE) -> Column:
    """Render the price drop alert for a mart row that also has `max_drop` and `max_drop_pct`."""
    return render(
        template,
        _listing_fields()
        | _format_fields(
            lambda ts: format_time(ts, HOUR),
            "dt",
            "first_price_dt",
            "min_price_dt",
            "max_price_dt",
        )
        | _format_fields(format_amount, "avg_price", "price_diff")
        | _format_fields(format_percent, "price_diff_pct"),
    )


def buy_signal_message(template: str = BUY_SIGNAL_TEMPLATE) -> Column:
    """Render the digest entry for a signal row that also has `max_drop` and `max_drop_pct`."""
    return render(
        template,
        _listing_fields()
        | _format_fields(lambda ts: format_time(ts, DAY), "dt")
        | _format_fields(format_mean, "avg_price")
        | _format_fields(format_amount, "price_diff")
        | _format_fields(format_percent, "price_diff_pct"),
    )


def discount_message(template: str = DISCOUNT_TEMPLATE) -> Column:
    """Render the discount alert for a signal row that also has `first_drop`, `max_drop` and their percentages."""
    return render(
        template,
        _listing_fields()
        | _format_fields(lambda ts: format_time(ts, SECOND), "dt")
        | _format_fields(format_mean, "avg_price")
        | _format_fields(format_amount, "first_drop")
        | _format_fields(format_percent, "first_drop_pct"),
    )


def chat_payload(message: Column) -> Column:
    """Build the JSON payload `{"text": message}` that a chat webhook expects."""
    return to_json(struct(message.alias("text")))


def _format_fields(
    formatter: Callable[[Column], Column], *names: str
) -> dict[str, Column]:
    return {name: formatter(col(name)) for name in names}


def _listing_fields() -> dict[str, Column]:
    return (
        {name: col(name) for name in ("title", "link", "keyword", "keyword_type")}
        | _format_fields(
            format_amount,
            "first_price",
            "last_price",
            "min_price",
            "max_price",
            "max_drop",
        )
        | _format_fields(format_percent, "max_drop_pct")
    )
