"""Build price drop, discount and buy signal alerts as rows with a `message` column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
)

from pricetide.functions import messages
from pricetide.functions.numbers import integer_divide
from pricetide.functions.prices import DROP_RATIO, drop_metrics
from pricetide.operators.mart import filter_price_drops
from pricetide.operators.signals import (
    DEEP_DISCOUNT_PCT,
    DESCRIPTION_COLUMNS,
    filter_deep_discounts,
)
from pricetide.scaling.numbering import add_row_numbers

DIGEST_SIZE = 20


def price_drop_alerts(
    mart: DataFrame,
    ratio: float = DROP_RATIO,
    template: str = messages.PRICE_DROP_TEMPLATE,
) -> DataFrame:
    """Return one alert per mart product whose price has dropped to `ratio` times its peak or average."""
    drop_columns = drop_metrics(
        "max_drop", col("max_price"), col("last_price"), fall_is_negative=True
    )
    return (
        filter_price_drops(mart, ratio)
        .withColumns(drop_columns)
        .withColumn("message", messages.price_drop_message(template))
    )


def rank_discounts(signals: DataFrame) -> DataFrame:
    """Add `alert_rank`, starting at 1 for the deepest discount."""
    ranked = add_row_numbers(
        signals, "alert_rank", ["price_diff_pct", "product_id", *DESCRIPTION_COLUMNS]
    )
    return ranked.select("alert_rank", *signals.columns)


def discount_alerts(
    signals: DataFrame,
    max_change_pct: float = DEEP_DISCOUNT_PCT,
    template: str = messages.DISCOUNT_TEMPLATE,
) -> DataFrame:
    """Return one ranked alert per deep-discount signal, with savings as positive numbers."""
    last_price = col("last_price")
    savings = {
        **drop_metrics("first_drop", col("first_price"), last_price),
        **drop_metrics("max_drop", col("max_price"), last_price),
    }
    ranked = rank_discounts(filter_deep_discounts(signals, max_change_pct))
    return ranked.withColumns(savings).withColumn(
        "message", messages.discount_message(template)
    )


def buy_signal_digest(
    signals: DataFrame,
    max_items: int = DIGEST_SIZE,
    template: str = messages.BUY_SIGNAL_TEMPLATE,
) -> DataFrame:
    """Batch all signals, ordered by product, into numbered messages of at most `max_items` entries."""
    entries = (
        add_row_numbers(signals, "entry_no", ["product_id", *DESCRIPTION_COLUMNS])
        .withColumns(drop_metrics("max_drop", col("max_price"), col("last_price")))
        .withColumn("max_drop", -col("max_drop"))
        .withColumn("entry", messages.buy_signal_message(template))
    )
    return build_alert_digest(entries, max_items)


def build_alert_digest(entries: DataFrame, max_items: int = DIGEST_SIZE) -> DataFrame:
    """Concatenate up to `max_items` `(entry_no, product_id, entry)` rows per message, separated by blank lines."""
    if max_items < 1:
        raise ValueError("a digest needs room for at least one entry")
    sorted_entries = sort_array(collect_list(struct("entry_no", "entry")))
    return entries.groupBy(
        (integer_divide(col("entry_no") - 1, lit(max_items)) + 1).alias("digest_no")
    ).agg(
        count("*").cast("int").alias("n_entries"),
        F.min("product_id").alias("first_product_id"),
        F.max("product_id").alias("last_product_id"),
        array_join(sorted_entries["entry"], "\n\n").alias("message"),
    )
