"""Data quality checks on the collected data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    inline,
    lead,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from pricetide.analytics.series import hourly_prices
from pricetide.functions.times import (
    HOUR,
    period_number,
    periods_between,
    truncate_time,
)
from pricetide.operators.catalog import keywords_from_groups, keywords_from_map
from pricetide.operators.filters import filter_not_null
from pricetide.operators.normalize import union_batches
from pricetide.operators.responses import OK_STATUS
from pricetide.scaling.checkpoints import pin
from pricetide.scaling.joins import prepare_lookup, matching


def poll_gaps(observations: DataFrame) -> DataFrame:
    """Find ranges of missing hours within each keyword's history, flagging those that affected all keywords."""
    hour = col("hour")
    keyword_hours = pin(
        observations.select(
            "keyword", truncate_time(col("dt"), HOUR).alias("hour")
        ).distinct()
    )
    # This array is bounded: at most 8,784 distinct hours per year.
    all_hours = keyword_hours.agg(sort_array(collect_set(hour)).alias("hours"))
    shifted_hours = F.slice("hours", 2, size("hours"))
    global_next_hours = all_hours.select(
        inline(arrays_zip("hours", shifted_hours))
    ).toDF("hour", "table_resumes")

    next_hour = lead(hour).over(Window.partitionBy("keyword").orderBy(hour))
    gaps = (
        filter_not_null(keyword_hours, "keyword")
        .withColumn("resumes", next_hour)
        .where(col("resumes") > hour + HOUR)
    )
    return gaps.join(prepare_lookup(global_next_hours), "hour").select(
        "keyword",
        (hour + HOUR).alias("gap_start"),
        (col("resumes") - HOUR).alias("gap_end"),
        (periods_between(hour, col("resumes"), HOUR) - 1).alias("n_hours"),
        (col("resumes") == col("table_resumes")).alias("general_outage"),
    )


def history_reconciliation(warehouse: DataFrame, observations: DataFrame) -> DataFrame:
    """Reconcile the two sources per hour, counting products whose prices match, differ or appear in only one."""
    warehouse_prices = hourly_prices(
        filter_not_null(warehouse, "productid", "lprice"), "productid"
    )
    with_join_key = observations.withColumn(
        "productid", col("product_id").cast("string")
    )
    observed_prices = hourly_prices(
        filter_not_null(with_join_key, "product_id", "lprice"), "productid"
    ).withColumnRenamed("lprice", "observed")
    abs_diff = F.abs(col("lprice") - col("observed"))
    return (
        warehouse_prices.join(observed_prices, ["productid", "hour_start"], "full")
        .groupBy("hour_start")
        .agg(
            count_if(abs_diff == 0).alias("n_equal"),
            count_if(abs_diff > 0).alias("n_different"),
            count_if(col("observed").isNull()).alias("n_only_warehouse"),
            count_if(col("lprice").isNull()).alias("n_only_observations"),
            F.max(abs_diff).alias("max_gap"),
        )
    )


def observation_checks(observations: DataFrame) -> DataFrame:
    """Check for defects that distort signals or anomalies. Return one row per check with its failing row count."""
    lprice, hprice = col("lprice"), col("hprice")
    failure_conditions = {
        "product_missing": col("product_id").isNull(),
        "keyword_missing": _is_empty("keyword"),
        "title_missing": _is_empty("title"),
        "price_null": lprice.isNull(),
        "price_not_positive": lprice <= 0,
        "high_below_low": (hprice > 0) & (hprice < lprice),
        "off_the_hour": col("dt") != truncate_time(col("dt"), HOUR),
    }
    check_exprs = [
        _check_result(name, lit(1), condition)
        for name, condition in failure_conditions.items()
    ]
    row_checks = observations.agg(array(*check_exprs).alias("verdicts")).select(
        inline("verdicts")
    )

    product_hours = observations.groupBy("product_id", period_number(col("dt"), HOUR))
    is_duplicate = col("product_id").isNotNull() & (col("n") > 1)
    key_counts = product_hours.agg(count("*").alias("n"), F.min("id").alias("id"))
    key_check = key_counts.agg(
        _check_result("product_hour_repeated", col("n"), is_duplicate).alias("verdict")
    )
    return row_checks.union(key_check.select("verdict.*")).withColumn(
        "passed", col("n_failed") == 0
    )


def watch_list_coverage(watch_lists: DataFrame, responses: DataFrame) -> DataFrame:
    """Report coverage for each polled watch list, with one row per configured or searched keyword.

    `finding` is the first that applies: `not_listed` (in neither setting), `not_polled`, `never_answered` (no
    status 200 response), `settings_differ` (the settings disagree on the keyword's presence or type), otherwise `ok`.
    """
    key_cols = ["list_id", "keyword"]
    entry = struct("keyword_pos", "keyword_type")
    keyword_records = union_batches(
        keywords_from_groups(watch_lists).select(*key_cols, entry.alias("grouped")),
        keywords_from_map(watch_lists).select(*key_cols, entry.alias("flat")),
        filter_not_null(responses, "keyword").select(*key_cols, "run_id", "status"),
    )
    polled = matching(
        keyword_records,
        prepare_lookup(responses.select("list_id").distinct()),
        "list_id",
    )
    keywords = polled.groupBy(*key_cols).agg(
        F.min("grouped").alias("grouped"),
        F.min("flat").alias("flat"),
        count_distinct("run_id").alias("n_runs"),
        count_distinct(when(col("status") == OK_STATUS, col("run_id"))).alias(
            "n_answered"
        ),
    )
    grouped, flat = col("grouped"), col("flat")
    finding = (
        when(grouped.isNull() & flat.isNull(), "not_listed")
        .when(col("n_runs") == 0, "not_polled")
        .when(col("n_answered") == 0, "never_answered")
        .when(grouped.keyword_type == flat.keyword_type, "ok")
        .otherwise("settings_differ")
    )
    type_cols = [
        grouped.keyword_type.alias("grouped_type"),
        flat.keyword_type.alias("flat_type"),
    ]
    return keywords.select(
        *key_cols, *type_cols, "n_runs", "n_answered", finding.alias("finding")
    )


def _is_empty(column: str) -> Column:
    return coalesce(column, lit("")) == ""


def _check_result(name: str, n_rows: Column, failure_condition: Column) -> Column:
    return struct(
        lit(name).alias("check_name"),
        coalesce(F.sum(n_rows), lit(0)).alias("n_rows"),
        coalesce(F.sum(when(failure_condition, n_rows)), lit(0)).alias("n_failed"),
        F.min(when(failure_condition, col("id"))).alias("first_id"),
    )
