"""Run all collectors against one store and reconcile their item counts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from pricetide.operators.normalize import union_batches
from pricetide.operators.quarantine import ValidationRule
from pricetide.operators.responses import is_item, parse_responses, explode_responses
from pricetide.plans import layouts
from pricetide.plans.ingest import PROFILES, ingest
from pricetide.plans.intake import CollectorConfig, entry_storage, with_keyword_types
from pricetide.plans.warehouse import STAGING_INTAKE, load_staging, offers_of
from pricetide.scaling.checkpoints import checkpoint_with_metrics
from pricetide.scaling.scratch import scratch_tables
from pricetide.sources.tables import Store

_COLLECTORS = (
    (STAGING_INTAKE, layouts.STAGING),
    *((profile.intake, profile.table) for profile in PROFILES),
)
_KEY = ["collector", "run_id"]


class ReconciliationError(RuntimeError):
    """Raised when stored and quarantined row counts do not reconcile with the polled items."""


def run_all_collectors(
    store: Store, responses: DataFrame, watch_lists: DataFrame
) -> None:
    """Load the responses into staging and each profile's table, applying each collector's validation rules."""
    with scratch_tables(store.spark, "zstd") as save:
        responses = save(
            with_keyword_types(
                responses, watch_lists, (config for config, _ in _COLLECTORS)
            )
        )
        with entry_storage(responses) as save_entries:
            load_staging(store, offers_of(store, responses, watch_lists, save_entries))
        for profile in PROFILES:
            ingest(store, responses, watch_lists, profile)


def reconcile_item_counts(store: Store, responses: DataFrame) -> DataFrame:
    """Return `n_items` and its breakdown by outcome for each `collector` and each `run_id` in the responses.

    Each item is counted in the first matching category: `n_bad`, `n_undated`, `n_refused` (run rejected), `n_stored`
    or `n_superseded`. Raises `ReconciliationError` if the counts disagree with the stored tables and the quarantine.
    """
    entries = explode_responses(parse_responses(responses))
    classified = entries.select(
        "run_id", inline(array(*(_classify_entry(config) for config, _ in _COLLECTORS)))
    )
    flags = [
        classified,
        _flag_keys(
            store.ensure_table(layouts.QUARANTINE).read().where(is_item()),
            "n_quarantined",
        ),
        _flag_keys(store.ensure_table(layouts.REJECTED_RUNS).read(), "n_refusals"),
        *(
            _flag_keys(
                store.ensure_table(spec)
                .read()
                .withColumn("collector", lit(config.collector)),
                "n_stored",
            )
            for config, spec in _COLLECTORS
        ),
    ]
    flags = union_batches(*flags)
    counts = flags.groupBy(*_KEY).agg(
        *(count_if(name).alias(name) for name in flags.drop(*_KEY).columns)
    )

    n_valid = col("n_items") - col("n_bad") - col("n_undated")
    report = (
        counts.where(col("n_entries") > 0)
        .withColumn("n_refused", when(col("n_refusals") > 0, n_valid).otherwise(0))
        .withColumn("n_superseded", n_valid - col("n_refused") - col("n_stored"))
    )
    is_mismatch = (col("n_superseded") < 0) | (
        col("n_quarantined") != col("n_rejected_alone")
    )
    report, first_mismatch = checkpoint_with_metrics(
        report, F.min(when(is_mismatch, struct(*_KEY)))
    )
    if first_mismatch:
        raise ReconciliationError(
            f"the store does not account for the items of {first_mismatch.asDict()}"
        )
    return report.select(
        *_KEY, "n_items", "n_bad", "n_undated", "n_refused", "n_stored", "n_superseded"
    )


def _classify_entry(config: CollectorConfig) -> Column:
    """Build an entry's count flags. Invalid items in an undated response are quarantined at the response level."""
    invalid = is_item() & _violates_any(config.item_rules)
    undated = is_item() & _violates_any(config.response_rules)
    flags = {
        "n_items": is_item(),
        "n_bad": invalid,
        "n_undated": undated & ~invalid,
        "n_rejected_alone": invalid & ~undated,
    }
    fields = {"collector": lit(config.collector), "n_entries": lit(True), **flags}
    return struct(*(value.alias(name) for name, value in fields.items()))


def _violates_any(rules: Sequence[ValidationRule]) -> Column:
    return reduce(or_, (~rule.accepts(col(rule.column)) for rule in rules), lit(False))


def _flag_keys(df: DataFrame, flag_col: str) -> DataFrame:
    return df.select(*_KEY, lit(True).alias(flag_col))
