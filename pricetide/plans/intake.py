"""The first step of every load: parse landed responses once and quarantine invalid records."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from pricetide.operators.catalog import (
    CATALOG_READERS,
    classify_keywords,
    build_keyword_type_lookup,
)
from pricetide.operators.quarantine import (
    ITEM_RULES,
    ValidationRule,
    quarantine_rows,
    get_rejected_rows,
    valid_items,
)
from pricetide.operators.responses import in_few_splits
from pricetide.plans import layouts
from pricetide.scaling.background import alongside
from pricetide.scaling.checkpoints import pin
from pricetide.scaling.joins import prepare_lookup
from pricetide.scaling.masks import POSITION_COLUMN, row_position
from pricetide.scaling.scratch import SaveFn, scratch_tables
from pricetide.sources.tables import Store
from pricetide.sources.writes import insert_ignore

log = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    """All response entries after validation, and the valid items with their keyword type."""

    entries: DataFrame
    items: DataFrame


@dataclass(frozen=True)
class CollectorConfig:
    """A collector's name, validation rules, and the watch list setting that maps keywords to types."""

    collector: str
    setting: str = "groups_json"
    unlisted_type: str | None = None
    item_rules: tuple[ValidationRule, ...] = ITEM_RULES
    response_rules: tuple[ValidationRule, ...] = ()

    @property
    def type_column(self) -> str:
        """Name of the keyword type column that `with_keyword_types` adds for this collector."""
        return f"keyword_type_{self.collector}"

    def types(self, watch_lists: DataFrame) -> DataFrame:
        """Build the keyword type lookup for each watch list from this collector's setting."""
        return build_keyword_type_lookup(
            CATALOG_READERS[self.setting](watch_lists), per_list=True
        )

    @contextmanager
    def screen(
        self,
        store: Store,
        responses: DataFrame,
        watch_lists: DataFrame,
        save: SaveFn = pin,
    ) -> Iterator[ValidationResult]:
        """Validate the responses, and quarantine rejected rows in the background while the `with` block runs."""
        has_types = self.type_column in responses.columns
        with alongside(
            store.spark, lambda: None if has_types else self.types(watch_lists)
        ) as types_future:
            entries = save(
                quarantine_rows(responses, self.item_rules, self.response_rules)
            )
        if has_types:
            items = valid_items(entries).withColumn(
                "keyword_type", col(self.type_column)
            )
        else:
            items = classify_keywords(
                valid_items(entries), types_future.result(), self.unlisted_type
            )
        with alongside(
            store.spark, lambda: _write_quarantine(store, entries, self.collector)
        ):
            yield ValidationResult(entries, items)


def with_keyword_types(
    responses: DataFrame, watch_lists: DataFrame, configs: Iterable[CollectorConfig]
) -> DataFrame:
    """Add every collector's `type_column` in a single join, avoiding an item-level join per collector."""
    join_key = struct("list_id", "keyword")
    keywords = responses.select("list_id", "keyword").distinct()
    for config in configs:
        classified = classify_keywords(
            keywords, config.types(watch_lists), config.unlisted_type
        )
        keywords = pin(classified.withColumnRenamed("keyword_type", config.type_column))
    type_lookup = prepare_lookup(
        keywords.withColumn("_request", join_key).drop("list_id", "keyword")
    )
    return responses.join(type_lookup, join_key == col("_request"), "left").drop(
        "_request"
    )


@contextmanager
def entry_storage(responses: DataFrame) -> Iterator[SaveFn]:
    """Yield the `save` function for `CollectorConfig.screen`. Saved rows are available until the block exits.

    Large inputs are written to compressed columnar storage and given a `POSITION_COLUMN`, so the rows to store can be
    selected without shuffling their descriptions.
    """
    if in_few_splits(responses):
        yield pin
        return
    with scratch_tables(responses.sparkSession, "zstd") as save:
        yield lambda entries: save(entries).withColumn(POSITION_COLUMN, row_position())


def validate_items(store: Store, responses: DataFrame) -> dict[str, int]:
    """Write valid items and rejected rows to separate tables, and return rejection counts by reason."""
    entries = pin(quarantine_rows(responses))
    with alongside(
        store.spark,
        lambda: insert_ignore(
            store.ensure_table(layouts.VALID_ITEMS), valid_items(entries)
        ),
    ):
        _write_quarantine(store, entries, "validation")
        counts = dict(get_rejected_rows(entries).groupBy("reason").count().collect())
    log.info("set aside: %s", counts)
    return counts


def _write_quarantine(store: Store, entries: DataFrame, collector: str) -> None:
    insert_ignore(
        store.ensure_table(layouts.QUARANTINE),
        get_rejected_rows(entries).withColumn("collector", lit(collector)),
    )
