"""Build near-duplicate groups from the edges between classes of exact duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from pricetide.scaling.components import find_component_roots
from pricetide.scaling.joins import prepare_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in `edges` with its `component_id`, the smallest node in its connected component."""
    roots = find_component_roots(edges)
    component_ids = prepare_lookup(
        roots.groupBy("root").agg(F.min("node").alias("component_id"))
    )
    return roots.join(component_ids, "root").select("node", "component_id")


def add_component_id(
    df: DataFrame,
    node_col: str,
    components: DataFrame,
    output_col: str = "component_id",
) -> DataFrame:
    """Add the component id of `node_col` from the materialized `components`. An isolated node gets its own id."""
    joined = df.join(components.toDF(node_col, "_component"), node_col, "left")
    return joined.withColumn(output_col, coalesce("_component", node_col)).drop(
        "_component"
    )
