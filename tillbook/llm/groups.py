"""Duplicate grouping by connected components over the edges between distinct items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup_join
from tillbook.operators.staging import stage


def propagate_component_min(
    nodes: DataFrame, edges: DataFrame, column: str
) -> DataFrame:
    """Return the nodes that have duplicates, with ``column`` replaced by its minimum over their connected component.

    :param nodes: one row per ``node``, with the ``count`` of identical rows that it represents.
    :param edges: an edge list with two columns of node ids.
    """
    labelled = nodes.join(connected_components(edges), "node", "left").where(
        "count > 1 OR component IS NOT NULL"
    )
    members = stage(labelled.withColumn("component", F.coalesce("component", "node")))
    component_mins = stage(
        members.groupBy("component").agg(F.min(column).alias(column))
    )
    return stage(
        lookup_join(
            members.drop(column), component_mins, ["component"], spread_by=["node"]
        ).drop("component")
    )
