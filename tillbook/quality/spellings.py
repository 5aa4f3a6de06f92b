"""Detection of misspelt city names, which split one city's revenue across several KPI rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup_join
from tillbook.operators.similarity import edit_distance_join
from tillbook.operators.staging import stage


def city_spelling_groups(fact: DataFrame, max_distance: int = 1) -> DataFrame:
    """Return each city with its group's most frequent spelling and total revenue.

    Groups are the connected components formed by linking spellings within ``max_distance`` edits of each other.
    """
    cities = stage(
        fact.groupBy("city")
        .agg(F.count("*").alias("sale_rows"), F.sum("revenue").alias("revenue"))
        .withColumn("node", F.lower("city"))
    ).where(F.col("city") != "")
    spellings = cities.select("node").distinct()
    components = connected_components(
        edit_distance_join(spellings, spellings, max_distance).select("probe", "target")
    )
    members = cities.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    canonical_cities = members.groupBy("component").agg(
        F.min_by("city", F.struct(-F.col("sale_rows"), "city")).alias("canonical_city"),
        F.sum("revenue").alias("group_revenue"),
    )
    labelled = lookup_join(members, canonical_cities, ["component"], spread_by=["city"])
    return labelled.select("city", "sale_rows", "canonical_city", "group_revenue")
