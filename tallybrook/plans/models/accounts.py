"""Entity resolution: grouping user ids that are linked by shared names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.operators.components import connected_components
from tallybrook.operators.lookup import LookupTable
from tallybrook.sources.tables import read_table
from tallybrook.storage import materialize


def link_accounts(people: DataFrame) -> DataFrame:
    """Return, for each user id, the minimum id and size of its connected component of users with shared names.

    Users who share a name are linked to the minimum user id with that name rather than pairwise, so
    even a very common name adds only one edge per user.
    """
    user_names = materialize(
        people.where("user_id IS NOT NULL").select("user_id", "user_name").distinct()
    )
    non_empty_names = user_names.where("user_name != ''")
    name_stats = non_empty_names.groupBy("user_name").agg(
        F.min("user_id").alias("b"), F.count("*").alias("users")
    )
    min_user_lookup = LookupTable.materialized(
        name_stats.where("users > 1").drop("users")
    )
    edges = min_user_lookup.join(non_empty_names, ["user_name"]).select(
        F.col("user_id").alias("a"), "b"
    )

    members = connected_components(edges).withColumnRenamed("node", "user_id")
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"), F.count("*").alias("group_size")
    )
    users = (
        user_names.select("user_id")
        .distinct()
        .join(LookupTable.of(groups).join(members, ["component"]), "user_id", "left")
    )
    return users.select(
        "user_id",
        F.coalesce("group_id", "user_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def linked_user_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the user ids in the person records that are connected through shared names."""
    return link_accounts(read_table(spark, data_dir, "person_records"))
