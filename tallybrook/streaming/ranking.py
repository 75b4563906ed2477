"""Incrementally maintained top-N rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybrook.frames import strip_constraints
from tallybrook.operators.changelog import diff_as_upsert_log
from tallybrook.sinks.keyed_table import KeyedTable
from tallybrook.streaming.job import Job


def maintain_top_n(
    job: Job,
    scores_df: DataFrame,
    group_col: str,
    item_col: str,
    score_col: str,
    n: int,
    name: str = "ranking",
) -> KeyedTable:
    """Maintain the top ``n`` items per group in a table keyed by group and ``place``. Ties sort by item, ascending.

    ``scores_df`` is a streaming aggregate by group and item whose score never decreases, such as a count
    or a maximum. The new top N can then be computed from the previous top N and the top items updated
    in the batch, so the remaining items are never read again.
    """
    ranking = job.table(
        name,
        strip_constraints(scores_df.schema).add("place", "integer"),
        [group_col, "place"],
        found_by=[group_col],
    )

    def get_top_n(df: DataFrame) -> DataFrame:
        # Spark applies this limit in each task before the shuffle, so a skewed group is not a bottleneck.
        rank = F.row_number().over(
            Window.partitionBy(group_col).orderBy(F.desc(score_col), item_col)
        )
        return df.withColumn("place", rank).where(F.col("place") <= n)

    def process_batch(updates_df: DataFrame, batch_id: str) -> None:
        previous_df = ranking.read(
            before=batch_id, matching=updates_df.select(group_col).distinct()
        )
        candidates_df = (
            get_top_n(updates_df)
            .unionByName(previous_df)
            .groupBy(group_col, item_col)
            .agg(F.max(score_col).alias(score_col))
        )
        ranking.write(
            diff_as_upsert_log(previous_df, get_top_n(candidates_df), ranking.keys),
            batch_id,
        )

    job.each_batch(name, scores_df, process_batch, "update")
    return ranking
