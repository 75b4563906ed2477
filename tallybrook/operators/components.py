"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybrook.operators.lookup import LookupTable
from tallybrook.storage import materialize, scratch_folder


def connected_components(edges: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Return each ``node`` and its ``component`` (a representative node) for the edges between ``a`` and ``b``.

    Each pass merges every node into the member of its neighbourhood with the lowest hash. This is
    expected to remove at least a quarter of the nodes for any graph shape, so even long chains need
    only a logarithmic number of passes, each over fewer edges. Nodes with only self-loops are
    excluded. The result is materialized in ``output_dir``, or under the shared root by default.
    """
    with scratch_folder(edges.sparkSession, "components") as scratch_dir:
        edges = materialize(_normalise_edges(edges), scratch_dir)
        mappings: list[LookupTable] = []
        while (
            mapping := LookupTable.materialized(
                _find_min_neighbours(edges, len(mappings)), scratch_dir
            )
        ).size:
            mappings.append(mapping)
            edges = materialize(
                _normalise_edges(
                    _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
                ),
                scratch_dir,
            )
        # Compose the mappings from smallest to largest so that all joins except the last stay small.
        components = mappings.pop() if mappings else mapping
        while mappings:
            components = LookupTable.materialized(
                _relabel_nodes(mappings.pop().table, "component", components),
                scratch_dir,
            )
        return materialize(components.table, output_dir)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _find_min_neighbours(edges: DataFrame, pass_number: int) -> DataFrame:
    def hash_rank(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(pass_number), column).alias("rank"),
            F.col(column).alias("node"),
        )

    directed_edges = edges.toDF("node", "neighbour").union(edges.select("b", "a"))
    # Even passes exclude the node itself, which contracts a star graph at once instead of halving it.
    candidate = (
        F.least(hash_rank("node"), hash_rank("neighbour"))
        if pass_number % 2
        else hash_rank("neighbour")
    )
    return directed_edges.groupBy("node").agg(
        F.min(candidate)["node"].alias("component")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: LookupTable) -> DataFrame:
    joined = mapping.named(column, "_merged").join(df, [column], "left")
    return joined.withColumn(column, F.coalesce("_merged", column)).select(*df.columns)
