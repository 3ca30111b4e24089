"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node selects the node with the smallest hash among itself and its
neighbours as its representative, and nodes with the same representative are merged. The graph
shrinks by a constant factor each time, so even a path graph needs only O(log n) iterations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from valuesieve.workspace import materialize


def _choose_representatives(edges_df: DataFrame, iteration: int) -> DataFrame:
    def build_sort_key(column: str) -> Column:
        return struct(
            xxhash64(column, lit(iteration)).alias("lot"), col(column).alias("name")
        )

    representative = F.min(least(build_sort_key("node"), build_sort_key("neighbour")))[
        "name"
    ]
    return edges_df.groupBy("node").agg(representative.alias("component"))


def _contract_edges(edges_df: DataFrame, representatives_df: DataFrame) -> DataFrame:
    def relabel_and_reverse(df: DataFrame) -> DataFrame:
        joined_df = df.join(representatives_df, "node")
        return joined_df.select("neighbour", "component").toDF("node", "neighbour")

    contracted_df = relabel_and_reverse(relabel_and_reverse(edges_df))
    return contracted_df.filter(col("node") != col("neighbour")).distinct()


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list with its ``component``, identified by a member node.

    ``edges_df`` must contain every (``node``, ``neighbour``) edge in both directions. It is read
    several times, so it should be materialized.
    """
    mappings = [_choose_representatives(edges_df, 0)]
    while not (
        edges_df := materialize(_contract_edges(edges_df, mappings[-1]))
    ).isEmpty():
        mappings.append(_choose_representatives(edges_df, len(mappings)))

    # Propagate labels from the last iteration to the first, so no join key spans a whole component.
    components_df = mappings.pop()
    for representatives_df in reversed(mappings):
        labels_df = components_df.toDF("component", "final")
        components_df = representatives_df.join(labels_df, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return components_df
