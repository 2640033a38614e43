"""Connected components and edge builders for shared keys and names within an edit distance of one.

Edges are DataFrames with the columns ``node`` and ``other``. To avoid generating all pairs in a group, each
member is connected only to the group's minimum node.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    overlay,
    sequence,
    stack,
    when,
)

from docketry.operators.joins import with_group_aggregates
from docketry.scratch import checkpoint


def build_shared_key_edges(
    nodes: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Build edges connecting all ``node_col`` values that share the same ``keys``. Input rows should be distinct."""
    with_min_node = with_group_aggregates(
        nodes.select(node_col, *keys),
        keys,
        F.min(node_col).alias("other"),
        spread_by=[node_col],
    )
    return with_min_node.select(col(node_col).alias("node"), "other")


def build_one_edit_edges(
    nodes: DataFrame,
    min_length: int,
    text_col: str = "node",
    within: Sequence[str] = (),
) -> DataFrame:
    """Build edges connecting nodes whose ``text_col`` differs by one insertion, deletion or substitution.

    The ``within`` columns are blocking keys: only nodes in the same block are compared, and their strings
    must be distinct.

    Each string of at least ``min_length`` characters is indexed by itself and by its single-character deletion
    variants. Two strings are one edit apart if and only if one is a variant of the other or deleting the same
    position from both gives the same variant, so matches need no verification. The number of strings per
    variant is bounded by its length times the alphabet size, regardless of data volume.
    """
    eligible_nodes = nodes.filter(length(text_col) >= min_length)
    positions = eligible_nodes.withColumn(
        "position", explode(sequence(lit(0), length(text_col)))
    )
    is_original = col("position") == 0
    variant = when(is_original, col(text_col)).otherwise(
        overlay(text_col, lit(""), "position", 1)
    )
    variant_index = positions.select(
        "node", *within, "position", variant.alias("variant")
    )

    variant_window = Window.partitionBy(*within, "variant").orderBy("position")
    exact_match_node = F.min(when(is_original, col("node"))).over(variant_window)
    same_position_node = F.min("node").over(variant_window.rangeBetween(0, 0))
    return variant_index.select(
        "node", coalesce(exact_match_node, same_position_node).alias("other")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the minimum node it is connected to. Minimum nodes are omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), until every component is a star centred on its minimum node. The edge count never
    grows, a path converges in a number of iterations logarithmic in its length, and high-degree nodes are salted.
    """
    node = col("node")
    other = col("other")
    min_neighbour = col("smallest")
    directed_edges = checkpoint(
        edges.filter(node != other)
        .select(greatest(node, other).alias("node"), least(node, other).alias("other"))
        .distinct()
    )
    while True:
        symmetric_edges = directed_edges.select(
            stack(lit(2), node, other, other, node).alias("node", "other")
        )
        adjacency = checkpoint(
            with_group_aggregates(
                symmetric_edges,
                ["node"],
                F.min(other).alias("smallest"),
                count("*").alias("degree"),
                spread_by=["other"],
            )
        )
        if adjacency.filter((min_neighbour < node) & (col("degree") > 1)).isEmpty():
            return adjacency.filter(other < node).select(node, other.alias("component"))

        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        large_star_edges = adjacency.filter(other > node).select(
            other.alias("node"), least(node, min_neighbour).alias("other")
        )
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        with_min_neighbour = with_group_aggregates(
            large_star_edges,
            ["node"],
            F.min(other).alias("smallest"),
            spread_by=["other"],
        )
        source_node = when(other == min_neighbour, node).otherwise(other)
        directed_edges = with_min_neighbour.select(
            source_node.alias("node"), min_neighbour.alias("other")
        ).distinct()
