"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tidetable.operators.skew import find_hot_keys, salted_join
from tidetable.scratch import materialize


def connected_components(edges: DataFrame, scratch_path: str) -> DataFrame:
    """Return ``node`` and ``component`` for each node in edges ``a``, ``b``, ignoring self-loops.

    Each component is labeled with one of its node IDs. Every iteration assigns new pseudo-random
    priorities and merges each node into the minimum within two hops (Łącki, Mirrokni and
    Włodarczyk, "Connected Components at Scale via Local Contractions"). Stars and cliques contract
    in one iteration and paths shrink to about a third of their length, so few iterations are needed
    and each is cheaper than the last. Intermediate results are written under ``scratch_path``,
    which must outlive the returned DataFrame.
    """
    mappings: list[DataFrame] = []
    adjacency = materialize(_symmetrize_edges(edges), scratch_path)
    while not adjacency.isEmpty():
        # Edges are symmetric, so both endpoint columns have the same hot keys.
        hot_keys = materialize(find_hot_keys(adjacency, ["a"], ["b"]), scratch_path)
        mapping = materialize(
            _min_two_hop_neighbor(adjacency, hot_keys, seed=len(mappings)), scratch_path
        )
        mappings.append(mapping)
        contracted = adjacency.filter("a < b")
        for join_key, salt_col in (("a", "b"), ("b", "a")):
            lookup = mapping.toDF(join_key, f"new_{join_key}")
            contracted = salted_join(
                contracted, lookup, [join_key], "inner", [salt_col], hot_keys
            )
        contracted = contracted.selectExpr("new_a AS a", "new_b AS b")
        adjacency = materialize(_symmetrize_edges(contracted), scratch_path)

    labels = mappings.pop() if mappings else adjacency.toDF("node", "component")
    for mapping in reversed(mappings):
        lookup = labels.toDF("component", "merged_into")
        labels = salted_join(
            mapping, lookup, ["component"], "left", ["node"]
        ).selectExpr("node", "coalesce(merged_into, component) AS component")
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    return edges.filter("a <> b").selectExpr(both_directions).distinct()


def _min_two_hop_neighbor(
    edges: DataFrame, hot_keys: DataFrame, seed: int
) -> DataFrame:
    def rank(node_col: str) -> str:
        return f"struct(xxhash64({node_col}, {seed}) AS turn, {node_col} AS node)"

    one_hop_min = edges.groupBy("a").agg(
        expr(f"min(least({rank('a')}, {rank('b')})) AS first")
    )
    # The one-hop minima of a node's neighbors cover its two-hop neighborhood, including itself.
    return (
        salted_join(edges, one_hop_min, ["a"], "inner", ["b"], hot_keys)
        .groupBy(col("b").alias("node"))
        .agg(expr("min(first).node AS component"))
    )
