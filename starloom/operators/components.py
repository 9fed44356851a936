"""Connected components by randomised contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least, lit, struct, xxhash64

from starloom.operators.skew import detect_hot_keys, salted_join
from starloom.sources.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the undirected edges (`a`, `b`) to a representative node, `component`.

    Each iteration merges every node into the node with the smallest hash among itself and its
    neighbours. The hash is reseeded per iteration, so a constant fraction of nodes is eliminated
    regardless of graph diameter, and contraction takes O(log n) iterations. Edges are only
    aggregated or joined, never collected into adjacency lists. Nodes without an edge to another
    node are omitted.
    """
    mappings = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        mappings.append(materialize(_select_merge_targets(edges, seed=len(mappings))))
        edges = materialize(_normalize_edges(_contract_edges(edges, mappings[-1])))

    # Later mappings cover fewer nodes, so composing them in reverse keeps the joins small.
    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = components.toDF("component", "final")
        components = salted_join(mapping, resolved, "component", "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    remapped = edges
    for endpoint in ("a", "b"):
        targets = mapping.selectExpr(
            f"node AS {endpoint}", f"component AS new_{endpoint}"
        )
        remapped = salted_join(
            remapped, targets, endpoint, "left", detect_hot_keys(edges, endpoint)
        )
    return remapped.selectExpr("new_a AS a", "new_b AS b")


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    hashed = [struct(xxhash64(lit(seed), c), col(c).alias("id")) for c in ("a", "b")]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*hashed).alias("best")
        )
        .groupBy("node")
        .agg(F.min("best").getField("id").alias("component"))
    )
