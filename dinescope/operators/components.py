"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinescope.operators.joins import lookup_join
from dinescope.sources.scratch import materialize, scratch_space


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the edges (`a`, `b`) to its `component`, identified by one of its nodes.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours. The
    graph shrinks by a constant factor regardless of topology, so even a long chain takes O(log n)
    iterations. The first iteration orders by node id instead, which immediately resolves the common
    case of a star centred on its lowest node. Each iteration is materialized to keep query plans
    short and limit recomputation after executor loss; only the final result is retained.
    """
    with scratch_space(edges.sparkSession) as retain_result:
        mappings = []
        edges = materialize(edges.select("a", "b"))
        while not mappings or not edges.isEmpty():
            mapping = materialize(_choose_representatives(edges, sweep=len(mappings)))
            mappings.append(mapping)
            edges = materialize(_contract_edges(edges, mapping))

        components = mappings.pop()
        while mappings:
            parent_mapping = components.toDF("component", "merged_into")
            components = lookup_join(
                mappings.pop(), parent_mapping, "component", "left"
            ).select("node", F.coalesce("merged_into", "component").alias("component"))
            if mappings:
                components = materialize(components)
        return retain_result(components)


def _choose_representatives(edges: DataFrame, sweep: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        return F.xxhash64(F.lit(sweep), node_col) if sweep else F.col(node_col)

    return (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(F.min_by("neighbour", sort_key("neighbour")).alias("neighbour"))
        .select(
            "node",
            F.when(sort_key("neighbour") < sort_key("node"), F.col("neighbour"))
            .otherwise(F.col("node"))
            .alias("component"),
        )
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    remapped = edges
    for endpoint in ("a", "b"):
        remapped = lookup_join(
            remapped,
            mapping.toDF(endpoint, f"new_{endpoint}"),
            endpoint,
            spread_like=edges,
        )
    return (
        remapped.filter("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )
