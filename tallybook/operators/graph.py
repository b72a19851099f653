"""Graph traversal to any depth, in a number of passes logarithmic in the path length.

Each pass is written to the shared directory, which truncates lineage and lets a job survive executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from tallybook.operators.relational import lookup_join
from tallybook.session import staged

# Number of pointer-jumping steps per pass. Three hops quadruple the distance covered.
HOPS_PER_PASS = 3


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each `node` in a forest given as one `(node, parent)` row per child.

    The graph must be acyclic, which is guaranteed if every parent sorts before its child.
    """
    ancestors = edges.select(
        "node",
        col("parent").alias("root"),
        lit(1).alias("depth"),
        lit(False).alias("arrived"),
    )
    unresolved = ancestors
    while True:
        next_hops = ancestors.select(
            col("node").alias("root"),
            col("root").alias("next_root"),
            col("depth").alias("next_depth"),
        )
        for _ in range(HOPS_PER_PASS):
            unresolved = lookup_join(unresolved, next_hops, "root").select(
                "node",
                coalesce("next_root", "root").alias("root"),
                (col("depth") + coalesce("next_depth", lit(0))).alias("depth"),
                col("next_root").isNull().alias("arrived"),
            )
        ancestors = staged(ancestors.filter("arrived").unionByName(unresolved))
        unresolved = ancestors.filter(~col("arrived"))
        if unresolved.isEmpty():
            return ancestors.drop("arrived")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the minimum node in its component, given undirected `(node, neighbour)` edges.

    Roots have no row of their own. Each iteration links every node to its minimum neighbour, contracts the
    resulting trees into their roots and repeats on the remaining edges. Two iterations at least halve the node count.
    """
    components = edges.select("node", col("neighbour").alias("root")).limit(0)
    edges = _canonicalize_edges(edges)
    while not edges.isEmpty():
        node_roots = find_roots(
            edges.groupBy("node").agg(F.min("neighbour").alias("parent"))
        ).drop("depth")
        components = replace_with_root(components, "root", node_roots).unionByName(
            node_roots
        )
        partially_contracted = replace_with_root(edges, "node", node_roots).filter(
            col("node") != col("neighbour")
        )
        edges = _canonicalize_edges(
            replace_with_root(partially_contracted, "neighbour", node_roots)
        )
    return components


def replace_with_root(df: DataFrame, column: str, node_roots: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root. Nodes missing from `node_roots` are left unchanged."""
    root_lookup = node_roots.select(
        col("node").alias(column), col("root").alias("_root")
    )
    return (
        lookup_join(df, root_lookup, column)
        .withColumn(column, coalesce("_root", column))
        .drop("_root")
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from its higher to its lower node, dropping self-loops and duplicates."""
    endpoints = greatest("node", "neighbour").alias("node"), least(
        "node", "neighbour"
    ).alias("neighbour")
    return staged(
        edges.filter(col("node") != col("neighbour")).select(*endpoints).distinct()
    )
