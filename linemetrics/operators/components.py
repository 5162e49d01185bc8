"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemetrics.session import checkpoint_dataframe
from linemetrics.sources.files import written_out


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each ``node``-``other`` edge in both directions."""
    forward = F.struct("node", "other")
    reverse = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(F.inline(F.array(forward, reverse)))


def _relabel_nodes(df: DataFrame, column: str, targets: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its merge target, if it has one."""
    joined = df.join(targets.withColumnRenamed("node", column), column, "left")
    return joined.withColumn(column, F.coalesce("target", column)).drop("target")


def _merge_targets(edges: DataFrame, pass_no: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours under this pass's ordering."""

    def sort_key(column: str) -> Column:
        priority = F.xxhash64(F.lit(pass_no), column) if pass_no else F.lit(0)
        return F.struct(priority.alias("priority"), F.col(column).alias("node"))

    min_key = F.min(F.least(sort_key("node"), sort_key("other")))
    # A checkpoint would propagate Spark's size estimate, which each pass's joins cube until
    # planning takes longer than execution. Writing to files resets it to the actual size.
    return written_out(
        edges.groupBy("node").agg(min_key["node"].alias("target")), "components"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``node``-``other`` edges with its ``component``.

    Every pass merges each node into the minimum of itself and its neighbours. The first pass uses
    the natural order, which collapses cliques and stars centred on their smallest node. Each later
    pass uses a new hash order, which removes a constant fraction of the nodes, even in a long chain.
    """
    edges = checkpoint_dataframe(symmetrize_edges(edges))
    targets = _merge_targets(edges, pass_no=0)
    labels = targets.withColumnRenamed("target", "component")
    for pass_no in count(1):
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "node", targets), "other", targets
        )
        edges = checkpoint_dataframe(
            contracted.where(F.col("node") != F.col("other")).distinct()
        )
        if edges.isEmpty():
            return labels
        targets = _merge_targets(edges, pass_no)
        labels = checkpoint_dataframe(_relabel_nodes(labels, "component", targets))
