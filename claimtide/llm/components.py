"""Distributed connected components over an edge DataFrame."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.operators.joins import Lookup
from claimtide.workspace import resolve_output_dir


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``vertex`` to its component's ``root``, the smallest vertex in the component.

    Vertices may be of any orderable type and must not be null. Roots are omitted from the output.

    Alternates large-star and small-star steps until every component is a star (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). The edge count never grows, and a chain
    of n vertices takes on the order of log n steps. Neighbours are aggregated rather than collected
    into lists, so there is no limit on vertex degree.
    """
    edges = _canonicalise_edges(edges, src_col, dst_col)
    for step in count():
        endpoints = edges.select(
            F.explode(F.array("high", "low")).alias("vertex"), "low"
        )
        vertex_stats = endpoints.groupBy("vertex").agg(
            F.expr("min(low) AS least"), F.expr("count(*) AS ties")
        )
        # In a star, a vertex with a smaller neighbour has degree 1. Only violations need relinking.
        unconverged = Lookup.of(
            vertex_stats.filter("least < vertex AND ties > 1"), ["vertex"]
        )
        if unconverged.rows.isEmpty():
            return edges.selectExpr("high AS vertex", "low AS root")
        join_col = "high" if step % 2 else "low"
        joined = unconverged.attach(edges.withColumn("vertex", F.col(join_col)))
        new_src = F.expr("if(least < low, low, high)") if step % 2 else F.col("high")
        relinked = joined.select(
            new_src.alias("moved"), F.coalesce("least", "low").alias("target")
        )
        edges = _canonicalise_edges(relinked, "moved", "target")


def _canonicalise_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Orient edges from ``high`` to ``low``, dropping duplicates and self-loops.

    The result is written to Parquet in the shared directory, so that Spark has accurate size
    statistics. A checkpoint would retain the size estimate, which every join multiplies: after a
    few iterations the estimate has millions of digits and query planning hangs.
    """
    oriented = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    path = resolve_output_dir(edges.sparkSession)
    oriented.filter("high != low").distinct().write.parquet(path)
    return edges.sparkSession.read.schema(oriented.schema).parquet(path)
