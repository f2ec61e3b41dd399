"""Compute the connected components of a graph of any size by iterative contraction."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from skyledger.operators.joins import null_safe_join
from skyledger.sources.scratch import materialize, materialized


@materialized
def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (the smallest reachable id) for each vertex of edges (a, b).

    Self-loops are ignored. Each iteration relabels every vertex with the lowest-ranked of itself
    and its neighbours, until no edges remain. Iterations alternate between ranking by id, which
    contracts a star in one step, and ranking randomly, which shrinks any graph by a constant
    factor. The number of iterations is therefore logarithmic in the size of the largest component.
    """
    id_mappings = []
    edges = materialize(edges.select("a", "b").filter("a <> b"))
    for iteration in count():
        if edges.isEmpty():
            break
        rank = xxhash64("b", lit(iteration)) if iteration % 2 else col("b")
        neighbours = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (a, b)")
        id_mapping = materialize(
            neighbours.groupBy(col("a").alias("old")).agg(
                min_by("b", rank).alias("new")
            )
        )
        id_mappings.append(id_mapping)
        remapped = _remap_ids(
            _remap_ids(edges, "a", id_mapping), "b", id_mapping
        ).filter("a <> b")
        edges = materialize(
            remapped.selectExpr("least(a, b) a", "greatest(a, b) b").distinct()
        )

    if not id_mappings:
        return edges.toDF("id", "component")
    roots = id_mappings.pop()
    for prev_mapping in reversed(id_mappings):
        roots = _remap_ids(prev_mapping.toDF("id", "root"), "root", roots).toDF(
            "old", "new"
        )
    roots = materialize(roots)
    min_ids = roots.groupBy("new").agg(F.min("old").alias("component"))
    return null_safe_join(roots, min_ids, ["new"], "inner").selectExpr(
        "old AS id", "component"
    )


def _remap_ids(df: DataFrame, column: str, id_mapping: DataFrame) -> DataFrame:
    joined = df.join(id_mapping.toDF(column, "renamed"), column, "left")
    return joined.withColumn(column, coalesce("renamed", column)).select(*df.columns)
