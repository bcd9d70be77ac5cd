"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each step every vertex merges into the neighbour with the smallest hash. This shrinks any graph
by a constant factor, so even a long chain takes a logarithmic number of progressively smaller
steps. The hash depends only on the vertex and the step, so task retries are deterministic.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from touchline.operators.skew import adaptive_skew_join
from touchline.storage.scratch import materialize_as_parquet

# A new hash only halves a star graph. Reusing the hash keeps its centre minimal and collapses it.
STEPS_PER_HASH = 3


def with_component(df: DataFrame, vertex_col: str, edges: DataFrame) -> DataFrame:
    """Add `component`, an arbitrary label shared by vertices connected through `edges(a, b)`."""
    mappings = []
    for step in count():
        edges = materialize_as_parquet(_normalize_edges(edges))
        if edges.isEmpty():
            break
        mappings.append(
            materialize_as_parquet(_find_merge_targets(edges, step // STEPS_PER_HASH))
        )
        edges = _relabel_vertices(
            _relabel_vertices(edges, "a", mappings[-1]), "b", mappings[-1]
        )

    # Compose the mappings, starting with the later, smaller ones, so `df` is joined only once.
    while len(mappings) > 1:
        later_mapping = mappings.pop()
        mappings[-1] = _relabel_vertices(mappings[-1], "target", later_mapping)
    labelled = df.withColumn("component", col(vertex_col))
    return (
        _relabel_vertices(labelled, "component", mappings[0]) if mappings else labelled
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, salt: int) -> DataFrame:
    """Map each `vertex` to the `target` it merges into, which may be itself."""
    a_has_min_hash = xxhash64("a", lit(salt)) < xxhash64("b", lit(salt))
    endpoints = edges.select(
        explode(array("a", "b")).alias("vertex"),
        when(a_has_min_hash, col("a")).otherwise(col("b")).alias("winner"),
    )
    target = min_by("winner", xxhash64("winner", lit(salt)))
    return endpoints.groupBy("vertex").agg(target.alias("target"))


def _relabel_vertices(df: DataFrame, vertex_col: str, mapping: DataFrame) -> DataFrame:
    """Replace each vertex in `vertex_col` with its merge target, if it has one."""
    targets = mapping.select(
        col("vertex").alias(vertex_col), col("target").alias("merged_into")
    )
    joined = adaptive_skew_join(df, targets, [vertex_col], "left")
    return joined.withColumn(vertex_col, coalesce("merged_into", vertex_col)).drop(
        "merged_into"
    )
