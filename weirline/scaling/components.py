"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.scaling.execution import materialise, materialise_with_metrics
from weirline.scaling.groups import get_max_group_rows
from weirline.scaling.joins import LookupTable


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = (
        F.struct(F.xxhash64(F.lit(seed), side).alias("rank"), F.col(side).alias("node"))
        for side in "ab"
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("component"),
        F.least(*endpoints).alias("offer"),
    )
    return candidates.groupBy("component").agg(F.min("offer")["node"].alias("leader"))


def _find_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find over the edges and yield a batch that maps each node (`a`) to its root (`b`)."""
    edges = pa.Table.from_batches(list(batches))
    endpoints = pa.concat_arrays([*edges["a"].chunks, *edges["b"].chunks])
    index_by_node = {}
    indices = [
        index_by_node.setdefault(repr(node), index)
        for index, node in enumerate(endpoints.to_pylist())
    ]
    parents = list(range(len(indices)))

    def find_root(index: int) -> int:
        while parents[index] != index:
            parents[index] = parents[parents[index]]
            index = parents[index]
        return index

    for src, dst in zip(indices, indices[edges.num_rows :]):
        parents[find_root(src)] = find_root(dst)
    nodes = list(index_by_node.values())
    yield pa.record_batch(
        {"a": endpoints.take(nodes), "b": endpoints.take(list(map(find_root, nodes)))}
    )


def with_connected_component(
    nodes: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add a `component` column labelling each node's connected component in `edges` (columns `a` and `b`).

    Each iteration merges every node into the lowest-hashed node among itself and its neighbours. This removes a
    constant fraction of the connected nodes, so even a long chain converges in O(log n) iterations.
    Once at most `spark.weirline.maxGroupRows` edges remain, union-find in one task replaces the remaining iterations.
    """
    labelled_df = nodes.withColumn("component", F.col(node_col))
    for step in count():
        pairs = (
            edges.filter(F.col("a") != F.col("b"))
            .select(F.least("a", "b"), F.greatest("a", "b"))
            .toDF("a", "b")
        )
        edges, metrics = materialise_with_metrics(pairs.distinct(), edges=F.count("*"))
        if not metrics["edges"]:
            return labelled_df
        is_last = metrics["edges"] <= get_max_group_rows(edges)
        merges = (
            edges.coalesce(1).mapInArrow(_find_roots, edges.schema)
            if is_last
            else _find_min_neighbours(edges, step)
        )
        leaders = LookupTable(merges.toDF("component", "leader"))

        labelled_df = leaders.join_to(labelled_df, ["component"])
        labelled_df = labelled_df.withColumn(
            "component", F.coalesce("leader", "component")
        ).drop("leader")
        if is_last:
            return labelled_df
        if not leaders.fits_broadcast:
            labelled_df = materialise(labelled_df)
        for side in "ab":
            edges = (
                leaders.join_to(edges, [side], "inner", [side, "leader"])
                .drop(side)
                .withColumnRenamed("leader", side)
            )
