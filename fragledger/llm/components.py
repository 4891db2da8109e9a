"""Connected components using alternating star contraction (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragledger.llm.workers import ship_package
from fragledger.operators.joins import look_up
from fragledger.workspace import discard, materialize, materialize_measured


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its connected component, as ``root``.

    Input edges point from a ``node`` to a smaller ``root``. Component roots have no output row of
    their own. Each iteration merges edges within partitions and then redirects every edge to the
    smallest neighbour of its root, which halves path lengths.
    """
    ship_package(edges.sparkSession)
    stale_dfs: list[DataFrame] = []
    while True:
        partitioned = edges.repartition("node").sortWithinPartitions("node")
        star_edges = materialize(
            partitioned.mapInArrow(_merge_partition_edges, edges.schema)
        )
        discard(*stale_dfs)
        unconverged, metrics = materialize_measured(
            _find_unconverged_nodes(star_edges), nodes=F.count("*")
        )
        if not metrics["nodes"]:
            discard(unconverged)
            return star_edges
        joined = look_up(star_edges, unconverged, ["root"], "left")
        edges = joined.select("node", F.coalesce("lowest", "root").alias("root"))
        stale_dfs = [star_edges, unconverged]


def to_star_edges(src: pa.Array, dst: pa.Array) -> pa.RecordBatch:
    """Return an edge from each non-root node to its component's minimum, sorted by ``node``."""
    nodes = pc.unique(pa.concat_arrays([src, dst])).sort()
    roots = find_local_roots(
        len(nodes), *(np.asarray(pc.index_in(ids, nodes)) for ids in (src, dst))
    )
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(children), "root": nodes.take(roots[children])}
    )


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node in ``range(num_nodes)``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes of degree > 1 that have a smaller neighbour, with their ``lowest`` neighbour."""
    endpoints = edges.select(F.explode(F.array("root", "node")).alias("end"), "root")
    return (
        endpoints.groupBy("end")
        .agg(F.min("root").alias("lowest"), F.count("*").alias("degree"))
        .filter((F.col("lowest") < F.col("end")) & (F.col("degree") > 1))
        .select(F.col("end").alias("root"), "lowest")
    )


def _merge_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Convert each batch to star edges.

    The last node of a batch may have more edges in the next batch, so its edge is carried over.
    """
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        pending = [*carryover, batch]
        star_edges = to_star_edges(
            *(pa.concat_arrays([b[col] for b in pending]) for col in ("node", "root"))
        )
        carryover = [star_edges[-1:]]
        yield star_edges[:-1]
    yield from carryover
