"""Exact Jaccard self-join on word shingles, and near-duplicate clustering based on it.

Documents with identical shingle sets are treated as one set. Candidate pairs share a PartEnum
signature and are grouped into a *canopy* keyed by the first set with that signature, so a set is
shuffled once per canopy instead of once per signature. Canopies are partitioned into *tiles* of
bounded size, within which one matrix product gives the exact intersection sizes.

Clustering does not need every link. Each set is first compared within a single canopy, which
already connects most of a large cluster. A second pass compares only the sets outside a canopy's
largest group against its other members.

For all operators: two texts are linked if the Jaccard similarity of their distinct ``width``-word
shingles is at least ``threshold``. Texts are never truncated. A null text or one without words has
no links. Duplicate rows and duplicate ids are separate documents, null ids sort last, and empty
input yields an empty result.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragledger.llm.arrays import (
    flatten_lists,
    lists,
    sizes_to_offsets,
    sizes_to_parent_indices,
    find_run_starts,
)
from fragledger.llm.blocks import Block, DocumentBlocks
from fragledger.llm.components import (
    find_component_roots,
    find_local_roots,
    to_star_edges,
)
from fragledger.llm.frames import freeing_shuffles, text_or_empty
from fragledger.llm.part_enum import PartEnum
from fragledger.llm.shingles import build_shingle_sets
from fragledger.operators.joins import look_up
from fragledger.workspace import discard, materialize

TILE_WEIGHT = 500_000

# A set's weight is its size plus this overhead, which bounds both shingles and sets per tile.
_SET_WEIGHT = 500
_MATRIX_CELLS = 2**22
_SETS_SCHEMA = (
    "doc_id LONG, text_hash LONG, n_shingles LONG, digest BINARY, "
    "canopies ARRAY<LONG>, shingles ARRAY<LONG>"
)


class JaccardJoin(NamedTuple):
    """All similarity links, with identical shingle sets collapsed into equivalence classes.

    ``members`` has each document's ``doc_id``, ``n_shingles``, ``class_id`` (the smallest id with
    the same set) and ``n_links`` to other documents. ``pairs`` has one row per pair of linked
    classes: ``class_id``, ``other_class_id`` and their ``jaccard``.
    """

    members: DataFrame
    pairs: DataFrame


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its
    component. ``is_first`` marks the component's representative row, and ``text_hash``
    distinguishes rows with the same id. The cost is linear in cluster size, not quadratic.
    """
    fraction = _as_fraction(threshold)
    with freeing_shuffles(docs.sparkSession):
        sets = _compute_set_signatures(docs, width, fraction)
        primary_tiles = _assign_primary_tiles(_select_candidates(sets), tile_weight)
        initial_roots = _cluster_similar_sets(
            sets, primary_tiles.withColumn("node", F.col("digest")), fraction
        )
        grouped = materialize(
            _resolve_roots(
                primary_tiles.withColumn("node", F.col("digest")), initial_roots
            )
        )
        final_roots = _cluster_similar_sets(
            sets, _assign_cross_group_tiles(grouped, tile_weight), fraction
        )

        nodes = _resolve_roots(grouped.select("digest", "node"), final_roots)
        doc_digests = sets.select("doc_id", "text_hash", "n_shingles", "digest")
        groups = materialize(_assign_component_ids(doc_digests, nodes))
    discard(sets, initial_roots, grouped, final_roots)
    return groups


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns."""
    representatives = near_duplicate_groups(docs, width, threshold).filter("is_first")
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    keyed_docs = docs.select(
        join_key.alias("key"), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    keys_to_keep = representatives.select(
        F.struct("doc_id", "text_hash").alias("key")
    ).distinct()
    return keyed_docs.join(keys_to_keep, "key", "left_semi").select("row.*")


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_weight: int = TILE_WEIGHT,
) -> JaccardJoin:
    """Find all similar pairs. A cluster of n distinct near duplicates has up to n² of them."""
    fraction = _as_fraction(threshold)
    with freeing_shuffles(docs.sparkSession):
        sets = _compute_set_signatures(docs, width, fraction)
        assignments = _assign_all_pairs_tiles(_select_candidates(sets), tile_weight)
        schema = "digest BINARY, other BINARY, jaccard DOUBLE"
        links = materialize(
            _apply_per_tile(
                sets, assignments, partial(_find_tile_links, fraction), schema
            ).distinct()
        )

    classes = (
        sets.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"))
    )
    other_classes = classes.toDF("other", "other_class_id", "other_copies")
    class_links = look_up(look_up(links, classes, ["digest"]), other_classes, ["other"])
    neighbor_counts = class_links.groupBy("digest").agg(
        F.sum("other_copies").alias("partners")
    )
    members = look_up(
        sets, classes.join(neighbor_counts, "digest", "left"), ["digest"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("partners")).alias("n_links"),
    )
    is_ordered = _sort_key("class_id", "digest") < _sort_key("other_class_id", "other")
    pairs = class_links.filter(is_ordered).select(
        "class_id", "other_class_id", "jaccard"
    )
    return JaccardJoin(members, pairs)


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def _compute_set_signatures(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return one row per document, describing its shingle set.

    Canopies and shingles are emitted once per distinct set per block, and only if it has canopies.
    """
    scheme = PartEnum(threshold)

    def compute_signatures(block: Block) -> tuple[np.ndarray, np.ndarray]:
        signatures = scheme.sign(build_shingle_sets(block.docs["text"], width))
        return signatures.values, signatures.holders()

    def assign_canopies(block: Block, signature_stats: pa.Table) -> pa.Table:
        sets = build_shingle_sets(block.docs["text"], width)
        signatures = scheme.sign(sets)
        digests = sets.digests()
        counts, canopy_ids = block.read_census(signature_stats, signatures.values)
        probes = signatures.needed(counts)
        unique_rows = list({digest: row for row, digest in enumerate(digests)}.values())
        assignments = pa.table(
            {"row": signatures.holders()[probes], "canopy": canopy_ids[probes]}
        )
        assignments = assignments.filter(np.isin(assignments["row"], unique_rows))
        assignments = (
            assignments.group_by(["row", "canopy"], use_threads=False)
            .aggregate([])
            .sort_by("row")
        )
        canopy_counts = np.bincount(
            np.asarray(assignments["row"]), minlength=len(digests)
        )
        shingles = sets.members[np.repeat(canopy_counts > 0, sets.sizes)].view(np.int64)
        return pa.table(
            {
                "doc_id": block.docs["doc_id"],
                "text_hash": block.docs["text_hash"],
                "n_shingles": sets.sizes,
                "digest": pa.array(digests, pa.binary()),
                "canopies": lists(
                    np.asarray(assignments["canopy"]), sizes_to_offsets(canopy_counts)
                ),
                "shingles": lists(
                    shingles, sizes_to_offsets(sets.sizes * (canopy_counts > 0))
                ),
            }
        )

    blocks = DocumentBlocks(docs)
    return materialize(
        blocks.deliver(blocks.census(compute_signatures), assign_canopies, _SETS_SCHEMA)
    )


def _select_candidates(sets: DataFrame) -> DataFrame:
    weight = F.col("n_shingles") + _SET_WEIGHT
    columns = (
        "digest",
        F.sort_array("canopies").alias("canopies"),
        weight.alias("weight"),
    )
    return sets.filter(F.size("canopies") > 0).select(*columns).distinct()


def _assign_primary_tiles(candidates: DataFrame, tile_weight: int) -> DataFrame:
    """Hash each set into two tiles of its first canopy, so that the tiles overlap."""
    members = candidates.withColumn("canopy", F.array_min("canopies"))
    sizes = members.groupBy("canopy").agg(
        F.ceil(2 * F.sum("weight") / tile_weight).alias("parts")
    )
    tiles = F.array_distinct(
        F.array(*(_tile_id(_part("parts", seed), F.lit(0)) for seed in (0, 1)))
    )
    return look_up(members, sizes, ["canopy"]).select(
        *candidates.columns, tiles.alias("tiles")
    )


def _assign_cross_group_tiles(grouped: DataFrame, tile_weight: int) -> DataFrame:
    """Assign tiles that pair sets outside a canopy's largest group with all canopy members.

    Groups are sized by weight. A canopy is skipped if its members are all in one group or were
    already compared in the same primary tile.
    """
    members = grouped.withColumn("canopy", F.explode("canopies"))
    primary_tile = F.col("tiles")[0]
    group_stats = members.groupBy("canopy", "node").agg(
        F.sum("weight").alias("weight"),
        F.min(primary_tile).alias("first"),
        F.max(primary_tile).alias("last"),
    )
    unresolved_canopies = (
        group_stats.groupBy("canopy")
        .agg(
            F.max(F.struct("weight", "node"))["node"].alias("main"),
            F.ceil(F.sum("weight") / tile_weight).alias("parts"),
            F.ceil((F.sum("weight") - F.max("weight")) / tile_weight).alias(
                "stray_parts"
            ),
            (F.min("first") == F.max("last")).alias("have_met"),
        )
        .filter("stray_parts > 0 AND NOT have_met")
    )
    column_tiles = F.transform(
        _index_sequence("stray_parts"), lambda row: _tile_id(row, _part("parts"))
    )
    row_tiles = F.transform(
        _index_sequence("parts"), lambda column: _tile_id(_part("stray_parts"), column)
    )
    tiles = F.when(F.col("node") == F.col("main"), column_tiles).otherwise(
        F.array_union(column_tiles, row_tiles)
    )
    unresolved_members = look_up(members, unresolved_canopies, ["canopy"])
    return unresolved_members.select("digest", "node", tiles.alias("tiles"))


def _assign_all_pairs_tiles(candidates: DataFrame, tile_weight: int) -> DataFrame:
    """Assign tiles so that every pair of sets in a canopy shares at least one tile."""
    members = candidates.withColumn("canopy", F.explode("canopies"))
    sizes = members.groupBy("canopy").agg(
        F.ceil(F.sum("weight") / tile_weight).alias("parts")
    )
    own_part = _part("parts")
    tiles = F.transform(
        _index_sequence("parts"),
        lambda part: _tile_id(F.least(own_part, part), F.greatest(own_part, part)),
    )
    return look_up(members, sizes, ["canopy"]).select("digest", tiles.alias("tiles"))


def _tile_id(row: Column, column: Column) -> Column:
    return F.xxhash64("canopy", row.cast("long"), column.cast("long"))


def _part(count_col: str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("digest", F.lit(seed)), F.col(count_col))


def _index_sequence(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _apply_per_tile(
    sets: DataFrame,
    assignments: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Shuffle each set's shingles to its assigned ``tiles`` and apply ``func`` to every tile."""
    shingle_sets = sets.filter(F.size("canopies") > 0).select("digest", "shingles")
    members = shingle_sets.dropDuplicates(["digest"]).join(assignments, "digest")
    tiles = members.withColumn("tiles", F.explode("tiles")).groupBy("tiles")
    return tiles.applyInArrow(lambda tile: func(tile), schema)


def _cluster_similar_sets(
    sets: DataFrame, assignments: DataFrame, threshold: Fraction
) -> DataFrame:
    """Link the ``node`` values of similar sets within each tile and return the component roots."""

    def build_edges(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].combine_chunks()
        left, right, _ = _find_similar_pairs(tile, threshold)
        return pa.table(
            to_star_edges(nodes, nodes.take(find_local_roots(len(nodes), left, right)))
        )

    return find_component_roots(
        _apply_per_tile(sets, assignments, build_edges, "node BINARY, root BINARY")
    )


def _find_tile_links(threshold: Fraction, tile: pa.Table) -> pa.Table:
    left, right, jaccard = _find_similar_pairs(tile, threshold)
    digests = tile["digest"]
    return pa.table(
        {"digest": digests.take(left), "other": digests.take(right), "jaccard": jaccard}
    )


def _find_similar_pairs(tile: pa.Table, threshold: Fraction) -> tuple[np.ndarray, ...]:
    """Return the row indices of similar pairs, in both directions, and their Jaccard similarity."""
    shingles, sizes = flatten_lists(tile["shingles"])
    order = np.argsort(shingles)
    doc_freqs = np.diff(find_run_starts(shingles[order]), append=len(order))
    rows = sizes_to_parent_indices(sizes)[order][np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = sizes_to_offsets(doc_freqs)
    batch_size = max(1, _MATRIX_CELLS // len(sizes))

    intersection = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, len(doc_freqs), batch_size):
        counts = doc_freqs[start : start + batch_size]
        incidence = np.zeros((len(sizes), len(counts)), np.float32)
        incidence[
            rows[offsets[start] : offsets[start + len(counts)]],
            sizes_to_parent_indices(counts),
        ] = 1
        intersection += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(intersection, 0)
    union = sizes[:, None] - intersection + sizes
    left, right = np.nonzero(
        intersection * threshold.denominator >= union * threshold.numerator
    )
    return left, right, intersection[left, right] / union[left, right]


def _resolve_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each row's ``node`` with its component root."""
    joined = look_up(df, roots, ["node"], "left")
    return joined.withColumn("node", F.coalesce("root", "node")).drop("root")


def _sort_key(id_col: str, tiebreak_col: str) -> Column:
    return F.struct(
        F.isnull(id_col).alias("unknown"),
        F.col(id_col).alias("id"),
        F.col(tiebreak_col).alias("tie"),
    )


def _assign_component_ids(doc_digests: DataFrame, nodes: DataFrame) -> DataFrame:
    sort_key = _sort_key("doc_id", "text_hash")
    doc_nodes = look_up(doc_digests, nodes, ["digest"], "left")
    doc_nodes = doc_nodes.withColumn("node", F.coalesce("node", "digest"))
    representatives = (
        doc_nodes.filter("n_shingles > 0")
        .groupBy("node")
        .agg(F.min(sort_key).alias("first"))
    )
    representative_key = F.coalesce("first", sort_key)
    return look_up(doc_nodes, representatives, ["node"], "left").select(
        "doc_id",
        "n_shingles",
        representative_key["id"].alias("component_id"),
        (representative_key == sort_key).alias("is_first"),
        "text_hash",
    )
