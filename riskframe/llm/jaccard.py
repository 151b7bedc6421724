"""Exact Jaccard self-join on documents' word shingles, implemented as a metric-space similarity join.

Documents with identical shingle sets are deduplicated, and the rest are partitioned by `assign_candidate_regions`.
Each region is split into Voronoi regions around pivots, with documents near a boundary replicated across it. This
repeats recursively: as Spark jobs while a region is too large for one task, then within the task (see `voronoi`).

Words are split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than the shingle size forms a
single shingle. Null or blank text has an empty set and never matches. Shingles are compared by 64-bit hashes. Each row
is a separate document: repeated rows count as duplicates, and null ids sort last. Empty input gives empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm import voronoi
from riskframe.llm.batches import (
    to_binary_array,
    make_text_udf,
    iter_runs,
    to_text_buffer,
    rebatch_by_key,
)
from riskframe.llm.components import connected_components
from riskframe.llm.neighbourhoods import (
    SIGNATURES_SCHEMA,
    assign_candidate_regions,
    compute_signatures,
)
from riskframe.llm.staging import wrap_with_doc_key, stored
from riskframe.llm.words import HashBatch, shingles, split_words

# Fixed per-document overhead when estimating task load, measured in set elements.
_ROW_OVERHEAD = 128
_MEMBER_COLUMNS = ["doc", "root", "n_shingles", "elements"]
_ASSIGNMENT_SCHEMA = "parent long, doc long, root long, n_shingles long, elements binary, regions array<long>, settled boolean"


@dataclass(frozen=True)
class JaccardJoin:
    """Join settings. Documents match at `similarity` or above; a task joins about 1-2x `task_elements` shingles."""

    similarity: float = 0.8
    shingle_words: int = 5
    task_elements: int = 1_000_000

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1 or self.shingle_words < 1:
            raise ValueError(
                "similarity must lie in (0, 1], and a shingle needs a word"
            )

    @property
    def threshold(self) -> Fraction:
        return Fraction(str(self.similarity))

    @property
    def radius(self) -> float:
        return float(1 - self.threshold)

    def sets(self, texts: pa.Array) -> HashBatch:
        return shingles(split_words(texts), self.shingle_words).distinct()


class _Region(NamedTuple):
    sets: list[np.ndarray]
    columns: dict[str, np.ndarray]


def find_near_duplicate_groups(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each row of `docs` (doc_id, text). `component_id` is the
    smallest id in the document's connected component of matches. Other columns are ignored.
    """
    profiles, roots = _find_group_roots(wrap_with_doc_key(docs), join)
    component_ids = stored(
        roots.join(profiles.selectExpr("doc AS root", "doc_id AS leader"), "root"),
        "groups",
    )
    return profiles.join(component_ids, "doc", "left").selectExpr(
        "doc_id", "n_shingles", "nvl(leader, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the first row of each group from `find_near_duplicate_groups`, preserving all columns."""
    keyed_docs = wrap_with_doc_key(docs)
    return keyed_docs.join(
        _find_group_roots(keyed_docs, join)[1].where("doc != root"), "doc", "anti"
    ).select("row.*")


def find_near_duplicate_pairs(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return all matching pairs as `doc_id`, the smaller `partner_id` and their `similarity`.

    Documents with identical shingle sets are represented by the first one. The others are paired only with that
    representative, with a similarity of 1.
    """
    profiles, exact_duplicates, members = _prepare_candidates(
        wrap_with_doc_key(docs), join
    )
    regions, _ = _partition_regions(members, join, merging=False)
    pairs = _apply_per_region(
        regions,
        partial(_emit_similar_pairs, join),
        "doc long, root long, similarity double",
    ).distinct()
    all_pairs = pairs.union(exact_duplicates.withColumn("similarity", F.lit(1.0)))
    pairs_with_ids = all_pairs.join(profiles, "doc").join(
        profiles.selectExpr("doc AS root", "doc_id AS partner_id"), "root"
    )
    return pairs_with_ids.select("doc_id", "partner_id", "similarity")


def _find_group_roots(
    keyed_docs: DataFrame, join: JaccardJoin
) -> tuple[DataFrame, DataFrame]:
    """Return all document profiles and, for each matched document, the root (first document) of its group."""
    profiles, exact_duplicates, members = _prepare_candidates(keyed_docs, join)
    regions, partition_edges = _partition_regions(members, join, merging=True)
    edges = _apply_per_region(
        regions, partial(_emit_merge_edges, join), "doc long, root long"
    )
    return profiles, connected_components(
        reduce(DataFrame.union, [edges, exact_duplicates, *partition_edges])
    )


def _prepare_candidates(
    keyed_docs: DataFrame, join: JaccardJoin
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return document profiles, exact duplicates with their first occurrence as `root`, and candidate region members."""
    threshold = join.threshold

    def compute_profiles(texts: pa.Array) -> list[tuple]:
        return [
            (len(row), xxhash.xxh3_128_digest(row), compute_signatures(row, threshold))
            for row in join.sets(texts).rows()
        ]

    profile_col = make_text_udf(
        compute_profiles,
        f"n_shingles long, digest binary, signatures {SIGNATURES_SCHEMA}",
    )("text").alias("profile")
    profiles = stored(
        keyed_docs.select("doc", "doc_id", profile_col).select(
            "doc", "doc_id", "profile.*"
        ),
        "profiles",
    )
    digest_groups = (
        profiles.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc").alias("root"), F.count("*").alias("n"))
    )
    exact_duplicates = (
        profiles.join(stored(digest_groups.where("n > 1"), "sets"), "digest")
        .where("doc != root")
        .select("doc", "root")
    )
    exact_duplicates = stored(exact_duplicates, "copies")

    elements_col = make_text_udf(
        lambda texts: to_binary_array(*join.sets(texts)), "binary"
    )("text").alias("elements")
    members = stored(
        keyed_docs.join(
            assign_candidate_regions(profiles, exact_duplicates), "doc"
        ).select("region", "doc", elements_col),
        "members",
    )
    return (
        profiles,
        exact_duplicates,
        members.withColumns({"root": F.col("doc"), "n_shingles": _element_count()}),
    )


def _element_count() -> Column:
    return F.expr("length(elements) div 8")


def _required_task_count(join: JaccardJoin, condition: Column) -> Column:
    """Return the number of tasks needed for the rows in a group that satisfy `condition`."""
    load = F.sum(F.when(condition, _element_count() + _ROW_OVERHEAD))
    return F.least(F.ceil(load / join.task_elements), F.count_if(condition))


def _partition_regions(
    members: DataFrame, join: JaccardJoin, merging: bool
) -> tuple[DataFrame, list[DataFrame]]:
    """Return task-sized regions that together cover all remaining pairs, and the edges found while partitioning."""
    final_regions, edges = [], []
    while True:
        sizes = members.groupBy("region").agg(
            _required_task_count(join, F.lit(True)).alias("tasks"),
            F.count("*").alias("size"),
        )
        oversized = stored(sizes.where("tasks > 1"), "large")
        final_regions.append(
            members.join(oversized, "region", "anti").select("region", *_MEMBER_COLUMNS)
        )
        if not oversized.count():
            return reduce(DataFrame.union, final_regions), edges
        assignments = stored(
            _assign_to_pivots(members.join(oversized, "region"), join, merging),
            "placed",
        )
        edges.append(assignments.select("doc", "root"))

        subregions = assignments.select(
            "parent", F.explode("regions").alias("pivot"), *_MEMBER_COLUMNS
        )
        pair_counts = (
            subregions.groupBy("parent", "pivot")
            .count()
            .groupBy("parent")
            .agg(F.sum(F.pow("count", 2)).alias("pairs"))
        )
        split_parents = pair_counts.join(
            oversized.withColumnRenamed("region", "parent"), "parent"
        )
        should_split = F.col("pairs") <= voronoi.MAX_PAIR_SHARE * F.pow("size", 2)
        split_parents = stored(
            split_parents.where(should_split).select("parent"), "split"
        )
        final_regions.append(
            _build_block_pairs(assignments.join(split_parents, "parent", "anti"), join)
        )
        members = subregions.join(split_parents, "parent").select(
            F.xxhash64("parent", "pivot").alias("region"), *_MEMBER_COLUMNS
        )


def _assign_to_pivots(
    members: DataFrame, join: JaccardJoin, merging: bool
) -> DataFrame:
    """Shard each oversized region across tasks, replicate its pivots to every shard, and assign members to pivots."""
    members = members.withColumns(
        {"parent": F.col("region"), "draw": F.xxhash64("region", "doc")}
    )
    buckets = members.groupBy(
        "parent", "tasks", F.pmod("draw", F.lit(voronoi.NUM_PIVOTS))
    )
    pivots = buckets.agg(F.min_by(F.struct(*_MEMBER_COLUMNS), "draw").alias("pivot"))
    shards = pivots.selectExpr(
        "parent",
        "explode(sequence(0, tasks - 1)) AS task",
        "true AS is_pivot",
        "pivot.*",
    )
    shards = shards.union(
        members.selectExpr("parent", "pmod(draw, tasks)", "false", *_MEMBER_COLUMNS)
    )
    shards = shards.withColumn("region", F.xxhash64("parent", "task"))
    return _apply_per_region(
        shards, partial(_assign_voronoi_regions, join, merging), _ASSIGNMENT_SCHEMA
    )


def _build_block_pairs(assignments: DataFrame, join: JaccardJoin) -> DataFrame:
    """Build block pairs for regions that pivots cannot split, such as one very large cluster of near-duplicates.

    Members marked `settled` are already connected, so their blocks are only paired with blocks of unsettled members.
    """
    block_counts = _required_task_count(join, ~F.col("settled")).alias(
        "open"
    ), _required_task_count(join, F.col("settled")).alias("closed")
    unsettled_regions = stored(
        assignments.groupBy("parent").agg(*block_counts).where("open > 0"), "blocks"
    )
    blocks = assignments.join(unsettled_regions, "parent").selectExpr(
        "if(settled, open + pmod(xxhash64(doc), closed), pmod(xxhash64(doc), open)) AS own",
        "explode(sequence(0, if(settled, open, open + closed) - 1)) AS other",
        "parent",
        *_MEMBER_COLUMNS,
    )
    return blocks.selectExpr(
        "xxhash64(parent, least(own, other), greatest(own, other)) AS region",
        *_MEMBER_COLUMNS,
    )


def _apply_per_region(
    members: DataFrame, func: Callable[[_Region], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply `func`, which yields dicts of columns, to the members of each `region`."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "region"):
            data, offsets = to_text_buffer(table["elements"].combine_chunks())
            sets = HashBatch(data.view(np.uint64), offsets // 8).rows()
            columns = {
                name: table[name].to_numpy()
                for name in table.column_names
                if name != "elements"
            }
            for start, stop in iter_runs(columns["region"]):
                region = _Region(
                    sets[start:stop],
                    {name: column[start:stop] for name, column in columns.items()},
                )
                yield from map(pa.record_batch, func(region))

    return (
        members.repartition("region")
        .sortWithinPartitions("region", "doc")
        .mapInArrow(process_partition, schema)
    )


def _compute_region_roots(join: JaccardJoin, region: _Region) -> np.ndarray:
    roots, classes = np.unique(region.columns["root"], return_inverse=True)
    return roots[
        voronoi.merge_close_classes(
            region.sets, region.columns["n_shingles"], join.radius, classes
        )
    ]


def _emit_merge_edges(join: JaccardJoin, region: _Region) -> Iterator[dict]:
    old_roots = region.columns["root"]
    new_roots = _compute_region_roots(join, region)
    if (is_merged := old_roots != new_roots).any():
        yield {"doc": old_roots[is_merged], "root": new_roots[is_merged]}


def _emit_similar_pairs(join: JaccardJoin, region: _Region) -> Iterator[dict]:
    docs = region.columns["doc"]
    sizes = region.columns["n_shingles"]
    for pivot, neighbours, distances in voronoi.find_close_pairs(
        region.sets, sizes, join.radius, np.arange(len(docs))
    ):
        endpoints = docs[pivot], docs[neighbours]
        yield {
            "doc": np.maximum(*endpoints),
            "root": np.minimum(*endpoints),
            "similarity": 1 - distances,
        }


def _assign_voronoi_regions(
    join: JaccardJoin, merging: bool, share: _Region
) -> Iterator[dict]:
    """Yield each member's Voronoi regions and a `settled` flag, true if it is connected to the medoid of the pivots."""
    sets, columns = share
    pivots = np.flatnonzero(columns["is_pivot"])
    members = np.flatnonzero(~columns["is_pivot"])
    index = voronoi.SetIndex(
        sets,
        columns["n_shingles"],
        voronoi.find_majority_elements([sets[pivot] for pivot in pivots]),
    )
    distances = np.array([index.distances(pivot) for pivot in pivots])
    medoid = pivots[distances[:, pivots].sum(axis=1).argmin()]
    roots = _compute_region_roots(join, share) if merging else columns["root"]
    is_settled = roots[members] == roots[medoid]
    membership = voronoi.compute_region_membership(distances[:, members], join.radius)
    yield {
        "parent": columns["parent"][members],
        "doc": columns["doc"][members],
        "root": np.where(is_settled, columns["root"][medoid], roots[members]),
        "n_shingles": columns["n_shingles"][members],
        "elements": pa.array(
            [index.deviations[member].tobytes() for member in members], pa.binary()
        ),
        "regions": pa.array(map(np.flatnonzero, membership.T), pa.list_(pa.int64())),
        "settled": is_settled,
    }
