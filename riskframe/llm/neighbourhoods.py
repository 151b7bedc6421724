"""Lossless blocking of shingle sets into candidate regions, so that similar pairs always share a region.

Nearly all document pairs have a Jaccard distance close to 1, where pivots cannot separate them. They are filtered by
the pigeonhole principle instead (Deng et al., 2015): if the hash range is split into more cells than two similar sets
can have differences, the sets must be identical in several cells. The contents of each cell form a signature.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components
from riskframe.llm.staging import stored

SIGNATURES_SCHEMA = "array<struct<spare: int, cells: array<long>>>"


def compute_signatures(
    elements: np.ndarray, similarity: Fraction
) -> list[tuple[int, np.ndarray]]:
    """Return signatures of a sorted set's most populated cells, for each grid it may share with a similar set.

    A similar pair uses the grid for the size class of its smaller set and shares more than `spare` signatures in it.
    """
    size, signatures = len(elements), []
    if not size:
        return signatures
    overlap_weight = similarity.numerator
    diff_weight = similarity.denominator - similarity.numerator
    prefix_sums = np.append(np.uint64(0), elements).cumsum()
    for size_class in range(
        math.ceil(size * similarity).bit_length(), size.bit_length() + 1
    ):
        max_differences = ((1 << size_class) - 1) * diff_weight // overlap_weight
        num_spare = -(-max_differences // 8)
        num_cells = max_differences * 3 // 2 + num_spare + 1
        cell_edges = np.arange(num_cells, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // num_cells
        )
        offsets = np.append(np.searchsorted(elements, cell_edges), size)
        cells_by_size_desc = np.argsort(offsets[:-1] - offsets[1:], kind="stable")
        top_cells = cells_by_size_desc[
            : min(size * diff_weight // overlap_weight, max_differences) + num_spare + 1
        ]
        signatures.append(
            (
                num_spare,
                (
                    prefix_sums[offsets[top_cells + 1]]
                    - prefix_sums[offsets[top_cells]]
                    + cell_edges[top_cells]
                ).view(np.int64),
            )
        )
    return signatures


def assign_candidate_regions(
    profiles: DataFrame, excluded_docs: DataFrame
) -> DataFrame:
    """Assign a `region` to each `doc` in `profiles` (doc, signatures) that may have a match, except `excluded_docs`.

    Each document drops its `spare` most frequent signatures to avoid edges from boilerplate or chance collisions. For
    each remaining signature, it is linked to the first document with that signature.
    """
    cells = profiles.select("doc", F.inline("signatures")).select(
        "doc", "spare", F.explode("cells").alias("cell")
    )
    shared_cells = (
        cells.groupBy("cell")
        .agg(F.count("*").alias("holders"), F.min("doc").alias("root"))
        .where("holders > 1")
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("doc", "spare").orderBy(F.desc("holders"), "cell")
    )
    retained_cells = (
        cells.join(stored(shared_cells, "signatures"), "cell")
        .withColumn("place", frequency_rank)
        .where("place > spare")
    )
    edges = (
        retained_cells.where("doc != root")
        .select("doc", "root")
        .distinct()
        .join(excluded_docs, "doc", "anti")
    )
    return connected_components(edges).withColumnRenamed("root", "region")
