"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.staging import stored

_BATCHES_PER_CONTRACTION = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `doc` in `edges` (doc, root) with the smallest node in its component, as `root`.

    Alternates the large-star and small-star operations of Kiveris et al. (2014), which converge in few iterations
    even on long paths. The small-star step is extended so that each task contracts all edges in its partition.
    High-degree nodes are split across tasks to handle skew.
    """
    edges = edges.where("doc != root").selectExpr(
        "greatest(doc, root) AS doc", "least(doc, root) AS root"
    )
    while True:
        edges = stored(
            edges.hint("rebalance", "doc").mapInArrow(
                _contract_edges, "doc long, root long"
            ),
            "edges",
        )
        endpoints = edges.select(F.explode(F.array("doc", "root")).alias("doc"), "root")
        labels = stored(
            endpoints.groupBy("doc").agg(
                F.min("root").alias("root"), F.max("root").alias("rival")
            ),
            "labels",
        )
        if not labels.where("root != rival").count():
            return labels.drop("rival")
        root_updates = labels.selectExpr("doc AS root", "root AS smaller")
        edges = edges.join(root_updates, "root").selectExpr("doc", "smaller AS root")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges into star graphs with the same connectivity, one bounded chunk at a time."""
    while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        nodes, endpoints = np.unique(
            [column.to_numpy() for column in pa.Table.from_batches(chunk)],
            return_inverse=True,
        )
        roots = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        is_leaf = nodes != nodes[roots]
        yield pa.record_batch({"doc": nodes[is_leaf], "root": nodes[roots[is_leaf]]})
