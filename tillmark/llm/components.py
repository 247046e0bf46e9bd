"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, xxhash64

from tillmark.llm.skew import salted_join
from tillmark.sources.scratch import materialize

NODE_ROOT_SCHEMA = "node long, root long"


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    ``edges`` has two long columns. Two steps alternate, as in Kiveris et al. (2014): tasks of bounded size reduce
    their edges to stars, then every star whose centre has its own root is reattached to that root. The edge count
    never grows, and the join is salted to handle skew from large stars.
    """

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(_build_star_edges(batch)) for batch in batches)

    def reduce_group(table: pa.Table) -> pa.Table:
        return pa.table(_build_star_edges(table))

    # Materialize first: if a Python UDF produced the edges, a second one in the same task would double its workers.
    forest = materialize(edges.toDF("node", "root"))
    while True:
        task_id = pmod(
            xxhash64("node"), lit(max(math.ceil(forest.count() / links_per_task), 1))
        )
        bucketed = forest.mapInArrow(reduce_batches, NODE_ROOT_SCHEMA).withColumn(
            "task", task_id
        )
        forest = materialize(
            bucketed.groupBy("task").applyInArrow(reduce_group, NODE_ROOT_SCHEMA)
        )
        endpoints = forest.select("node", "root").union(
            forest.select("root", lit(None))
        )
        root_updates = materialize(
            endpoints.groupBy("node")
            .agg(F.min("root").alias("above"), count("*").alias("size"))
            .filter(col("above").isNotNull() & (col("size") > 1))
            .withColumnRenamed("node", "root")
        )
        if root_updates.isEmpty():
            return forest
        joined = salted_join(forest, root_updates, "root", spread_by="node", how="left")
        forest = materialize(
            joined.select("node", coalesce("above", "root").alias("root"))
        )


def _build_star_edges(edges: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    nodes, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, len(edges))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_child = roots != np.arange(len(nodes))
    return {"node": nodes[is_child], "root": nodes[roots[is_child]]}
