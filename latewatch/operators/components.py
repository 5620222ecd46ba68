"""Connected components by parallel contraction of bounded-size graph partitions."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.settings import SEGMENT_ROWS
from latewatch.workspace import checkpoint


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the bigint edges ``(a, b)`` with its ``component`` (minimum node ID).

    Each task contracts one partition of the edges. A node that appears in several partitions
    links their local components, and those links form the much smaller graph of the next level.
    The number of levels does not scale with the graph's diameter, and the edges of a high-degree
    node are distributed across partitions.
    """
    edges_per_partition = SEGMENT_ROWS.get(edges_df.sparkSession)
    edges_df = edges_df.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    edges_df = checkpoint(edges_df)
    levels = []
    while (num_partitions := math.ceil(edges_df.count() / edges_per_partition)) > 1:
        local_labels_df = checkpoint(
            _find_local_components(
                edges_df.repartitionByRange(num_partitions, "a", "b")
            )
        )
        min_labels_df = local_labels_df.groupBy("node").agg(
            F.min("component").alias("piece")
        )
        levels.append(min_labels_df)
        links_df = local_labels_df.join(min_labels_df, "node").filter(
            F.col("component") != F.col("piece")
        )
        edges_df = checkpoint(
            links_df.select("component", "piece").toDF("a", "b").distinct()
        )

    labels_df = _find_local_components(edges_df.coalesce(1))
    for level_df in reversed(levels):
        joined_df = level_df.join(
            labels_df.withColumnRenamed("node", "piece"), "piece", "left"
        )
        labels_df = joined_df.select(
            "node", F.coalesce("component", "piece").alias("component")
        )
    return labels_df


def _find_local_components(edges_df: DataFrame) -> DataFrame:
    return edges_df.mapInArrow(_label_slice, "node bigint, component bigint")


def _label_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, edge_index = np.unique(np.hstack(endpoints), return_inverse=True)
    edge_index = edge_index.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edge_index.size:
        np.minimum.at(parent, edge_index.max(axis=0), edge_index.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        edge_index = parent[edge_index]
        edge_index = edge_index[:, edge_index[0] != edge_index[1]]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
