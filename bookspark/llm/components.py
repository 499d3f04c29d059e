"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

A node is a pair of longs, ordered lexicographically. Between iterations each task contracts its
local edges, which resolves most small components immediately.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookspark.llm.batches import Batches
from bookspark.sources.scratch import checkpoint_table

NODE_FIELDS = ["rank", "name"]
EDGE_SCHEMA = "node struct<rank: long, name: long>, root struct<rank: long, name: long>"


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to its component's minimum, given edges from a ``node`` to a smaller ``root``.

    Every node except the component minimum gets exactly one row. Each iteration is checkpointed.
    """
    while True:
        edges_df = checkpoint_table(
            edges_df.distinct().mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(_large_star(edges_df))


def star_edges(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Reduce the edges from ``nodes[left]`` to ``nodes[right]`` to one star per component."""
    endpoints, endpoint_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    nodes, node_indices = np.unique(nodes[endpoints], axis=0, return_inverse=True)
    left, right = node_indices.ravel()[endpoint_indices].reshape(2, -1)
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {
            "node": _to_node_structs(nodes[non_roots]),
            "root": _to_node_structs(nodes[roots[non_roots]]),
        }
    )


def _to_node_structs(nodes: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(nodes.T), NODE_FIELDS)


def _contract_edges(batches: Batches) -> Batches:
    for batch in batches:
        nodes = np.vstack(
            [np.column_stack(column.flatten()) for column in batch.columns]
        )
        yield star_edges(nodes, *np.arange(len(nodes)).reshape(2, -1))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node with an outgoing edge appears in no other edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("uses")
    )
    return degrees_df.filter("points = 1 AND uses > 1").count() == 0


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    neighbours_df = _with_min_neighbour(edges_df.union(edges_df.select("root", "node")))
    return (
        neighbours_df.filter("root > node")
        .select("root", F.least("least", "node"))
        .toDF("node", "root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        _with_min_neighbour(edges_df).select(source_node, "least").toDF("node", "root")
    )


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    """Add each node's minimum root as ``least``, salting edges to avoid skew on high-degree nodes."""
    num_salts = int(edges_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = edges_df.withColumn(
        "salt", F.pmod(F.xxhash64("root"), F.lit(num_salts))
    )
    min_roots_df = (
        salted_df.groupBy("node", "salt")
        .agg(F.min("root").alias("least"))
        .withColumn("least", F.min("least").over(Window.partitionBy("node")))
    )
    return salted_df.join(min_roots_df, ["node", "salt"])
