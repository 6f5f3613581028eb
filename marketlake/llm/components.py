"""Connected components of a graph whose edges and nodes only ever live in distributed tables."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import saved


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges of one partition as stars: each node with the smallest node that it is connected to here."""
    parent: dict = {}

    def root(x):
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    schema = None
    for batch in batches:
        schema = batch.schema
        for a, b in zip(*(c.to_pylist() for c in batch.columns)):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    if schema is not None:
        nodes = [x for x in parent if root(x) != x]
        yield pa.RecordBatch.from_arrays([pa.array([root(x) for x in nodes], schema.field(0).type), pa.array(nodes, schema.field(1).type)], schema=schema)


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of the edges (a, b); the component is its smallest node.

    Each step lets every node point to the smallest neighbour of its neighbours, and edges follow: the graph
    shrinks to stars around the smallest nodes in a number of steps that grows with the logarithm of the
    longest chain. Each partition first joins its own edges to stars, which leaves at most one edge per node.
    """
    schema = edges.schema
    stars = saved(edges.where("a <> b").mapInArrow(_stars, schema).distinct(), "components")
    while True:
        # a < b in every edge: stars are done once no node has two parents and no parent has one
        lowest = saved(stars.groupBy("b").agg(F.min("a").alias("low"), F.count("*").alias("parents")), "components")
        if not lowest.where("parents > 1").limit(1).count() and not lowest.join(stars.select(F.col("a").alias("b")).distinct(), "b", "left_semi").limit(1).count():
            return lowest.select(F.col("b").alias("id"), F.col("low").alias("component")).unionAll(lowest.select("low", "low").distinct())
        # other parents of a node hang under its lowest one; a parent that hangs itself passes its own on
        up = lowest.select(F.col("b").alias("a"), F.col("low").alias("top"))
        moved = stars.join(lowest.select("b", "low"), "b").select(F.explode(F.array(F.struct(F.col("low").alias("a"), F.col("b")), F.struct(F.col("low").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*").where("a <> b")
        raised = moved.join(up, "a", "left").select(F.least("a", F.coalesce("top", "a")).alias("a"), "b").where("a <> b")
        linked = moved.join(up, "a").select(F.col("top").alias("a"), F.col("a").alias("b"))
        stars = saved(raised.unionAll(linked).mapInArrow(_stars, schema).distinct(), "components")
