"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.llm import frames
from clickmill.operators.joins import broadcast_if_small


def connected_components(links: DataFrame) -> DataFrame:
    """Given edges (`doc_id`, `linked_id`), map each document to the smallest id in its connected component.

    The smallest document in each component has no output row. In each iteration, a node takes its smallest neighbour
    as its parent, the edge to the parent is shortcut to the grandparent, and all other edges are rewired to the
    parents of their endpoints. Path lengths halve and the edge count never grows (Liu and Tarjan, "Simple Concurrent
    Labeling Algorithms for Connected Components", 2019).
    """
    edges = links.select(
        F.greatest("doc_id", "linked_id").alias("high"),
        F.least("doc_id", "linked_id").alias("low"),
    )
    while True:
        edges = edges.where("high <> low")
        parents = frames.save(edges.groupBy("high").agg(F.min("low").alias("parent")))
        lookup = broadcast_if_small(parents)
        joined = edges.join(lookup, "high").join(
            lookup.toDF("low", "low_parent"), "low", "left"
        )
        new_src = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
            F.col("parent")
        )
        new_dst = F.coalesce("low_parent", "low")
        has_changed = (new_src != F.col("high")) | (new_dst != F.col("low"))
        endpoints = F.greatest(new_src, new_dst).alias("high"), F.least(
            new_src, new_dst
        ).alias("low")
        edges = frames.save(joined.select(*endpoints, has_changed.alias("moved")))
        if not edges.where("moved").count():
            return parents.toDF("doc_id", "linked_id")
