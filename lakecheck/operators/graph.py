"""Dependency-graph operators over an edge table.

The edge table is ``(graph, node, depends_on)`` with one row per dependency
and a row with ``depends_on`` NULL for a node without predecessors.  Graphs are
walked with iterative Spark joins: each step extends the frontier by one edge,
and the walk ends as soon as a step adds nothing, however long the paths are.
Steps are stored in the shared checkpoint folder, so that the plan does not grow with the walk.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecheck.session import job_folder


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _edges(edges: DataFrame, graph: str, node: str, parent: str) -> DataFrame:
    return edges.where(F.col(parent).isNotNull()).select(
        F.col(graph).alias("graph"), F.col(parent).alias("src"), F.col(node).alias("dst")
    ).distinct()


def reachability(
    edges: DataFrame, graph: str, node: str, parent: str, starts: DataFrame | None = None
) -> DataFrame:
    """``(graph, src, dst, depth)``: every node reachable from ``src`` in one or more steps, fewest steps.

    With ``starts`` (columns ``graph, src``) only those nodes are walked from.
    Breadth-first: step k extends the pairs first found at step k-1 by one edge
    and keeps only pairs not seen before.
    """
    folder = job_folder(edges.sparkSession, "graph_walk")
    step = _stored(_edges(edges, graph, node, parent), f"{folder}/edges")
    first = step if starts is None else step.join(starts, ["graph", "src"], "left_semi")
    closure = new = _stored(first.withColumn("depth", F.lit(1)), f"{folder}/depth1")
    depth = 1
    while not new.isEmpty():
        depth += 1
        extended = (
            new.alias("f")
            .join(step.alias("e"), (F.col("f.graph") == F.col("e.graph")) & (F.col("f.dst") == F.col("e.src")))
            .select(F.col("f.graph").alias("graph"), F.col("f.src").alias("src"), F.col("e.dst").alias("dst"))
            .distinct()
        )
        unseen = extended.join(closure, ["graph", "src", "dst"], "left_anti")
        new = _stored(unseen.withColumn("depth", F.lit(depth)), f"{folder}/depth{depth}")
        closure = closure.unionByName(new)
    return closure


def dependency_order(edges: DataFrame, graph: str, node: str, parent: str) -> DataFrame:
    """``(graph, node, level, parents, is_last)``: every node after all the nodes it depends on.

    The level of a node is the length of the longest walk to it from a node
    without predecessors.  ``is_last`` marks nodes that nothing depends on.  A
    walk with more steps than a graph has nodes proves a cycle, which is an error.
    """
    folder = job_folder(edges.sparkSession, "graph_walk")
    step = _stored(_edges(edges, graph, node, parent), f"{folder}/edges")
    nodes = _stored(
        edges.select(F.col(graph).alias("graph"), F.col(node).alias("node")).union(step.select("graph", "src")).distinct(),
        f"{folder}/nodes",
    )
    most = nodes.groupBy("graph").count().agg(F.max("count")).first()[0] or 0
    reached = nodes
    walks = [nodes.withColumn("level", F.lit(0))]
    while not reached.isEmpty():
        if len(walks) > most:
            raise ValueError("the dependency graph has a cycle")
        followers = step.join(reached.withColumnRenamed("node", "src"), ["graph", "src"]).select(
            "graph", F.col("dst").alias("node")
        )
        reached = _stored(followers.distinct(), f"{folder}/level{len(walks)}")
        walks.append(reached.withColumn("level", F.lit(len(walks))))
    ordered = reduce(DataFrame.unionByName, walks).groupBy("graph", "node").agg(F.max("level").alias("level"))
    parents = step.groupBy("graph", F.col("dst").alias("node")).agg(F.collect_set("src").alias("parents"))
    followed = step.select("graph", F.col("src").alias("node")).distinct().withColumn("_followed", F.lit(True))
    return ordered.join(parents, ["graph", "node"], "left").join(followed, ["graph", "node"], "left").select(
        "graph", "node", "level",
        F.coalesce("parents", F.array().cast("array<string>")).alias("parents"),
        F.col("_followed").isNull().alias("is_last"),
    )


def heaviest_chain(activities: Column) -> Column:
    """The heaviest chain from a first to a last node, as ``struct(minus_total, chain)``.

    ``activities`` is an array of ``struct(level, node, weight, parents, is_last)``
    sorted by level.  One pass keeps the best chain that ends in each node, so
    the work does not depend on how many chains there are.  Among equal totals
    the lexicographically smallest chain wins.
    """
    total = "decimal(34,6)"

    def extend(best: Column, a: Column) -> Column:
        longer = F.transform(
            F.filter(best, lambda b: F.array_contains(a["parents"], b["node"])),
            lambda b: F.struct(
                (b["minus_total"] - a["weight"]).cast(total).alias("minus_total"),
                F.concat(b["chain"], F.array(a["node"])).alias("chain"),
            ),
        )
        alone = F.struct((-a["weight"]).cast(total).alias("minus_total"), F.array(a["node"]).alias("chain"))
        chosen = F.coalesce(F.array_min(longer), alone)
        return F.concat(
            best,
            F.array(
                F.struct(
                    a["node"].alias("node"), a["is_last"].alias("is_last"),
                    chosen["minus_total"].alias("minus_total"), chosen["chain"].alias("chain"),
                )
            ),
        )

    none = F.array().cast(f"array<struct<node:string,is_last:boolean,minus_total:{total},chain:array<string>>>")
    ends = F.filter(F.aggregate(activities, none, extend), lambda b: b["is_last"])
    return F.array_min(F.transform(ends, lambda b: F.struct(b["minus_total"], b["chain"])))
