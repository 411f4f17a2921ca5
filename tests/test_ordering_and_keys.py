"""Hot-key-safe ordering and keyed operators equal their window-function equivalents."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakecheck.operators import keys, ordering
from lakecheck.operators.keys import first_per_key, repeat_rows
from lakecheck.operators.ordering import next_in_group, rank_within_groups, with_global_index


def _skewed(spark):
    """Made-up rows: key 'hot' holds a third of them, NULL keys form one group, values tie."""
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"k{i % 40}")
        rows.append((key, i % 7, i))
    return spark.createDataFrame(rows, "k string, v int, id int").repartition(5)


def test_global_index_is_consecutive(spark):
    df = _skewed(spark)
    got = with_global_index(df, [F.col("v"), F.col("id")], "pos").orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(3000))
    assert [(r.v, r.id) for r in got] == sorted((r.v, r.id) for r in df.collect())


def test_rank_equals_row_number(spark):
    df = _skewed(spark)
    window = df.withColumn("rank", F.row_number().over(Window.partitionBy("k").orderBy("v", "id")))
    want = sorted(window.collect(), key=repr)
    ours = rank_within_groups(df, ["k"], [F.col("v"), F.col("id")], "rank")
    assert sorted(ours.collect(), key=repr) == want


def test_rank_from_counts_equals_row_number(spark, monkeypatch):
    # NULL keys and values, many copies of one row, and cells and parts small enough that one key fills several
    monkeypatch.setattr(ordering, "CELL_NUMBERS", 7)
    monkeypatch.setattr(keys, "COPIES_PER_PART", 10)
    rows = [("hot" if i % 3 else None, i % 4 or None, i // 5) for i in range(400)] + [("hot", 2, 9)] * 35 + [("one", None, 1)]
    df = spark.createDataFrame(rows, "k string, v int, n int").repartition(5)
    window = df.withColumn("rank", F.row_number().over(Window.partitionBy("k").orderBy("v", "n")))
    ours = ordering.rank_from_counts(df, ["k"], ["v"], "n")
    assert sorted(ours.collect(), key=repr) == sorted(window.collect(), key=repr)
    assert ordering.rank_from_counts(df.limit(0), ["k"], ["v"], "n").count() == 0


def test_ranks_of_a_larger_table_use_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 20)
    df = spark.range(1000).selectExpr("if(id % 50 = 0, null, id % 400) k", "if(id % 9 = 0, null, id % 5) v", "id n")
    ours = ordering.rank_from_counts(df, ["k"], ["v"], "n")
    window = df.withColumn("rank", F.row_number().over(Window.partitionBy("k").orderBy("v", "n")))
    assert sorted(ours.collect(), key=repr) == sorted(window.collect(), key=repr)
    plan = ours._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
    assert "ENSURE_REQUIREMENTS" not in plan  # no step falls back to the session's number of partitions


def test_aggregates_of_a_larger_table_use_more_tasks(spark):
    df = spark.range(500).selectExpr("if(id % 3 = 0, null, id % 90) k", "id n")
    plain = df.groupBy("k").agg(F.min("n").alias("least"), F.count("n").alias("rows"))
    for tasks in (1, 50):
        ours = keys.aggregate_by_key(df, "k", tasks, F.min("n").alias("least"), F.count("n").alias("rows"))
        assert sorted(ours.collect(), key=repr) == sorted(plain.collect(), key=repr)
    assert "hashpartitioning(k" in (plan := ours._jdf.queryExecution().executedPlan().toString())
    assert ", 50), REPARTITION_BY_NUM" in plan


def test_next_equals_lead(spark):
    df = _skewed(spark)
    ours = next_in_group(df, ["k"], [F.col("v"), F.col("id")], "id", ["v"])
    w = Window.partitionBy("k").orderBy("v", "id")
    window = df.select("*", F.lead("id").over(w).alias("next_id"), F.lead("v").over(w).alias("next_v"))
    assert sorted(ours.collect(), key=repr) == sorted(window.collect(), key=repr)


def test_first_per_key_equals_rank_one(spark):
    df = _skewed(spark)
    ours = first_per_key(df, ["k"], [F.col("v"), F.col("id")])
    window = (
        df.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy("v", "id")))
        .where("r = 1")
        .drop("r")
    )
    assert sorted(ours.collect(), key=repr) == sorted(window.select(*ours.columns).collect(), key=repr)


def test_results_do_not_depend_on_partitioning(spark):
    df = _skewed(spark)
    one = rank_within_groups(df.coalesce(1), ["k"], [F.col("v"), F.col("id")], "rank")
    many = rank_within_groups(df.repartition(13), ["k"], [F.col("v"), F.col("id")], "rank")
    assert sorted(one.collect(), key=repr) == sorted(many.collect(), key=repr)


def test_repeat_rows_splits_large_counts(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", 25)], "k string, n long")
    out = repeat_rows(df, "n").groupBy("k").count().collect()
    assert {r.k: r["count"] for r in out} == {"a": 3, "c": 25}


def test_graph_walks(spark):
    from lakecheck.operators import graph

    # a made-up pipeline graph with a diamond and two sources
    edges = spark.createDataFrame(
        [("p", "a", None), ("p", "x", None), ("p", "b", "a"), ("p", "c", "a"), ("p", "d", "b"), ("p", "d", "c"),
         ("p", "d", "x"), ("q", "s", None)],
        "pipeline_name string, activity_name string, depends_on string",
    )
    names = ("pipeline_name", "activity_name", "depends_on")
    assert sorted(tuple(r) for r in graph.reachability(edges, *names).collect()) == [
        ("p", "a", "b", 1), ("p", "a", "c", 1), ("p", "a", "d", 2), ("p", "b", "d", 1), ("p", "c", "d", 1), ("p", "x", "d", 1)]
    only_b = spark.createDataFrame([("p", "b")], "graph string, src string")
    assert [tuple(r) for r in graph.reachability(edges, *names, only_b).collect()] == [("p", "b", "d", 1)]
    order = {(r.graph, r.node): (r.level, sorted(r.parents), r.is_last) for r in
             graph.dependency_order(edges, *names).collect()}
    assert order == {
        ("p", "a"): (0, [], False), ("p", "x"): (0, [], False), ("p", "b"): (1, ["a"], False),
        ("p", "c"): (1, ["a"], False), ("p", "d"): (2, ["b", "c", "x"], True), ("q", "s"): (0, [], True)}


def test_empty_input(spark):
    empty = spark.createDataFrame([], "k string, v int, id int")
    assert rank_within_groups(empty, ["k"], [F.col("v"), F.col("id")], "rank").count() == 0
    assert next_in_group(empty, ["k"], [F.col("v")], "id", ["v"]).count() == 0
    assert first_per_key(empty, ["k"], [F.col("v")]).count() == 0


def test_routing_does_not_depend_on_shuffle_partitions(spark, tiny_dir):
    from lakecheck.plans import layered as L

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(L.silver_rejections_job(spark, tiny_dir).collect(), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(L.silver_rejections_job(spark, tiny_dir).collect(), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_join_helpers_keep_the_null_key_group(spark):
    from lakecheck.operators.keys import attach_scalars, join_key_aggregate

    rows = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), (None, 4), ("b", 5)], "k string, v int")
    per_key = rows.groupBy("k").agg(F.min("v").alias("first"))
    got = sorted((r.k, r.v, r.first) for r in join_key_aggregate(rows, per_key, "k").collect()
                 if r.k is not None) + sorted((r.v, r.first) for r in join_key_aggregate(rows, per_key, "k").collect()
                                              if r.k is None)
    assert got == [("a", 1, 1), ("a", 2, 1), ("b", 5, 5), (3, 3), (4, 3)]
    total = rows.agg(F.sum("v").alias("total"))
    assert [r.total for r in attach_scalars(rows, total).collect()] == [15] * 5
