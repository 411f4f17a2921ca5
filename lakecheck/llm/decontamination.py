"""Find documents that contain passages of a benchmark, also when some words were replaced.

A mask keeps some places of a short run of words and ignores the others.  The kept words' hash is a seed: it
is equal in document and benchmark even if an ignored word differs.  The seeds of all documents are joined with
those of the benchmark.  Around each hit the two texts are then compared word by word along the same alignment,
and the best stretch with few replaced words counts as the overlap.  Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.joins import checked_broadcast
from lakecheck.session import checkpoint_dir

#: Places that each mask keeps, of a run of SPAN words.
MASKS = ((0, 1, 2, 4, 7), (0, 2, 3, 6, 7), (0, 1, 3, 5, 7))
SPAN = 8
#: An overlap has at least this many equal words.
LEAST_WORDS = 8
#: A leak covers this share of the benchmark text, or this many words of a long one.
LEAST_SHARE = 0.5
ENOUGH_WORDS = 25


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text: runs of letters and digits, in lower case."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _with_seeds(rows: DataFrame, place: str) -> DataFrame:
    """Add ``place`` and ``seed``: each mask's hash at each place of the ``words``."""
    rows = rows.where(F.size("words") >= SPAN)
    rows = rows.withColumn(place, F.explode(F.sequence(F.lit(0), F.size("words") - SPAN)))
    seeds = [F.xxhash64(F.lit(number), *(F.get("words", F.col(place) + kept) for kept in mask))
             for number, mask in enumerate(MASKS)]
    return rows.withColumn("seed", F.explode(F.array(*seeds)))


def _best_stretch(same: Column) -> Column:
    """Places of the equal words in the stretch with the largest sum of 1 for an equal and -2 for a replaced word."""
    zero = F.lit(0)

    def step(state: Column, equal: Column) -> Column:
        total = F.greatest(state["total"] + F.when(equal, 1).otherwise(-2), zero)
        begin = F.when(state["total"] > 0, state["begin"]).otherwise(state["at"])
        better = total > state["best"]
        return F.struct((state["at"] + 1).alias("at"), total.alias("total"), begin.alias("begin"),
                        F.greatest(total, state["best"]).alias("best"),
                        F.when(better, begin).otherwise(state["first"]).alias("first"),
                        F.when(better, state["at"]).otherwise(state["last"]).alias("last"))

    start = F.struct(*(zero.alias(x) for x in ("at", "total", "begin", "best", "first", "last")))
    best = F.aggregate(same, start, step)
    return F.filter(F.sequence(best["first"], best["last"]), lambda place: F.get(same, place))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark text that share a passage.

    Returns doc_id, item_id, matched_words (words of the benchmark text that are equal in some overlap, each counted
    once however often the document repeats it), item_words, first_word (where the first overlap's alignment begins in
    the document, in words) and row_key (xxhash64 of doc_id and text, which tells apart rows with a NULL or repeated
    doc_id).  Repeated rows give one row; a NULL or repeated item_id is told apart by its text.  NULL texts, empty
    ones and texts of fewer than 8 words share nothing.  Other columns of the inputs are not read.
    """
    checkpoint_dir(docs.sparkSession)
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("item")).where(F.size("item") >= SPAN)
    items = items.distinct().withColumn("item_key", F.xxhash64("item_id", "item")).checkpoint()
    seeds = _with_seeds(items.withColumnRenamed("item", "words"), "item_at")
    seeds = checked_broadcast(seeds.select("seed", "item_key", "item_at", F.size("words").alias("item_words")).distinct())

    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), word_hashes(F.col("text")).alias("words"))
    shift = F.col("doc_at") - F.col("item_at")
    hits = _with_seeds(rows, "doc_at").join(seeds, "seed").withColumn("shift", shift)
    begin, skipped = F.greatest("shift", F.lit(0)), F.greatest(-F.col("shift"), F.lit(0))
    hits = hits.select("doc_id", "row_key", "item_key", "shift", "item_words",
                       F.slice("words", begin + 1, F.col("item_words") - skipped).alias("beside"))
    hits = hits.groupBy("doc_id", "row_key", "item_key", "shift", "item_words").agg(F.first("beside").alias("beside"))

    aligned = F.slice("item", skipped + 1, F.size("beside"))
    same = F.zip_with("beside", aligned, lambda a, b: a == b)
    overlaps = hits.join(items, "item_key").withColumn("skipped", skipped).withColumn("matched", _best_stretch(same))
    words = overlaps.where(F.size("matched") >= LEAST_WORDS).select(
        "doc_id", "row_key", "item_id", "item_key", "item_words", "shift",
        F.explode("matched").alias("place"), "skipped")
    keys = ["doc_id", "row_key", "item_id", "item_key", "item_words"]
    words = words.groupBy(*keys, (F.col("place") + F.col("skipped")).alias("word")).agg(F.min("shift").alias("shift"))
    leaks = words.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("matched_words"), F.greatest(F.min("shift"), F.lit(0)).alias("first_word"))
    needed = F.least(F.col("item_words") * LEAST_SHARE, F.lit(ENOUGH_WORDS))
    return leaks.where(F.col("matched_words") >= needed).select(
        "doc_id", "item_id", "matched_words", "item_words", "first_word", "row_key")


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that contain a benchmark passage."""
    leaks = checked_broadcast(find_leaks(docs, benchmark).select(F.col("row_key").alias("leak_key")).distinct())
    return docs.join(leaks, F.xxhash64(docs["doc_id"], docs["text"]) == leaks["leak_key"], "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
