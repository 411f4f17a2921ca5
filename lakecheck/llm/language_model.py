"""Score texts with a byte model that predicts by partial matching, and with a plain word-frequency model.

The byte model counts which byte follows each context of five bytes in all training texts.  A byte that
never followed its context escapes to the next shorter one; bytes that the longer context had already offered
are excluded there, so no probability is wasted on them.  Each text gets the sum of the log10 probabilities of
its bytes and of its end.

The counts stay in Spark tables that grow with the corpus.  Only the most common words and byte runs, of
bounded number, are sent to all executors; the rest of each text is looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.text_arrays import Block, find_words, signed, text_blocks
from lakecheck.session import checkpoint_dir

ORDER = 5
#: A byte that no UTF-8 text contains stands for what is before and after a text.
EDGE = 0xFF
SYMBOLS = 257
RUN, WORD = 0, 1
#: At most so many byte runs, and as many words, are sent to all executors.
COMMON_KEYS = 1_000_000
_COUNT_BLOCK = 4 << 20
_HELD_KEYS = 1_500_000


def byte_runs(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The run of ORDER + 1 bytes that ends at each byte and at the end of each text, and where each text's runs begin."""
    sizes = np.diff(block.offsets)
    begins = block.offsets[:-1] + ORDER * np.arange(1, block.count + 1)
    padded = np.full(len(block.data) + ORDER * (block.count + 1), EDGE, np.uint8)
    inside = np.zeros(len(padded), bool)
    place = np.arange(len(block.data)) + np.repeat(ORDER * np.arange(1, block.count + 1), sizes)
    padded[place] = block.data
    inside[place] = True
    inside[begins + sizes] = True
    runs = np.zeros(len(padded), np.uint64)
    for back in range(ORDER + 1):
        runs[back:] |= padded[: len(padded) - back].astype(np.uint64) << np.uint64(8 * back)
    return runs[inside], block.offsets[:-1] + np.arange(block.count)


class Lookup:
    """Values by 64-bit key for whole arrays of keys at once."""

    _SPREAD = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(1, len(keys)).bit_length() + 1
        slots = self._slots(keys)
        order = np.argsort(slots, kind="stable")
        self.keys = np.append(keys[order], np.uint64(0))
        self.values = np.append(values[order], 0).astype(np.float64)
        self.first = np.searchsorted(slots[order], np.arange((1 << self.bits) + 1, dtype=np.uint64)).astype(np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * self._SPREAD) >> np.uint64(64 - self.bits)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, NaN where there is none."""
        slots = self._slots(keys)
        at, end = self.first[slots], self.first[slots + np.uint64(1)]
        out = np.where((self.keys[at] == keys) & (at < end), self.values[at], np.nan)
        left = np.flatnonzero(np.isnan(out) & (at + 1 < end))
        while len(left):
            at[left] += 1
            same = self.keys[at[left]] == keys[left]
            out[left[same]] = self.values[at[left[same]]]
            left = left[~same]
            left = left[at[left] + 1 < end[left]]
        return out


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    fresh = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[fresh], np.add.reduceat(counts, fresh) if len(fresh) else counts


def count_runs_and_words(texts: DataFrame) -> DataFrame:
    """(kind, key, count) of every byte run and word of a ``text`` column; each task adds up its own counts first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {kind: (np.zeros(0, np.uint64), np.zeros(0, np.int64)) for kind in (RUN, WORD)}

        def flush(kind: int) -> pa.RecordBatch:
            keys, counts = held[kind]
            held[kind] = keys[:0], counts[:0]
            return pa.record_batch([pa.array(np.full(len(keys), kind, np.int32)), signed(keys), pa.array(counts)],
                                   ["kind", "key", "count"])

        for batch in batches:
            for block in text_blocks(batch.column(0), _COUNT_BLOCK):
                for kind, found in ((RUN, byte_runs(block)[0]), (WORD, find_words(block).hashes)):
                    keys, counts = np.unique(found, return_counts=True)
                    held[kind] = _add_up(np.concatenate([held[kind][0], keys]), np.concatenate([held[kind][1], counts]))
                    if len(held[kind][0]) > _HELD_KEYS:
                        yield flush(kind)
        yield from (flush(kind) for kind in held)

    counted = texts.mapInArrow(run, "kind int, key long, count long")
    return counted.groupBy("kind", "key").agg(F.sum("count").alias("count"))


class ByteModel:
    """Counts of byte runs of every order, and of what each context was followed by."""

    def __init__(self, runs: DataFrame):
        self.runs = {ORDER: runs.select(F.col("key").alias("run"), "count")}
        for order in range(ORDER - 1, -1, -1):
            shorter = self.runs[order + 1].groupBy(_last(F.col("run"), order + 1).alias("run"))
            self.runs[order] = shorter.agg(F.sum("count").alias("count")).checkpoint()
        self.contexts = {order: self._follow(order).checkpoint() for order in self.runs}

    def _follow(self, order: int) -> DataFrame:
        """Per context: the count and number of kinds of following bytes, and their count after the next shorter context."""
        runs = self.runs[order].withColumn("below", F.lit(0).cast("long"))
        if order:
            shorter = self.runs[order - 1].select(F.col("run").alias("short"), F.col("count").alias("below"))
            runs = self.runs[order].withColumn("short", _last(F.col("run"), order)).join(shorter, "short")
        return runs.groupBy(F.shiftrightunsigned("run", 8).alias("context")).agg(
            F.sum("count").alias("total"), F.count("*").alias("kinds"), F.sum("below").alias("below"))

    def common(self, least: int) -> DataFrame:
        """(key, value): log10 probability of the runs that occur at least so often."""
        runs = self.runs[ORDER].where(F.col("count") >= least).withColumn("context", F.shiftrightunsigned("run", 8))
        return runs.join(self.contexts[ORDER], "context").select(
            F.col("run").alias("key"), F.log10(F.col("count") / (F.col("total") + F.col("kinds"))).alias("value"))

    def score(self, keys: DataFrame) -> DataFrame:
        """(key, value): log10 probability of the last byte of each run ``key`` after the others."""
        zero = F.lit(0).cast("long")
        rows = keys.select("key", F.lit(0.0).alias("value"), F.lit(False).alias("found"),
                           zero.alias("offered"), zero.alias("offered_kinds"))
        for order in range(ORDER, -1, -1):
            rows = rows.withColumn("run", _last(F.col("key"), order + 1))
            rows = rows.withColumn("context", F.shiftrightunsigned("run", 8))
            rows = rows.join(self.contexts[order], "context", "left").join(self.runs[order], "run", "left")
            kinds = F.col("kinds") - F.col("offered_kinds")
            total = F.col("total") - F.col("offered") + kinds
            step = (F.when(F.col("found") | F.col("total").isNull(), 0.0)
                    .when(F.col("count").isNotNull(), F.log10(F.col("count") / total))
                    .when(kinds > 0, F.log10(kinds / total)).otherwise(0.0))
            rows = rows.select("key", (F.col("value") + step).alias("value"),
                               (F.col("found") | F.col("count").isNotNull()).alias("found"),
                               F.coalesce("below", zero).alias("offered"), F.coalesce("kinds", zero).alias("offered_kinds"))
        never = -F.log10(F.lit(SYMBOLS) - F.col("offered_kinds"))
        return rows.select("key", F.when(F.col("found"), F.col("value")).otherwise(F.col("value") + never).alias("value"))


def _last(run: Column, length: int) -> Column:
    return run.bitwiseAND(F.lit((1 << 8 * length) - 1))


def _least_counts(counts: DataFrame) -> dict[int, int]:
    """Per kind, the smallest power of 2 that at most COMMON_KEYS counts reach."""
    power = F.floor(F.log2("count")).cast("int").alias("power")
    sizes = {(x.kind, x.power): x["count"] for x in counts.groupBy("kind", power).count().collect()}
    least = {}
    for kind in (RUN, WORD):
        total, power = 0, 62
        while power >= 0 and total + sizes.get((kind, power), 0) <= COMMON_KEYS:
            total += sizes.get((kind, power), 0)
            power -= 1
        least[kind] = 1 << (power + 1)
    return least


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Score every row of ``docs`` with models learned from the rows where ``training`` is true.

    Returns doc_id, n_tokens (words and the end), n_known (those that occur in training), train_tokens,
    base_score (log10 probability by word frequency, with 0.1 added to each count) and score (log10
    probability by the byte model).  A NULL text counts as empty and has its end only.  NULL and repeated
    doc_ids and repeated rows are kept; with no training rows all words are unknown and all bytes equally
    likely.  Other columns are not read.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    learned = docs.where(training)
    counts = count_runs_and_words(learned.select("text")).checkpoint()
    texts = learned.count()
    words = counts.where(F.col("kind") == WORD).agg(F.count("*").alias("kinds"), F.sum("count").alias("total")).first()
    train_tokens, kinds = (words.total or 0) + texts, words.kinds + (texts > 0)
    norm = math.log10(train_tokens + 0.1 * (kinds + 1))
    end_value = math.log10(texts + 0.1)

    model = ByteModel(counts.where(F.col("kind") == RUN))
    least = _least_counts(counts)
    word_counts = counts.where(F.col("kind") == WORD).select("key", F.log10(F.col("count") + 0.1).alias("value"))
    common_words = counts.where((F.col("kind") == WORD) & (F.col("count") >= least[WORD])).select(
        "key", F.log10(F.col("count") + 0.1).alias("value"))
    tables = []
    for table in (model.common(least[RUN]), common_words):
        found = table.select("key", F.col("value").cast("float")).toArrow() if table is not common_words else table.toArrow()
        tables.append((found.column(0).to_numpy().view(np.uint64), found.column(1).to_numpy()))
    shared = spark.sparkContext.broadcast(tables)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = [Lookup(*x) for x in shared.value]
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                found = find_words(block)
                runs, first = byte_runs(block)
                columns = [batch.column(0).slice(block.first, block.count), pa.array(np.diff(found.bounds) + 1)]
                for lookup, keys, bounds in ((lookups[RUN], runs, np.append(first, len(runs))), (lookups[WORD], found.hashes, found.bounds)):
                    values = lookup.find(keys)
                    rare = np.isnan(values)
                    sums = np.concatenate([[0.0], np.cumsum(np.where(rare, 0.0, values))])
                    ends = np.concatenate([[0], np.cumsum(rare)])[bounds].astype(np.int32)
                    columns += [pa.array(sums[bounds[1:]] - sums[bounds[:-1]]),
                                pa.ListArray.from_arrays(pa.array(ends), signed(keys[rare]))]
                yield pa.record_batch(columns, ["doc_id", "n_tokens", "run_sum", "rare_runs", "word_sum", "rare_words"])

    scored = docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, run_sum double, rare_runs array<long>, word_sum double, rare_words array<long>")
    scored = scored.withColumn("row", F.monotonically_increasing_id()).checkpoint()

    rare_runs = scored.select("row", F.explode("rare_runs").alias("key"))
    run_values = model.score(rare_runs.select("key").distinct())
    rare_words = scored.select("row", F.explode("rare_words").alias("key"))
    unknown = math.log10(0.1)
    rest = rare_runs.join(run_values, "key").select("row", F.col("value").alias("run_rest"), F.lit(0.0).alias("word_rest"), F.lit(0).alias("new"))
    rest = rest.union(rare_words.join(word_counts, "key", "left").select(
        "row", F.lit(0.0), F.coalesce("value", F.lit(unknown)), F.col("value").isNull().cast("int")))
    rest = rest.groupBy("row").agg(F.sum("run_rest").alias("run_rest"), F.sum("word_rest").alias("word_rest"), F.sum("new").alias("new"))

    zero = F.lit(0.0)
    return scored.select("row", "doc_id", "n_tokens", "run_sum", "word_sum").join(rest, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_tokens") - F.coalesce("new", F.lit(0)) - F.lit(int(texts == 0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("word_sum") + F.coalesce("word_rest", zero) + end_value - F.col("n_tokens") * norm).alias("base_score"),
        (F.col("run_sum") + F.coalesce("run_rest", zero)).alias("score"))


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by models of those whose crc32 of the doc_id is not divisible by 10."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    remainder = F.crc32(F.col("doc_id").cast("string")) % 10
    scores = score_documents(docs, remainder != 0)
    held_out = F.coalesce(remainder == 0, F.lit(False)).alias("held_out")
    return scores.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")
