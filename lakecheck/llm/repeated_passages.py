"""Find passages that several documents share, with a sparse suffix array over words.

Of all suffixes of the corpus only those are kept that begin where the hash of a short run of words is the
smallest of its neighbourhood, so the same text keeps the same suffixes wherever it stands.  Spark sorts the suffixes
by their first words; neighbours that begin alike are candidates.  These matches are then extended word by word to
the left and right: a stretch counts when it lies in a passage of LEAST_WORDS words that another document has too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.text_arrays import Words, find_words, mix, signed, text_blocks
from lakecheck.session import checkpoint_dir

LEAST_WORDS = 50
#: A suffix is kept where the hash of RUN_WORDS words is the smallest of NEIGHBOURS such runs.
RUN_WORDS = 6
NEIGHBOURS = 20
#: Every passage of LEAST_WORDS words holds a kept suffix's beginning with at least so many words after it.
PREFIX_WORDS = LEAST_WORDS - NEIGHBOURS + 1
_PLACE = 0x9E3779B97F4A7C15


def run_hashes(words: Words, width: int) -> np.ndarray:
    """A hash of the ``width`` words from each word on; the last ``width - 1`` of a text are 0."""
    count = len(words.hashes)
    out = np.zeros(count, np.uint64)
    if count >= width:
        powers = np.multiply.accumulate(np.full(count, _PLACE, np.uint64))
        inverse = np.multiply.accumulate(np.full(count, pow(_PLACE, -1, 1 << 64), np.uint64))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words.hashes) * powers)])
        out[: count - width + 1] = mix((sums[width:] - sums[:-width]) * inverse[: count - width + 1])
    ends = words.bounds[1:]
    for back in range(1, width):
        out[np.maximum(ends - back, words.bounds[:-1])[ends > words.bounds[:-1]]] = 0
    return out


def kept_suffixes(words: Words) -> np.ndarray:
    """Where the kept suffixes begin that have at least PREFIX_WORDS words."""
    runs = run_hashes(words, RUN_WORDS)
    if len(runs) < NEIGHBOURS:
        return np.zeros(0, np.int64)
    windows = sliding_window_view(np.where(runs == 0, np.uint64((1 << 64) - 1), runs), NEIGHBOURS)
    chosen = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    left = np.repeat(words.bounds[1:], np.diff(words.bounds))[chosen] - chosen
    return chosen[left >= PREFIX_WORDS]


def _list_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for block in text_blocks(batch.column(1)):
            words = find_words(block)
            begins = kept_suffixes(words)
            owner = words.texts[begins]
            yield pa.record_batch([signed(run_hashes(words, PREFIX_WORDS)[begins]), pa.array(keys[block.first + owner]),
                                   pa.array((begins - words.bounds[owner]).astype(np.int32))], ["prefix", "row_key", "word"])


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All passages of LEAST_WORDS words around the begins of a document's shared suffixes."""
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for block in text_blocks(batch.column(1)):
            words = find_words(block)
            lists = batch.column(2).slice(block.first, block.count)
            begins = lists.flatten().to_numpy() + np.repeat(words.bounds[:-1], lists.value_lengths().to_numpy())
            change = np.zeros(len(words.hashes) + 1, np.int64)
            first = np.maximum(begins - (NEIGHBOURS - 1), np.repeat(words.bounds[:-1], lists.value_lengths().to_numpy()))
            np.add.at(change, first, 1)
            np.add.at(change, begins + 1, -1)
            passages = run_hashes(words, LEAST_WORDS)
            starts = np.flatnonzero((np.cumsum(change)[:-1] > 0) & (passages != 0))
            owner = words.texts[starts]
            yield pa.record_batch([signed(passages[starts]), pa.array(keys[block.first + owner]),
                                   pa.array((starts - words.bounds[owner]).astype(np.int32))], ["passage", "row_key", "word"])


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` occurs in more than one document."""
    documents = "{}(row_key) over (partition by " + key + ")"
    rows = rows.withColumn("low", F.expr(documents.format("min"))).withColumn("high", F.expr(documents.format("max")))
    return rows.where("low <> high").select("row_key", "word")


def find_shared_passages(docs: DataFrame) -> DataFrame:
    """One row per stretch of a document that consists of passages of at least 50 words that other documents have too.

    Returns doc_id, first_word, end_word (exclusive, in words) and row_key (xxhash64 of doc_id and text).  Words are
    separated by white space and compared without regard to the case of A-Z.  Repeated rows count as one
    document, as do rows with the same text and a NULL doc_id.  NULL, empty and shorter texts share nothing.  Other
    columns are not read.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    suffixes = rows.select("row_key", "text").mapInArrow(_list_suffixes, "prefix long, row_key long, word int")
    begins = _shared(suffixes, "prefix").groupBy("row_key").agg(F.collect_set("word").alias("begins")).checkpoint()
    passages = rows.join(begins, "row_key").select("row_key", "text", "begins").mapInArrow(
        _extend, "passage long, row_key long, word int")
    shared = _shared(passages, "passage")
    fresh = F.expr(f"word > coalesce(lag(word) over (partition by row_key order by word) + {LEAST_WORDS}, -1)").cast("int")
    stretches = shared.withColumn("fresh", fresh).withColumn("stretch", F.expr("sum(fresh) over (partition by row_key order by word)"))
    stretches = stretches.groupBy("row_key", "stretch").agg(
        F.min("word").alias("first_word"), (F.max("word") + LEAST_WORDS).alias("end_word"))
    return stretches.join(rows.select("row_key", "doc_id").distinct(), "row_key").select(
        "doc_id", "first_word", "end_word", "row_key")


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of at least 50 words that several of all documents share."""
    return find_shared_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
