"""Mine hard negatives: rows of another label that score almost as high against an anchor as its positives do.

Every anchor is a query against all rows.  Rows and anchors are cut into blocks of bounded size, and each task
scores one block of anchors against one block of rows.  Each vector carries a summary: the mean of every segment of
its components and the deviation from it.  Segment by segment, the product of two means plus or minus the product
of the deviations encloses the inner product.  Rows whose bounds fall outside what an anchor still needs are left out,
first by few long segments, then by more short ones, and only the rest is scored exactly.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecheck.session import job_folder

#: Components are rounded down to 1/256, which makes scores whole numbers, equal on every machine.
SCALE = 256
#: Segments of each summary, from coarse to fine.
SEGMENTS = (2, 8)
BLOCK_ROWS = 65_536
BLOCK_ANCHORS = 16_384
#: Rows and anchors that are scored at a time.
_CHUNK_BITS = 14
_ANCHORS_AT_ONCE = 128
_NONE = np.iinfo(np.int64).min
_ANY_SCORE = (1 << 62)


class Summary(NamedTuple):
    """Each vector's segment means, times the root of the segment length, and deviations."""

    means: np.ndarray
    deviations: np.ndarray


def summarize(vectors: np.ndarray, segments: int) -> Summary:
    length = max(1, math.ceil(vectors.shape[1] / segments))
    padded = np.zeros((len(vectors), segments * length))
    padded[:, : vectors.shape[1]] = vectors
    parts = padded.reshape(len(vectors), segments, length)
    means = parts.mean(axis=2)
    deviations = np.sqrt(((parts - means[:, :, None]) ** 2).sum(axis=2))
    return Summary(means * math.sqrt(length), deviations)


def score_bounds(a: Summary, b: Summary) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest possible inner product of each vector of ``a`` with each one of ``b``."""
    middle = a.means @ b.means.T
    spread = a.deviations @ b.deviations.T
    spread += 1e-9 * np.abs(middle) + 0.5  # more than rounding can change
    return middle - spread, middle + spread


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A list column as a matrix; shorter vectors are filled up with zeros."""
    lists = column.combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks) if lists.num_chunks else pa.array([], lists.type)
    lengths = np.asarray(lists.value_lengths()).astype(np.int64)
    out = np.zeros((len(lists), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.asarray(lists.flatten())
    return out


def best_rows(anchors: dict[str, np.ndarray], rows: dict[str, np.ndarray], same_label: bool, count: int) -> tuple:
    """For each anchor and each of its score ranges, the ``count`` best rows in it: their scores and ids.

    ``anchors`` has id, label, vector and the ranges' low and high; ``rows`` has id, label and vector, in the order of
    id.  Both results have the shape anchors x ranges x count; places without a row have the least possible score.
    """
    low, high = anchors["low"], anchors["high"]
    scores = np.full((*low.shape, count), _NONE)
    ids = np.zeros((*low.shape, count), np.int64)
    own = [summarize(anchors["vector"], n) for n in SEGMENTS]
    mask = (1 << _CHUNK_BITS) - 1
    for first in range(0, len(rows["id"]), mask + 1):
        block = {name: values[first : first + mask + 1] for name, values in rows.items()}
        theirs = [summarize(block["vector"], n) for n in SEGMENTS]
        for at in range(0, len(low), _ANCHORS_AT_ONCE):
            part = slice(at, at + _ANCHORS_AT_ONCE)
            # What a row must reach to be among the best, and the most that it may score.
            need = np.maximum(low[part], scores[part, :, -1]).min(axis=1)
            most = high[part].max(axis=1)
            usable = np.arange(len(block["id"]))
            for mine, other in zip(own, theirs, strict=True):
                least, largest = score_bounds(Summary(*(x[part] for x in mine)), Summary(*(x[usable] for x in other)))
                usable = usable[((largest >= need[:, None]) & (least <= most[:, None])).any(axis=0)]
            if not len(usable):
                continue
            exact = np.rint(anchors["vector"][part] @ block["vector"][usable].T).astype(np.int64)
            fits = (anchors["label"][part, None] == block["label"][usable]) == same_label
            fits &= anchors["id"][part, None] != block["id"][usable]
            # Score and place in one number: the larger one has the higher score, or else the smaller id.
            keys = exact << _CHUNK_BITS | (mask - usable)
            for number in range(low.shape[1]):
                inside = fits & (exact >= low[part, number, None]) & (exact <= high[part, number, None])
                found = np.where(inside, keys, _NONE)
                if found.shape[1] > count:
                    found = np.partition(found, -count, axis=1)[:, -count:]
                empty = found == _NONE
                new_scores = np.where(empty, _NONE, found >> _CHUNK_BITS)
                new_ids = np.where(empty, 0, block["id"][np.where(empty, 0, mask - (found & mask))])
                both = np.concatenate([scores[part, number], new_scores], axis=1)
                both_ids = np.concatenate([ids[part, number], new_ids], axis=1)
                order = np.lexsort((both_ids, -(both + 1)), axis=1)[:, :count]
                scores[part, number] = np.take_along_axis(both, order, axis=1)
                ids[part, number] = np.take_along_axis(both_ids, order, axis=1)
    return scores, ids


def _aligned(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def search_blocks(rows: DataFrame, anchors: DataFrame, sizes: tuple[int, int], same_label: bool, count: int) -> DataFrame:
    """The ``count`` best rows for each anchor and each of its ranges, all rows considered.

    ``rows`` has vec_id, label and vector; ``anchors`` has anchor_id, label, vector and ranges, an array of (tag, low,
    high).  Returns anchor_id, tag, vec_id, score and rank (from 1).
    """
    context = rows.sparkSession.sparkContext
    row_blocks = max(math.ceil(sizes[0] / BLOCK_ROWS), context.defaultParallelism)
    anchor_blocks = max(1, math.ceil(sizes[1] / BLOCK_ANCHORS))
    keys = ["row_block", "anchor_block"]

    def everywhere(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    dealt = rows.withColumn("row_block", F.pmod(F.xxhash64("vec_id"), F.lit(row_blocks)).cast("int"))
    dealt = dealt.withColumn("anchor_block", everywhere(anchor_blocks)).repartition(row_blocks * anchor_blocks, *keys)
    asked = anchors.withColumn("anchor_block", F.pmod(F.xxhash64("anchor_id"), F.lit(anchor_blocks)).cast("int"))
    asked = asked.withColumn("row_block", everywhere(row_blocks)).repartition(row_blocks * anchor_blocks, *keys)

    def search(theirs: pa.Table, mine: pa.Table) -> pa.Table:
        names = ["anchor_id", "tag", "vec_id", "score"]
        if not theirs.num_rows or not mine.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in names})
        theirs = theirs.sort_by("vec_id")
        ranges = mine["ranges"].to_pylist()
        shape = len(ranges), max(map(len, ranges))
        tags, low, high = np.zeros(shape, np.int64), np.full(shape, _ANY_SCORE), np.full(shape, -_ANY_SCORE)
        for at, row in enumerate(ranges):
            for number, wanted in enumerate(row):
                tags[at, number], low[at, number], high[at, number] = wanted["tag"], wanted["low"], wanted["high"]
        own, others = _aligned(_matrix(mine["vector"]), _matrix(theirs["vector"]))
        ids = mine["anchor_id"].to_numpy()
        scores, found = best_rows(
            {"id": ids, "label": mine["label"].to_numpy(), "vector": own, "low": low, "high": high},
            {"id": theirs["vec_id"].to_numpy(), "label": theirs["label"].to_numpy(), "vector": others}, same_label, count)
        at, number, place = np.nonzero(scores != _NONE)
        values = ids[at], tags[at, number], found[at, number, place], scores[at, number, place]
        return pa.table(dict(zip(names, values, strict=True)))

    best = dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        search, "anchor_id long, tag long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "tag").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score no higher.

    ``vectors`` has vec_id, label (whole numbers) and embedding; ``is_anchor`` picks the anchors by these columns.  An
    anchor's positives are the ``positives`` other rows of its label with the highest inner product.  Their negatives
    score at most as much as the positive and at least ``least_percent`` of it.  Equal scores are taken in the order of
    vec_id.  Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Rows with a NULL id, label or vector, or with a component that is NULL or not finite, take no part.  Of rows that
    repeat a vec_id, the one with the least label and vector counts.  Vectors of different lengths are compared as if
    the shorter one ended in zeros.  Scores are exact below 2**48.  Anchors without positives, or positives without
    negatives, give no rows.
    """
    value = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    known = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = known.select(F.col("vec_id").cast("long"), is_anchor.alias("is_anchor"),
                        F.struct(F.col("label").cast("long").alias("label"), value.alias("vector"),
                                 is_anchor.alias("is_anchor")).alias("row"))
    # Stored, because both searches read it, each on both sides.
    spark = vectors.sparkSession
    folder = job_folder(spark, "hard_negatives")
    rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*").write.parquet(f"{folder}/vectors")
    sizes = spark.read.parquet(f"{folder}/vectors").agg(F.count(F.lit(1)), F.count_if(F.coalesce("is_anchor", F.lit(False)))).first()

    anchors = spark.read.parquet(f"{folder}/vectors").where("is_anchor").select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    rows = spark.read.parquet(f"{folder}/vectors").select("vec_id", "label", "vector")

    def score_range(tag: Column, low: Column, high: Column) -> Column:
        return F.struct(tag.cast("long").alias("tag"), low.cast("long").alias("low"), high.cast("long").alias("high"))

    anything = F.array(score_range(F.lit(0), F.lit(-_ANY_SCORE), F.lit(_ANY_SCORE)))
    closest = search_blocks(rows, anchors.withColumn("ranges", anything), sizes, True, positives)
    closest = closest.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    closest.write.parquet(f"{folder}/positives")
    closest = spark.read.parquet(f"{folder}/positives")

    score = F.col("positive_score")
    low = F.ceil(score * least_percent / F.lit(100).cast("decimal(10,0)"))
    wanted = closest.groupBy("anchor_id").agg(F.collect_list(score_range(F.col("positive_id"), low, score)).alias("ranges"))
    found = search_blocks(rows, anchors.join(wanted, "anchor_id"), sizes, False, negatives)
    found = found.select("anchor_id", F.col("tag").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
                         F.col("score").alias("negative_score"))
    return found.join(closest, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
