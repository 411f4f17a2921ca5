"""Score the quality of texts with Naive Bayes support vectors.

Features say which runs of one to three word shapes a text has.  A word's shape is how it begins and ends, how
long it is, and whether it repeats the word before.  Each feature is scaled by its log-count ratio between good
and bad training texts; dual coordinate descent then fits a linear model with squared hinge loss on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.labelled import fit_logistic, held_out, logistic, training_rows
from lakecheck.llm.text_arrays import combine, find_words, mix, text_blocks

FEATURES = 1 << 18
COST = 1.0
PASSES = 15
LEAST_SCORE = 0.3
HELD_OUT_MODULUS = 5

#: Letters count by case, digits and bytes of other alphabets by kind, signs by themselves.
_KINDS = np.arange(256)
_KINDS[48:58], _KINDS[65:91], _KINDS[97:123], _KINDS[128:] = 48, 65, 97, 97


class QualityModel(NamedTuple):
    weights: np.ndarray
    slope: float
    offset: float


def text_features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block of texts: its first text's place, the sorted distinct features, and the bounds of each text's part."""
    for block in text_blocks(column):
        words = find_words(block)
        kinds, texts = _KINDS[block.data], words.texts
        same = np.zeros(len(texts), np.int64)
        same[1:] = words.hashes[1:] == words.hashes[:-1]
        length = np.minimum(words.ends - words.starts, 12) // 3
        shape = kinds[words.starts] if len(texts) else texts
        for part in (kinds[words.ends - 1], kinds[np.maximum(words.ends - 2, words.starts)], length, same) if len(texts) else ():
            shape = shape << 8 | part
        shapes = mix(shape.astype(np.uint64))
        keys = []
        for width in (1, 2, 3):
            runs = combine(shapes, width)
            inside = texts[: len(runs)] == texts[width - 1 :][: len(runs)]
            keys.append(texts[: len(runs)][inside] * FEATURES + (runs[inside] % np.uint64(FEATURES)).astype(np.int64))
        keys = np.unique(np.concatenate(keys))
        yield block.first, keys % FEATURES, np.searchsorted(keys, np.arange(block.count + 1) * FEATURES)


def count_ratios(features: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Log ratio of each feature's share among texts with label 1 and label 0, with 1 added to each count."""
    counts = [np.bincount(np.concatenate([x for x, y in zip(features, labels, strict=True) if y == k] or [np.zeros(0, int)]),
                          minlength=FEATURES) + 1.0 for k in (0, 1)]
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def fit_support_vectors(features: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Weights of a linear model with squared hinge loss, by dual coordinate descent over rows of unit length."""
    weights = np.zeros(len(ratios))
    signs = np.where(labels == 1, 1.0, -1.0)
    rows = [ratios[x] / max(np.linalg.norm(ratios[x]), 1e-9) for x in features]
    duals = np.zeros(len(rows))
    order = np.random.default_rng(7)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            slope = signs[i] * (weights[features[i]] @ rows[i]) - 1 + duals[i] / (2 * COST)
            new = max(duals[i] - slope / (1 + 1 / (2 * COST)), 0.0)
            if new != duals[i]:
                weights[features[i]] += (new - duals[i]) * signs[i] * rows[i]
                duals[i] = new
    return weights


def _margins(features: np.ndarray, bounds: np.ndarray, weights: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    sums = [np.concatenate([[0.0], np.cumsum(x)]) for x in (weights[features] * ratios[features], ratios[features] ** 2)]
    product, square = (x[bounds[1:]] - x[bounds[:-1]] for x in sums)
    return product / np.maximum(np.sqrt(np.maximum(square, 0)), 1e-9)


def learn_quality(rows: DataFrame) -> tuple[QualityModel, np.ndarray]:
    """Fit on (text, label) rows, a bounded sample.  A fifth of them calibrates the scores of the others' model."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, features, bounds in text_features(batch.column(0)):
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(features.astype(np.int32)))
                yield pa.record_batch([lists, batch.column(1).slice(first, len(bounds) - 1)], ["features", "label"])

    table = rows.mapInArrow(run, "features array<int>, label int").toArrow()
    features, labels = [np.array(x.values) for x in table.column(0)], table.column(1).to_numpy()
    # An order that does not depend on how Spark dealt the rows.
    order = sorted(range(len(labels)), key=lambda i: (features[i].tobytes(), labels[i]))
    features, labels = [features[i] for i in order], labels[order]
    checks = np.arange(len(labels)) % 5 == 4
    fitted = [x for x, check in zip(features, checks, strict=True) if not check]
    ratios = count_ratios(fitted, labels[~checks])
    weights = fit_support_vectors(fitted, labels[~checks], ratios)
    checked = [x for x, check in zip(features, checks, strict=True) if check]
    margins = np.array([_margins(x, np.array([0, len(x)]), weights, ratios)[0] for x in checked])
    return QualityModel(weights, *fit_logistic(margins, labels[checks])), ratios


def score_quality(docs: DataFrame, model: QualityModel, ratios: np.ndarray) -> DataFrame:
    """doc_id and score, the probability of good quality, of every row of ``docs``.

    NULL and empty texts have no features and the probability that goes with none.  NULL and repeated doc_ids are
    kept; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = np.zeros(batch.num_rows)
            for first, features, bounds in text_features(batch.column(1)):
                margins[first : first + len(bounds) - 1] = _margins(features, bounds, model.weights, ratios)
            yield pa.record_batch([batch.column(0), pa.array(logistic(model.slope * margins + model.offset))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model, ratios = learn_quality(training_rows(docs, labels, "quality", HELD_OUT_MODULUS))
    return score_quality(docs, model, ratios).select(
        "doc_id", held_out(HELD_OUT_MODULUS).alias("held_out"), "score",
        (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))
