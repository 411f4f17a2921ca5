"""Find toxic passages as maximum-scoring segments and score each document by how unlikely they are by chance.

Every word has the log-odds of toxic against clean training documents, with a Dirichlet prior that pulls rare
words towards none.  Words without clear evidence count slightly against toxicity.  One linear pass over a
text finds all its maximal segments with a positive sum.  Extreme-value statistics say how high the best
segment of a clean text of the same length would score; what exceeds that is the text's evidence, which a
logistic curve turns into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.labelled import fit_logistic, held_out, logistic, training_rows
from lakecheck.llm.text_arrays import find_words, signed, text_blocks

#: Everything in ASCII that is neither a letter nor a digit ends a word.
SEPARATORS = np.array([x < 128 and not chr(x).isalnum() for x in range(256)])
#: The prior holds this many words, shared out by their frequency, and half a count of every word besides.
PRIOR_WORDS = 500.0
LEAST_PRIOR = 0.5
LEAST_Z = 3.0
OTHER_SCORE = -0.2
HELD_OUT_MODULUS = 5


class Lexicon(NamedTuple):
    """Sorted hashes and scores of the words that speak for toxicity, and how clean texts score with them.

    In clean texts a segment starts at a share ``rate`` of the words, and reaches a score s with a chance that falls
    as exp(-scale * s).
    """

    words: np.ndarray
    scores: np.ndarray
    scale: float
    rate: float


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    slope: float
    offset: float


def maximal_segments(scores: np.ndarray, places: np.ndarray) -> list[tuple[int, int, float]]:
    """(first place, last place, sum) of all maximal segments with a positive sum, in linear time.

    ``scores`` are those of the words at ``places`` that count for toxicity; every other word scores OTHER_SCORE.
    """
    # First and last place, running sum after and before the segment, and the nearest earlier segment that starts lower.
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for place, score in zip(places.tolist(), scores.tolist(), strict=True):
        before = total + OTHER_SCORE * (place - last - 1)
        total, last = before + score, place
        first, low, at = place, before, len(found) - 1
        # A segment passed here starts no lower than this one, so no later search meets it again.
        while at >= 0 and found[at][3] >= low:
            at = found[at][4]
        # Join with the nearest earlier segment that starts lower, unless that one ends as high as this one.
        while at >= 0 and found[at][2] < total:
            first, _, _, low, lower = found[at]
            del found[at:]
            at = lower
        found.append((first, place, total, low, at))
    return [(first, last, high - low) for first, last, high, low, _ in found]


def evidence(scores: np.ndarray, places: np.ndarray, words: int, scale: float, rate: float) -> float:
    """Sum of what the segments score beyond the best one expected by chance in a clean text of so many words."""
    expected = np.log1p(rate * words)
    return sum(max(0.0, scale * score - expected) for _, _, score in maximal_segments(scores, places))


def _document_evidence(column: pa.Array, lexicon: Lexicon) -> np.ndarray:
    words, scores = lexicon.words, lexicon.scores
    out = np.zeros(len(column))
    for block in text_blocks(column) if len(words) else ():
        found = find_words(block, SEPARATORS)
        at = np.minimum(np.searchsorted(words, found.hashes), len(words) - 1)
        hits = np.flatnonzero(words[at] == found.hashes)
        owner = np.searchsorted(found.bounds, hits, side="right") - 1
        for text in np.unique(owner):
            own = hits[owner == text]
            size = int(found.bounds[text + 1] - found.bounds[text])
            out[block.first + text] = evidence(scores[at[own]], own - found.bounds[text], size, lexicon.scale, lexicon.rate)
    return out


def _chance_scale(scores: np.ndarray, rates: np.ndarray) -> float:
    """The positive x for which clean words have an average exp(x * score) of 1."""
    low, high = 0.0, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        mean = (rates * np.exp(middle * scores)).sum() + (1 - rates.sum()) * np.exp(middle * OTHER_SCORE)
        low, high = (middle, high) if mean < 1 else (low, middle)
    return low


def learn_toxicity(rows: DataFrame) -> ToxicityModel:
    """Learn from (text, label) rows.  A word counts once for each document that holds it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for block in text_blocks(batch.column(0)):
                found = find_words(block, SEPARATORS)
                pairs = np.unique(np.stack([found.texts.astype(np.uint64), found.hashes], axis=1), axis=0)
                words, at = np.unique(pairs[:, 1], return_inverse=True)
                toxic = labels[block.first + pairs[:, 0].astype(np.int64)] == 1
                yield pa.record_batch([signed(words), pa.array(np.bincount(at, toxic, len(words)).astype(np.int64)),
                                       pa.array(np.bincount(at, ~toxic, len(words)).astype(np.int64))], ["word", "toxic", "clean"])

    rows = rows.checkpoint()
    counts = rows.mapInArrow(count, "word long, toxic long, clean long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).checkpoint()
    total = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    toxic, clean = float(total.toxic or 0), float(total.clean or 0)
    prior = (F.col("toxic") + F.col("clean")) * (PRIOR_WORDS / max(toxic + clean, 1.0)) + LEAST_PRIOR
    first, second = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(first / (toxic + PRIOR_WORDS - first)) - F.log(second / (clean + PRIOR_WORDS - second))
    scored = counts.select("word", "clean", odds.alias("score"), (odds / F.sqrt(1 / first + 1 / second)).alias("z"))
    # The training rows are a bounded sample, and so are their words.
    found = scored.where(F.col("z") >= LEAST_Z).toPandas() if toxic and clean else None
    if found is None or found.empty:
        lexicon = Lexicon(np.zeros(0, np.uint64), np.zeros(0), 1.0, 0.0)
    else:
        found = found.sort_values("word", key=lambda x: x.to_numpy().view(np.uint64))
        scores, rates = found["score"].to_numpy(), (found["clean"].to_numpy() + 0.5) / (clean + 1)
        lexicon = Lexicon(found["word"].to_numpy().view(np.uint64), scores, _chance_scale(scores, rates), float(rates.sum()))
    return ToxicityModel(lexicon, *_calibrate(rows, lexicon))


def _calibrate(rows: DataFrame, lexicon: Lexicon) -> tuple[float, float]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = np.log1p(_document_evidence(batch.column(0), lexicon))
            yield pa.record_batch([pa.array(value), batch.column(1)], ["value", "label"])

    found = rows.mapInArrow(run, "value double, label int").toPandas()
    return fit_logistic(found["value"].to_numpy(), found["label"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score, the probability that the document is toxic, of every row of ``docs``.

    NULL and empty texts have no evidence and the probability that goes with it.  NULL and repeated doc_ids are kept;
    other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = np.log1p(_document_evidence(batch.column(1), model.lexicon))
            yield pa.record_batch([batch.column(0), pa.array(logistic(model.slope * value + model.offset))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = learn_toxicity(training_rows(docs, labels, "toxic", HELD_OUT_MODULUS))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(HELD_OUT_MODULUS).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
