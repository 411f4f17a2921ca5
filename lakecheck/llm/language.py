"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A run of three characters is bound into one vector: the
letters' vectors are rotated by their place and multiplied.  The vectors of all runs of a text are added up
(bundled) into its profile; the profiles of all training texts of a language add up to its prototype.  A text
gets the language whose prototype has the largest cosine with its own profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.llm.text_arrays import mix, returns_memory, text_blocks

DIMENSIONS = 1024
UNDETERMINED = "und"
_BATCH_RUNS = 2048
#: Letter runs whose vectors a task keeps (32 MB), and runs added to profiles at once.
_KEPT_RUNS = 1 << 15
_PART_RUNS = 1 << 13
#: Groups of texts of similar length in a language, each with a limit of its own, and the fewest texts of a group.
_LIMIT_GROUPS = 10
_LIMIT_TEXTS = 500
#: Cosines are counted in steps of this width.
_COSINE_STEP = 1e-4


def letter_runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of texts: its first text's place, and the text number, code and count of each distinct run.

    Letters are lower-cased; every stretch of other characters counts as one gap, also before and after a text.
    A code holds three characters of 20 bits, gaps as 0.  Texts without a letter have no runs.
    """
    for block in text_blocks(column):
        lengths = np.diff(block.offsets)
        texts = pa.StringArray.from_buffers(
            block.count, pa.py_buffer(block.offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(block.data)))
        lowered = pc.utf8_lower(texts)
        points = np.frombuffer("".join(lowered.to_pylist()).encode("utf-32-le"), np.uint32)
        sizes = pc.utf8_length(lowered).to_numpy()
        owner = np.repeat(np.arange(len(lengths)), sizes)
        letters = np.where(_letter_table()[np.minimum(points, len(_letter_table()) - 1)], points, 0)
        # One gap in front of each text, none doubled.
        first = np.cumsum(sizes) - sizes
        letters = np.insert(letters, first, 0)
        owner = np.insert(owner, first, np.arange(len(lengths)))
        keep = np.ones(len(letters), bool)
        keep[1:] = (letters[1:] > 0) | (letters[:-1] > 0) | (owner[1:] != owner[:-1])
        letters, owner = letters[keep].astype(np.uint64), owner[keep]
        if len(letters) < 2:
            continue
        third = np.append(letters[2:], np.uint64(0)) * (np.append(owner[2:], -1) == owner[:-1])
        codes = letters[:-1] << np.uint64(40) | letters[1:] << np.uint64(20) | third.astype(np.uint64)
        inside = (owner[1:] == owner[:-1]) & (letters[1:] > 0)
        codes, owner = codes[inside], owner[:-1][inside]
        order = np.lexsort((codes, owner))
        codes, owner = codes[order], owner[order]
        fresh = np.flatnonzero(np.concatenate([[True], (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])])[: len(codes)])
        yield block.first, owner[fresh], codes[fresh], np.diff(fresh, append=len(codes))


def _letter_table() -> np.ndarray:
    if not _LETTERS:
        _LETTERS.append(np.array([chr(x).isalpha() for x in range(0x323B0)] + [False]))
    return _LETTERS[0]


_LETTERS: list[np.ndarray] = []


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """The random +1/-1 vector of each letter, the same in every process."""
    words = np.arange(DIMENSIONS // 64, dtype=np.uint64)
    bits = mix(mix(letters.astype(np.uint64) + np.uint64(1))[:, None] + words * np.uint64(0x9E3779B97F4A7C15))
    return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.float32) * 2 - 1


def run_vectors(codes: np.ndarray) -> np.ndarray:
    """Bind three letter vectors, each rotated by its place, into the vector of a run."""
    low = np.uint64((1 << 20) - 1)
    out = np.ones((len(codes), DIMENSIONS), np.float32)
    for place, shift in enumerate((40, 20, 0)):
        letters, which = np.unique(codes >> np.uint64(shift) & low, return_inverse=True)
        out *= np.roll(letter_vectors(letters), place, axis=1)[which]
    return out


def learn_prototypes(docs: DataFrame) -> dict[str, np.ndarray]:
    """The unit prototype of each language in ``docs`` (text, lang), from all its texts.

    Runs are counted per language with a Spark aggregation and bundled in parts, so only one vector for each
    part and language comes together.  Rows with a NULL language or text teach nothing.  A text weighs as much
    as its number of runs.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(1).dictionary_encode()
            which, names = langs.indices.to_numpy(), langs.dictionary
            for first, owner, codes, counts in letter_runs(batch.column(0)):
                for lang in np.unique(which[first + owner]):
                    chosen = which[first + owner] == lang
                    found, at = np.unique(codes[chosen], return_inverse=True)
                    total = np.bincount(at, counts[chosen]).astype(np.int64)
                    yield pa.record_batch([pa.array([names[lang].as_py()] * len(found)), pa.array(found.astype(np.int64)),
                                           pa.array(total)], ["lang", "code", "total"])

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist())
            codes, totals = batch.column(1).to_numpy().astype(np.uint64), batch.column(2).to_numpy()
            for low in range(0, len(codes), _BATCH_RUNS):
                part = slice(low, low + _BATCH_RUNS)
                vectors = run_vectors(codes[part])
                for lang in np.unique(langs[part]):
                    weight = np.where(langs[part] == lang, totals[part], 0).astype(np.float64)
                    sums[lang] = sums.get(lang, 0) + weight @ vectors
        if sums:
            yield pa.record_batch([pa.array(list(sums)), pa.array([x.tolist() for x in sums.values()])], ["lang", "profile"])

    rows = docs.where("text is not null and lang is not null").select("text", "lang")
    totals = rows.mapInArrow(returns_memory(count), "lang string, code long, total long").groupBy("lang", "code").agg(F.sum("total"))
    parts = totals.mapInArrow(returns_memory(bundle), "lang string, profile array<double>")
    merged = parts.select("lang", F.posexplode("profile")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    lists = merged.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("profile"))
    profiles = {row.lang: np.array([x.value for x in row.profile]) for row in lists.collect()}
    return {lang: vector / (np.linalg.norm(vector) or 1) for lang, vector in sorted(profiles.items())}


class RunVectors:
    """The vectors of the letter runs met so far, each computed once; when there is no room for more it starts anew."""

    def __init__(self) -> None:
        self.vectors = np.empty((_KEPT_RUNS, DIMENSIONS), np.int8)
        self.codes, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def find(self, codes: np.ndarray) -> np.ndarray:
        """The row of ``vectors`` for each of at most ``_KEPT_RUNS`` codes."""
        distinct = np.unique(codes)
        fresh = np.setdiff1d(distinct, self.codes, assume_unique=True)
        if len(self.codes) + len(fresh) > _KEPT_RUNS:
            self.codes, self.rows, fresh = self.codes[:0], self.rows[:0], distinct
        if len(fresh):
            begin = len(self.codes)
            for low in range(0, len(fresh), _BATCH_RUNS):
                part = fresh[low : low + _BATCH_RUNS]
                self.vectors[begin + low : begin + low + len(part)] = run_vectors(part)
            codes_now = np.concatenate([self.codes, fresh])
            order = np.argsort(codes_now, kind="stable")
            self.codes = codes_now[order]
            self.rows = np.concatenate([self.rows, np.arange(begin, len(codes_now))])[order]
        return self.rows[np.searchsorted(self.codes, codes)]


def _language_scorer(prototypes: dict[str, np.ndarray]):
    """A function that gives each text of a column the number of its nearest prototype, or -1, and the cosine."""
    targets = np.array(list(prototypes.values()), np.float32).reshape(len(prototypes), DIMENSIONS).T
    known = RunVectors()

    def score(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        best, cosine = np.full(len(column), -1), np.zeros(len(column))
        for first, owner, codes, counts in letter_runs(column) if prototypes else ():
            texts, number = np.unique(owner, return_inverse=True)
            profiles = np.zeros((len(texts), DIMENSIONS), np.float32)
            # Parts of fixed size, so that memory does not follow the length of a text.
            for low in range(0, len(codes), _PART_RUNS):
                part = slice(low, low + _PART_RUNS)
                rows, weights, own = known.find(codes[part]), counts[part].astype(np.float32), number[part]
                begins = np.flatnonzero(np.diff(own, prepend=-1))
                for begin, end in zip(begins, np.append(begins[1:], len(own)), strict=True):
                    profiles[own[begin]] += weights[begin:end] @ known.vectors[rows[begin:end]].astype(np.float32)
            cosines = profiles @ targets / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-9)
            best[first + texts], cosine[first + texts] = cosines.argmax(axis=1), np.clip(cosines.max(axis=1), 0, 1)
        return best, cosine

    return score


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """doc_id, lang_pred and score, the cosine with that language's prototype (0 to 1), of every row of ``docs``.

    A NULL text, one without letters, or any text when there are no prototypes gets ``und`` and 0.  Of equally
    near languages the first in alphabetical order is taken.  NULL and repeated doc_ids are kept; other columns
    are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _language_scorer(prototypes)
        names = pa.array([*prototypes, UNDETERMINED])
        for batch in batches:
            best, cosine = score(batch.column(1))
            labels = names.take(pa.array(np.where(best < 0, len(prototypes), best)))
            yield pa.record_batch([batch.column(0), labels, pa.array(cosine)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(returns_memory(run), "doc_id long, lang_pred string, score double")


def learn_limits(docs: DataFrame, prototypes: dict[str, np.ndarray], least_chars: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The least cosine expected of a text in each language of ``prototypes``, by its number of characters.

    Per language: the lengths from which the limits hold, and the limits.  Longer texts come nearer to their
    prototype, so all of the language's texts are cut by length into groups of even size; the limit of a group is
    three quarters of the cosine that all but 1 % of it reach.  Texts nearer to another language than to their own
    ``lang`` do not count.  The limit is 0 for a language without such texts.

    Texts are counted by language, length and cosine, so only the limits come together.
    """
    labelled = docs.where(F.col("lang").isin(list(prototypes)) & (F.length("text") >= least_chars)).select("text", "lang")
    names = pa.array(list(prototypes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _language_scorer(prototypes)
        for batch in batches:
            best, cosine = score(batch.column(0))
            own = pc.index_in(batch.column(1), names).to_numpy(zero_copy_only=False) == best
            yield pa.record_batch([pa.array(best), pc.utf8_length(batch.column(0)).cast(pa.int64()),
                                   pa.array((cosine / _COSINE_STEP).astype(np.int64))], ["best", "size", "step"]).filter(pa.array(own))

    counts = labelled.mapInArrow(returns_memory(run), "best long, size long, step long").groupBy("best", "size", "step").agg(
        F.count("*").alias("texts")).persist()
    try:
        by_size = Window.partitionBy("best").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
        whole = F.sum("texts").over(Window.partitionBy("best"))
        shorter = F.coalesce(F.sum("texts").over(by_size), F.lit(0))
        groups = F.greatest(F.lit(1), F.least(F.lit(_LIMIT_GROUPS), F.floor(whole / _LIMIT_TEXTS)))
        sizes = counts.groupBy("best", "size").agg(F.sum("texts").alias("texts")).select(
            "best", "size", F.floor(shorter * groups / whole).alias("part"))
        steps = counts.join(sizes, ["best", "size"]).groupBy("best", "part", "step").agg(
            F.sum("texts").alias("texts"), F.min("size").alias("size"))
        group = Window.partitionBy("best", "part")
        reached = F.sum("texts").over(group.orderBy("step"))
        least = steps.select("*", reached.alias("reached"), F.sum("texts").over(group).alias("whole")).groupBy("best", "part").agg(
            F.min("size").alias("size"), F.min(F.when(F.expr("reached > floor((whole - 1) / 100)"), F.col("step"))).alias("step"))
        rows = np.array(least.select("best", "size", "step").collect(), float).reshape(-1, 3)
    finally:
        counts.unpersist()
    limits = []
    for i in range(len(prototypes)):
        own = rows[rows[:, 0] == i]
        own = own[np.argsort(own[:, 1])] if len(own) else np.zeros((1, 3))
        limits.append((own[:, 1], 0.75 * _COSINE_STEP * own[:, 2]))
    return limits


def keep_identified(docs: DataFrame, least_chars: int = 50) -> DataFrame:
    """``docs`` without texts in no known language: those without a letter, and long enough ones unlike any prototype.

    The prototypes, and how near to them a text must be (:func:`learn_limits`), are learned from the rows with a
    ``lang``.  When there are none, only texts without a letter go.  Texts of fewer than ``least_chars`` characters
    are too short to tell and stay.
    """
    prototypes = learn_prototypes(docs)
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    limits = learn_limits(docs, prototypes, least_chars)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _language_scorer(prototypes)
        for batch in batches:
            best, cosine = score(batch.column(place))
            sizes = pc.fill_null(pc.utf8_length(batch.column(place)), 0).to_numpy(zero_copy_only=False)
            least = np.zeros(len(best))
            for i, (begins, values) in enumerate(limits):
                own = best == i
                least[own] = values[np.maximum(np.searchsorted(begins, sizes[own], side="right") - 1, 0)]
            yield batch.filter(pa.array((best >= 0) & ((cosine >= least) | (sizes < least_chars))))

    return docs.mapInArrow(returns_memory(run), docs.schema)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents from those whose crc32 of the doc_id leaves no remainder 1 by 3."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)).alias("held_out")
    prototypes = learn_prototypes(docs.where(~held_out))
    return identify_languages(docs, prototypes).select("doc_id", held_out, "lang_pred", "score")
