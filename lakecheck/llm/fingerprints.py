"""Short document fingerprints: one-permutation MinHash with densification, kept as packed low-order bits.

Every shingle is hashed once.  The hash says which of the bins the shingle falls into and its value there; each
bin keeps its smallest value.  An empty bin takes the value of another one, chosen by a hash of the bin's number
and of the attempt (optimal densification).  Of each value only the low bits are stored.  Two fingerprints' share
of equal bins, corrected for bits that agree by chance, estimates the Jaccard similarity of their shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.text_arrays import find_words, mix, shingles, text_blocks

BINS = 256
BITS = 4
WIDTH = 5
_EMPTY = np.uint64((1 << 64) - 1)


def fingerprint_texts(column: pa.Array, width: int = WIDTH) -> np.ndarray:
    """One row of BINS small numbers for each text.  All texts without words have the same fingerprint."""
    out = np.zeros((len(column), BINS), np.uint8)
    for block in text_blocks(column):
        owner, values = shingles(find_words(block), width)
        values = mix(values)
        places = owner * BINS + (values >> np.uint64(56)).astype(np.int64) * BINS // 256
        order = np.argsort(places, kind="stable")
        smallest = np.full(block.count * BINS, _EMPTY)
        if len(order):
            places = places[order]
            first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
            smallest[places[first]] = np.minimum.reduceat(values[order] << np.uint64(8), first)
        out[block.first : block.first + block.count] = _low_bits(_fill_empty(smallest.reshape(-1, BINS)))
    return out


def _fill_empty(bins: np.ndarray) -> np.ndarray:
    """Give every empty bin the value of a filled one; the same bins are tried in the same order for every text."""
    filled = bins.copy()
    empty = bins == _EMPTY
    empty[empty.all(axis=1)] = False
    rows, places = np.nonzero(empty)
    attempt = 1
    while len(rows):
        source = (mix(np.arange(BINS, dtype=np.uint64) + np.uint64(attempt * BINS)) % np.uint64(BINS)).astype(np.int64)
        found = bins[rows, source[places]]
        left = found == _EMPTY
        filled[rows[~left], places[~left]] = found[~left]
        rows, places = rows[left], places[left]
        attempt += 1
    return filled


def _low_bits(values: np.ndarray) -> np.ndarray:
    return (mix(values) & np.uint64((1 << BITS) - 1)).astype(np.uint8)


def likeness(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of each pair of fingerprints: equal bins beyond those that agree by chance."""
    chance = 1 / (1 << BITS)
    return np.clip(((first == second).mean(axis=1) - chance) / (1 - chance), 0, 1)


def packed_text(fingerprints: np.ndarray) -> pa.Array:
    """Fingerprints as text, one hexadecimal digit for each bin."""
    digits = np.frombuffer(b"0123456789abcdef", np.uint8)[fingerprints]
    return pa.array([x.tobytes().decode() for x in digits])


def _deal_with_next(docs: DataFrame) -> DataFrame:
    """Sort the documents into ranges of doc_ids, each followed by the first document of the next range.

    Only the limits and first doc_ids of the ranges, a few for each partition, come to the driver.  Returns doc_id,
    text and extra, which marks a following document; in every partition each document stands right before the next one.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("place"))
    steps = [i / (4 * parts) for i in range(1, 4 * parts)]
    limits = sorted({int(x) for x in rows.approxQuantile("place", steps, 0.1 / parts)}) or [0]
    number = F.expr(f"size(filter(array({', '.join(f'{x}L' for x in limits)}), x -> x <= place))")
    firsts = rows.select("place", number.alias("part")).groupBy("part").agg(F.min("place").alias("place")).collect()
    firsts = sorted(firsts, key=lambda x: x.part)
    before = {x.place: firsts[i - 1].part for i, x in enumerate(firsts)}
    own = F.struct(number.alias("part"), F.lit(False).alias("extra"))
    follows = F.lit(None).cast("int")
    if before:
        found = F.create_map(*(F.lit(x) for pair in before.items() for x in pair))
        follows = F.try_element_at(found, F.col("place"))
    copies = F.array(own, F.struct(follows.alias("part"), F.lit(True).alias("extra")))
    dealt = rows.withColumn("copy", F.explode(copies)).where("copy.part is not null")
    dealt = dealt.select("doc_id", "text", "copy.extra", "copy.part", "place").repartition(parts, "part")
    return dealt.sortWithinPartitions("part", "extra", "place", "text").select("doc_id", "text", "extra")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited version that ends like the next document.

    The edited text has its last half (rounded down, in code points) replaced by as many first code points of the
    next document by doc_id, or all of them.  The last document is followed by the first; rows with the same doc_id are
    ordered by text, NULL doc_ids come last.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, and the likeness of the document's fingerprint to the edited text's (near_edited) and the next
    document's (near_next).  NULL texts count as empty; texts without words are all alike.  Repeated rows are kept;
    other columns are not read; an empty input gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last document, until the next one is known
        for batch in batches:
            for low in range(0, batch.num_rows, 1024):
                table = pa.Table.from_batches([batch.slice(low, 1024)])
                table = pa.concat_tables([held, table]).combine_chunks() if held is not None else table
                held = table.slice(table.num_rows - 1)
                yield compare(table)

    def compare(table: pa.Table) -> pa.RecordBatch:
        column = table.column("text").combine_chunks()
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
        texts = [x or "" for x in column.to_pylist()]
        own = np.flatnonzero(~table.column("extra").to_numpy()[:-1].astype(bool))
        edited = [texts[i][: len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][: len(texts[i]) // 2] for i in own]
        prints, edited_prints = fingerprint_texts(column), fingerprint_texts(pa.array(edited, pa.string()))
        columns = {
            "doc_id": table.column("doc_id").combine_chunks().take(pa.array(own)),
            "n_chars": pa.array([len(texts[i]) for i in own], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
            "fingerprint": packed_text(prints[own]).cast(pa.string()),
            "edited_fingerprint": packed_text(edited_prints).cast(pa.string()),
            "near_edited": pa.array(likeness(prints[own], edited_prints)),
            "near_next": pa.array(likeness(prints[own], prints[own + 1])),
        }
        return pa.Table.from_pydict(columns).combine_chunks().to_batches()[0] if len(own) else pa.record_batch(
            [pa.array([], x.type) for x in columns.values()], list(columns))

    return _deal_with_next(docs).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and their edited versions."""
    return fingerprint_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
