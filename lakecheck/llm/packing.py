"""Pack tokenized documents into as few training sequences of a fixed length as possible.

Only the lengths of the pieces matter for packing, so the whole corpus is first reduced to the number of
pieces of each length, at most one number per possible length.  Bin completion then fills sequences around
the longest piece left: a branch-and-bound search over undominated fillings, pruned by the waste it could still
save, starting from the best-fit filling.  A filling is repeated as often as the numbers allow, so the search
does the same work for a thousand pieces as for a trillion.  Spark numbers the pieces of each length and
looks up their places in the fillings.  The search never goes back to an earlier sequence, so a small corpus can
take a sequence more than it needs.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from itertools import islice
from threading import Timer
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakecheck.llm.text_arrays import release_memory
from lakecheck.session import job_folder

CAPACITY = 4096
END_ID = 1
#: Fillings looked at around one longest piece before the best one so far is taken.
SEARCH_STEPS = 2000
#: Pieces of one length are numbered in so many groups, so that a very common length is shared between tasks.
NUMBERING_GROUPS = 64
#: Parts of words whose ids one Python worker keeps: about 30 MB.
_CACHED_PARTS = 150_000
#: Texts encoded at once; the vocabulary's library needs far more memory for a token than its id takes.
_ENCODED_AT_ONCE = 64
#: Longer parts are encoded anew each time that the others fill their room.
_LONGEST_CACHED = 48


class Filling(NamedTuple):
    """``repeats`` sequences that each hold pieces of these lengths, longest first."""

    lengths: tuple[int, ...]
    repeats: int


def best_filling(room: int, counts: dict[int, int], lengths: list[int], steps: int = SEARCH_STEPS) -> tuple[int, ...]:
    """The pieces that leave the least of ``room`` empty, found by branch and bound.

    ``lengths`` are the available lengths in ascending order.  Pieces are tried from long to short, so the first
    filling found is the best-fit one and no filling is tried twice in another order.  A branch ends when the
    pieces left cannot improve on the best filling.  Of equally full ones the filling with longer pieces,
    which dominates it, is met first and kept.
    """
    best: tuple[int, ...] = ()
    best_sum = 0
    left = steps
    stack = [(room, len(lengths), ())]
    while stack and left and best_sum < room:
        free, top, chosen = stack.pop()
        left -= 1
        if room - free > best_sum:
            best, best_sum = chosen, room - free
        at = min(top, bisect_right(lengths, free))
        while at and counts[lengths[at - 1]] <= chosen.count(lengths[at - 1]):
            at -= 1
        if at:
            length = lengths[at - 1]
            # All later pieces are at most this long: without it, only as many fit as there is room for.
            stack.append((free, at - 1, chosen))
            stack.append((free - length, at, (*chosen, length)))
    return best


def pack_lengths(counts: dict[int, int], capacity: int = CAPACITY) -> list[Filling]:
    """Fillings that use every piece exactly once, given the number of pieces of each length."""
    counts = {length: count for length, count in counts.items() if count}
    lengths = sorted(counts)
    fillings = []
    while lengths:
        longest = lengths[-1]
        counts[longest] -= 1
        chosen = (longest, *best_filling(capacity - longest, counts, lengths))
        counts[longest] += 1
        repeats = min(counts[x] // chosen.count(x) for x in set(chosen))
        fillings.append(Filling(chosen, repeats))
        for length in chosen:
            counts[length] -= repeats
        lengths = [x for x in lengths if counts[x]]
    return fillings


class WordTokenizer:
    """Token ids of texts by a vocabulary that splits at white space, with the ids of common parts of words kept.

    A text of Latin characters is cut into the parts that the vocabulary splits its words into, and only parts not
    met before are encoded, many at a time: each part ends with the only one of its tokens that marks a word
    end.  Texts with other characters are cut into words, and words with such characters are encoded whole.
    """

    #: White space for the vocabulary's own splitting; Python's str.split() also splits at U+001C to U+001F.
    _OTHER_SPACES = "\x1c\x1d\x1e\x1f"
    _WORD_END = "</w>"
    #: Characters up to U+017F, which all are in composed form, but for U+0130, whose lower case is two characters.
    _LATIN = re.compile("[\t-\r !-~\xa1-\u012f\u0131-\u017f]*")
    _LETTERS = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u017f"
    _DIGITS = "0-9\xb2\xb3\xb9\xbc-\xbe"
    #: The vocabulary's parts of a word: English endings, runs of letters, single digits, runs of anything else.
    _PARTS = re.compile(
        f"[{_LETTERS}]+|'(?:[sStTmMdD]|[rR][eE]|[vV][eE]|[lL][lL])|[{_DIGITS}]|[^\\s{_LETTERS}{_DIGITS}]+")

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(self._WORD_END)]] = True
        self.parts: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers; a NULL text has none."""
        if len(self.parts) > _CACHED_PARTS:
            # Common parts are met early, so the oldest ones stay.
            short = ((part, ids) for part, ids in self.parts.items() if len(part) <= _LONGEST_CACHED)
            self.parts = dict(islice(short, _CACHED_PARTS // 2))
        texts = [x or "" for x in texts]
        latin = [self._LATIN.fullmatch(x) is not None for x in texts]
        split = [self._PARTS.findall(x.lower()) if plain else [] for x, plain in zip(texts, latin, strict=True)]
        self._learn_parts(set().union(*split).difference(self.parts))
        ids_of = self.parts.__getitem__
        return [b"".join(map(ids_of, parts)) if plain else self._encode_words(text)
                for text, parts, plain in zip(texts, split, latin, strict=True)]

    def _learn_parts(self, new: set[str]) -> None:
        listed = list(new)
        groups = [listed[low : low + 256] for low in range(0, len(listed), 256)]
        for group, ids in zip(groups, self._encode_whole([" ".join(x) for x in groups]), strict=True):
            ends = 4 * (np.flatnonzero(self.ends_word[np.frombuffer(ids, "<u4")]) + 1)
            starts = [0, *ends[:-1].tolist()]
            self.parts.update((part, ids[low:high]) for part, low, high in zip(group, starts, ends.tolist(), strict=True))

    def _encode_words(self, text: str) -> bytes:
        """The ids of a text with other than Latin characters."""
        if any(space in text for space in self._OTHER_SPACES):
            return self._encode_whole([text])[0]
        words = text.split()
        split = {x: self._PARTS.findall(x.lower()) for x in set(words) if self._LATIN.fullmatch(x)}
        self._learn_parts(set().union(*split.values()).difference(self.parts))
        ids = {x: b"".join(map(self.parts.__getitem__, parts)) for x, parts in split.items()}
        others = [x for x in set(words) if x not in split]
        ids.update(zip(others, self._encode_whole(others), strict=True))
        return b"".join(map(ids.__getitem__, words))

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        out = []
        for low in range(0, len(texts), _ENCODED_AT_ONCE):
            found = self.tokenizer.encode_batch_fast(texts[low : low + _ENCODED_AT_ONCE], add_special_tokens=False)
            out += [np.array(x.ids, "<u4").tobytes() for x in found]
        return out


@cache
def _open_tokenizer(path: str) -> WordTokenizer:
    release_memory()
    # A task has one core; more threads would each keep memory of their own.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


def _close_tokenizer() -> None:
    _open_tokenizer.cache_clear()
    release_memory()


@contextmanager
def worker_tokenizer(path: str) -> Iterator[WordTokenizer]:
    """The tokenizer of this Python process; tasks that run in it one after another share the parts it knows.

    Spark keeps the process for tasks of any kind, so its memory is given back soon after the last use.
    """
    while _waiting:
        _waiting.pop().cancel()
    yield _open_tokenizer(path)
    timer = Timer(IDLE_SECONDS, _close_tokenizer)
    timer.daemon = True
    _waiting.append(timer)
    timer.start()


#: Seconds after a task in which another one can still take over its tokenizer.
IDLE_SECONDS = 1.0
_waiting: list[Timer] = []


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut each document's ids, with the end id after them, into pieces of at most ``capacity`` ids.

    Returns doc_id, piece (from 0), start, length, ids and ids_crc32.  NULL and empty texts give one piece that is
    the end id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with worker_tokenizer(tokenizer_path) as tokenizer:
            for batch in batches:
                for low in range(0, batch.num_rows, 256):
                    yield cut(batch.slice(low, 256), tokenizer)

    def cut(docs: pa.RecordBatch, tokenizer: WordTokenizer) -> pa.RecordBatch:
        rows, pieces = [], []
        for doc_id, ids in zip(docs.column(0).to_pylist(), tokenizer.encode(docs.column(1).to_pylist()), strict=True):
            ids += end
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                own = ids[at : at + 4 * capacity]
                rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)))
                pieces.append(own)
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)]
        bounds = np.cumsum([0, *(len(x) // 4 for x in pieces)], dtype=np.int32)
        columns.append(pa.ListArray.from_arrays(bounds, np.frombuffer(b"".join(pieces), "<i4")))
        return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    end = np.array([END_ID], "<u4").tobytes()
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece of every document its sequence and its place in it.

    Returns doc_id, piece (from 0), start (its first id's place in the document), length, ids, ids_crc32 (of the ids
    as little-endian 32-bit numbers), sequence_id and offset.  The ids of a sequence's pieces, joined in the order of their offsets, are the sequence: it has no gaps
    and at most ``capacity`` ids.  Repeated rows are packed as often as they occur.  ``tokenizer_path`` is a
    vocabulary file of the tokenizers library that splits words at white space; by default the one for words in the
    folder that TOKENIZER_DIR names.  An empty input gives no rows.
    """
    spark = docs.sparkSession
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Stored by column, so that only the last join reads the ids.
    folder = job_folder(spark, "packing")
    tokenize_pieces(docs, path, capacity).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    stored = spark.read.parquet(folder)
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(NUMBERING_GROUPS)).alias("part")
    pieces = stored.select("row", "doc_id", "piece", "length", "ids_crc32", group)

    # At most one row for each possible length and numbering group.
    sizes = sorted((x.length, x.part, x["count"]) for x in pieces.groupBy("length", "part").count().collect())
    counts: dict[int, int] = {}
    before = np.zeros((capacity + 1, NUMBERING_GROUPS), np.int64)
    for length, part, count in sizes:
        before[length, part] = counts.get(length, 0)
        counts[length] = before[length, part] + count
    slots = filling_slots(pack_lengths(counts, capacity))

    number = F.expr("row_number() over (partition by length, part order by doc_id, piece, ids_crc32) - 1")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            numbers = before[length, batch.column("part").to_numpy()] + batch.column("number").to_numpy()
            at = np.searchsorted(slots["key"], length << 48 | numbers, side="right") - 1
            sequence = slots["sequence"][at] + numbers - (slots["key"][at] & ((1 << 48) - 1))
            yield pa.record_batch([batch.column("row"), pa.array(sequence), pa.array(slots["offset"][at])],
                                  ["row", "sequence_id", "offset"])

    numbered = pieces.withColumn("number", number.cast("long")).select("row", "length", "part", "number")
    places = numbered.mapInArrow(place, "row long, sequence_id long, offset long")
    return stored.join(places, "row").select(
        "doc_id", "piece", "start", "length", "ids", "ids_crc32", "sequence_id", "offset")


def filling_slots(fillings: list[Filling]) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, in the order of their numbers.

    A slot takes the next ``repeats`` pieces of its length, one for each sequence of its filling.  Its key is the
    length, shifted by 48 bits, and the number of its first piece.  Every filling uses up a length, so there
    are no more fillings than lengths.
    """
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for filling in fillings:
        offset = 0
        for length in filling.lengths:
            first = used.get(length, 0)
            rows.append((length << 48 | first, sequence, offset))
            used[length] = first + filling.repeats
            offset += length
        sequence += filling.repeats
    table = np.array(sorted(rows), np.int64).reshape(len(rows), 3)
    return {"key": table[:, 0], "sequence": table[:, 1], "offset": table[:, 2]}


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 ids, with the crc32 of each piece's ids in place of the ids."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("ids")
