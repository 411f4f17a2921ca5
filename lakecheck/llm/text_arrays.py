"""Words and word shingles of many texts at once, as numpy arrays.

Inside a Spark task a column of texts arrives as one block of UTF-8 bytes.  These helpers find the
words of the whole block, hash them and combine the hashes into shingles without a Python loop over
words.  A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return; A-Z count as a-z.  NULL texts count as empty.  Memory follows the block size, about
one megabyte of text or one longer text at a time.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

_random = np.random.default_rng(20240229)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_PLACE_VALUES = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_HASH_BLOCK = 1 << 20

#: Distinct shingles are kept as numbers below 2 to this power; the bits above hold the text's place in its block.
SHINGLE_BITS = 52
BLOCK_TEXTS = 1 << (64 - SHINGLE_BITS)


class Block(NamedTuple):
    """Some consecutive texts of a column: ``first`` is the place of the first one in the column."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def count(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Byte positions, text numbers and hashes of the words of a block; ``bounds[i]:bounds[i + 1]`` are text i's words."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def texts(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_blocks(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[Block]:
    """Cut a string column into blocks of at most ``max_bytes`` bytes, or one longer text."""
    column = column.fill_null("") if column.null_count else column
    if not len(column):
        return
    _, ends, values = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(ends, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + BLOCK_TEXTS - 1, len(column))
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, from a polynomial over its bytes."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _HASH_BLOCK, side="right")))
        low, high = starts[first], ends[last - 1]
        powers, inverses = _powers(int(high - low))
        terms = _BYTE_VALUES[data[low:high]]
        terms *= powers[: len(terms)]
        sums = np.cumsum(terms)
        begin = starts[first:last] - low
        out[first:last] = (sums[ends[first:last] - low - 1] - sums[begin] + terms[begin]) * inverses[begin]
        first = last
    return mix(out)


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(_HASH_BLOCK, count)
    if size not in _POWERS:
        tables = []
        for factor in (_BASE, _INVERSE):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        if size > _HASH_BLOCK:
            return tables[0], tables[1]
        _POWERS[size] = (tables[0], tables[1])
    return _POWERS[size]


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def find_words(block: Block, separators: np.ndarray = SPACES) -> Words:
    """All words of a block, in order; ``separators`` says of each byte value whether it ends a word."""
    filled = ~separators[block.data]
    before = np.empty_like(filled)
    after = np.empty_like(filled)
    if len(filled):
        before[1:], after[:-1] = filled[:-1], filled[1:]
        inner = block.offsets[:-1][np.diff(block.offsets) > 0]
        before[inner] = False
        after[inner - 1] = False  # for the first text this is the block's last byte, an end as well
    starts = np.flatnonzero(filled & ~before)
    ends = np.flatnonzero(filled & ~after) + 1
    return Words(starts, ends, np.searchsorted(starts, block.offsets), word_hashes(block.data, starts, ends))


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive words; the array is shorter by ``width - 1``."""
    count = max(0, len(hashes) - width + 1)
    out = np.zeros(count, np.uint64)
    for place in range(width):
        out += hashes[place : place + count] * _PLACE_VALUES[place]
    return mix(out)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of every run of ``width`` words; a shorter text gives its whole word sequence as one."""
    texts = words.texts
    runs = combine(words.hashes, width)
    inside = texts[: len(runs)] == texts[width - 1 :] if len(runs) else np.zeros(0, bool)
    counts = np.diff(words.bounds)
    short = np.flatnonzero((counts > 0) & (counts < width))
    whole = np.zeros(len(short), np.uint64)
    for place in range(width - 1):
        has = counts[short] > place
        whole[has] += words.hashes[words.bounds[short[has]] + place] * _PLACE_VALUES[place]
    whole = mix(whole + counts[short].astype(np.uint64))
    return np.concatenate([texts[: len(runs)][inside], short]), np.concatenate([runs[inside], whole])


def distinct_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The set of shingles of each text: sorted values below 2**52 and the bounds of each text's part."""
    texts, values = shingles(words, width)
    keys = np.sort((texts.astype(np.uint64) << np.uint64(SHINGLE_BITS)) | (values >> np.uint64(64 - SHINGLE_BITS)))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    limits = np.arange(len(words.bounds), dtype=np.uint64) << np.uint64(SHINGLE_BITS)
    return keys & np.uint64((1 << SHINGLE_BITS) - 1), np.searchsorted(keys, limits)


def signed(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as a Spark long column."""
    return pa.array(values.view(np.int64))


def release_memory() -> None:
    """Give back what earlier work in this process has freed but the allocators still keep."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def returns_memory(run: BatchFunction) -> BatchFunction:
    """``run``, which gives its process's free memory back at the start and the end of each task.

    Spark keeps a Python process for later tasks, so what one stage has used would else count against the next.
    """

    @wraps(run)
    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from run(batches)
        release_memory()

    return wrapped
