"""Hard negatives against a plain search over all pairs, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakecheck.llm import hard_negatives
from lakecheck.llm.hard_negatives import mine_hard_negatives, score_bounds, summarize

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def plain_search(rows, is_anchor, positives=5, negatives=5, percent=80):
    usable = {i: (label, [math.floor(256 * float(x)) for x in vector]) for i, label, vector, _ in rows
              if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)}
    out = []
    for anchor, (label, vector) in usable.items():
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, (_, other) in usable.items() if i != anchor)
        same = [(-s, i) for s, i in scored if usable[i][0] == label][:positives]
        for high, positive in same:
            close = [(-s, i) for s, i in scored if usable[i][0] != label and percent * high <= -100 * s <= 100 * high]
            out += [(anchor, positive, rank + 1, i, high, s) for rank, (s, i) in enumerate(close[:negatives])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    pick = np.random.default_rng(8)
    middles = pick.normal(size=(6, 12))
    vectors = middles[pick.integers(6, size=400)] + 0.4 * pick.normal(size=(400, 12))
    vectors[50:150] = vectors[50]  # a group of copies
    made_up = [(i, int(pick.integers(4)), [float(np.float32(x)) for x in v], "") for i, v in enumerate(vectors)]
    made_up[7] = (7, None, made_up[7][2], "")
    made_up[8] = (8, 1, None, "")
    made_up[9] = (9, 1, [None, *made_up[9][2][1:]], "")
    made_up[10] = (10, 1, [math.nan, *made_up[10][2][1:]], "")
    made_up[11] = (11, 1, [math.inf, *made_up[11][2][1:]], "")
    made_up[12] = (12, 2, made_up[12][2][:5], "")
    made_up[13] = (13, 2, [], "")
    return made_up


@pytest.mark.parametrize(("block_rows", "chunk_bits"), [(65_536, 14), (30, 4)])
def test_results_equal_those_of_all_pairs(spark, rows, monkeypatch, block_rows, chunk_bits):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block_rows)
    monkeypatch.setattr(hard_negatives, "_CHUNK_BITS", chunk_bits)
    vectors = spark.createDataFrame([*rows, rows[20], rows[60]], SCHEMA)
    got = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    want = plain_search(rows, lambda i: i % 10 == 0)
    assert len(want) > 300
    assert sorted(map(tuple, got)) == want


def test_bounds_enclose_every_score():
    pick = np.random.default_rng(2)
    a, b = pick.normal(3, 90, (40, 21)), pick.normal(-1, 60, (50, 21))
    for segments in (1, 2, 8, 21, 30):
        low, high = score_bounds(summarize(a, segments), summarize(b, segments))
        assert (low <= a @ b.T).all() and (a @ b.T <= high).all()


def test_no_rows_and_no_anchors(spark, rows):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert mine_hard_negatives(spark.createDataFrame(rows[:40], SCHEMA), F.col("vec_id") < 0).count() == 0
