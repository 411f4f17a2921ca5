"""Benchmark leaks against a plain comparison of every alignment, on made-up texts."""

from __future__ import annotations

import random

from lakecheck.llm.decontamination import drop_leaking_documents, find_leaks

WORDS = [f"w{i}" for i in range(400)]


def plain_leak(text, item):
    """Equal benchmark words in the best stretch of each alignment, each counted once, if they are a leak."""
    words, wanted = (text or "").lower().split(), (item or "").lower().split()
    found = set()
    if len(wanted) >= 8:
        for shift in range(8 - len(wanted), len(words) - 7):
            pairs = [(i, words[i + shift] == word) for i, word in enumerate(wanted) if 0 <= i + shift < len(words)]
            best, total, begin = (0, 0, 0), 0, 0
            for at, (_, equal) in enumerate(pairs):
                begin = at if total == 0 else begin
                total = max(0, total + (1 if equal else -2))
                best = max(best, (total, -at, begin))
            matched = {i for i, equal in pairs[best[2] : -best[1] + 1] if equal}
            if len(matched) >= 8:
                found |= matched
    return len(found) if found and len(found) >= min(len(wanted) / 2, 25) else None


def made_up():
    pick = random.Random(11)
    items = [(i, " ".join(pick.choices(WORDS, k=pick.choice([5, 9, 20, 60])))) for i in range(12)]
    items += [(None, " ".join(pick.choices(WORDS, k=30))), (3, " ".join(pick.choices(WORDS, k=25))), (70, None), (71, "")]
    docs = []
    for i in range(150):
        words = pick.choices(WORDS, k=pick.choice([0, 3, 40, 200]))
        passage = (pick.choice(items)[1] or "").split()
        low = pick.choice([0, 0, len(passage) // 2])
        passage = passage[low : low + pick.choice([10, 60])]
        if i % 4 == 1 and passage:
            passage[len(passage) // 2] = "replaced"
        if i % 3 != 2:
            for _ in range(pick.choice([1, 1, 4])):  # a phrase that is repeated is no longer passage
                at = pick.randint(0, len(words))
                words[at:at] = passage
        docs.append((i, " ".join(words)))
    return docs + [(500, None), (None, items[12][1]), (None, "nothing here"), docs[0]], items


def test_leaks_equal_those_of_all_alignments(spark):
    docs, items = made_up()
    left = spark.createDataFrame([(*x, "clash", 1) for x in docs], "doc_id long, text string, item_id string, leak_key long")
    right = spark.createDataFrame(items, "item_id long, text string")
    want = {(i, j, plain_leak(text, item)) for i, text in docs for j, item in items if plain_leak(text, item)}
    assert len(want) > 40
    got = find_leaks(left, right).collect()
    assert {(r.doc_id, r.item_id, r.matched_words) for r in got} == want
    kept = drop_leaking_documents(left, right)
    assert kept.columns == left.columns
    clean = [(i, text) for i, text in docs if not any(plain_leak(text, item) for _, item in items)]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr) == sorted(clean, key=repr)


def test_empty_tables(spark):
    docs, items = made_up()
    left = spark.createDataFrame(docs[:5], "doc_id long, text string")
    right = spark.createDataFrame(items, "item_id long, text string")
    assert find_leaks(left, right.limit(0)).count() == 0
    assert drop_leaking_documents(left, right.limit(0)).count() == 5
    assert find_leaks(left.limit(0), right).count() == 0
