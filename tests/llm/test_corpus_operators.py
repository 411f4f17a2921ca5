"""Corpus operators on small made-up texts, against brute-force versions and hand-worked results."""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from lakecheck.llm import (
    decontamination,
    fingerprints,
    jaccard_join,
    language,
    language_model,
    packing,
    personal_data,
    quality,
    repeated_passages,
    toxicity,
)
from lakecheck.llm.components import connected_components
from lakecheck.llm.text_arrays import find_words, text_blocks

DOCS = "doc_id long, text string, lang string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(count: int, seed: int = 5) -> list[str]:
    """Random words; some texts are near copies of an earlier one or share a passage of 60 words."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdefgh", k=pick.randint(1, 6))) for _ in range(900)]
    passage = pick.choices(words, k=60)
    texts: list[list[str]] = []
    for i in range(count):
        text = pick.choices(words, k=pick.choice([0, 1, 2, 4, 9, 30, 120, 300]))
        if texts and i % 3 == 0:
            text = list(pick.choice(texts))
            for _ in range(pick.randint(0, 1 + len(text) // 60)):
                if text:
                    text[pick.randrange(len(text))] = pick.choice(words)
        elif i % 7 == 0:
            text[10:10] = passage
        texts.append(text)
    return [" ".join(x) for x in texts]


@pytest.fixture(scope="module")
def docs(spark):
    rows = list(enumerate(made_up_texts(260)))
    rows += [(1000, None), (1001, ""), (1002, " \t\n"), (3, rows[3][1]), (None, rows[4][1])]
    return spark.createDataFrame([(i, t, "en") for i, t in rows], DOCS).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_words_match_the_plain_rule():
    texts = ["Ab  cD\n", None, "", "x", "  é\x0bZ ", "ab CD"]
    block = next(text_blocks(pa.array(texts)))
    words = find_words(block)
    assert np.diff(words.bounds).tolist() == [2, 0, 0, 1, 2, 2]
    assert words.hashes[:2].tolist() == words.hashes[-2:].tolist()
    assert len(set(words.hashes.tolist())) == 5


def test_connected_components(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(50, 40), (40, 45), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(1, 31), 1), 40: 40, 45: 40, 50: 40}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_jaccard_groups_match_all_pairs(docs, width, percent):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            group = [group[a] if x == group[b] else x for x in group]
    smallest = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None)
                for g in set(group)}
    want = collections.Counter((rows[i][0], len(sets[i]), smallest[group[i]]) for i in range(len(rows)))
    found = jaccard_join.jaccard_components(docs, width, percent)
    assert collections.Counter((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == want
    kept = jaccard_join.keep_one_of_each_group(docs, width, percent)
    assert kept.count() == len({g for i, g in enumerate(group) if sets[i]}) + sum(not x for x in sets)
    assert kept.columns == docs.columns


def test_shared_passages_match_all_windows(docs):
    rows = list({(r.doc_id, r.text) for r in docs.collect()})
    windows = collections.defaultdict(set)
    texts = [WORD.findall((t or "").lower()) for _, t in rows]
    for i, words in enumerate(texts):
        for at in range(len(words) - 49):
            windows[tuple(words[at : at + 50])].add(i)
    want = collections.Counter()
    for i, words in enumerate(texts):
        covered = sorted({j for at in range(len(words) - 49) if len(windows[tuple(words[at : at + 50])]) > 1 for j in range(at, at + 50)})
        want[rows[i][0]] += len(covered)
    found = collections.Counter()
    for r in repeated_passages.find_shared_passages(docs).collect():
        found[r.doc_id] += r.end_word - r.first_word
    assert found == +want and found


def test_leaks_survive_replaced_words(spark):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    item = pick.choices(words, k=40)
    edited = [("other" if i % 9 == 4 else x) for i, x in enumerate(item)]
    around = pick.choices(words, k=200)
    rows = [(1, " ".join(around[:50] + item + around[50:])), (2, " ".join(around[:20] + edited)), (3, " ".join(around)),
            (4, None), (5, ""), (None, " ".join(item))]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, " ".join(item).upper() + "."), (8, None), (7, "too short")], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.matched_words, r.first_word) for r in decontamination.find_leaks(texts, benchmark).collect()}
    assert found.pop(2)[1] >= 34
    assert found == {1: (9, 40, 50), None: (9, 40, 0)}
    assert {r.doc_id for r in decontamination.drop_leaking_documents(texts, benchmark).collect()} == {3, 4, 5}


def test_personal_data_rules():
    # All numbers and addresses are made up for the test.
    text = "é a.b@mail.example.com 10.0.0.256 10.1.2.3, 4111 1111 1111 1111 +1 (202) 555-0147 call 202-555-0199"
    spans = personal_data.find_spans(text)
    assert [(personal_data.KINDS[x.kind], text[x.start : x.end]) for x in spans] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.1.2.3"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0147"),
        ("local_phone", "202-555-0199")]
    assert personal_data.find_spans(None) == personal_data.find_spans("") == []
    assert personal_data.iban_valid("GB82 WEST 1234 5698 7654 32") and not personal_data.iban_valid("GB82 WEST 1234 5698 7654 33")
    assert personal_data.mask_text("to a@b.cd now") == "to <email> now"
    # A number of 24 characters is not lengthened by the capitals that follow it.
    assert personal_data.mask_text("IBAN ES91 2100 0418 4502 0005 1332 BIC ABCDESMM") == "IBAN <iban> BIC ABCDESMM"
    key = "4f0c" * 5 + "4111111111111111" + "ab"  # made up for the test, with a valid card number inside
    assert personal_data.mask_text(f'token = "{key}" end') == 'token = "<secret>" end'
    assert personal_data.mask_text("the token internationalisation-of-words") == "the token internationalisation-of-words"
    assert personal_data.mask_text("commit 4f0c4f0c4f0c4f0c4f0c4f0c") == "commit 4f0c4f0c4f0c4f0c4f0c4f0c"
    assert len(personal_data.find_spans("1" * 200_000 + " a@b.c")) == 1


def test_packing_is_gapless_and_tight(docs, empty):
    rows = packing.pack_documents(docs, capacity=256).collect()
    places = collections.defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert len(places) <= 1.03 * math.ceil(sum(r.length for r in rows) / 256) + 1
    assert {r.doc_id for r in rows} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert packing.pack_documents(empty).count() == 0


def test_packed_sequences_hold_the_ids_of_every_document(docs):
    tokenizer = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).tokenizer
    want = collections.Counter()
    for r in docs.collect():
        want[r.doc_id, (*tokenizer.encode(r.text or "", add_special_tokens=False).ids, packing.END_ID)] += 1
    pieces = collections.defaultdict(list)
    for r in packing.pack_documents(docs.where("doc_id is not null and doc_id <> 3"), capacity=256).collect():
        assert r.length == len(r.ids)
        pieces[r.doc_id].append((r.start, r.ids))
    found = {(doc_id, tuple(x for _, ids in sorted(parts) for x in ids)): 1 for doc_id, parts in pieces.items()}
    assert found == {x: n for x, n in want.items() if x[0] not in (None, 3)}


def test_token_ids_are_those_of_the_vocabulary():
    words = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    letters = [chr(i) for i in range(1, 0x250)] + list("sStTreVELlmMdD  ..,,0123\u0301\u0130\u4e00\u200b")
    chosen = random.Random(3)
    texts = ["".join(chosen.choices(letters, k=chosen.randint(0, 30))) for _ in range(5000)]
    texts += ["", "<|endoftext|> </w>", "It's Rock'n'roll, they'RE 100% sure.", *(f"{chr(i)}a 'S{chr(i)}" for i in range(1, 0x3000))]
    plain = words.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert words.encode(texts) == [np.array(x.ids, "<u4").tobytes() for x in plain]
    assert words.encode([None]) == [b""]


def test_fillings_use_every_piece_once():
    counts = {7: 3, 5: 4, 3: 10, 2: 1, 10: 2}
    used = collections.Counter()
    for filling in packing.pack_lengths(dict(counts), 10):
        assert sum(filling.lengths) <= 10
        for length in filling.lengths:
            used[length] += filling.repeats
    assert used == counts


def test_fingerprints_follow_the_next_document(docs):
    order = sorted(((r.doc_id is None, r.doc_id or 0, r.text is not None, r.text or "") for r in docs.collect()))
    want = collections.Counter()
    for i, (none, doc_id, _, text) in enumerate(order):
        half = len(text) // 2
        edited = text[: len(text) - half] + order[(i + 1) % len(order)][3][:half]
        want[None if none else doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()] += 1
    rows = fingerprints.fingerprint_documents(docs).collect()
    assert collections.Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in rows) == want
    prints = fingerprints.fingerprint_texts(pa.array(["a b c d e f g h", "A b c d e f g h", "q r s t u v w x", None, ""]))
    near = fingerprints.likeness(prints[[0, 0, 3]], prints[[1, 2, 4]])
    assert near[0] == near[2] == 1 and near[1] < 0.2


def test_language_model_counts_and_probabilities(spark, docs):
    scores = language_model.score_documents(docs, docs.doc_id % 4 != 0).collect()
    training = collections.Counter()
    for r in docs.collect():
        if r.doc_id is not None and r.doc_id % 4:
            training.update([*WORD.findall((r.text or "").lower()), None])
    total, kinds = sum(training.values()), len(training)
    want = collections.Counter()
    for r in docs.collect():
        words = [*WORD.findall((r.text or "").lower()), None]
        base = sum(math.log10((training[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words)
        want[r.doc_id, len(words), sum(training[w] > 0 for w in words), total, round(base, 3)] += 1
    assert collections.Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in scores) == want

    # After "a" the model has seen "b" twice and "c" once: all symbols that can follow sum up to 1.
    runs = spark.createDataFrame([(int.from_bytes(x.encode("latin-1"), "big"), n) for x, n in
                                  (("zzzzab", 2), ("zzzzac", 1), ("yyyyad", 3))], "key long, count long")
    context = int.from_bytes(b"zzzza", "big") << 8
    keys = spark.createDataFrame([(context | x,) for x in range(256)], "key long")
    values = [r.value for r in language_model.ByteModel(runs).score(keys).collect()]
    assert 0.95 < sum(10**x for x in values) <= 1.0000001


def test_languages_are_told_apart(spark):
    pick = random.Random(1)
    rows = []
    for i in range(120):
        lang, parts = pick.choice([("aa", ["ka", "to", "mi", "ru"]), ("bb", ["sch", "ung", "ein", "er"])])
        rows.append((i, " ".join("".join(pick.choices(parts, k=3)) for _ in range(30)), lang))
    rows += [(500, None, "aa"), (501, "12 34 !", "bb"), (502, "", None)]
    table = spark.createDataFrame(rows, DOCS)
    prototypes = language.learn_prototypes(table.where("doc_id % 2 = 0"))
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(table, prototypes).collect()}
    assert all(found[i] == lang for i, _, lang in rows[:120])
    assert found[500] == found[501] == found[502] == "und"
    assert {r.doc_id for r in language.keep_identified(table).collect()} == set(range(120))


def test_texts_in_an_unknown_language_go(spark):
    pick = random.Random(8)
    languages = {"aa": ["ka", "to", "mi", "ru", "sel"], "bb": ["sch", "ung", "ein", "er", "mi"], None: ["ka", "ung", "pol", "dwi", "ost"]}
    rows = []
    for i in range(600):
        lang = list(languages)[i % 3]
        rows.append((i, " ".join("".join(pick.choices(languages[lang], k=3)) for _ in range(pick.randint(10, 200))), lang))
    noise = " ".join("".join(pick.choices("katomiruselschungeinr", k=pick.randint(2, 10))) for _ in range(3000))
    table = spark.createDataFrame([*rows, (900, noise, None), (901, "pol dwi", None)], DOCS)
    assert {r.doc_id for r in language.keep_identified(table).collect()} == {i for i, _, lang in rows if lang} | {901}


def test_limits_of_a_language_follow_from_all_its_texts(spark):
    pick = random.Random(9)
    texts = [" ".join("".join(pick.choices(["ka", "to", "mi", "ru", "sel"], k=3)) for _ in range(pick.randint(8, 60)))
             for _ in range(7000)]
    table = spark.createDataFrame([(i, text, "aa") for i, text in enumerate(texts)], DOCS)
    prototypes = language.learn_prototypes(table)
    (begins, limits), = language.learn_limits(table, prototypes, 50)
    scores = {r.doc_id: r.score for r in language.identify_languages(table, prototypes).collect()}
    sizes = np.array([len(x) for x in texts])
    group = np.searchsorted(begins, sizes, side="right") - 1
    assert len(begins) == 10 and begins[0] == sizes[sizes >= 50].min()
    for i, limit in enumerate(limits):
        own = [scores[x] for x in np.flatnonzero((group == i) & (sizes >= 50))]
        assert 600 < len(own) < 800
        assert 0 <= 0.75 * np.quantile(own, 0.01, method="lower") - limit < 1e-4


def brute_force_segments(scores: list[float], first: int = 0) -> list[tuple[int, int]]:
    """The range with the largest sum (the shortest of equal ones), then the same on both sides of it."""
    ranges = [(-sum(scores[a:b]), b - a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    if not ranges or min(ranges)[0] >= 0:
        return []
    _, _, a, b = min(ranges)
    return [*brute_force_segments(scores[:a], first), (first + a, first + b - 1), *brute_force_segments(scores[b:], first + b)]


def test_segments_match_repeated_search_for_the_largest_sum(monkeypatch):
    monkeypatch.setattr(toxicity, "OTHER_SCORE", -0.25)  # exact in binary, so equal sums are equal
    pick = random.Random(4)
    for _ in range(300):
        scores = [pick.choice([-0.25, -0.25, -0.25, 0.5, 1.0, 0.28125]) for _ in range(18)]
        hits = [i for i, x in enumerate(scores) if x > 0]
        found = toxicity.maximal_segments(np.array([scores[i] for i in hits]), np.array(hits, int))
        assert sum(b - a + 1 for a, b, _ in found) <= len(scores)
        assert [round(x, 9) for *_, x in found] == [round(sum(scores[a : b + 1]), 9) for a, b, _ in found]
        assert [(a, b) for a, b, _ in found] == brute_force_segments(scores)


def test_toxic_segments_take_linear_time():
    found = toxicity.maximal_segments(np.full(100_000, 1.0), np.arange(100_000) * 20)
    assert len(found) == 100_000


def test_toxic_segments_and_classifiers(spark):
    segments = toxicity.maximal_segments(np.array([1.0, 1.0, 5.0]), np.array([0, 2, 100]))
    assert [(a, b) for a, b, _ in segments] == [(0, 2), (100, 100)]
    pick = random.Random(2)
    plain = [f"word{i}" for i in range(200)]
    rows, bad = [], []
    for i in range(400):
        words = pick.choices(plain, k=60)
        toxic = i % 5 == 1
        if toxic:
            words[20:20] = ["nastyword", "rudeword"]  # made up for the test
        bad.append(toxic)
        rows.append((" ".join(x + "###" if i % 4 == 3 else x for x in words), int(toxic), int(i % 4 != 3)))
    table = spark.createDataFrame(rows, "text string, toxic int, good int")
    docs = spark.createDataFrame([(i, x[0]) for i, x in enumerate(rows)] + [(900, None), (901, "")], "doc_id long, text string")
    model = toxicity.learn_toxicity(table.selectExpr("text", "toxic as label"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.5) == x for i, x in enumerate(bad)) and scores[900] == scores[901] < 0.5
    fitted, ratios = quality.learn_quality(table.selectExpr("text", "good as label"))
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, fitted, ratios).collect()}
    assert all((scores[i] >= 0.3) == bool(x[2]) for i, x in enumerate(rows)) and 0 <= scores[900] <= 1


def test_empty_tables_give_no_rows(empty):
    assert jaccard_join.jaccard_components(empty).count() == 0
    assert repeated_passages.find_shared_passages(empty).count() == 0
    assert fingerprints.fingerprint_documents(empty).count() == 0
    assert personal_data.scan_personal_data(empty).count() == 0
    assert language.identify_languages(empty, language.learn_prototypes(empty)).count() == 0
    assert language_model.score_documents(empty, empty.doc_id > 0).count() == 0


def test_sketches_tell_long_texts_apart_and_never_rule_out_a_similar_one():
    pick = np.random.default_rng(3)
    pool = np.unique(pick.integers(0, 1 << 52, 20_000, dtype=np.uint64))
    pick.shuffle(pool)
    # made-up sets: two long ones that share a fifth, and near copies of sizes on both sides of a sketch length
    sets = [np.sort(pool[a:b]) for a, b in [(0, 6000), (4800, 10800), (100, 6000), (0, 4000), (0, 4200), (0, 0)]]
    sketches = jaccard_join.parity_sketches(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    first, second = np.array(list(itertools.combinations(range(len(sets)), 2))).T
    distances = jaccard_join.sketch_distances(sketches)(first, second)
    differ = [len(np.setxor1d(sets[a], sets[b])) for a, b in zip(first, second, strict=True)]
    assert (distances <= differ).all()
    assert 180 * distances[0] > 20 * (len(sets[0]) + len(sets[1]))
