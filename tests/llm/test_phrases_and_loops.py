"""Collocations, periodic runs and near-duplicate vectors against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeflow.llm import collocations, embedding_dedup
from gaugeflow.llm.collocations import mine_collocations
from gaugeflow.llm.embedding_dedup import hash_plan, meeting_chance, near_duplicate_vectors
from gaugeflow.llm.periodic_runs import find_periodic_runs, periodic_runs


def plain_runs(words, least):
    """Every longest stretch with a smallest period that fits twice, by trying all periods."""
    found = []
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            stretch = words[i : j + q]
            if j > i and len(stretch) >= max(least, 2 * q) and not any(stretch[:-p] == stretch[p:] for p in range(1, q)):
                found.append((i, len(stretch), q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    random.seed(1)
    for _ in range(400):
        words, ends, want = [], [], []
        for text in range(random.randint(1, 4)):
            own = [random.randrange(random.choice((1, 2, 3))) for _ in range(random.randint(0, 25))] * random.randint(1, 4)
            own += [random.randrange(3) for _ in range(random.randint(0, 3))]
            want += [(s + len(words), n, q) for s, n, q in plain_runs(own, 4)]
            words += [text * 10 + w for w in own]
            ends += [len(words)] * len(own)
        got = periodic_runs(np.array(words, np.int64), np.array(ends, np.int64), 4)
        assert list(zip(*(x.tolist() for x in got), strict=True)) == want


def test_runs_of_texts(spark):
    loop = "one\ttwo  three\n" * 5
    rows = [(1, f"Start {loop}end", 0), (1, f"Start {loop}end", 0), (2, None, 0), (None, " \n ", 0), (3, "x " * 300_000, 0), (4, "é É " * 6, 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs int")
    got = sorted((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in find_periodic_runs(docs).collect())
    assert got == [
        (0, 0, [], ""),
        (1, 17, [(1, 15, 3)], "Start one two three end"),
        (1, 17, [(1, 15, 3)], "Start one two three end"),
        (2, 0, [], ""),
        (3, 300_000, [(0, 300_000, 1)], "x"),
        (4, 12, [(0, 12, 2)], "é É"),
    ]
    assert find_periodic_runs(docs.limit(0)).count() == 0


def plain_collocations(docs, max_words, least, top):
    counts, found = defaultdict(Counter), []
    for text, language in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[language or "und"].update([()] * len(words))
            for k in range(1, max_words + 1):
                counts[language or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for language, n in counts.items():
        frequent = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + m] for p, a in frequent.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if 100 * a >= 50 * n[p[i : i + m]]}
        rows = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000000 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        found += [(language, i + 1, p.decode(), -a, l, r, n[()], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(found)


@pytest.mark.parametrize("max_words", [2, 3, 4])
def test_collocations_equal_brute_force(spark, max_words):
    rng = random.Random(max_words)
    words = ["a", "B", "cé", "d-d", "É", "f\x01", "gg", "H"]
    rows = [(None, "en", 0), ("", None, 0), ("a b", "x\ny", 0)] + [
        ("".join(rng.choice(words[: rng.choice((3, 8))]) + rng.choice((" ", " ", " ", "\t ", ", ", "\n", ".")) for _ in range(rng.randint(1, 60))), rng.choice(("en", "fr", None)), 0)
        for _ in range(80)
    ]
    docs = spark.createDataFrame(rows * 2, "text string, lang string, rank int")
    got = mine_collocations(docs, max_words=max_words, min_count=6, top=25)
    assert sorted(tuple(r) for r in got.collect()) == plain_collocations([r[:2] for r in rows * 2], max_words, 6, 25)


def test_collocations_do_not_depend_on_the_sample(spark, monkeypatch):
    docs = spark.createDataFrame([("one two three four", "en")] * 12 + [("one two", None)], "text string, lang string")
    want = [("en", 1, "one two three", 12, 12, 12, 48, 1000000), ("en", 2, "two three four", 12, 12, 12, 48, 1000000)]
    for share in (0.0, 1.0):
        monkeypatch.setattr(collocations, "SAMPLE_SHARE", share)
        assert sorted(tuple(r) for r in mine_collocations(docs).collect()) == want
    monkeypatch.setattr(collocations, "MAP_BITS", 6)  # every phrase shares its bit with others
    assert sorted(tuple(r) for r in mine_collocations(docs).collect()) == want
    assert mine_collocations(docs.limit(0)).count() == 0


def test_hash_plan_keeps_its_promise():
    rng = np.random.default_rng(2)
    for distance in (0.2, 1.0, 2**0.5):
        gap, shift = rng.normal(size=200_000) * distance, rng.random(200_000) * embedding_dedup.WIDTH
        met = np.mean(np.floor((gap + shift) / embedding_dedup.WIDTH) == 0)
        assert abs(met - meeting_chance(distance)) < 0.01
    for rows in (10, 10**5, 10**9):
        per_table, tables = hash_plan(rows, 0.98, 1e-4)
        assert (1 - meeting_chance(0.2) ** per_table) ** tables <= 1e-4


@pytest.mark.parametrize("limit", [20_000, 40])
@pytest.mark.parametrize("kind", ["float", "double"])
def test_vector_links_equal_brute_force(spark, monkeypatch, limit, kind):
    monkeypatch.setattr(embedding_dedup, "BUCKET_LIMIT", limit)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 16))
    vectors[100:220] = vectors[7] * rng.uniform(0.5, 9, (120, 1)) + rng.normal(size=(120, 16)) * 0.12  # one large group near the threshold
    vectors[220:260] = vectors[8]
    vectors = vectors.astype(np.float32).astype(float)
    labels = [None if i % 50 == 3 else i % 2 for i in range(300)]
    rows = [(1000 - i, v.tolist(), label, 0) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(1, None), (2, []), (3, [0.0] * 16), (4, [float("nan")] * 16), (5, [1.0, None]), (6, [float("inf")] * 16), (7, [1.0, 0.0]), (8, [2.0, -0.0]), (9, [1.0])]
    table = spark.createDataFrame(rows + [(k, v, 1, 0) for k, v in odd], f"vec_id int, embedding array<{kind}>, label int, n_links int")
    got = {r.vec_id: tuple(r)[1:] for r in near_duplicate_vectors(table).collect()}

    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    near = (unit @ unit.T >= 0.98) & same & ~np.eye(300, dtype=bool)
    least = np.array([r[0] for r in rows])
    for _ in range(300):
        least = np.minimum(least, np.where(near, least[None, :], 10**6).min(axis=1))
    for i, (key, *_) in enumerate(rows):
        assert got[key] == (near[i].sum(), least[i], least[i] == key)
    assert [got[k] for k in range(1, 10)] == [(0, k, True) for k in range(1, 7)] + [(1, 7, True), (1, 7, False), (0, 9, True)]


def test_vector_links_of_repeated_rows_and_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], "a"), (1, [1.0, 2.0], "a"), (None, [1.0, 2.0], "a")], "vec_id long, embedding array<double>, label string")
    assert sorted(r.n_links for r in near_duplicate_vectors(table).collect()) == [0, 1, 1]
    assert near_duplicate_vectors(table.where(F.lit(False))).count() == 0
