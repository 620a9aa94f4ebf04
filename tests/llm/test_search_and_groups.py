"""Vector search, near-duplicate groups, line dedup and shards against brute force."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from gaugeflow.llm import cover_tree_search, simhash
from gaugeflow.llm.components import connected_components
from gaugeflow.llm.cover_tree_search import search_block, top_inner_products
from gaugeflow.llm.group_links import linked_in_groups
from gaugeflow.llm.line_dedup import drop_repeated_lines, near_line_components, within_edits
from gaugeflow.llm.sharding import assign_shards, rendezvous_shard
from gaugeflow.llm.simhash import _near_fingerprints, fingerprint_components, near_duplicate_documents, shingle_fingerprint


def _groups(n, linked):
    """Sets of positions that a symmetric relation connects."""
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for i in range(n):
            for j in range(i):
                if linked(i, j) and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def test_search_equals_all_inner_products():
    rng = np.random.default_rng(5)
    data = np.floor(rng.normal(size=(3000, 16)) * 20)
    data[1000:1900] = data[7]  # one very common vector: many ties
    ids = rng.permutation(3000).astype(np.int64)
    best = search_block(data[:300], ids[:300], data, ids, 10)
    scores = data[:300] @ data.T
    for q in range(300):
        order = [i for i in np.lexsort((ids, -scores[q])) if ids[i] != ids[q]][:10]
        assert best.score[q].tolist() == scores[q][order].tolist()
        assert best.id[q].tolist() == ids[order].tolist()


def test_search_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(cover_tree_search, "DATA_BLOCK", 70)
    monkeypatch.setattr(cover_tree_search, "QUERY_BLOCK", 30)
    rng = np.random.default_rng(8)
    centres = rng.integers(-50, 50, (6, 8))
    data = (centres[rng.integers(0, 6, 400)] + rng.integers(-2, 3, (400, 8))).astype(float)  # tight groups, which the trees divide
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(data.tolist())], "vec_id long, vector array<double>")
    got = top_inner_products(rows.where("vec_id % 4 = 0"), rows, k=7).collect()
    scores = data @ data.T
    want = [(q, r + 1, i, scores[q, i]) for q in range(0, 400, 4) for r, i in enumerate([i for i in np.lexsort((np.arange(400), -scores[q])) if i != q][:7])]
    assert sorted(tuple(r) for r in got) == want


def test_search_skips_unusable_vectors_and_small_tables(spark):
    rows = [(1, [1.0, 2.0], 0), (2, [1.0, 1.0], 0), (3, None, 0), (4, [1.0, None], 0), (5, [float("nan"), 1.0], 0), (6, [float("inf"), 0.0], 0), (7, [9.0], 0)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>, score int")
    got = top_inner_products(df, df, k=3).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, 2, 3.0), (2, 1, 1, 3.0)]
    assert top_inner_products(df.limit(0), df.limit(0)).count() == 0


def test_fingerprint_is_the_bitwise_majority():
    words = "the Quick brown fox\tJUMPS over  the lazy É dog".split()
    lower = [w.replace("Q", "q").replace("JUMPS", "jumps") for w in words]
    hashes = [xxhash.xxh64_intdigest(" ".join(lower[i : i + 4]), 42) for i in range(len(lower) - 3)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert shingle_fingerprint("the Quick brown fox\tJUMPS over  the lazy É dog", 4) & (1 << 64) - 1 == want
    assert shingle_fingerprint("  \n", 4) == shingle_fingerprint(None, 4) == 0
    assert shingle_fingerprint("One two", 4) & (1 << 64) - 1 == xxhash.xxh64_intdigest("one two", 42)


def test_near_fingerprints_agree_under_a_key():
    random.seed(5)
    sizes = {n: simhash.key_masks(n, 4) for n in (0, 10**6, 10**8, 10**11)}
    assert [len(masks) for masks in sizes.values()] == [5, 5, 15, 70]
    for n, masks in sizes.items():
        assert n >> min((m & (1 << 64) - 1).bit_count() for m in masks) <= 256
        for _ in range(500):
            flipped = sum(1 << b for b in random.sample(range(64), 4))
            assert any(not flipped & m for m in masks)
    assert len(simhash.key_masks(10**11, 30)) <= 100


@pytest.mark.parametrize("shared", [256, -1])  # few short keys, as for small tables, and many long ones
def test_fingerprint_components_equal_brute_force(spark, monkeypatch, shared):
    monkeypatch.setattr(simhash, "_SHARED", shared)
    random.seed(4)
    prints = []
    for _ in range(40):
        value = random.getrandbits(64)
        for _ in range(random.choice((1, 2, 60))):  # the large groups need trees
            prints.append(value)
            for _ in range(random.randint(0, 3)):
                value ^= 1 << random.randrange(64)
    keys = random.sample(range(10**6), len(prints))
    rows = [(k, p - (1 << 64) if p >> 63 else p, 0) for k, p in zip(keys, prints, strict=True)]
    got = fingerprint_components(spark.createDataFrame(rows, "doc_id long, fp long, component_id int"), "doc_id", "fp").collect()
    values = np.array(prints, np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    label = np.arange(len(values))
    while True:
        low = np.where(near, label[None, :], len(label)).min(axis=1)
        if (low == label).all():
            break
        label = low
    least = {}
    for k, x in zip(keys, label.tolist(), strict=True):
        least[x] = min(k, least.get(x, k))
    assert {r["doc_id"]: r["component_id"] for r in got} == {k: least[x] for k, x in zip(keys, label.tolist(), strict=True)}


def test_key_with_more_rows_than_a_task_holds(spark):
    rows = spark.range(300).select(F.lit(1).cast("long").alias("key"), (F.col("id") * 1024).alias("id"), F.lit(0).cast("long").alias("mark"))
    links = linked_in_groups(rows, _near_fingerprints(1), limit=20)
    values = [i * 1024 for i in range(300)]
    got = connected_components(links, "id", "parent").count()
    assert got == 300 and all(any((a ^ b).bit_count() <= 1 for b in values if a != b) for a in values)


def test_components_of_long_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(50)] + [(7, 7), (None, 3), (100, 101), (101, 100)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {tuple(r) for r in got} == {(i, 0) for i in range(51)} | {(100, 100), (101, 100)}


def test_documents_with_odd_texts(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n", None), (4, "a b c d e", "y"), (5, "A b C d e", "y"), (5, "A b C d e", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = sorted((r["doc_id"], r["component_id"]) for r in near_duplicate_documents(docs).collect())
    assert got == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (5, 4)]
    assert near_duplicate_documents(docs.limit(0)).count() == 0


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, c in enumerate(a, 1):
        new = [i]
        for j, d in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return row[-1]


def test_banded_distance():
    random.seed(1)
    for _ in range(5000):
        a, b = ("".join(random.choices("ab", k=random.randint(0, 9))) for _ in range(2))
        for edits in range(4):
            assert within_edits(a, b, edits) == (_distance(a, b) <= edits), (a, b, edits)


def test_near_lines_equal_brute_force(spark):
    random.seed(2)
    lines = []
    for _ in range(40):
        base = random.choices("abcdefgh ", k=random.randint(20, 40))
        for _ in range(6):
            line = list(base)
            for _ in range(random.randint(0, 3)):
                at = random.randrange(len(line))
                line[at : at + random.randint(0, 1)] = random.choices("abxyz", k=random.randint(0, 1))
            lines.append("".join(line))
    random.shuffle(lines)
    docs = spark.createDataFrame([(i, "\n".join(lines[i * 4 : i * 4 + 4])) for i in range(60)], "doc_id long, text string")
    texts = sorted({x for x in lines if len(x) >= 20})
    label = _groups(len(texts), lambda i, j: abs(len(texts[i]) - len(texts[j])) <= 2 and within_edits(texts[i], texts[j], 2))
    want = sorted(n for n in Counter(label).values() if n > 1)
    got = near_line_components(docs, "text").groupBy("component").count().collect()
    assert sorted(r["count"] for r in got) == want


def test_only_later_copies_of_lines_go(spark):
    line = "This line is long enough to count as a copy."
    rows = [
        (2, f"{line}\nshort\nonly here, and long enough to stay", 1, "a"),
        (1, f"first\n{line}", 2, "b"),
        (3, f"{line[:-1]}!\nshort", 3, None),
        (4, None, 4, "c"),
        (5, "", 5, "c"),
        (None, line, 6, "d"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line_nos int, row string")
    got = {r["line_nos"]: r["text"] for r in drop_repeated_lines(docs).collect()}
    assert got == {1: "short\nonly here, and long enough to stay", 2: "first", 3: "", 4: None, 5: "", 6: line}
    assert drop_repeated_lines(docs).columns == docs.columns
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_go_when_equal_and_blank_lines_stay(spark):
    text = "Title\n\n a\n \t\u3000\nThe end\n"
    rows = [(1, text), (2, text), (3, "Title.\n\na\nThe end\nTitle"), (4, "日\n日\n\ue000\n\ue000")]
    got = dict(drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == {1: text, 2: "\n \t\u3000\n", 3: "Title.\n\na", 4: "日\n\ue000"}


def test_lines_of_rows_that_share_an_id_or_have_none(spark):
    rows = [(key, f"common\nonly {n} of {key}") for key in (None, 7) for n in "abc"] + [(8, "twice\nhere"), (8, "twice\nhere")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [(r["doc_id"], line) for r in drop_repeated_lines(docs).collect() for line in r["text"].split("\n") if line]
    want = [(None, "common"), *[(key, f"only {n} of {key}") for key in (None, 7) for n in "abc"], (8, "twice"), (8, "here")]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_shards_follow_weights_and_grow_by_taking(spark):
    rows = spark.range(4000).select(F.col("id").alias("k"), F.lit(9).alias("shard"))
    both = rows.select(rendezvous_shard("k", [1, 2, 0, 1]).alias("old"), rendezvous_shard("k", [1, 2, 0, 1, 1]).alias("new")).collect()
    sizes = Counter(r["old"] for r in both)
    assert set(sizes) == {0, 1, 3} and abs(sizes[1] - 2000) < 150 and abs(sizes[0] - 1000) < 150
    assert all(r["new"] in (r["old"], 4) for r in both) and abs(sum(r["new"] == 4 for r in both) - 800) < 150
    with pytest.raises(ValueError):
        rendezvous_shard("k", [0.0])


def test_slots_have_no_gaps_even_for_one_hot_key(spark):
    rows = spark.range(900).select(F.when(F.col("id") > 300, F.col("id")).alias("k"), F.lit("x").alias("text"))
    got = assign_shards(rows.repartition(7), "k", [1.0] * 5, ["text"]).collect()
    for shard in range(5):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len(got) == 900 and zlib.crc32(b"x") == 2363233923
