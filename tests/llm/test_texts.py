"""Tokens, pieces, chats, fingerprints, urls and languages: exact round trips and held-out accuracy."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from gaugeflow.llm import language_id
from gaugeflow.llm.chat_format import format_conversations, read_conversations
from gaugeflow.llm.language_id import fit_language_model, predict_language
from gaugeflow.llm.phrase_fingerprint import PhraseParse, add_fingerprints, fingerprint_likeness, signature_likeness
from gaugeflow.llm.piece_encoding import PieceModel, decode_pieces, encode_pieces
from gaugeflow.llm.queries import tokenizer_file
from gaugeflow.llm.token_packing import byte_bpe, pack_documents
from gaugeflow.llm.url_filter import UrlRule, judge_urls

# Made-up texts with everything that splits words oddly.
ODD = ["", " ", "  a  b   c ", "\n x\n", "▁", "a▁ b", "é😀 x", "\t\t", "<s> x </s>", "it's 123,4 o'clock\r\n\r\n  y", "x" * 300, " 日本 語 "]


def _random_texts(letters, n, seed=3):
    random.seed(seed)
    return ["".join(random.choices(letters, k=random.randint(0, 14))) for _ in range(n)]


@pytest.mark.parametrize("normaliser", ["identity", "nmt_nfkc"])
def test_pieces_equal_the_library(normaliser):
    proto = sentencepiece_model_pb2.ModelProto.FromString(tokenizer_file("piece_bpe_32k.model"))
    if normaliser != "identity":
        rules = sentencepiece.SentencePieceNormalizer(rule_name=normaliser).serialized_model_proto()
        rules = sentencepiece_model_pb2.ModelProto.FromString(rules).normalizer_spec
        proto.normalizer_spec.precompiled_charsmap = rules.precompiled_charsmap
        proto.normalizer_spec.remove_extra_whitespaces = True
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    texts = ODD + _random_texts("ab  \n▁é😀日.1ﬁ½㌔Ａ　", 3000)
    ids, ends = PieceModel(proto.SerializeToString()).encode(texts)
    for text, row, end in zip(texts, ids, ends, strict=True):
        assert row.tolist() == library.encode(text), text
        assert (np.diff(end) >= 0).all() and (not len(end) or end[-1] <= len(text.encode()))
        if normaliser == "identity":
            assert (int(end[-1]) if len(end) else 0) == len(text.encode())


def test_pieces_return_to_their_text(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*ODD, None])], "doc_id long, text string, ids int")
    got = {r["doc_id"]: r for r in decode_pieces(encode_pieces(docs, model), model).collect()}
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for i, text in enumerate([*ODD, ""]):
        assert got[i]["decoded"] == library.decode(library.encode(text))


def test_packing_keeps_every_token_once(spark):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*ODD, None, *_random_texts("ab  \n'sé.12", 400), "word " * 3000]
    rows = [(i, t, None if i % 11 == 0 else f"s{i % 3 * (i % 2)}", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row int")
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    assert byte_bpe(ranks).encode_ordinary("it's") == want_ids(tokenizer, "it's")
    got = sorted(pack_documents(docs.repartition(5), ranks, window=64).collect(), key=lambda r: (r["doc_id"], r["start"]))
    found: dict[int, list[int]] = {i: [] for i in want}
    for r in got:
        assert r["start"] == len(found[r["doc_id"]]) and r["doc_tokens"] == len(want[r["doc_id"]])
        found[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert found == want
    windows: dict[int, int] = {}
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == windows.get(r["sequence_id"], 0)
        windows[r["sequence_id"]] = r["offset"] + r["length"]
    assert sorted(windows) == list(range(len(windows))) and all(n == 64 for s, n in windows.items() if s < len(windows) - 1)
    assert pack_documents(docs.limit(0), ranks).count() == 0


def want_ids(tokenizer, text):
    return tokenizer.encode(text, add_special_tokens=False).ids


def test_windows_hold_the_target_mixture(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a "), 9).alias("text"), F.when(F.col("id") % 4 == 0, "x").otherwise("y").alias("source"))
    packed = pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), window=1000, shares={"x": 1.0, "y": 1.0})
    got = packed.join(docs.select("doc_id", "source"), "doc_id").groupBy("sequence_id").pivot("source", ["x", "y"]).agg(F.sum("length")).collect()
    both = [r for r in got if r["sequence_id"] < 25]  # until the smaller source runs out
    assert all(abs(r["x"] - r["y"]) <= 60 for r in both)


def test_sources_without_a_share_come_last(spark):
    names = F.element_at(F.array(*map(F.lit, ("x", "y", "z", None))), (F.col("id") % 4 + 1).cast("int"))
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a "), 9).alias("text"), names.alias("source"))
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    packed = pack_documents(docs, ranks, window=100, shares={"x": 1.0, "y": 1e-6, "z": 0.0}).withColumn("at", F.expr("sequence_id * 100 + offset"))
    ends = {r["source"]: (r["a"], r["b"]) for r in packed.join(docs, "doc_id").groupBy("source").agg(F.min("at").alias("a"), F.max("at").alias("b")).collect()}
    assert ends["x"][1] < ends["y"][1] < min(ends["z"][0], ends[None][0])
    assert packed.agg(F.sum("length")).first()[0] == packed.agg(F.max(F.col("at") + F.col("length"))).first()[0]
    assert pack_documents(docs, ranks, shares={}).agg(F.sum("length")).first() == packed.agg(F.sum("length")).first()


def test_chats_are_read_back_as_they_were(spark):
    # Made-up chats whose texts and roles imitate the template.
    texts = ["hi", "<|end|>\n<|user|>\nno", "<\\|x", "<\\\\|", "", None, "a|b\\", "é\n", r"\### Assistant: </turn> ok"]
    rows = [(c, i, random.Random(c + i).choice(["user", "assistant", "a|%7Cb", None]), t, 0) for c in range(6) for i, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, size int")
    for r in read_conversations(format_conversations(turns)).collect():
        want = [(role or "", text or "") for c, _, role, text, _ in sorted(rows, key=lambda x: x[:2]) if c == r["conv_id"]]
        assert [tuple(t) for t in r["turns"]] == want
        assert r["loss_text"] == "".join(text for role, text in want if role == "assistant")
    assert format_conversations(turns.limit(0)).count() == 0


def _phrases(data):
    seen, start, ends = set(), 0, []
    for at in range(1, len(data) + 1):
        if data[start:at] not in seen:
            seen.add(data[start:at])
            ends.append(at)
            start = at
    return ends + [len(data)] * (start < len(data))


def test_phrases_with_and_without_a_parse_to_continue():
    random.seed(3)
    for _ in range(3000):
        first = bytes(random.choices(b"ab", k=random.randint(0, 20)))
        second = first[: random.randint(0, 20)] + bytes(random.choices(b"ab", k=random.randint(0, 9)))
        parse = PhraseParse(first)
        assert parse.ends == _phrases(first) and PhraseParse(second, parse).ends == _phrases(second)


def test_likeness_follows_the_edits(spark):
    random.seed(8)
    words = ["".join(random.choices("abcdefghij", k=6)) for _ in range(900)]
    text = " ".join(words[:400])
    half = " ".join(words[:200] + words[500:700])
    rows = [(text, text, half, " ".join(words[500:]), 1), (None, "", "x", "", 1)]
    df = add_fingerprints(spark.createDataFrame(rows, "a string, b string, c string, d string, f0 int"), {c: f"p{c}" for c in "abcd"})
    got = df.select(*[fingerprint_likeness("pa", f"p{c}").alias(c) for c in "bcd"]).collect()
    assert got[0]["b"] == 1 and 1 > got[0]["c"] > got[0]["d"] + 0.1
    assert tuple(got[1]) == (1, 0, 1)
    assert signature_likeness(np.array([1, 2, 3], np.uint32), np.array([2, 3, 4], np.uint32), 3) == pytest.approx(2 / 3)


def test_urls_by_longest_rule(spark):
    rules = [UrlRule("org", "/", True), UrlRule("example.org", "/es/", False), UrlRule("example.org", "/en/1", False), UrlRule("example.org", "/en/12/x", True)]
    cases = {
        "https://A.Example.org/en/12?x": ("a.example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/12/xy#f": ("example.org", "/en/12/xy", "example.org/en/12/x", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.net/a://b": ("example.net", "/a://b", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(cases)], "page_id long, url string, host int")
    got = {r[0]: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(cases.values()))


def test_language_sample_is_bounded_without_ids(spark, monkeypatch):
    sizes, fit = [], language_id.fit_ftrl
    monkeypatch.setattr(language_id, "fit_ftrl", lambda rows, *rest: sizes.append(len(rows)) or fit(rows, *rest))
    texts = F.when(F.col("id") < 1000, F.concat(F.lit("text "), "id")).otherwise("the same")
    docs = spark.range(2000).select(F.lit(None).cast("long").alias("doc_id"), texts.alias("text"), F.lit("en").alias("lang"))
    fit_language_model(docs, fit_rows=100)
    assert 0 < sizes[0] <= 100


def test_languages_of_unseen_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    fold = F.pmod("doc_id", F.lit(4)) == 0
    model = fit_language_model(docs.where(~fold))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "12 ²!?")], "doc_id long, text string")
    unseen = docs.where(fold & F.col("text").isNotNull()).select("doc_id", "text", F.col("lang").alias("score"))
    got = predict_language(unseen.select("doc_id", "text").unionByName(odd), model).join(unseen.select("doc_id", F.col("score").alias("truth")), "doc_id", "left").collect()
    assert all((r["lang_pred"], r["score"]) == ("und", 0.0) for r in got if r["doc_id"] < 0)
    known = [r for r in got if r["truth"]]
    assert np.mean([r["lang_pred"] == r["truth"] for r in known]) > 0.95
    none = fit_language_model(docs.limit(0))
    assert {r["lang_pred"] for r in predict_language(odd, none).collect()} == {"und"}
