"""Mine the phrases whose words belong together, by counts of whole phrases.

Counting every phrase of a corpus would shuffle mostly phrases that occur
once. A sample first proposes the phrases that are probably frequent. One pass
over all texts then counts these exactly, together with their negative border:
every phrase whose shorter parts were all proposed. If a phrase of the border
turns out to be frequent, longer phrases that contain it may be frequent too;
they are counted in a further pass, and so on until no such phrase is left.
The counts are therefore exact whatever the sample held.

Proposed phrases travel to the tasks as a bit map of fixed size. Two phrases
that share a bit only cause a few more phrases to be counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm.arrow_rows import sliced
from gaugeflow.llm.substring_hashes import SubstringHashes
from gaugeflow.llm.word_arrays import distinct_codes, split_words, text_bytes
from gaugeflow.workspace import cut_lineage

UNKNOWN_LANGUAGE = "und"
#: Bytes that end a piece of text; no phrase crosses them.
PIECE_ENDS = b".,;:!?\n\v\f\r"
BLANKS = b" \t"
#: Share of the documents that proposes phrases, and how often it must hold a phrase.
SAMPLE_SHARE, SAMPLE_COUNT = 1 / 8, 2
#: Size of the map of proposed phrases, as a power of two of bits: 8 MB.
MAP_BITS = 26
_SLICE = 2 << 20
_HASHED = 1 << 18


def _lowered() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def phrase_bits(phrases: pa.Array, map_words: int) -> np.ndarray:
    """The bit of every phrase in a map of so many 64-bit words, a power of two, from a hash of its bytes."""
    codes, offsets = text_bytes(phrases)
    found = np.zeros(len(phrases), np.int64)
    cuts = np.unique([0, *np.searchsorted(offsets, np.arange(_HASHED, len(codes), _HASHED)), len(phrases)])
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        hashes = SubstringHashes(codes[offsets[a] : offsets[b]])(offsets[a:b] - offsets[a], offsets[a + 1 : b + 1] - offsets[a])
        found[a:b] = hashes >> np.uint64(59 - map_words.bit_length())
    return found


def _in_map(bits: np.ndarray | None, phrases: pa.Array) -> np.ndarray:
    if bits is None:
        return np.zeros(len(phrases), bool)
    at = phrase_bits(phrases, len(bits))
    return (bits[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def slice_counts(
    texts: pa.Array, languages: pa.Array, max_words: int, proposed: np.ndarray | None, before: np.ndarray | None, everything: bool
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield phrases of some texts and their counts, one length after another.

    A phrase is bytes: language, line feed, words joined by spaces. Counted are
    phrases whose shorter parts are all in the map ``proposed``, but not those
    that the map ``before`` had already brought up. ``everything`` counts all
    phrases. Without ``before``, single words are counted, and all words of a
    language together as the phrase without words.
    """
    codes, offsets = text_bytes(texts)
    codes = _lowered()[codes]
    word_bytes = np.ones(256, bool)
    word_bytes[list(BLANKS + PIECE_ENDS)] = False
    words = split_words(codes, offsets, word_bytes)
    if not len(words.ids):
        return
    ends = np.zeros(256, bool)
    ends[list(PIECE_ENDS)] = True
    fresh = np.zeros(len(words.ids) + 1, bool)
    fresh[np.searchsorted(words.starts, np.flatnonzero(ends[codes]))] = True
    fresh[1:-1] |= words.rows[1:] != words.rows[:-1]
    piece = np.cumsum(fresh[:-1])  # equal only within one piece of one text
    spoken = languages.dictionary_encode()
    language = spoken.indices.to_numpy().astype(np.int64)[words.rows]

    # A word of one language is another word than the same one of another language.
    n = len(words.distinct)
    codes, ids, counts = distinct_codes(language * n + words.ids)
    head = pc.binary_join_element_wise(spoken.dictionary.take(pa.array(codes // n)).cast(pa.large_binary()), pa.scalar(b"", pa.large_binary()), pa.scalar(b"\n", pa.large_binary()))
    plain = words.distinct.take(pa.array(codes % n))
    phrases = pc.binary_join_element_wise(head, plain, pa.scalar(b"", pa.large_binary()))
    if before is None:
        yield phrases, counts
        of, total = np.unique(language, return_counts=True)
        names = spoken.dictionary.take(pa.array(of)).cast(pa.large_binary())
        yield pc.binary_join_element_wise(names, pa.scalar(b"", pa.large_binary()), pa.scalar(b"\n", pa.large_binary())), total

    def flags(of: pa.Array, parts_new: np.ndarray, parts_old: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        new = parts_new if everything else parts_new & _in_map(proposed, of)
        return new, parts_old & _in_map(before, of)

    new, old = flags(phrases, np.ones(len(phrases), bool), np.ones(len(phrases), bool))
    # Places of phrases in the texts, which phrase starts there, and whether it was proposed now and before.
    at, phrase, word = np.arange(len(ids)), ids, ids
    for length in range(2, max_words + 1):
        follows = np.zeros(len(at), bool)
        follows[:-1] = (at[1:] == at[:-1] + 1) & (piece[at[:-1]] == piece[np.minimum(at[:-1] + length - 1, len(piece) - 1)])
        follows[:-1] &= new[phrase[:-1]] & new[phrase[1:]]
        start = np.flatnonzero(follows)
        if not len(start):
            return
        met = old[phrase[start]] & old[phrase[start + 1]]
        last = word[at[start] + length - 1]
        codes, inverse, counts = distinct_codes(phrase[start] * len(plain) + last)
        phrases = pc.binary_join_element_wise(phrases.take(pa.array(codes // len(plain))), plain.take(pa.array(codes % len(plain))), pa.scalar(b" ", pa.large_binary()))
        known = np.zeros(len(codes), bool)
        known[inverse] = met  # the same at every place of a phrase
        fresh = np.flatnonzero(~known)
        if len(fresh):
            yield phrases.take(pa.array(fresh)), counts[fresh]
        if length < max_words:
            new, old = flags(phrases, np.ones(len(phrases), bool), known)
        at, phrase = at[start], inverse


def _counted(docs: DataFrame, max_words: int, proposed=None, before=None, everything: bool = False) -> DataFrame:
    """``phrase, n`` over all of ``docs`` (``text, language``), as ``slice_counts`` counts them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maps = [m.value if m is not None else None for m in (proposed, before)]
        for whole in batches:
            for batch in sliced(whole, pc.binary_length(whole.column(0)).to_numpy(), _SLICE):
                for phrases, counts in slice_counts(batch.column(0), batch.column(1), max_words, *maps, everything):
                    for i in range(0, len(phrases), 1 << 16):
                        part = phrases.slice(i, 1 << 16).cast(pa.binary())
                        yield pa.RecordBatch.from_arrays([part, pa.array(counts[i : i + (1 << 16)], pa.int64())], ["phrase", "n"])
                pa.default_memory_pool().release_unused()

    return docs.mapInArrow(run, "phrase binary, n long").groupBy("phrase").agg(F.sum("n").alias("n"))


def _with_bits(phrases: DataFrame, bits: np.ndarray) -> np.ndarray:
    """The map ``bits`` with the bits of all ``phrases`` set; no more than the map itself reaches the driver."""
    size = len(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = phrase_bits(batch.column(0), size)
            yield pa.RecordBatch.from_arrays([pa.array(at >> 6), pa.array(np.uint64(1) << (at & 63).astype(np.uint64)).view(pa.int64())], ["at", "bits"])

    found = phrases.select("phrase").mapInArrow(run, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = bits.copy()
    bits[found["at"].to_numpy()] |= found["bits"].to_numpy().view(np.uint64)
    return bits


def _n_words() -> F.Column:
    words = F.substring_index(F.col("phrase").cast("string"), "\n", -1)
    return F.when(words == "", 0).otherwise(F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) + 1)


def frequent_phrases(docs: DataFrame, text: str = "text", language: str = "lang", max_words: int = 3, min_count: int = 10) -> DataFrame:
    """``lang, phrase, n_words, n``: every phrase of up to ``max_words`` words that occurs ``min_count`` times in a language.

    Counts are exact and cover every place in every text, overlaps included.
    The phrase without words (``n_words`` 0) counts all words of a language.
    A-Z count as a-z; a null language is ``und``, a null text is empty.
    """
    rows = docs.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"), F.coalesce(F.col(language).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("language"))
    context = docs.sparkSession.sparkContext
    least = max(1, min(SAMPLE_COUNT, min_count))
    sample = _counted(rows.sample(SAMPLE_SHARE, seed=1), max_words - 1, everything=True).where(F.col("n") >= least) if max_words > 1 else None
    bits = np.zeros(1 << MAP_BITS - 6, np.uint64)
    if sample is not None:
        bits = _with_bits(sample, bits)
    passes, before = [], None
    while True:
        proposed = context.broadcast(bits)
        counted = _counted(rows, max_words, proposed, before).withColumn("n_words", _n_words())
        counted = cut_lineage(counted.where((F.col("n") >= min_count) | (F.col("n_words") == 0)))
        passes.append(counted)
        grown = _with_bits(counted.where((F.col("n_words") > 0) & (F.col("n_words") < max_words)), bits)
        if (grown == bits).all():
            break
        bits, before = grown, proposed
    found = passes[0]
    for more in passes[1:]:
        found = found.unionByName(more)
    found = found.withColumn("key", F.col("phrase").cast("string")).withColumn("words", F.substring_index("key", "\n", -1))
    return found.select(F.expr("left(key, length(key) - length(words) - 1)").alias("lang"), F.col("words").alias("phrase"), "n_words", "n")


def mine_collocations(
    docs: DataFrame, text: str = "text", language: str = "lang", max_words: int = 3, min_count: int = 10, top: int = 2000, inside_percent: int = 50
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the phrases of each language whose parts meet most often.

    A phrase of 2 to ``max_words`` words that occurs ``a`` times is cut in two
    at every place; with ``l`` and ``r`` the counts of the parts, the cut
    scores ``floor(1000000 * a * a / (l * r))``, and the lowest score counts
    (ties: the first cut). Phrases that occur at least ``inside_percent``
    percent of the time inside one longer frequent phrase are dropped. The
    ``top`` phrases by score, count and phrase (in byte order) remain; ``n`` is
    the number of words of the language.

    Texts end phrases at ``.,;:!?`` and line breaks. Repeated rows count each
    time; an empty table, or one without frequent phrases, gives no rows.
    """
    counts = cut_lineage(frequent_phrases(docs, text, language, max_words, min_count))
    phrases = counts.where("n_words >= 2").select("lang", "phrase", "n_words", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    parts = counts.where("n_words >= 1").select("lang", "phrase", "n")
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, n_words - 1)")))
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("first"), F.expr("array_join(slice(words, k + 1, n_words), ' ')").alias("rest"))
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    wide = "cast({0} as decimal(15, 0))"
    score = F.expr(f"(1000000 * {wide.format('a')} * {wide.format('a')}) div ({wide.format('l')} * {wide.format('r')})")
    scored = cuts.select("lang", "phrase", "a", F.struct(score.alias("score"), "k", "l", "r").alias("cut"))
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut"))

    spans = F.expr("flatten(transform(sequence(2, n_words - 1), m -> transform(sequence(1, n_words - m + 1), i -> array_join(slice(words, i, m), ' '))))")
    inner = phrases.where("n_words > 2").select("lang", F.explode(spans).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = scored.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * inside_percent))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    total = counts.where("n_words = 0").select("lang", "n")
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
