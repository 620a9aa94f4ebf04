"""Find stretches of words that repeat with a period, such as looping text.

A run is a longest possible stretch in which words one period apart are equal
and which holds at least two periods. The search uses an enhanced suffix
array over the words: sorted suffixes, their inverse, and the lengths of the
starts that neighbours share. Two suffixes *d* words apart that share exactly
*d* words begin a square (one period twice) that cannot shift to the right.
Every run holds exactly one such square per multiple of its period.

They are found interval by interval: each border between neighbours with a
shared start of *d* words splits an interval of suffixes in two; for every
suffix of the smaller side, the inverse array tells whether the suffix *d*
words further, or before, lies on the other side. Squares then rotate to the
left as far as the words allow, which gives the runs. No tree is built.

Texts are searched many at a time: a word of one text never equals one of
another, so their suffixes stay apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.arrow_rows import text_slices
from gaugeflow.llm.word_arrays import all_but, split_words, text_bytes

WHITE_SPACE = b" \t\n\v\f\r"
_BLOCK = 1 << 20


def sorted_suffixes(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in order, and their ranks by their first 1, 2, 4, ... words, up to the last, in which all differ.

    Each suffix stops at ``ends``. Only suffixes that still share a rank are sorted again.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    heads = np.ones(n + 1, bool)
    heads[1:n] = words[order[1:]] != words[order[:-1]]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(heads[:n], np.arange(n), 0))
    ranks, step = [rank], 1
    while True:
        tied = np.flatnonzero(~(heads[:n] & heads[1:]))
        if not len(tied):
            return order, ranks
        at = order[tied]
        after = at + step
        second = np.where(after < ends[at], rank[np.minimum(after, n - 1)] + 1, 0)
        key = rank[at] * (n + 1) + second
        sort = np.argsort(key, kind="stable")
        at, key = at[sort], key[sort]
        fresh = np.ones(len(key), bool)
        fresh[1:] = key[1:] != key[:-1]
        order[tied] = at
        heads[tied] = fresh
        rank = rank.copy()
        rank[at] = tied[np.maximum.accumulate(np.where(fresh, np.arange(len(tied)), 0))]
        ranks.append(rank)
        step *= 2


def shared_starts(order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """How many words each suffix shares with the one before it in ``order``; 0 for the first."""
    shared = np.zeros(len(order), np.int64)
    border = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]]) + 1
    a, b, n = order[border - 1], order[border], len(order)
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.maximum(a, b) < n
        same = inside & (ranks[level][np.minimum(a, n - 1)] == ranks[level][np.minimum(b, n - 1)])
        a, b = a + (same << level), b + (same << level)
    shared[border] = b - order[border]
    return shared


def _sides(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every border with a shared start, its place and how far the suffixes on either side share as much."""
    border, n = np.flatnonzero(shared), len(shared)
    least = [shared]  # the least value of 1, 2, 4, ... places up to each one
    while least[-1].any() and 1 << len(least) <= n:
        last, half = least[-1], 1 << (len(least) - 1)
        longer = np.zeros(n, np.int64)
        longer[half:] = np.minimum(last[half:], last[:-half])
        least.append(longer)
    depth, left, right = shared[border], np.zeros(len(border), np.int64), np.zeros(len(border), np.int64)
    for level in range(len(least) - 1, -1, -1):
        left += (least[level][border - 1 - left] >= depth) << level
        reach = border + right + (1 << level)
        right += ((reach < n) & (least[level][np.minimum(reach, n - 1)] > depth)) << level
    return border, left + 1, right + 1


def branching_squares(order: np.ndarray, rank: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that does not go on to the right."""
    n, found = len(order), [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    border, left, right = _sides(shared)
    depth, lesser = shared[border], np.minimum(left, right)
    first = np.where(left <= right, border - left, border)  # the smaller side
    low = np.where(left <= right, border, border - left)  # the other one
    high = np.where(left <= right, border + right, border)
    total = np.cumsum(lesser)
    cuts = np.searchsorted(total, np.arange(_BLOCK, total.max(initial=0), _BLOCK))
    cuts = np.unique([0, *cuts, len(border)])
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        node = np.repeat(np.arange(a, b), lesser[a:b])
        at = order[first[node] + np.arange(len(node)) - np.repeat(total[a:b] - lesser[a:b] - total[a] + lesser[a], lesser[a:b])]
        for other, start in ((at + depth[node], at), (at - depth[node], at - depth[node])):
            place = np.where((other >= 0) & (other < n), rank[np.clip(other, 0, n - 1)], -1)
            hit = (place >= low[node]) & (place < high[node])
            found.append((start[hit], depth[node][hit]))
    return np.concatenate([s for s, _ in found]), np.concatenate([d for _, d in found])


def _rotated(words: np.ndarray, start: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Move squares to the left while the word before equals the one a period later."""
    start, active, step = start.copy(), np.arange(len(start)), 8
    while len(active):
        step = max(1, min(step, _BLOCK // len(active)))
        at = start[active][:, None] - np.arange(1, step + 1)
        same = (at >= 0) & (words[np.maximum(at, 0)] == words[np.maximum(at, 0) + period[active][:, None]])
        whole = same.all(axis=1)
        start[active] -= np.where(whole, step, same.argmin(axis=1))
        active, step = active[whole], step * 2
    return start


def periodic_runs(words: np.ndarray, ends: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run of at least ``min_words`` words, by start, then period.

    ``words`` are the codes of the words of all texts, each text with codes of
    its own, and ``ends`` says for each word where its text ends.
    """
    order, ranks = sorted_suffixes(words, ends)
    start, period = branching_squares(order, ranks[-1], shared_starts(order, ranks))
    runs = []
    # All squares of one run end with it; the shortest one has its period, the others have multiples of that.
    by_end = np.lexsort((period, start + 2 * period))
    start, period = start[by_end], period[by_end]
    while len(start):
        end = start + 2 * period
        fresh = np.ones(len(end), bool)
        fresh[1:] = end[1:] != end[:-1]
        begin = _rotated(words, start[fresh], period[fresh])
        runs.append((begin, end[fresh] - begin, period[fresh]))
        own = np.cumsum(fresh) - 1
        left = ~fresh & ((period % period[fresh][own] != 0) | (start < begin[own]))
        start, period = start[left], period[left]
    if not runs:
        return start, start, start
    start, length, period = (np.concatenate(x) for x in zip(*runs, strict=True))
    long = np.flatnonzero(length >= min_words)
    long = long[np.lexsort((period[long], start[long]))]
    return start[long], length[long], period[long]


def find_periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 12) -> DataFrame:
    """``<key>, n_words, runs, collapsed`` for every row of ``docs``.

    ``runs`` lists ``start, length, period`` of every run of at least
    ``min_words`` words and two periods, in words from 0, by start and then
    period. ``collapsed`` is the text with one period left of each run: words
    that lie in any run behind its first period go, and the others are joined
    by single spaces.

    Words are what lies between ASCII white space, compared as they are. Null
    and blank texts have no words, no runs and an empty ``collapsed``; repeated
    rows and rows without a key are treated one by one, and an empty table
    gives an empty result.
    """
    run_type = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])
    kind = docs.select(F.col(key).alias("key")).schema["key"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_bytes = all_but(WHITE_SPACE)
        for batch in text_slices(batches, 1):
            codes, offsets = text_bytes(batch.column(1))
            words = split_words(codes, offsets, word_bytes)
            counts = np.bincount(words.rows, minlength=batch.num_rows)
            after = np.cumsum(counts)
            start, length, period = periodic_runs(words.rows * len(words.distinct) + words.ids, after[words.rows], min_words)
            row = words.rows[start]
            change = np.zeros(len(words.ids) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            keep, data, kept = np.cumsum(change[:-1]) == 0, codes.tobytes(), []
            looped = np.bincount(row, minlength=batch.num_rows) > 0
            for i in range(batch.num_rows):
                own = data[offsets[i] : offsets[i + 1]].split()
                kept.append(b" ".join(compress(own, keep[after[i] - counts[i] : after[i]].tolist()) if looped[i] else own))
            places = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=batch.num_rows)))).astype(np.int32)
            flat = pa.StructArray.from_arrays([pa.array(x) for x in (start - (after - counts)[row], length, period)], fields=list(run_type))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(places), flat), pa.array(kept, pa.binary()).cast(pa.string())],
                ["key", "n_words", "runs", "collapsed"],
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = f"key {kind.dataType.simpleString()}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)
