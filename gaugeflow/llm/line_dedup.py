"""Remove lines that repeat, exactly or nearly, across documents.

Equal lines of any length meet by their hash; only blank lines, which shape a
text, may repeat. Near copies are searched among longer lines: two are near
copies when at most ``max_edits`` single-character edits turn one into the
other. The join that finds them splits every line into
``max_edits + 1`` segments: an edit touches one segment at most, so a near
copy still holds one of them unchanged, at a position that both lengths
bound. Each line is therefore indexed by its segments and probes the indexes
of its own and of slightly smaller lengths with the few substrings that could
be such a segment. What meets is screened by length and by letter parities
(an edit flips two of them at most) and verified by banded bit-parallel edit
distance.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gaugeflow.llm.arrow_rows import record_batch, text_slices
from gaugeflow.llm.components import connected_components
from gaugeflow.llm.group_links import linked_in_groups
from gaugeflow.llm.substring_hashes import SubstringHashes, mixed, shared_end, shared_start
from gaugeflow.workspace import checkpoint_folder, cut_lineage

#: Edits that near-identical lines may differ by.
MAX_EDITS = 2
#: Lines shorter than this, in characters, repeat only what they equal: few edits turn one short line into another.
MIN_CHARS = 20

_LENGTH_BITS = 31
#: Whether a code point is white space; the last entry stands for all higher ones.
_IS_SPACE = np.array([chr(c).isspace() for c in range(0x3002)])


class _Lines:
    """The lines of some texts as one array of code points, with hashes of any substring."""

    def __init__(self, texts: list[str | None]):
        joined = "\n".join(t or "" for t in texts) + "\n"
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        self.end = np.flatnonzero(codes == 10)
        self.start = np.concatenate(([0], self.end[:-1] + 1))
        self.length = self.end - self.start
        counts = [(t or "").count("\n") + 1 for t in texts]
        self.text = np.repeat(np.arange(len(texts)), counts)
        self.number = np.arange(len(self.end)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.codes = codes
        self.hashed = SubstringHashes(codes)

    def parity(self) -> np.ndarray:
        """Bits that tell which letters, in 32 classes, each line holds an odd number of times."""
        return np.bitwise_xor.reduceat(np.left_shift(np.uint64(1), mixed(self.codes) & np.uint64(31)), self.start)

    def blank(self) -> np.ndarray:
        """Whether each line is empty or only white space, which the line break behind it is too."""
        return np.logical_and.reduceat(_IS_SPACE[np.minimum(self.codes, len(_IS_SPACE) - 1)], self.start)


def _segment(length: np.ndarray, parts: int, i: int) -> tuple[np.ndarray, np.ndarray]:
    """First character and size of segment ``i`` of lines of ``length``, cut into even ``parts``."""
    short, longer = length // parts, length % parts
    from_longer = np.maximum(0, i - (parts - longer))
    return i * short + from_longer, short + (i >= parts - longer)


def numbered_rows(docs: DataFrame, key: str) -> DataFrame:
    """``row_no, row``: every row of ``docs`` under a number of its own.

    Keys that name one row each are the numbers. Otherwise the rows are
    numbered and stored in the checkpoint folder, so that all later reads see
    the same numbers; as compressed Parquet, since whole texts are kept.
    """
    spark, row = docs.sparkSession, F.struct(*[F.col(c) for c in docs.columns]).alias("row")
    number = F.col(key).cast("long")
    if docs.agg(F.count(F.lit(1)) == F.count_distinct(number)).first()[0]:
        return docs.select(number.alias("row_no"), row)
    path = f"{checkpoint_folder(spark)}/rows-{uuid.uuid4().hex}"
    rows = docs.select(F.monotonically_increasing_id().alias("row_no"), row)
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def line_ids(rows: DataFrame) -> DataFrame:
    """``doc, row_no, line_no, line`` of every line that is not blank, from ``doc, row_no, text``: its place and hash."""
    schema = pa.schema([("doc", pa.int64()), ("row_no", pa.int64()), ("line_no", pa.int32()), ("line", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 2):
            lines = _Lines(batch.column(2).to_pylist())
            kept = ~lines.blank()
            row = pa.array(lines.text[kept])
            ids = lines.hashed(lines.start, lines.end)[kept].view(np.int64)
            yield record_batch(schema, batch.column(0).take(row), batch.column(1).take(row), lines.number[kept].astype(np.int32), ids)

    return rows.select("doc", "row_no", "text").mapInArrow(run, "doc long, row_no long, line_no int, line long")


def segment_keys(docs: DataFrame, text: str, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``key, id, mark`` of every line's segments and of the substrings it probes with.

    ``id`` is the line's hash, ``mark`` packs its length and letter parities.
    """
    schema = pa.schema([("key", pa.int64()), ("id", pa.int64()), ("mark", pa.int64())])
    parts = max_edits + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 0):
            lines = _Lines(batch.column(0).to_pylist())
            ids = lines.hashed(lines.start, lines.end)
            at = np.unique(ids, return_index=True)[1]
            at = at[lines.length[at] >= max(min_chars, parts)]
            start, length = lines.start[at], lines.length[at]
            mark = (lines.parity()[at] << np.uint64(_LENGTH_BITS)) | length.astype(np.uint64)
            for less in range(max_edits + 1):  # lengths of the lines that are searched for
                target = length - less
                for i in range(parts):
                    first, size = _segment(target, parts, i)
                    # An unchanged segment is moved by the edits before it, and the edits behind it must make up the rest.
                    for move in range(max(-i, less - (max_edits - i)), min(i, less + (max_edits - i)) + 1):
                        a = start + first + move
                        fits = (first + move >= 0) & (first + move + size <= length) & (target >= max(min_chars, parts))
                        a, b = a[fits], (a + size)[fits]
                        place = target[fits].astype(np.uint64) * np.uint64(parts) + np.uint64(i)
                        key = mixed(lines.hashed(a, b) + mixed(place))
                        yield record_batch(schema, key.view(np.int64), ids[at][fits].view(np.int64), mark[fits].view(np.int64))

    rows = docs.select(F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "key long, id long, mark long")


def _may_match(mark: np.ndarray, other: np.ndarray, max_edits: int) -> np.ndarray:
    """False where lengths or letter parities rule out ``max_edits`` edits."""
    size = np.int64((1 << _LENGTH_BITS) - 1)
    close = np.abs((mark & size) - (other & size)) <= max_edits
    return close & (np.bitwise_count((mark ^ other).view(np.uint64) >> np.uint64(_LENGTH_BITS)) <= 2 * max_edits)


def _candidate_trees(max_edits: int):
    """Within each key, hang every line on one that it may match, tree by tree."""

    def find(keys: np.ndarray, ids: np.ndarray, marks: np.ndarray):
        edge = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
        starts, sizes = edge[:-1], np.diff(edge)
        two = starts[sizes == 2]
        two = two[_may_match(marks[two], marks[two + 1], max_edits)]
        found = [(np.concatenate((two, two + 1)), np.concatenate((two, two)), np.concatenate((two, two)))]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
            left = np.arange(start, start + size)
            while len(left):
                root, left = left[0], left[1:]
                grown, reach = [(root, root)], [root]
                while reach and len(left):
                    parent = reach.pop()
                    near = _may_match(marks[left], marks[parent], max_edits)
                    fresh, left = left[near], left[~near]
                    reach.extend(fresh)
                    grown.extend((x, parent) for x in fresh)
                if len(grown) > 1:
                    at, parents = np.array(grown).T
                    found.append((at, np.full(len(at), root), parents))
        at, tree, parent = (np.concatenate(x) for x in zip(*found, strict=True))
        return at, tree, parent

    return find


def within_edits(a: str, b: str, max_edits: int) -> bool:
    """Whether at most ``max_edits`` insertions, deletions or substitutions turn ``a`` into ``b``.

    What both share at either end is cut off; the rest is compared column by
    column, each column a bit vector of the band of ``2 * max_edits + 1``
    cells around the diagonal per number of edits.
    """
    if abs(len(a) - len(b)) > max_edits:
        return False
    start = shared_start(a, b)
    a, b = a[start:], b[start:]
    end = shared_end(a, b)
    a, b = a[: len(a) - end], b[: len(b) - end]
    # reached[e] has bit k set if e edits turn the first i characters of a into the first i + k - max_edits of b.
    width = (1 << (2 * max_edits + 1)) - 1
    reached = [((1 << (e + 1)) - 1) << max_edits for e in range(max_edits + 1)]
    for i, c in enumerate(a):
        equal = 0
        for k in range(2 * max_edits + 1):
            j = i + k - max_edits
            if 0 <= j < len(b) and b[j] == c:
                equal |= 1 << k
        before, reached = reached, []
        for e, was in enumerate(before):
            now = was & equal  # no edit
            if e:
                now |= before[e - 1]  # substitution
                now |= before[e - 1] >> 1  # deletion from a
                now |= reached[e - 1] << 1  # insertion from b
            reached.append(now & width)
        if not any(reached):
            return False
    return bool(reached[max_edits] >> (len(b) - len(a) + max_edits) & 1)


def _contents(docs: DataFrame, text: str, min_chars: int) -> DataFrame:
    """``id, content`` of every line of at least ``min_chars``; a line that repeats comes once or more."""
    schema = pa.schema([("id", pa.int64()), ("content", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 0):
            texts = batch.column(0).to_pylist()
            lines = _Lines(texts)
            ids, at = np.unique(lines.hashed(lines.start, lines.end), return_index=True)
            split = [line for t in texts for line in (t or "").split("\n")]
            keep = lines.length[at] >= min_chars
            yield record_batch(schema, ids[keep].view(np.int64), [split[i] for i in at[keep]])

    return docs.select(F.col(text).cast("string").alias("text")).mapInArrow(run, "id long, content string")


def _verified(max_edits: int):
    """Link the lines of each candidate tree that are near copies; every line hangs on one other at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
        for batch in batches:
            links: list[tuple[int, int]] = []
            for lines in batch.column(0):
                rows = lines.values
                ids = rows.field(0).to_numpy()
                marks = rows.field(1).to_numpy()
                texts = rows.field(2).to_pylist()
                left = np.arange(len(ids))
                while len(left) > 1:
                    reach, left = [left[0]], left[1:]
                    while reach and len(left):
                        at = reach.pop()
                        near = _may_match(marks[left], marks[at], max_edits)
                        near[near] = [within_edits(texts[at], texts[i], max_edits) for i in left[near]]
                        reach.extend(left[near])
                        links.extend((ids[i], ids[at]) for i in left[near])
                        left = left[~near]
            yield record_batch(schema, [a for a, _ in links], [b for _, b in links])

    return run


def near_line_components(
    docs: DataFrame, text: str, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """``line, component``: hashes of different lines that a chain of near copies joins."""
    trees = linked_in_groups(segment_keys(docs, text, max_edits, min_chars), _candidate_trees(max_edits))
    # Similar lines share several keys, which mostly give the same tree: it is verified once.
    digest = [F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("lines")]
    single = trees.groupBy("key", "tree").agg(*digest).groupBy("tree", "n", "lines").agg(F.min("key").alias("key"))
    members = cut_lineage(trees.join(single, ["key", "tree"], "left_semi").select("key", "tree", "id", "mark"))
    texts = _contents(docs, text, min_chars).join(members.select("id").distinct(), "id", "left_semi")
    texts = texts.groupBy("id").agg(F.first("content").alias("content"))
    grouped = members.join(texts, "id").groupBy("key", "tree").agg(F.collect_list(F.struct("id", "mark", "content")).alias("lines"))
    links = grouped.select("lines").mapInArrow(_verified(max_edits), "a long, b long")
    return connected_components(links, "a", "b").withColumnRenamed("node", "line")


def repeated_lines(rows: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``row_no, line_nos``: the lines of each row of ``doc, row_no, text`` that repeat an earlier one.

    Of every set of equal or nearly equal lines the first stays, by document
    key (null first), row and line number. Lines under ``min_chars`` must be
    equal; blank ones never count.
    """
    lines = cut_lineage(line_ids(rows))  # read by the counts and by the result
    near = near_line_components(rows, "text", max_edits, min_chars)
    place = F.struct("doc", "row_no", "line_no")
    seen = lines.groupBy("line").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).join(near, "line", "left")
    seen = seen.where((F.col("n") > 1) | F.col("component").isNotNull())
    seen = cut_lineage(seen.select("line", F.coalesce("component", "line").alias("component"), "first"))
    heads = seen.groupBy("component").agg(F.min("first").alias("head"))
    copied = seen.join(heads, "component").select("line", "head")
    late = lines.join(copied, "line").where(~F.col("head").eqNullSafe(place))
    return late.groupBy("row_no").agg(F.collect_list("line_no").alias("line_nos"))


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, line_nos: pd.Series) -> pd.Series:
    def cut(text: str | None, numbers: np.ndarray | None) -> str | None:
        if text is None:
            return None
        lines = text.split("\n")
        kept = np.ones(len(lines), bool)
        kept[numbers] = False
        return "\n".join(compress(lines, kept.tolist()))

    return pd.Series([cut(t, n) for t, n in zip(texts, line_nos, strict=True)], dtype=object)


def drop_repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """``docs`` with every line removed that repeats an earlier one, exactly or nearly.

    All rows and columns stay, in their types; a document that only repeats
    others keeps at most blank lines, null texts stay null. Lines are cut at ``\\n``.
    Rows that share a key, or have none, are documents of their own.
    """
    rows = numbered_rows(docs, key)
    texts = rows.select(F.col(f"row.{key}").cast("long").alias("doc"), "row_no", F.col(f"row.{text}").cast("string").alias("text"))
    joined = rows.join(repeated_lines(texts, max_edits, min_chars), "row_no", "left")
    touched = F.when(F.col("line_nos").isNotNull(), F.col(f"row.{text}").cast("string"))  # other texts stay in the JVM
    cleaned = F.when(F.col("line_nos").isNull(), F.col(f"row.{text}")).otherwise(_without_lines(touched, F.col("line_nos")))
    return joined.select(*[cleaned.alias(c) if c == text else F.col(f"row.{c}").alias(c) for c in docs.columns])
