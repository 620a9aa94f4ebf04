"""Pack tokenised documents into fixed windows with a controlled source mixture.

Every source is a queue of documents. Deficit round-robin serves them: each
window credits a source with its target share of the window's tokens, a
document leaves its queue in the first window in which the source's credit
covers it, and credit that is left over stays for the next window. Served
documents form one stream that is cut at every window length, so all windows
but the last are full and no token is lost.

The credit a source has by window *w* is *w* times its quantum, and what it has
spent is the running total of its queue. The serving window of a document thus
follows from a prefix sum, which Spark computes over all partitions at once;
deficits carry over windows and partitions without any task waiting for another.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm.arrow_rows import record_batch, text_slices
from gaugeflow.workspace import cut_lineage

WINDOW_TOKENS = 2048
#: Where byte-level BPE may not merge: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


@lru_cache(maxsize=2)
def byte_bpe(ranks: bytes) -> tiktoken.Encoding:
    """A byte-level BPE encoder from the content of a ``.tiktoken`` rank file."""
    merges = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def tokenize(docs: DataFrame, key: str, text: str, source: str, ranks: bytes, end_id: int) -> DataFrame:
    """``key, source, n, ids`` of every document: its token ids as little-endian 16-bit
    (32-bit for larger vocabularies) integers, ``end_id`` last. Null text counts as empty;
    strings that look like special tokens are ordinary text."""
    wide = max(len(ranks.splitlines()), end_id) >= 1 << 16
    schema = pa.schema([("key", pa.int64()), ("source", pa.string()), ("n", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe(ranks).encode_ordinary
        for batch in text_slices(batches, 2):
            rows = []
            for text in batch.column(2):
                ids = encode(text.as_py() or "")
                ids.append(end_id)
                rows.append(np.array(ids, "<u4" if wide else "<u2"))
            yield record_batch(schema, batch.column(0), batch.column(1), [len(r) for r in rows], [r.tobytes() for r in rows])

    columns = [F.col(key).cast("long").alias("key"), F.col(source).cast("string").alias("source"), F.col(text).cast("string").alias("text")]
    return docs.select(*columns).mapInArrow(run, "key long, source string, n long, ids binary")


def stream_offsets(queued: DataFrame, window: int, shares: Mapping[str, float] | None = None) -> DataFrame:
    """``row, at``: where each document starts in the stream that the round-robin serves.

    ``queued`` has ``row`` (unique; a high part of few thousand values, the
    partition, and a number in it), ``source`` and ``n`` tokens. Without
    ``shares`` the targets are the sources' parts of all tokens. Sources
    without a positive share follow after all others, mixed by their tokens.
    """
    rows = queued.select("row", F.xxhash64("source").alias("queue"), "source", F.shiftright("row", 33).alias("part"), "n")
    parts = rows.groupBy("queue", "part").agg(F.first("source").alias("source"), F.sum("n").alias("tokens"))
    own = Window.partitionBy("queue")
    before = F.sum("tokens").over(own.orderBy("part")) - F.col("tokens")
    parts = parts.select("queue", "part", "source", before.alias("before"), F.sum("tokens").over(own).alias("share"))
    wanted = {source: float(share) for source, share in (shares or {}).items() if share > 0}
    given = F.create_map(*[F.lit(x) for pair in wanted.items() for x in pair]).cast("map<string,double>")
    given = F.try_element_at(given, "source")
    parts = parts.withColumn("late", F.lit(shares is not None) & given.isNull()).withColumn("share", F.coalesce(given, "share"))
    queues = parts.groupBy("queue").agg(F.first("late").alias("late"), F.first("share").alias("share"))
    whole = F.broadcast(queues.groupBy("late").agg(F.sum("share").alias("whole")))  # at most two rows
    parts = parts.join(whole, "late").select("queue", "part", "late", "before", (F.col("share") / F.col("whole") * window).alias("quantum"))
    spent = F.sum("n").over(Window.partitionBy("queue", "part").orderBy("row"))
    rows = rows.withColumn("spent", spent).join(parts, ["queue", "part"])
    rows = rows.withColumn("turn", F.ceil((F.col("before") + F.col("spent")) / F.col("quantum")))
    # Ranges of the serving order with about as many documents each, however unequal the shares. Stored, because
    # a range that is drawn again would have other borders.
    order = ["late", "turn", "queue", "row"]
    rows = cut_lineage(rows.select("n", *order).repartitionByRange(*order).withColumn("span", F.spark_partition_id()))
    spans = rows.groupBy("span").agg(F.sum("n").alias("tokens"))
    spans = spans.select("span", (F.sum("tokens").over(Window.orderBy("span")) - F.col("tokens")).alias("ahead"))
    within = F.sum("n").over(Window.partitionBy("span").orderBy(*order)) - F.col("n")
    return rows.withColumn("within", within).join(spans, "span").select("row", (F.col("ahead") + F.col("within")).alias("at"))


def pack_documents(
    docs: DataFrame,
    ranks: bytes,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    window: int = WINDOW_TOKENS,
    end_id: int = 1,
    shares: Mapping[str, float] | None = None,
) -> DataFrame:
    """Pack every document into windows of ``window`` tokens by deficit round-robin.

    Returns one row per piece: ``<key>, start, length, doc_tokens`` (the piece
    within its document), ``sequence_id, offset`` (its place) and ``ids``, its
    tokens as little-endian unsigned 32-bit integers. Each token, ``end_id``
    after every document included, lies in one piece. ``shares`` gives target
    weights by source; a source it lacks is served last. Null sources form a
    queue of their own; repeated rows are packed as often as they come.
    """
    wide = "<u2" if max(len(ranks.splitlines()), end_id) < 1 << 16 else "<u4"
    # Numbered and stored once: the layout and the cutting below must see the same rows.
    tokens = tokenize(docs, key, text, source, ranks, end_id).withColumn("row", F.monotonically_increasing_id())
    tokens = cut_lineage(tokens)
    placed = stream_offsets(tokens.select("row", "source", "n"), window, shares)
    names = ("key", "start", "length", "doc_tokens", "sequence_id", "offset")
    schema = pa.schema([(c, pa.int64()) for c in names] + [("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 3):
            keys, at, size = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1, 2))
            first, last = at // window, (at + size - 1) // window
            pieces = last - first + 1
            row = np.repeat(np.arange(len(at)), pieces)
            sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = np.maximum(sequence * window, at[row])
            end = np.minimum((sequence + 1) * window, (at + size)[row])
            ids = [np.frombuffer(x.as_buffer(), wide).astype("<u4") for x in batch.column(3)]
            cuts = zip(row.tolist(), (start - at[row]).tolist(), (end - at[row]).tolist(), strict=True)
            owners = batch.column(0).take(pa.array(row)) if batch.column(0).null_count else keys[row]
            yield record_batch(
                schema, owners, start - at[row], end - start, size[row], sequence, start - sequence * window,
                [ids[r][a:b].tobytes() for r, a, b in cuts],
            )

    rows = tokens.join(placed, "row").select("key", "at", "n", "ids")
    out = rows.mapInArrow(cut, ", ".join(f"{c} long" for c in names) + ", ids binary")
    return out.withColumnRenamed("key", key)
