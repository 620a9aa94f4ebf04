"""Format conversations as training text with a loss mask, and read them back.

A turn becomes ``<|role|>``, a line break, its text and ``<|end|>``. A text
that contains ``<|`` itself gets a backslash in between, so no text can open or
close a turn; all other text stays as it is, and reading takes the backslash
out again.

The text of many conversations is assembled at once: the sizes of headers and
contents give every segment its offset in one preallocated buffer, and two
scatters copy all bytes there. That buffer is the result column.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.arrow_rows import record_batch, sliced

_END = b"<|end|>\n"
_TURN = re.compile(r"<\|([^|]*)\|>\n(.*?)<\|end\|>\n", re.DOTALL)
_ESCAPED = re.compile(r"<(\\*)\\\|")


def _bytes_of(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array without nulls, and the offset of each string in them."""
    offsets = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset : strings.offset + len(strings) + 1]
    data = strings.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def _place(out: np.ndarray, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> None:
    """Copy string *i* of ``data`` to ``out`` from ``starts[i]``."""
    out[np.arange(len(data)) + np.repeat(starts - offsets[:-1], np.diff(offsets))] = data


def _assembled(turns: pa.ListArray, loss_role: str) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Formatted text of each conversation and the byte ranges that count for the loss."""
    rows, counts = turns.flatten(), pc.list_value_length(turns).to_numpy(zero_copy_only=False)
    role = pc.fill_null(pc.struct_field(rows, [1]), "")
    text = pc.fill_null(pc.struct_field(rows, [2]), "")
    trained = pc.equal(role, loss_role).to_numpy(zero_copy_only=False)
    role = pc.replace_substring(pc.replace_substring(role, "%", "%25"), "|", "%7C")
    header, header_at = _bytes_of(pc.binary_join_element_wise("<|", role, "|>\n", ""))
    body, body_at = _bytes_of(pc.replace_substring_regex(text, r"<(\\*)\|", r"<\1\\|"))
    sizes = np.diff(header_at) + np.diff(body_at) + len(_END)
    start = np.concatenate(([0], np.cumsum(sizes)))
    out = np.empty(start[-1], np.uint8)
    body_start = start[:-1] + np.diff(header_at)
    body_end = body_start + np.diff(body_at)
    _place(out, header, header_at, start[:-1])
    _place(out, body, body_at, body_start)
    out[body_end[:, None] + np.arange(len(_END))] = np.frombuffer(_END, np.uint8)
    turn = np.concatenate(([0], np.cumsum(counts)))
    text_at = start[turn].astype(np.int32)
    formatted = pa.StringArray.from_buffers(len(turns), pa.py_buffer(text_at), pa.py_buffer(out))
    owner = text_at[np.repeat(np.arange(len(counts)), counts)]
    spans = np.concatenate(([0], np.cumsum(trained)))[turn].astype(np.int32)
    ranges = [pa.ListArray.from_arrays(pa.array(spans), pa.array((x - owner)[trained].astype(np.int32))) for x in (body_start, body_end)]
    return formatted, *ranges


def format_conversations(
    turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", loss_role: str = "assistant"
) -> DataFrame:
    """``<key>, formatted, loss_starts, loss_ends`` of every conversation.

    Turns stand in order of ``turn``, ties by role and text, nulls first;
    repeated rows repeat. The loss ranges are bytes of the formatted text in
    UTF-8 and cover the texts of ``loss_role`` alone. Null roles and texts
    count as empty. A conversation is one row of the result, so its turns come
    together in one task, as JVM rows that can spill.
    """
    lists = pa.list_(pa.int32())
    schema = pa.schema([("key", pa.int64()), ("formatted", pa.string()), ("loss_starts", lists), ("loss_ends", lists)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, batch.column(2).to_numpy(zero_copy_only=False)):
                yield record_batch(schema, part.column(0), *_assembled(part.column(1), loss_role))

    said = F.struct(F.col(turn).alias("turn"), F.col(role).cast("string").alias("role"), F.col(text).cast("string").alias("text"))
    rows = turns.select(F.col(key).cast("long").alias("key"), said.alias("said"))
    grouped = rows.groupBy("key").agg(
        F.sort_array(F.collect_list("said")).alias("turns"), F.sum(F.coalesce(F.octet_length("said.text"), F.lit(0)) + 32).alias("size")
    )
    out = grouped.mapInArrow(run, "key long, formatted string, loss_starts array<int>, loss_ends array<int>")
    return out.withColumnRenamed("key", key)


def read_conversation(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation, as they were before."""
    found = _TURN.findall(formatted)
    return [(role.replace("%7C", "|").replace("%25", "%"), unescaped(text)) for role, text in found]


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def read_conversations(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """``<key>, formatted, turns, loss_text``: what formatted conversations say.

    ``turns`` lists role and text; ``loss_text`` is all text under the loss
    ranges, in order, without escapes.
    """
    said = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    schema = pa.schema([("key", pa.int64()), ("formatted", pa.string()), ("turns", said), ("loss_text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, starts, ends = (batch.column(i).to_pylist() for i in (1, 2, 3))
            turns = [[{"role": r, "text": t} for r, t in read_conversation(x)] for x in texts]
            loss = []
            for text, first, last in zip(texts, starts, ends, strict=True):
                data = text.encode()
                loss.append("".join(unescaped(data[a:b].decode()) for a, b in zip(first, last, strict=True)))
            yield record_batch(schema, batch.column(0), batch.column(1), turns, loss)

    rows = formatted.select(F.col(key).alias("key"), "formatted", "loss_starts", "loss_ends")
    out = rows.mapInArrow(run, "key long, formatted string, turns array<struct<role: string, text: string>>, loss_text string")
    return out.withColumnRenamed("key", key)
