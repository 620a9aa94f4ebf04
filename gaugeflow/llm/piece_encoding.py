"""SentencePiece encoding that keeps the place of every piece in the original text.

A model normalises text before it looks for pieces: at each position the
longest prefix found in its compiled character map is replaced. Here that step
records which original bytes every normalised byte came from, so each piece can
be projected back. Pieces themselves come from the sentencepiece library, word
by word where the model's pieces never cross a word's start, so a word that
returns is looked up.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from gaugeflow.llm.arrow_rows import record_batch, text_slices

_SPACE = "▁"  # how pieces write a space
#: Words a task remembers.
_WORDS = 200_000
#: A word with the spaces before it; the last one also takes those behind it.
_WORD = re.compile(r" *[^ ]+(?: +\Z)?")


class CharacterMap:
    """A compiled character map: a double-array trie of prefixes over a table of replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = array("I", compiled[4 : 4 + size]) if compiled else array("I")
        self.replacements = compiled[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of ``data`` from ``at``."""
        units, found, node = self.units, None, 0
        node ^= self._children(units[0])
        for i in range(at, len(data)):
            node ^= data[i]
            unit = units[node]
            if unit & 0x800000FF != data[i]:
                break
            node ^= self._children(unit)
            if unit >> 8 & 1:  # a prefix ends here, its value is the first child
                found = i + 1 - at, units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.replacements[found[1] : self.replacements.index(0, found[1])]

    @staticmethod
    def _children(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)


class PieceModel:
    """A SentencePiece model with its normalisation laid open."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.trims, self.leads = spec.remove_extra_whitespaces, spec.add_dummy_prefix
        spec.precompiled_charsmap, spec.remove_extra_whitespaces = b"", False
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        kinds = type(proto.pieces[0])
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)
        self.byte = np.array([p.type == kinds.BYTE for p in proto.pieces])
        texts = [p.piece.replace(_SPACE, " ") for p in proto.pieces]
        self.size = np.where(self.byte, 1, [len(t.encode()) for t in texts]).astype(np.int32)
        user = any(p.type == kinds.USER_DEFINED for p in proto.pieces)
        suffix = proto.trainer_spec.treat_whitespace_as_suffix
        self.by_word = self.leads and spec.escape_whitespaces and not user and not suffix and not any(" " in t.lstrip(" ") for t in texts)
        self.known: dict[str, bytes] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray | None]:
        """The normalised text and, for each of its bytes and its end, the original byte it starts at.

        ``None`` stands for the identity. The leading space that a model may
        add is left to the encoder.
        """
        if not self.map.units and not self.trims:
            return text, None
        data, at, out, source = text.encode(), 0, bytearray(), []
        while at < len(data):
            found = self.map.longest(data, at) if self.map.units else None
            if found is None:  # one character stays as it is
                lead = data[at]
                length = 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                found = length, data[at : at + length]
            length, new = found
            if self.trims:  # no space at the start or behind another one
                while new.startswith(b" ") and (not out or out.endswith(b" ")):
                    new = new[1:]
            out += new
            source += [at] * len(new)
            at += length
        end = len(data)
        while self.trims and out.endswith(b" "):
            out.pop()
            end = source.pop()
        return out.decode(), np.array([*source, end], np.int32)

    def _learn(self, words: set[str]) -> None:
        fresh = [w for w in words if w not in self.known]
        for word, ids in zip(fresh, self.pieces.encode(fresh, num_threads=1), strict=True):
            self.known[word] = array("i", ids).tobytes()

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Piece ids of each text, and where each piece ends in its original bytes."""
        if len(self.known) > _WORDS:
            self.known.clear()
        normal = [self.normalise(t) for t in texts]
        split = []
        for text, _ in normal:
            if not self.by_word or _SPACE in text or not text.strip(" "):
                split.append([text] if text else [])
            elif "  " in text or text[0] == " " or text[-1] == " ":
                words = _WORD.findall(text)
                split.append([words[0], *[w[1:] for w in words[1:]]])
            else:
                split.append(text.split(" "))
        self._learn(set().union(*split))
        ids, ends = [], []
        for words, (text, source) in zip(split, normal, strict=True):
            row = np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)
            if _SPACE in text or (row == self.unknown).any() or not self.leads:
                end = self._surfaces(text, row)
            else:
                end = np.maximum(np.cumsum(self.size[row], dtype=np.int32) - 1, 0)  # the first space was added
            ids.append(row)
            ends.append(end if source is None else source[end])
        return ids, ends

    def _surfaces(self, text: str, ids: np.ndarray) -> np.ndarray:
        """Piece ends from the library's own account, where sizes do not follow from the ids."""
        pieces = self.pieces.encode(text, return_type="proto").pieces
        size = np.array([len(p.surface.encode()) for p in pieces], np.int32)
        return np.cumsum(np.where(self.byte[ids], 1, size), dtype=np.int32)


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    return PieceModel(model)


def encode_pieces(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``<key>, ids, ends`` of every document's whole text.

    ``ids`` are the model's piece ids, without begin or end marks; ``ends``
    holds the byte of the original UTF-8 text behind each piece, so piece *i*
    covers the bytes from ``ends[i - 1]`` (or 0) to ``ends[i]``. ``model`` is
    the content of a model file. Null and empty texts have no pieces.
    """
    lists = pa.list_(pa.int32())
    schema = pa.schema([("key", pa.int64()), ("ids", lists), ("ends", lists)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_model(model)
        for batch in text_slices(batches, 1):
            ids, ends = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
            offsets = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            yield record_batch(
                schema, batch.column(0), *[pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x).astype(np.int32))) for x in (ids, ends)]
            )

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "key long, ids array<int>, ends array<int>").withColumnRenamed("key", key)


def decode_pieces(encoded: DataFrame, model: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Append the text that the library's own decoder makes of each row's piece ids."""
    place = encoded.columns.index(ids)
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in encoded.schema.fields)}, `{decoded}` string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = piece_model(model).pieces.decode
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                texts = [decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in rows.column(place)]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], names=[*rows.schema.names, decoded])

    return encoded.mapInArrow(run, schema)
