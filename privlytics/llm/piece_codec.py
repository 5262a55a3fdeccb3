"""SentencePiece encoding that keeps each piece's place in the source text.

A text is normalised the way the model asks: at every position the longest rule
of its compiled character map applies, spaces become the visible space mark,
and every normalised byte remembers the source byte it came from.  The library
cuts the text into pieces; their lengths, laid over that record, give the byte
span of each piece in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_format

from privlytics.llm.batches import list_array, slices

SPACE_MARK = "▁".encode()
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6


class CharacterMap:
    """The compiled character map of a model: a double-array trie over UTF-8 bytes
    whose leaves point at NUL-terminated replacements."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little")
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if blob else []
        self.replacements = blob[4 + size:]

    @staticmethod
    def _jump(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def longest(self, data: bytes, start: int) -> tuple[bytes, int] | None:
        """Replacement and source length of the longest rule matching at ``start``."""
        units, found = self.units, None
        node = self._jump(units[0])
        for at in range(start, len(data)):
            node ^= data[at]
            if node >= len(units) or units[node] & 0x800000FF != data[at]:
                break
            leaf = units[node] >> 8 & 1
            node ^= self._jump(units[node])
            if leaf:
                found = (units[node] & 0x7FFFFFFF, at + 1 - start)
        if found is None:
            return None
        return self.replacements[found[0]:self.replacements.index(0, found[0])], found[1]

    def apply(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Replaced bytes, and for each the source offset of its own byte or of the rule that made it."""
        if not self.units:
            return np.frombuffer(data, np.uint8), np.arange(len(data))
        out, sources, at = bytearray(), [], 0
        while at < len(data):
            rule = self.longest(data, at)
            text, length = rule or (data[at:at + 1], 1)
            out += text
            sources += [at] * len(text)
            at += length
            while not rule and at < len(data) and data[at] & 0xC0 == 0x80:  # the rest of an unchanged character
                out.append(data[at])
                sources.append(at)
                at += 1
        return np.frombuffer(bytes(out), np.uint8), np.array(sources, np.int64)


class PieceCodec:
    """Encoder and decoder for one serialized SentencePiece model."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = model_format.ModelProto()
        proto.ParseFromString(model)
        if any(p.type == USER_DEFINED for p in proto.pieces):
            raise ValueError("models with user-defined symbols are not supported")
        spec = self.spec = proto.normalizer_spec
        self.suffix_mark = proto.trainer_spec.treat_whitespace_as_suffix
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.end_id = self.library.eos_id()
        self.unknown_id = self.library.unk_id()
        self.byte_lengths = np.array([1 if p.type == BYTE else len(p.piece.encode()) for p in proto.pieces], np.int64)
        self.only_marks_spaces = (
            not self.map.units and proto.trainer_spec.byte_fallback and spec.add_dummy_prefix
            and spec.escape_whitespaces and not spec.remove_extra_whitespaces and not self.suffix_mark
        )
        mark = SPACE_MARK.decode()
        self.source_lengths = np.array(
            [1 if p.type == BYTE else len(p.piece.replace(mark, " ").encode()) for p in proto.pieces], np.int64)

    def ids(self, text: str) -> np.ndarray:
        """Piece ids of ``text``, exactly as the library returns them, without an end id."""
        return np.array(self.library.encode(text), np.int32)

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """Normalised text and the source byte offset of each of its bytes, ending with the source length."""
        data = text.encode()
        mapped, source = self.map.apply(data)
        space, end = mapped == 0x20, len(data)
        if self.spec.remove_extra_whitespaces:
            keep = ~(space & np.append(True, space[:-1])) if len(space) else space
            mapped, source, space = mapped[keep], source[keep], space[keep]
            if len(space) and space[-1]:
                mapped, end, source, space = mapped[:-1], source[-1], source[:-1], space[:-1]
        if len(mapped) and self.spec.add_dummy_prefix:
            at = len(mapped) if self.suffix_mark else 0
            mapped, space = np.insert(mapped, at, 0x20), np.insert(space, at, True)
            source = np.insert(source, at, end if at else source[0])
        if self.spec.escape_whitespaces:
            width = np.where(space, len(SPACE_MARK), 1)
            first = np.cumsum(width) - width
            mapped, source = np.repeat(mapped, width), np.repeat(source, width)
            for i, byte in enumerate(SPACE_MARK):
                mapped[first[space] + i] = byte
        return mapped.tobytes(), np.append(source, end)

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Source byte offsets where each piece starts and ends.

        Pieces that share one replaced character or rule have empty spans before
        its last piece, which gets the whole of it.
        """
        if self.only_marks_spaces and "▁" not in text:  # every piece covers its own bytes, less the mark put before the text
            ends = np.cumsum(self.source_lengths[ids]) - 1
            return np.append(0, ends[:-1])[:len(ids)].astype(np.int32), ends.astype(np.int32)
        lengths = self.byte_lengths[ids]
        if (ids == self.unknown_id).any():
            lengths = np.array([len(p.encode()) for p in self.library.encode(text, out_type=str)], np.int64)
        source = self.normalise(text)[1]
        ends = np.cumsum(lengths)
        if len(ids) and ends[-1] != len(source) - 1:
            raise ValueError("pieces do not cover the normalised text")
        return source[ends - lengths].astype(np.int32), source[ends].astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                  add_end: bool = True, decode: bool = False) -> DataFrame:
    """Encode every whole text with a serialized SentencePiece model.

    Returns ``id_col``, ``ids`` (piece ids, the end id last if ``add_end``),
    ``starts`` and ``ends`` (byte offsets of each piece in the UTF-8 source text,
    both the text's length for the end id), and with ``decode`` also ``decoded``,
    the text that the ids give back.  A null text counts as empty: it has no
    pieces but the end id.  Repeated rows are encoded each, an empty table gives
    an empty result, and other columns are ignored.  Nothing is shuffled.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, ids array<int>, starts array<int>, ends array<int>" + ", decoded string" * decode

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in (part for whole in batches for part in slices(whole, "text", 1 << 20)):
            ids, starts, ends, decoded = [], [], [], []
            for text in batch.column("text").to_pylist():
                text = text or ""
                own = codec.ids(text)
                first, last = codec.spans(text, own)
                if add_end:
                    size = np.int32(len(text.encode()))
                    own, first, last = np.append(own, np.int32(codec.end_id)), np.append(first, size), np.append(last, size)
                ids.append(own)
                starts.append(first)
                ends.append(last)
                if decode:
                    decoded.append(codec.decode(own))
            columns = [batch.column("id"), *(list_array(x, pa.int32()) for x in (ids, starts, ends))]
            names = [id_col, "ids", "starts", "ends"]
            if decode:
                columns.append(pa.array(decoded, pa.string()))
                names.append("decoded")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(encode, schema)
