"""Token ids in compact binary files, in order of document ids.

Layout of a file, all numbers little-endian:

    8 bytes    b"TOKENS01"
    blocks     4096 ids each, the last one what is left:
               smallest id (uint32), width in bits (uint32), number of exceptions (uint32),
               every id less the smallest, its low ``width`` bits, packed from the lowest bit on,
               exceptions: places in the block (uint16 each), then the bits above ``width`` (uint32 each)
    index      start of each block (uint64), then id (int64) and token count (int64) of each document
    16 bytes   number of blocks, number of documents (uint64 each)

The width is the one that 95 of 100 ids of a block need; the few larger ones are
its exceptions.  A reader finds any document from the counts and the block starts.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from privlytics.llm.batches import slices
from privlytics.llm.byte_signs import byte_signs
from privlytics.llm.id_ranges import range_function, usual_ranges

MAGIC = b"TOKENS01"
BLOCK = 4096
COMMON_SHARE = 95
MAX_KNOWN = 800_000
# Signs that always are tokens of their own after a word, so that the word can be looked up without them.
TAIL = ".,!#$%&*|?:;"


def pack_block(ids: np.ndarray) -> bytes:
    """One block of the file format; see the module's description."""
    low = int(ids.min())
    rest = (ids - low).astype("<u4")
    width = int(np.percentile(rest, COMMON_SHARE, method="higher")).bit_length()
    high = rest >> np.uint32(width) if width < 32 else np.zeros_like(rest)
    places = np.flatnonzero(high)
    bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    return b"".join((
        np.array([low, width, len(places)], "<u4").tobytes(), np.packbits(bits.reshape(-1), bitorder="little").tobytes(),
        places.astype("<u2").tobytes(), high[places].astype("<u4").tobytes()))


def unpack_block(data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids of a block, as uint32."""
    low, width, exceptions = np.frombuffer(data, "<u4", 3).tolist()
    end = 12 + -(-n * width // 8)
    bits = np.zeros((n, 32), np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(data, np.uint8, end - 12, 12), count=n * width, bitorder="little").reshape(n, width)
    ids = np.packbits(bits, axis=1, bitorder="little").view("<u4").reshape(-1)
    places = np.frombuffer(data, "<u2", exceptions, end)
    ids[places] |= np.frombuffer(data, "<u4", exceptions, end + 2 * exceptions) << np.uint32(width)
    return ids + np.uint32(low)


class TokenFileWriter:
    """Writes one file; memory holds a block and the index, however many ids there are."""

    def __init__(self, out):
        self.out, self.at = out, len(MAGIC)
        out.write(MAGIC)
        self.starts: list[int] = []
        self.documents: list[tuple[int, int]] = []
        self.waiting, self.held = [], 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.documents.append((doc_id, len(ids)))
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= BLOCK:
            self._flush(self.held // BLOCK * BLOCK)

    def _flush(self, n: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0, np.uint32)
        for start in range(0, n, BLOCK):
            block = pack_block(ids[start:min(start + BLOCK, n)])
            self.starts.append(self.at)
            self.out.write(block)
            self.at += len(block)
        self.waiting, self.held = [ids[n:]], len(ids) - n

    def close(self) -> None:
        self._flush(self.held)
        self.out.write(np.array(self.starts, "<u8").tobytes())
        self.out.write(np.array(self.documents, "<i8").reshape(-1, 2).tobytes())
        self.out.write(np.array([len(self.starts), len(self.documents)], "<u8").tobytes())
        self.out.close()


def read_token_file(file: pa.NativeFile) -> Iterator[tuple[int, np.ndarray]]:
    """(document id, ids) of every document of a file, in order, one block in memory at a time."""
    size = file.size()
    if file.read_at(len(MAGIC), 0) != MAGIC:
        raise ValueError("not a token file")
    blocks, documents = np.frombuffer(file.read_at(16, size - 16), "<u8").tolist()
    index = size - 16 - 8 * blocks - 16 * documents
    starts = np.frombuffer(file.read_at(8 * blocks, index), "<u8").tolist() + [index]
    table = np.frombuffer(file.read_at(16 * documents, index + 8 * blocks), "<i8").reshape(-1, 2)
    left = int(table[:, 1].sum())
    block, ids = 0, np.empty(0, np.uint32)
    for doc_id, n in table.tolist():
        parts = [ids[:n]]
        ids, n = ids[n:], n - len(parts[0])
        while n:
            size = min(BLOCK, left)
            ids = unpack_block(file.read_at(starts[block + 1] - starts[block], starts[block]), size)
            block, left = block + 1, left - size
            parts.append(ids[:n])
            ids, n = ids[n:], n - len(parts[-1])
        yield doc_id, np.concatenate(parts)


class WordMerger:
    """The merges of a BPE model with word ends, applied to lower-case words of letters by a quicker library.

    That library merges bytes.  A NUL stands for the end of a word; it joins the last
    byte before all other merges, which gives the symbols that the model starts from.
    """

    def __init__(self, model: dict):
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        signs = byte_signs()
        ranks = {bytes([b]): b for b in range(256)}
        ids = [vocab.get(sign, 0) for sign, _ in sorted(signs.items(), key=lambda x: x[1])]

        def add(token: str) -> None:
            ends = token.endswith(suffix)
            data = bytes(signs[c] for c in token.removesuffix(suffix)) + b"\0" * ends
            if data not in ranks:
                ranks[data] = len(ids)
                ids.append(vocab[token])

        for sign in signs:
            add(sign + suffix)
        for merge in model["merges"]:
            add("".join(merge.split(" ") if isinstance(merge, str) else merge))
        self.ids_of = np.array(ids, "<u4")
        self.closing = np.zeros(len(ids), bool)
        self.closing[[rank for data, rank in ranks.items() if len(data) > 1 and data.endswith(b"\0")]] = True
        self.library = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian uint32."""
        if not words:
            return []
        merged = np.array(self.library.encode_ordinary("\0".join(words) + "\0"), np.int64)
        ends = (4 * (np.flatnonzero(self.closing[merged]) + 1)).tolist()
        data = self.ids_of[merged].tobytes()
        return [data[i:j] for i, j in zip([0, *ends], ends)]


class WordEncoder:
    """Encodes texts word by word with a tokenizer that never joins across white space.

    Words seen before are looked up; a known word in other case or before a
    closing sign needs no new encoding either, as both are split off by the
    tokenizer itself.  Added tokens inside a word keep their own ids, as in the library.
    """

    def __init__(self, definition: bytes):
        self.library = Tokenizer.from_str(definition.decode())
        self.known: dict[str, bytes] = {}
        self.letters = WordMerger(json.loads(definition)["model"])

    def _encode(self, words: list[str]) -> None:
        """Add words to the store: those of letters through the merger, the others through the library."""
        letters, others = [], []
        for word in words:  # the library composes letters and marks first
            (letters if word.isalpha() and (word.isascii() or is_normalized("NFC", word)) else others).append(word)
        self.known.update(zip(letters, self.letters.ids(letters)))
        for word, found in zip(others, self.library.encode_batch_fast(others, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()

    def ids(self, text: str) -> bytes:
        """Ids of the whole text as little-endian uint32."""
        known = self.known
        words = text.replace("\n", " ").split(" ")
        new = set(words).difference(known)
        if new:
            if len(known) + 2 * len(new) > MAX_KNOWN:
                known.clear()
                new = set(words)
            plain = {}
            for word in new:
                stem = word.rstrip(TAIL)
                if stem.isascii() or "Σ" not in stem and "İ" not in stem:  # their lower case depends on the library
                    plain[word] = (stem.lower(), word[len(stem):]) if stem.isalpha() else (word, "")
                else:
                    plain[word] = (word, "")
            parts = {x for pair in plain.values() for x in pair}
            self._encode([x for x in parts if x not in known])
            for word, (stem, tail) in plain.items():
                known[word] = known[stem] + known[tail] if tail else known[stem]
        return b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=2)
def _encoder(definition: bytes) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    return WordEncoder(definition)


def write_token_files(docs: DataFrame, tokenizer: bytes, folder: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", files: int | None = None) -> DataFrame:
    """Encode every whole text and write the ids to files below ``folder``, in ascending order of ids.

    ``tokenizer`` is the JSON definition of a tokenizer that drops white space;
    ``end_id`` is added after each document.  Returns the list of the files, which
    is stored beside them: ``file``, ``start`` (ids in all files before it),
    ``documents`` and ``tokens``.  A file that a lost or repeated task left is not
    in the list.  A null or empty text has its end id only; of rows with the same
    id each is written; an empty table gives an empty list.  ``folder`` must be one
    that all executors share.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    range_of = range_function(rows, files or usual_ranges(rows))
    sent = rows.withColumn("range", range_of("id")).repartition("range").sortWithinPartitions("range", "id")
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        written: list[dict] = []
        writer, current = None, None
        for batch in (part for whole in batches for part in slices(whole, "text", 1 << 20)):
            for doc_id, text, number in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "range"))):
                if number != current:
                    if writer:
                        writer.close()
                    current, name = number, f"{number:06d}-{uuid.uuid4().hex}.tokens"
                    writer = TokenFileWriter(store.open_output_stream(f"{root}/{name}"))
                    written.append({"range": number, "file": name, "documents": 0, "tokens": 0})
                ids = np.frombuffer(encoder.ids(text or "") + end, "<u4")
                writer.add(doc_id, ids)
                written[-1]["documents"] += 1
                written[-1]["tokens"] += len(ids)
        if writer:
            writer.close()
        yield pa.RecordBatch.from_pylist(written, schema=pa.schema(
            [("range", pa.int32()), ("file", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())]))

    sent.mapInArrow(write, "range int, file string, documents long, tokens long").write.parquet(f"{folder}/files")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/files").select(
        "file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"), "documents", "tokens")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Documents of the files listed by :func:`write_token_files`.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids``, little-endian uint32 values.  Each file is read by one task.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                names=["doc_id", "start", "n_tokens", "ids"])

        for listed in batches:
            for name, start in zip(listed.column("file").to_pylist(), listed.column("start").to_pylist()):
                rows, held = [], 0
                with store.open_input_file(f"{root}/{name}") as file:
                    for doc_id, ids in read_token_file(file):
                        rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes()))
                        start, held = start + len(ids), held + len(ids)
                        if held > 1 << 20:
                            yield batch(rows)
                            rows, held = [], 0
                if rows:
                    yield batch(rows)

    tasks = max(2, usual_ranges(files) // 4)
    return files.repartition(tasks, "file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
