"""Context-triggered piecewise hashing: fingerprints that stay alike when texts are edited.

A rolling hash over the last seven bytes ends a chunk wherever it passes a fixed
bound, so chunk borders depend on the text around them and not on their place.
Every chunk gives one character.  A chunk has at least half and at most twice the
block size, so repeated words or lines, where every or no place is a border, are
cut up as well.  The block size follows from the length of the text and is halved
while the signature has less than half of the wanted 64 characters; the fingerprint
holds the signatures for that size and for the next.  Two fingerprints are
compared by the edit distance of signatures of the same block size.

Documents are also compared with the next one in order of their ids.  They are
dealt to ranges of ids, and the first document of each range also goes to the
range before it, so every pair of neighbours meets in one task.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from privlytics.llm.batches import slices
from privlytics.llm.id_ranges import range_function, usual_ranges
from privlytics.llm.words import BASE, _byte_values, _powers_to, mix

WINDOW = 7
SMALLEST = 4
LENGTH = 64
LONGEST = 2 * LENGTH  # of a signature
COMMON = 5  # characters in a row that two signatures must share to count as alike; half of a shorter one
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def fingerprint(data: bytes) -> str:
    """``block size:signature:signature for twice the size`` of a text's UTF-8 bytes."""
    raw = np.frombuffer(data, np.uint8)
    power, inverse = _powers_to(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_byte_values(False)[raw] * power[:len(raw)], out=sums[1:])
    rolling = (sums[WINDOW:] - sums[:-WINDOW]) * inverse[:max(len(sums) - WINDOW, 0)]
    size = SMALLEST
    while size * LENGTH < len(raw):
        size *= 2

    def signature(size: int) -> str:
        # One in `size` hashes has all its highest bits set.
        at = (np.flatnonzero(rolling >= np.uint64((1 << 64) - (1 << 64) // size)) + WINDOW).tolist()
        edges, i = [0], 0
        while edges[-1] < len(raw):
            i = bisect_left(at, edges[-1] + size // 2, i)
            edges.append(min(edges[-1] + 2 * size, len(raw), *at[i:i + 1]))
        edges = np.array(edges)
        chunks = mix((sums[edges[1:]] - sums[edges[:-1]]) * inverse[edges[:-1]])
        return ALPHABET[(chunks >> np.uint64(58)).astype(np.int64)].tobytes().decode()

    own, wider = signature(size), signature(2 * size)
    while size > SMALLEST and len(own) < LENGTH // 2 and len(finer := signature(size // 2)) <= LONGEST:
        size, own, wider = size // 2, finer, own
    return f"{size}:{own}:{wider}"


def _common_letters(a: str, b: str) -> int:
    """Length of the longest common subsequence, with one bit per character of ``a``."""
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full = (1 << len(a)) - 1
    open_ = full
    for c in b:
        hit = open_ & places.get(c, 0)
        open_ = (open_ + hit | open_ - hit) & full
    return len(a) - open_.bit_count()


def likeness(a: str, b: str) -> float:
    """How alike two fingerprints are, from 0 to 1.

    Signatures of a common block size are compared by the insertions and deletions
    that turn one into the other, as a share of both lengths.  Fingerprints without
    a common block size, or whose signatures share no run of characters, get 0.
    """
    if a == b:
        return 1.0
    one, two = ({int(x[0]): x[1], 2 * int(x[0]): x[2]} for x in (a.split(":"), b.split(":")))
    best = 0.0
    for size in one.keys() & two.keys():
        x, y = one[size], two[size]
        run = min(COMMON, (min(len(x), len(y)) + 1) // 2)
        if run and not {x[i:i + run] for i in range(len(x) - run + 1)}.isdisjoint(y[i:i + run] for i in range(len(y) - run + 1)):
            best = max(best, 2 * _common_letters(x, y) / (len(x) + len(y)))
    return best


def with_next(docs: DataFrame, each: Callable[[int, str, str], tuple], schema: str, ranges: int) -> DataFrame:
    """Apply ``each(id, text, text of the next document)`` to every document.

    The next document has the largest smaller ``id``; the one after the last is
    the first.  ``docs`` has columns ``id`` and ``text``.  Each text is shuffled
    once, to one of ``ranges`` ranges of ids with about as many documents each.
    """
    range_of = range_function(docs, ranges)
    dealt = docs.withColumn("range", range_of("id"))
    # One row per range: where its first document is needed as well.
    order = Window.orderBy("range")
    firsts = (
        docs.select("id").withColumn("range", range_of("id")).groupBy("range").agg(F.max("id").alias("first"))
        .withColumn("before", F.coalesce(F.lead("range").over(order), F.first("range").over(order)))
        .select("first", "before")
    )
    copies = F.array(
        F.struct("range", F.lit(False).alias("guest")),
        F.struct(F.col("before").alias("range"), F.lit(True).alias("guest")))
    sent = (
        dealt.join(F.broadcast(firsts), dealt["id"] == firsts["first"], "left")
        .select("id", "text", F.explode(F.filter(copies, lambda c: c["range"].isNotNull())).alias("to"))
        .select("to.range", "to.guest", "id", "text")
        .repartition("range").sortWithinPartitions("range", "guest", F.desc("id"))
    )

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in schema.split(", ")]
        held = None
        rows: list[tuple] = []
        for batch in (part for whole in batches for part in slices(whole, "text")):
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and not held[1] and held[0] == row[0]:
                    rows.append(each(held[2], held[3] or "", row[3] or ""))
                held = row
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)
                rows = []

    return sent.mapInArrow(neighbours, schema)


FINGERPRINTS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                "near_edited double, near_next double")


def compare_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranges: int | None = None) -> DataFrame:
    """Fingerprint every text and an edited one, whose last third is the start of the next document.

    Returns :data:`FINGERPRINTS`: ``near_edited`` is the likeness of a text's
    fingerprint to that of its edited text, ``near_next`` to that of the next
    document in descending order of ids.  Null texts count as empty.  An empty
    table gives an empty result; a single document is its own next one; of rows
    with the same id each follows the other.  Other columns are ignored.
    """
    ranges = ranges or usual_ranges(docs)
    last: list[tuple[str, str]] = [("", fingerprint(b""))]

    def known(text: str) -> str:
        if last[0][0] != text:
            last[0] = text, fingerprint(text.encode())
        return last[0][1]

    def each(doc_id: int, text: str, following: str) -> tuple:
        third = len(text) // 3
        edited = (text[:len(text) - third] + following[:third]).encode()
        own, changed = known(text), fingerprint(edited)
        return (doc_id, len(text), hashlib.sha256(edited).hexdigest(), own, changed, likeness(own, changed), likeness(own, known(following)))

    return with_next(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), each, FINGERPRINTS, ranges)
