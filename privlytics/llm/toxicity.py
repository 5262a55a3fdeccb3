"""Toxicity of texts by a weighted lexicon.

Texts are folded first: lower case, look-alike characters of other scripts to
their Latin shapes, digits and signs inside words to the letters they stand for.
One Aho-Corasick automaton then finds all entries of the lexicon.  An entry
counts where it is a whole word, or begins one if it ends in ``*``, and lies in
no exception phrase.  The weights of the entries found, by length of text, give
the score.

Entries and weights are learned from labelled texts: words, or beginnings of
words, that occur in toxic texts far more often than chance allows.
"""

from __future__ import annotations

import math
import re
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privlytics.llm.batches import slices
from privlytics.llm.labels import labelled_texts, logistic_fit

# Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "ѕ": "s", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p",
    "с": "c", "т": "t", "у": "y", "х": "x", "ԁ": "d", "ԛ": "q", "ԝ": "w", "һ": "h", "ӏ": "l",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u",
    "χ": "x", "ω": "w", "ı": "i", "ɡ": "g", "ⅼ": "l",
}
# Digits and signs written for letters.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "|": "l"}
# Harmless phrases around words that are insults elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "circus clown", "pond scum", "soap scum")

_BEFORE_LETTER = re.compile(r"[0134578@$!|]+(?=[^\W\d_])")
_STYLED = re.compile("[\xad\u0131\u0261\u0370-\u058f\u200b-\u200d\u2060\u2100-\u24ff\ufeff-\uff5e\U0001d400-\U0001d7ff]")
_WORD = re.compile(r"[^\W\d_]+")
STEMS = (5, 6, 7)  # lengths of word beginnings that can be entries


@lru_cache(maxsize=1)
def _shapes() -> dict[int, str | None]:
    """Look-alikes, styled and full-width Latin letters to plain ones; invisible characters to nothing."""
    table: dict[int, str | None] = {ord(k): v for k, v in LOOK_ALIKES.items()}
    for first, last in ((0x2100, 0x214F), (0x2460, 0x24FF), (0xFF01, 0xFF5E), (0x1D400, 0x1D7FF)):
        for cp in range(first, last + 1):
            plain = unicodedata.normalize("NFKC", chr(cp)).lower()
            if len(plain) == 1 and plain.isascii() and plain.isalnum():
                table[cp] = plain
    return table | dict.fromkeys((0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF))


def fold(text: str) -> str:
    """The text as a reader would sound it out: see the module's description."""
    text = text.lower()
    if not text.isascii():
        if _STYLED.search(text):
            text = text.translate(_shapes())
        text = unicodedata.normalize("NFC", text)

    def letters(run: re.Match) -> str:
        before = text[run.start() - 1:run.start()]
        inside = before.isalpha() or len(run[0]) <= 2 and not before.isalnum()
        return "".join(map(STAND_INS.get, run[0])) if inside else run[0]

    return _BEFORE_LETTER.sub(letters, text)


def entries_of(text: str) -> set[str]:
    """Every entry that could match a folded text: its words, and their beginnings marked by ``*``."""
    words = set(_WORD.findall(text))
    return words.union(w[:n] + "*" for n in STEMS for w in words if len(w) > n)


@dataclass
class Lexicon:
    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, float, float] = (-4.0, 4.0, 1.0)  # base, any entry found, weight by length
    automaton: ahocorasick.Automaton | None = field(default=None, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"automaton": None}

    def hits(self, text: str) -> list[tuple[str, float]]:
        """Entries in a folded text, in order, without those inside exception phrases."""
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for phrase in [*self.weights, *self.exceptions]:
                self.automaton.add_word(phrase.rstrip("*"), phrase)
            self.automaton.make_automaton()
        if not self.weights and not self.exceptions:
            return []
        found, spared = [], []
        for end, phrase in self.automaton.iter(text):
            start = end + 1 - len(phrase.rstrip("*"))
            if text[start - 1:start].isalpha() or phrase[-1] != "*" and text[end + 1:end + 2].isalpha():
                continue
            if phrase in self.exceptions:
                spared.append((start, end))
            else:
                found.append((start, end, phrase))
        # An entry is spared if a phrase that starts no later than it ends no earlier.
        starts = [s for s, _ in sorted(spared)]
        furthest = [-1, *accumulate((e for _, e in sorted(spared)), max)]
        return [(p, self.weights[p]) for a, b, p in found if furthest[bisect_right(starts, a)] < b]

    def evidence(self, text: str | None) -> tuple[float, float]:
        """Whether an entry was found, and the weight found per hundred characters on a log scale."""
        total = sum(w for _, w in self.hits(fold(text))) if text else 0.0
        return float(total > 0), math.log1p(100 * total / max(len(text or ""), 100))

    def score(self, text: str | None) -> float:
        base, some, rate = self.curve
        found, weight = self.evidence(text)
        return 1 / (1 + math.exp(-(base + some * found + rate * weight)))


def fit_lexicon(docs: DataFrame, labels: DataFrame, most_texts: int = 20_000, least_evidence: float = 20.0,
                exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Learn entries, weights and the score curve from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most about ``most_texts`` labelled documents are used.  ``least_evidence``
    is the log-likelihood ratio a word needs; 20 keeps chance words out of a
    vocabulary of a hundred thousand.  Without toxic labels the lexicon is empty.
    """
    texts = labelled_texts(docs, labels, "toxic", most_texts)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            toxic, clean = Counter(), Counter()
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                (toxic if label else clean).update({"", *entries_of(fold(text))})
            every = list(toxic | clean)
            yield pa.RecordBatch.from_arrays(
                [pa.array(every, pa.string()), pa.array([toxic[w] for w in every], pa.int64()), pa.array([clean[w] for w in every], pa.int64())],
                names=["word", "toxic", "clean"])

    counts = texts.mapInArrow(words, "word string, toxic long, clean long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    total = counts.where("word = ''").first()  # every text counts once under the empty word
    if total is None or not total["toxic"] or not total["clean"]:
        return Lexicon({}, exceptions)
    n1, n0 = total["toxic"], total["clean"]
    rate = F.lit(n1 / (n1 + n0))
    seen = F.col("toxic") + F.col("clean")
    expected = seen * rate
    evidence = 2 * (F.col("toxic") * F.log(F.col("toxic") / expected)
                    + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (seen - expected))).otherwise(0.0))
    odds = F.log((F.col("toxic") + 0.5) / (n1 + 1)) - F.log((F.col("clean") + 0.5) / (n0 + 1))
    entries = (
        counts.where("word != '' AND toxic > 0").withColumn("evidence", evidence).withColumn("odds", odds)
        .where((F.col("evidence") >= least_evidence) & (F.col("odds") >= 2.0)).select("word", "odds", "evidence")
    )
    # The strongest first; of a word and its beginnings with the same evidence the longest stays, and a chosen
    # beginning stands for all words that have it.
    weights: dict[str, float] = {}
    taken: set[tuple[float, str]] = set()
    for r in sorted(entries.collect(), key=lambda r: (-r["evidence"], r["word"][-1] == "*", -len(r["word"]), r["word"])):
        word = r["word"].rstrip("*")
        if (r["evidence"], word) in taken or word in weights or any(word[:n] + "*" in weights for n in STEMS):
            continue
        weights[r["word"]] = r["odds"]
        taken.update((r["evidence"], word[:n]) for n in STEMS)
    lexicon = Lexicon(weights, exceptions)

    @F.arrow_udf("struct<some: double, weight: double>")
    def evidence_of(column: pa.Array) -> pa.Array:
        rows = [lexicon.evidence(t.as_py()) for t in column]
        return pa.array([{"some": a, "weight": b} for a, b in rows], pa.struct([("some", pa.float64()), ("weight", pa.float64())]))

    known = texts.select("label", evidence_of("text").alias("e")).select("label", "e.some", "e.weight").toPandas()
    lexicon.curve = tuple(logistic_fit(known[["some", "weight"]].to_numpy(), known["label"].to_numpy()))
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text_col: str = "text", into: str = "toxicity") -> DataFrame:
    """Add column ``into``: how likely each whole text is toxic, 0 to 1.

    A null or empty text has no entry and gets the score of clean texts.
    Repeated rows get equal scores; all other columns stay; nothing is shuffled.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([lexicon.score(t.as_py()) for t in texts], pa.float64())

    return docs.withColumn(into, score(F.col(text_col)))
