"""Language identification by character language models.

Each language gets an interpolated Kneser-Ney model over three letters, trained
from labelled texts.  The three-letter probabilities of all languages lie beside
one sorted array of n-gram hashes, the shorter histories in small tables.  A text
gets the language whose model codes it with the fewest bits per letter.  Texts
that the best model codes clearly worse than usual for its language are marked as
rejected.  Labelled texts are dealt to folds, and every text is coded by models
trained without its fold, so no text vouches for itself.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privlytics.llm.batches import slices

UNKNOWN = "und"
CODES = 256
FOLDS = 4
STEPS = 100  # per bit, to count texts by their bits per letter
SLACK = 12.0  # bits per letter that a text of one letter may lie over the usual; falls with the root of the length


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """Code of every character: 0 for all but letters, which get 1 to 255 in turn."""
    return np.array([1 + cp % 255 if chr(cp).isalpha() else 0 for cp in range(0x110000)], np.uint8)


def letters(text: str | None) -> np.ndarray:
    """Codes of the text in lower case, with one 0 before every word and at the end."""
    codes = _letter_codes()[np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)]
    codes = np.concatenate([np.zeros(1, np.uint8), codes, np.zeros(1, np.uint8)])
    return codes[(codes > 0) | np.concatenate([[True], codes[:-1] > 0])]


def grams(codes: np.ndarray) -> np.ndarray:
    """Hash of every letter or word end together with the two codes before it."""
    wide = np.concatenate([np.zeros(1, np.uint32), codes])
    return wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]


@dataclass
class LanguageModels:
    languages: list[str]
    hashes: np.ndarray  # sorted hashes of the three-letter sequences seen in any language
    seen: np.ndarray  # bits of each of them, by language
    unseen: np.ndarray  # bits of two letters and a next one without three-letter evidence: see `bits`
    backoff: np.ndarray  # bits added for a two-letter history

    def bits(self, text: str | None) -> tuple[np.ndarray, int]:
        """Bits per letter under every model, and the number of letters and word ends coded."""
        keys = grams(letters(text))
        if len(keys) < 2:
            return np.full(len(self.languages), np.inf), 0
        kinds, times = np.unique(keys, return_counts=True)
        at = np.minimum(np.searchsorted(self.hashes, kinds), len(self.hashes) - 1)
        known = self.hashes[at] == kinds
        rest = kinds[~known]
        total = times[known] @ self.seen[at[known]].astype(np.float64)
        total += times[~known] @ (self.backoff[rest >> 8] + self.unseen[rest & 0xFFFF]).astype(np.float64)
        return total / len(keys), len(keys)


def fit_counts(counts: list[tuple[str, int, int]], discount: float = 0.75) -> LanguageModels:
    """Interpolated Kneser-Ney models from (language, three-letter hash, count) rows."""
    languages = sorted({x[0] for x in counts})
    number = {x: i for i, x in enumerate(languages)}
    lang = np.array([number[x[0]] for x in counts], np.int64)
    key = np.array([x[1] for x in counts], np.int64)
    count = np.array([x[2] for x in counts], np.float64)
    hashes = np.unique(key)
    seen = np.empty((len(hashes), len(languages)), np.float32)
    unseen = np.empty((CODES ** 2, len(languages)), np.float32)
    backoff = np.empty((CODES ** 2, len(languages)), np.float32)
    for i in range(len(languages)):
        k, c = key[lang == i], count[lang == i]
        # How many different letters stand before a pair, and before a single letter.
        pairs = np.bincount(k & 0xFFFF, minlength=CODES ** 2).astype(float).reshape(CODES, CODES)
        after = np.bincount(np.flatnonzero(pairs) % CODES, minlength=CODES).astype(float)
        single = (np.maximum(after - discount, 0) + discount * np.count_nonzero(after) / CODES) / after.sum()
        history = pairs.sum(axis=1, keepdims=True)
        kinds = np.count_nonzero(pairs, axis=1)[:, None]
        double = np.where(history > 0, (np.maximum(pairs - discount, 0) + discount * kinds * single)
                          / np.maximum(history, 1), single).reshape(-1)
        total = np.bincount(k >> 8, c, CODES ** 2)
        left = np.where(total > 0, discount * np.bincount(k >> 8, minlength=CODES ** 2) / np.maximum(total, 1), 1.0)
        own = np.zeros(len(hashes))
        own[np.searchsorted(hashes, k)] = np.maximum(c - discount, 0) / total[k >> 8]
        seen[:, i] = -np.log2(own + left[hashes >> 8] * double[hashes & 0xFFFF])
        unseen[:, i], backoff[:, i] = -np.log2(double), -np.log2(left)
    return LanguageModels(languages, hashes.astype(np.uint32), seen, unseen, backoff)


@dataclass
class FoldModels:
    """Models for the texts of each fold, trained without them."""
    folds: list[LanguageModels]  # all with the same languages
    usual: np.ndarray  # by language: bits per letter, less the allowance for length, that few of its texts exceed

    def bits(self, text: str | None) -> tuple[np.ndarray, int]:
        if not self.folds:
            return np.empty(0), sum(c.isalpha() for c in text or "")
        return self.folds[fold_of(text)].bits(text)


def fold_of(text: str | None) -> int:
    """Fold of a text; copies share one."""
    return zlib.crc32((text or "").encode("utf-8", "replace")) % FOLDS


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", share: float = 0.95) -> FoldModels:
    """Train models for every language of ``labelled``.

    Every different text of a language counts once, however often it is repeated.
    Rows without text or language are left out.  The usual bits of a language are
    those that ``share`` of its texts stay within, so a few miscoded or mislabelled
    texts do not raise them.  A language with texts in one fold only is trained
    from them for all folds and has no such bound.  Without any labelled text there
    are no languages, and texts are not rejected for theirs.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            own = defaultdict(list)
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                own[fold_of(text), lang].append(grams(letters(text)))
            for (fold, lang), found in own.items():
                keys, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([fold] * len(keys), pa.int32()), pa.array([lang] * len(keys), pa.string()),
                     pa.array(keys.astype(np.int64)), pa.array(n.astype(np.int64))], names=["fold", "lang", "gram", "n"])

    counts = rows.distinct().mapInArrow(count, "fold int, lang string, gram long, n long").groupBy("fold", "lang", "gram").agg(F.sum("n").alias("n"))
    by_fold, places = [Counter() for _ in range(FOLDS)], defaultdict(set)
    for fold, lang, gram, n in counts.collect():
        by_fold[fold][lang, gram] = n
        places[lang].add(fold)
    if not places:
        return FoldModels([], np.empty(0))
    total = sum(by_fold, Counter())
    folds = [fit_counts([(lang, gram, left) for (lang, gram), n in total.items()
                         if (left := n - own[lang, gram] * (len(places[lang]) > 1))]) for own in by_fold]
    return FoldModels(folds, _usual_bits(rows, folds, {x for x in places if len(places[x]) > 1}, share))


def _usual_bits(rows: DataFrame, folds: list[LanguageModels], spread: set[str], share: float) -> np.ndarray:
    """Bits per letter, less the allowance for length, that ``share`` of the different texts of each language stay within.

    Languages that are not in ``spread`` get infinity.
    """
    languages = folds[0].languages

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            found = []
            for text, lang, hashed in zip(*(batch.column(c).to_pylist() for c in ("text", "lang", "hash"))):
                bits, n = folds[fold_of(text)].bits(text)
                if n:
                    found.append((lang, hashed, int(np.ceil(STEPS * (bits[languages.index(lang)] - SLACK / n ** 0.5)))))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["lang", "hash", "step"])

    rows = rows.where(F.col("lang").isin(*spread)).withColumn("hash", F.xxhash64("text"))
    steps = rows.mapInArrow(code, "lang string, hash long, step long").distinct().groupBy("lang", "step").count()
    by_lang = defaultdict(list)
    for lang, step, n in steps.collect():
        by_lang[lang].append((step, n))
    usual = np.full(len(languages), np.inf)
    for lang, found in by_lang.items():
        step, n = np.array(sorted(found)).T
        usual[languages.index(lang)] = step[np.searchsorted(n.cumsum(), share * n.sum())] / STEPS
    return usual


PREDICTION = "struct<lang: string, score: double, bits: double, letters: int, rejected: boolean>"
PREDICTION_ARROW = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("bits", pa.float64()),
                              ("letters", pa.int32()), ("rejected", pa.bool_())])


def predictor(models: FoldModels, margin: float = 1.25):
    """A column function from a text to its :data:`PREDICTION`."""
    languages = models.folds[0].languages if models.folds else []

    @F.arrow_udf(PREDICTION)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for text in texts:
                bits, n = models.bits(text.as_py())
                if not n or not languages:
                    rows.append({"lang": UNKNOWN, "score": 0.0, "bits": None, "letters": n, "rejected": not n})
                    continue
                best = int(bits.argmin())
                odds = np.exp2((bits[best] - bits) * min(n, 100))
                limit = margin * (max(models.usual[best], 0) + SLACK / n ** 0.5)
                rows.append({"lang": languages[best], "score": float(1 / odds.sum()), "bits": float(bits[best]),
                             "letters": n, "rejected": bool(bits[best] > limit)})
            yield pa.array(rows, PREDICTION_ARROW)

    return predict


def identify_languages(docs: DataFrame, models: FoldModels, text_col: str = "text", into: str = "language") -> DataFrame:
    """Add a struct column ``into`` with the language of every whole text.

    It holds ``lang``, ``score`` (0 to 1, the share of the best model among all),
    ``bits`` (bits per letter), ``letters`` (how many were coded) and ``rejected``.  A text that is null or has no
    letter gets the language ``und``, score 0, null bits, and is rejected.
    Repeated rows get equal results; all other columns stay; nothing is shuffled.
    """
    return docs.withColumn(into, predictor(models)(F.col(text_col)))
