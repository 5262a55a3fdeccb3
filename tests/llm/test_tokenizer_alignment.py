"""Aligned tokenizers against a plain walk over both token lists."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from privlytics.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, tokenizer_file
from privlytics.llm.tokenizer_alignment import Aligner, align_tokenizers

TEXTS = ["The cat sat on the mat.", "The cat sat on the mat.", "The cat sat on the mat.", "", None, " ", "\n\t ", "Ünïcödé 日本語 🙂", "a ▁ b",
         "<|endoftext|> and </s>", "x" * 5000, "a" + " " * 30_000 + "b", "don't 123,456!!", "the the the cat", "\x00"]


@pytest.fixture(scope="module")
def files():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_MODEL)


def plain(files, texts):
    """Groups and links of each text, found by stepping through both token lists."""
    library = Tokenizer.from_str(files[0].decode())
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a_bytes, b_bytes = Aligner(*files).a.token_bytes, Aligner(*files).b_bytes
    out = []
    for text in texts:
        whole = " " + (text or "")
        a, b = library.encode(whole, add_special_tokens=False).ids, pieces.encode(text or "")
        if not text or b"".join(b_bytes[i] for i in b) != whole.encode():
            out.append(([], [], [], []))
            continue
        groups, links, left, right = [], [], [], []
        i = j = 0
        at_a = at_b = 0
        while i < len(a) or left or right:
            if not left or at_a < at_b:
                left.append(a[i])
                at_a += len(a_bytes[a[i]])
                i += 1
            if not right or (at_b < at_a and links[-1] == (left[-1], right[-1])):
                right.append(b[j])
                at_b += len(b_bytes[b[j]])
                j += 1
            links.append((left[-1], right[-1]))
            if at_a == at_b:
                groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
                left, right = [], []
        out.append((a, b, groups, links))
    return out


def test_equal_to_a_plain_walk(spark, files):
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, key string, total int")
    aligned = align_tokenizers(docs, *files, with_groups=True)
    want = plain(files, TEXTS)
    counts = Counter(link for x in want for link in x[3])
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    got = {r.doc_id: r for r in aligned.documents.collect()}
    assert len(got) == len(TEXTS)
    for i, (a, b, groups, links) in enumerate(want):
        text = ";".join(groups)
        assert (got[i].n_a, got[i].n_b, got[i].n_groups, got[i].n_links) == (len(a), len(b), len(groups), len(links))
        assert got[i].groups == text and got[i].groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if a else "")
        assert got[i].n_best == sum(counts[x] == best[x[1]] for x in links) and got[i].count_sum == sum(counts[x] for x in links)
    assert {(p.a, p.b): p.links for p in aligned.pairs.collect()} == counts


def test_empty_table(spark, files):
    aligned = align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert aligned.documents.count() == 0 and aligned.pairs.count() == 0
