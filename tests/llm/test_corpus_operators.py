"""Corpus operators on small made-up rows: exact results, odd rows, empty tables."""

from __future__ import annotations

import itertools
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

import corpus_pipeline
from privlytics.llm import (language_id, main_text, nearest_vectors, piece_codec, piecewise_hash, shingle_join, site_quality, source_mix,
                            token_files, toxicity)
from privlytics.operators.components import connected_components
from privlytics.llm.labelled_pages import labelled_pages
from privlytics.llm.labels import logistic_fit
from privlytics.session import fresh_path

# Clashing names: operators must not trip over columns called like their own.
SCHEMA = "doc_id bigint, text string, lang string, source string, size bigint, id string, `set` int, ids int"
LONG = " ".join(f"word{i % 977}" for i in range(30_000))
TEXTS = [None, "", "   \n", "x", "one two three four", "One two  three four", "Grüße aus\tKöln 日本 🎉 ▁ <|endoftext|>", LONG, LONG]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, None if i % 3 else "en", None if i % 4 == 0 else f"s{i % 2}", -1, "x", 3, 4) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def text_model():
    return main_text.fit_text_model()


def tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def test_pieces_match_the_library_and_cover_the_text(odd_docs, no_docs):
    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = piece_codec.encode_pieces(odd_docs, model, decode=True).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        assert r.ids == library.encode(text) + [2] and r.decoded == library.decode(r.ids)
        data = text.encode()
        assert b"".join(data[a:b] for a, b in zip(r.starts, r.ends)) == data
    assert piece_codec.encode_pieces(no_docs, model).count() == 0


def test_character_maps_apply_the_longest_rule():
    normalizer = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(tokenizer_file("piece_bpe_32k.model"))
    proto.normalizer_spec.ParseFromString(normalizer.serialized_normalizer_spec())
    codec = piece_codec.PieceCodec(proto.SerializeToString())
    for text in ["ｱ① ﬁ", "  a  b ", "ｶﾞ ㍿ é　x", "", "  ", "plain"]:
        assert codec.normalise(text)[0].decode() == normalizer.normalize(text)
        starts, ends = codec.spans(text, codec.ids(text))
        assert all(a <= b for a, b in zip(starts, ends)) and list(starts) == sorted(starts)


def test_languages_are_told_apart(spark, no_docs):
    # Made-up words from two alphabets of syllables.
    draw = random.Random(1)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["schl", "erg", "üb"]}
    def text(lang):
        return " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(40))
    docs = spark.createDataFrame([(lang, text(lang)) for lang in syllables for _ in range(30)] + [(None, "x"), ("aa", None)], "lang string, text string")
    models = language_id.fit_languages(docs)
    probe = spark.createDataFrame([("aa", text("aa")), ("bb", text("bb").upper()), ("und", None), ("und", "12 !?"), ("und", "")], "want string, text string")
    for r in language_id.identify_languages(probe, models).collect():
        assert r.language.lang == r.want and 0 <= r.language.score <= 1 and r.language.rejected == (r.want == "und")
    foreign = spark.createDataFrame([("ждщ фывап ролдж эюя " * 20,)], "text string")
    assert language_id.identify_languages(foreign, models).first().language.rejected
    assert language_id.identify_languages(no_docs, models).count() == 0
    blind = language_id.identify_languages(foreign.union(spark.createDataFrame([("",)], "text string")), language_id.fit_languages(no_docs)).collect()
    assert [(r.language.lang, r.language.rejected) for r in blind] == [(language_id.UNKNOWN, False), (language_id.UNKNOWN, True)]


def made_up_text(draw, syllables, words=40):
    return " ".join("".join(draw.choices(syllables, k=3)) for _ in range(words))


def test_labelled_gibberish_is_rejected(spark):
    # Made-up words; three texts under the label are deliberately gibberish.
    draw = random.Random(11)
    good = [made_up_text(draw, ["ka", "to", "mi", "re"]) for _ in range(97)]
    bad = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=400)) for _ in range(2)] + ["zqxj " * 80]
    docs = spark.createDataFrame([(t, "aa", t in bad) for t in good + bad], "text string, lang string, bad boolean")
    rows = language_id.identify_languages(docs, language_id.fit_languages(docs)).collect()
    assert [r.language.rejected for r in rows] == [r.bad for r in rows]


def test_repeated_text_leaves_its_language_whole(spark):
    # Made-up words; one text has far more copies than its language has other texts.
    draw = random.Random(12)
    aa, bb = ["ka", "to", "mi", "re"], ["ka", "to", "su", "lo"]
    rows = [("aa", made_up_text(draw, aa)) for _ in range(40)] + [("bb", made_up_text(draw, bb)) for _ in range(40)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    copies = spark.range(400_000).select(F.lit("aa").alias("lang"), F.lit("kakaka " * 9).alias("text"))
    found = language_id.identify_languages(docs, language_id.fit_languages(docs.union(copies))).collect()
    assert all(r.language.lang == r.lang and not r.language.rejected for r in found)


def test_main_text_of_unseen_pages(spark):
    model = main_text.fit_text_model()
    trees = [main_text.parse(p) for p in labelled_pages(80, seed=5)]
    guessed = model.marginals(main_text.forest(trees, model.known))[0] >= 0.5
    assert (guessed == np.array([x for t in trees for x in t.labels])).mean() > 0.95
    page = ('<html><head><title>t</title><script>"</p>"</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>'
            '<div class="ad">Buy</div><article><h1>Tea &amp; cake</h1><p><b>Bold<br>new <i>line</i><p>a\n b</p></article>'
            '<section class="comments"><p>Nice one!</p></section><footer>&copy; me</footer></body></html>')
    rows = spark.createDataFrame([(page,), (None,), ("",), ("just text",), ("<scr",)], "html string")
    texts = [r.text for r in main_text.extract_main_text(rows, model).collect()]
    assert texts == ["Tea & cake Bold new line a b", "", "", "just text", ""]


@pytest.mark.parametrize("start", ["<head><title>t</title><body>", "<head><title>t</title>", "<head><meta name=a><noscript><p>No scripts</p><body>",
                                   "<head><noscript><p>No scripts</p></noscript><title>t</title></head><body>"])
def test_main_text_of_pages_with_an_open_head(text_model, start):
    page = f"<html>{start}<article><h1>Tea</h1><p>Pour the water over the leaves and wait.</p></article></html>"
    assert text_model.extract([page]) == ["Tea Pour the water over the leaves and wait."]


def test_main_text_of_pages_with_labels_of_their_own(text_model):
    page = '<body><article><p>These are the prices of tea.</p><table><tr><td data-label="Price">Two coins</td></tr></table></article></body>'
    assert "These are the prices of tea." in text_model.extract([page])[0]


def test_tree_marginals_are_exact():
    trees = [main_text.parse("<div><p>a</p><ul><li>b</li></ul></div>")]
    known = {n: i for i, n in enumerate(sorted({x for names in trees[0].names for x in names}))}
    model = main_text.TextModel(known, np.random.default_rng(0).normal(size=len(known)), 0.7)
    arrays = main_text.forest(trees, known)
    own = np.bincount(arrays.nodes, model.weights[arrays.features] * arrays.shares, len(arrays.parents))
    chance, whole = np.zeros(len(own)), 0.0
    for labels in itertools.product((0, 1), repeat=len(own)):
        weight = np.exp(own @ labels + 0.7 * sum(labels[i] == labels[p] for i, p in enumerate(arrays.parents) if p >= 0))
        chance += weight * np.array(labels)
        whole += weight
    assert np.allclose(model.marginals(arrays)[0], chance / whole)


def test_quality_learns_from_text_and_site(spark, no_docs):
    # Made-up documents: shouting is labelled bad.
    rows = [(i, f"This is text number {i}, and it goes on for a while." if i % 3 else f"BUY!! NOW!! {i}!! WOW!!", f"host{i % 2}/p{i % 4}") for i in range(120)]
    docs = spark.createDataFrame(rows + [(500, None, None), (501, "", "host0/p0")], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(90)] + [(95, None)], "doc_id long, quality int")
    model = site_quality.fit_quality(docs, labels)
    got = site_quality.rate_documents(docs, model, F.col("quality"), into="rated")
    assert got.columns == ["doc_id", "text", "quality", "rated"] and got.count() == 122
    assert all(r.rated.keep == (r.doc_id < 500 and r.doc_id % 3 > 0) for r in got.collect())
    assert site_quality.rate_documents(no_docs, model, F.col("source")).count() == 0


def test_site_ratings_shrink_small_sites(spark):
    rows = [("big", "big/a", 0.9)] * 400 + [("big", "big/b", 0.7)] * 200 + [("bad", "bad/x", 0.1)] * 300 + [("tiny", "tiny/x", 0.0)]
    sums, prior = site_quality.site_sums(spark.createDataFrame(rows, "host string, path string, rating double"))
    found = {r.path: r.rating for r in sums.select("path", prior.rating().alias("rating")).collect()}
    assert found["big/a"] > found["big/b"] > found["bad/x"] and 0.0 < found["tiny/x"] < prior.mean
    # A site of one document tells nothing about it.
    alone = sums.where("path = 'tiny/x'").select(prior.rating(without=F.lit(0.0))).first()[0]
    assert alone == pytest.approx(prior.mean)


def test_site_priors_against_plain_sums(spark):
    draw = np.random.default_rng(12)
    rows = [(f"h{h}", f"h{h}/{p}", float(np.clip(0.5 + 0.1 * (h % 3) + 0.02 * p + draw.normal() / 10, 0, 1)))
            for h in range(12) for p in range(4) for _ in range(5 + h)]
    sums, prior = site_quality.site_sums(spark.createDataFrame(rows, "host string, path string, rating double"))
    every = np.array([r[2] for r in rows])

    def worth(name: int, centre: dict) -> float:
        """Prior weight of groups of rows with one value in column ``name``, from their definition."""
        groups = {g: [r for r in rows if r[name] == g] for g in {r[name] for r in rows}}
        between = sum(len(g) * (np.mean([r[2] for r in g]) - centre[g[0][0]]) ** 2 for g in groups.values())
        spread = np.mean([(r[2] - centre[r[0]]) ** 2 for r in rows])
        return np.clip(spread / ((between - (len(groups) - len(set(centre.values()))) * spread) / len(rows)), 1, 1e6)

    hosts = {h: np.mean([r[2] for r in rows if r[0] == h]) for h, *_ in rows}
    assert prior.mean == pytest.approx(every.mean())
    assert prior.host == pytest.approx(worth(0, dict.fromkeys(hosts, every.mean())))
    assert prior.path == pytest.approx(worth(1, hosts))


def test_mix_meets_targets(spark, odd_docs, no_docs):
    draw = random.Random(2)
    rows = [(i, " ".join(["w"] * draw.randint(0, 60)) or None, draw.choice(["a", "b", "b", "b", None])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = source_mix.mix_sources(docs).collect()
    words = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for s in ("a", "b", None)}
    total = 1.5 * sum(words.values())
    assert len(got) == 3000 and sum({r.source_size: r.target for r in got}.values()) == pytest.approx(total)
    for target, size in {(r.target, r.source_size) for r in got}:
        taken = sum(r.taken for r in got if r.source_size == size)
        assert abs(taken - target) <= 60 and target <= 2 * size + 1e-6
    assert all(r.taken in (0, r.size, 2 * r.size) for r in got)
    assert sorted(map(tuple, source_mix.mix_sources(docs.repartition(7)).collect())) == sorted(map(tuple, got))
    assert source_mix.mix_sources(odd_docs).count() == len(TEXTS) and source_mix.mix_sources(no_docs).count() == 0


def test_token_files_round_trip(spark, odd_docs, no_docs):
    definition = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(definition.decode())
    folder = fresh_path(spark, "tokens")
    rows = token_files.read_token_files(token_files.write_token_files(odd_docs, definition, folder, 1, files=3), folder).orderBy("doc_id").collect()
    at = 0
    for r, text in zip(rows, TEXTS):
        want = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(r.ids, "<u4").tolist() == want and (r.start, r.n_tokens) == (at, len(want))
        at += len(want)
    folder = fresh_path(spark, "tokens")
    assert token_files.read_token_files(token_files.write_token_files(no_docs, definition, folder, 1), folder).count() == 0


@pytest.mark.parametrize("ids", [[7], [5] * 9, [0, 2**32 - 1, 3], list(range(4096)), [1] * 4000 + [2**31] * 96])
def test_packed_blocks_round_trip(ids):
    ids = np.array(ids, np.uint32)
    assert (token_files.unpack_block(token_files.pack_block(ids), len(ids)) == ids).all()


def test_fingerprints_survive_edits(spark, odd_docs, no_docs):
    draw = random.Random(3)
    a, b = (" ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(700)) for _ in range(2))
    one, edited, other = (piecewise_hash.fingerprint(x.encode()) for x in (a, a[:2000] + "inserted" + a[2000:], b))
    assert piecewise_hash.likeness(one, one) == 1 and piecewise_hash.likeness(one, edited) > 0.85 and piecewise_hash.likeness(one, other) < 0.2
    rows = {r.doc_id: r for r in piecewise_hash.compare_edited(odd_docs, ranges=3).collect()}
    assert len(rows) == len(TEXTS) and rows[8].near_next == 1 and rows[8].fingerprint == rows[7].fingerprint
    for i, text in enumerate(TEXTS):
        text, third = text or "", len(text or "") // 3
        following = TEXTS[i - 1] or ""
        edited = text[:len(text) - third] + following[:third]
        assert rows[i].n_chars == len(text) and rows[i].edited_fingerprint == piecewise_hash.fingerprint(edited.encode())
    assert piecewise_hash.compare_edited(no_docs).count() == 0


@pytest.mark.parametrize("line", ["Verieau ", "la ", "All rights reserved.\n", "x", "one two three four five six seven eight nine ten\n"])
def test_fingerprints_of_repeated_lines(line):
    draw = random.Random(10)
    text = (line * 9000)[:9000]
    edited = text[:6000] + "".join(draw.choices("abcdefgh ", k=3000))
    one, two = piecewise_hash.fingerprint(text.encode()), piecewise_hash.fingerprint(edited.encode())
    assert 0.4 < piecewise_hash.likeness(one, two) < 0.95
    assert all(16 <= len(x.split(":")[1]) <= piecewise_hash.LONGEST for x in (one, two))


def test_nearest_vectors_against_brute_force(spark):
    draw = np.random.default_rng(4)
    data = draw.normal(size=(700, 24)).astype(np.float32)
    data[200:420] = data[200]  # a vector that fills a third of the table
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    rows += [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, [float("inf")] * 24), (905, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_vectors.nearest_vectors(table, F.col("vec_id") % 100 == 0, part=100).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    hits = 0
    assert set(got) == set(range(0, 700, 100))
    for q, found in got.items():
        far = np.sqrt(((data.astype(float) - data[q].astype(float)) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(700), far)).tolist() if i != q][:10]
        found.sort()
        assert [x[0] for x in found] == list(range(1, 11)) and all(x[2] == pytest.approx(far[x[1]], abs=1e-12) for x in found)
        hits += len(set(want) & {x[1] for x in found})
        if q in (200, 300, 400):
            assert [x[1] for x in found] == want
    assert hits >= 0.9 * 70
    assert nearest_vectors.nearest_vectors(table.where("vec_id > 899"), F.col("vec_id") % 100 == 0).count() == 0
    assert nearest_vectors.nearest_vectors(table.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2


def test_toxicity_reads_disguised_words(spark, no_docs):
    # Made-up texts; one mild insult marks the toxic ones.
    rows = [(i, f"what a lovely day number {i}" + (" you moron" if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    lexicon = toxicity.fit_lexicon(docs, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int"))
    assert set(lexicon.weights) == {"moron", "you"}
    probe = ["such a m0rоn!", "MORON", "moronic ideas", "good", None, ""]
    scores = [r.toxicity for r in toxicity.score_toxicity(spark.createDataFrame([(t,) for t in probe], "text string"), lexicon).collect()]
    assert [s > 0.3 for s in scores] == [True, True, False, False, False, False]
    spared = toxicity.Lexicon({"trash": 3.0})
    assert spared.hits("put it in the trash can") == [] and spared.hits("you are trash") == [("trash", 3.0)]
    assert toxicity.score_toxicity(no_docs, toxicity.Lexicon({})).count() == 0


def test_exception_phrases_against_every_pair():
    phrases = ("big trash can", "trash can lid", "can lid", "trash bag")
    lexicon, draw = toxicity.Lexicon({"trash": 1.0, "can": 2.0, "lid": 3.0}, phrases), random.Random(13)
    for _ in range(300):
        text = " ".join(draw.choices(["big", "trash", "can", "lid", "bag"], k=12))
        spared = [(m.start(), m.start() + len(p)) for p in phrases for m in re.finditer(f"(?={p})", text)]
        want = [m[0] for m in re.finditer("trash|can|lid", text) if not any(a <= m.start() and m.end() <= b for a, b in spared)]
        assert [word for word, _ in lexicon.hits(text)] == want


def test_a_long_text_of_exception_phrases_takes_seconds():
    started = time.perf_counter()
    assert toxicity.Lexicon({"trash": 1.0}).hits("trash can " * 200_000) == []
    assert time.perf_counter() - started < 20


def brute_components(docs: dict[int, str | None], threshold: float) -> dict[int, tuple[int, int]]:
    """Sizes and smallest reachable ids by comparing every pair."""
    sets = {}
    for i, text in docs.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    smallest = {i: i for i in docs}
    changed = True
    links = [(a, b) for a, b in itertools.combinations(docs, 2) if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) - 1e-9]
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return {i: (len(sets[i]), smallest[i]) for i in docs}


@pytest.mark.parametrize("part", [4_000_000, 3_000])
def test_near_duplicates_against_brute_force(spark, part):
    # Made-up texts: copies with a few changed words, a passage that many share, and texts without partners.
    draw = random.Random(6)
    def words(n):
        return ["".join(draw.choices("abcdefghij", k=4)) for _ in range(n)]
    passage, base, docs = words(60), words(120), {}
    for i in range(150):
        kind = i % 5
        text = list(base) if kind < 2 else words(30) + passage if kind == 2 else passage + words(draw.randint(0, 12)) if kind == 3 else words(draw.randint(0, 60))
        for _ in range(draw.randint(0, 4) if kind < 2 else 0):
            text[draw.randrange(len(text))] = "changed" + str(draw.random())
        docs[i] = " ".join(text)
    docs |= {200: None, 201: "", 202: " \n", 203: "one two", 204: "One  TWO", 205: LONG, 206: LONG}
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(table, part=part).collect()}
    assert got == brute_components(docs, 0.75)


def test_a_group_in_blocks_is_one_component(spark):
    # Made-up copies: 600 versions of one text with two words changed, and some that link with few of them.
    draw = random.Random(14)
    base = ["".join(draw.choices("abcdefghij", k=4)) for _ in range(100)]
    docs = {}
    for i in range(640):
        text = list(base)
        for at in draw.sample(range(100), 2) if i < 600 else range(3, 100, 40):
            text[at] = f"changed{i}"
        docs[i] = " ".join(text)
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(table, part=5_000).collect()}
    assert got == brute_components(docs, 0.75)


def test_near_duplicates_of_odd_tables(odd_docs, no_docs):
    assert shingle_join.near_duplicates(no_docs).count() == 0
    got = {r.doc_id: r.component_id for r in shingle_join.near_duplicates(odd_docs).collect()}
    assert got == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 7}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(500, 500)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len(found) == 61 + 40 + 1
    assert len({found[i] for i in range(61)}) == 1 and len({found[i] for i in range(100, 140)}) == 1 and len(set(found.values())) == 3


def test_logistic_fit_recovers_a_rule():
    x = np.random.default_rng(8).normal(size=(500, 2))
    w = logistic_fit(x, (x[:, 0] > x[:, 1]).astype(int))
    assert (((w[0] + x @ w[1:]) > 0) == (x[:, 0] > x[:, 1])).mean() > 0.97


def test_added_tokens_are_encoded_as_in_the_library():
    # Made-up texts around the names of added tokens.
    definition = tokenizer_file("word_bpe_49k.json")
    library, encoder, draw = Tokenizer.from_str(definition.decode()), token_files.WordEncoder(definition), random.Random(9)
    parts = ["a", "Tea", " ", "  ", "\n", ".", "!?", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|endoftext", "|>", "é", "7"]
    for text in ["a <|endoftext|> b", *("".join(draw.choices(parts, k=12)) for _ in range(500))]:
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_file_reader_refuses_other_files():
    with pytest.raises(ValueError):
        next(token_files.read_token_file(pa.BufferReader(b"x" * 40)))


def test_pipeline_stages_take_empty_tables(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").where("doc_id IS NULL")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small).count() == 0


@pytest.mark.parametrize("tag", ["<p data-x=it's>", "<p title=\"5\" tall\">", "<p title='a > b' class=text>", "<p data-x = \"it's\">"])
def test_quotes_inside_tags(text_model, tag):
    body = " ".join(f"Sentence {i} of the article tells a little more." for i in range(12))
    page = f"<html><body><nav><a href=/>Home</a></nav><article><h1>Title</h1>{tag}{body}</p><p>{body}</p></article></body></html>"
    assert text_model.extract([page]) == [f"Title {body} {body}"]


def test_a_long_page_of_open_tags_takes_seconds(text_model):
    start = time.monotonic()
    text_model.extract(["<a " * 330_000 + "'"])
    text_model.extract(["<a x=\"" * 160_000])
    assert time.monotonic() - start < 20


def test_words_of_letters_are_encoded_as_in_the_library():
    definition = tokenizer_file("word_bpe_49k.json")
    library, encoder = Tokenizer.from_str(definition.decode()), token_files.WordEncoder(definition)
    rng = random.Random(4)
    letters = [c for c in map(chr, range(0x61, 0x3100)) if c.isalpha() and c.lower() == c]
    words = ["".join(rng.choices(letters if i % 2 else "abcdeilnorstuéñ", k=rng.randint(1, 12))) for i in range(20_000)] + ["a" * 3000, "ʹ", "ᄀ가"]
    for word, found in zip(words, library.encode_batch_fast(words, add_special_tokens=False)):
        assert encoder.ids(word) == np.array(found.ids, "<u4").tobytes()


CLASHING = ["quality", "language", "site_rating", "_site", "_text", "copies", "_copies", "own", "doc", "col", "taken", "component_id"]


def test_pipeline_stages_keep_clean_documents_once(spark, tmp_path):
    # Made-up documents: three of them three times each, near copies, and one without letters; some rows have no source or language.
    draw = random.Random(8)
    words = [f"{a}{b}{c}" for a in "bdklmnrst" for b in ("a", "e", "io") for c in ("n", "ra", "s")]
    texts = [" ".join(draw.choices(words, k=80)) + "." for _ in range(12)]
    texts += [texts[0] + " end", texts[1]]
    rows = [(i, t, "xx" if i % 2 else None, f"s{i % 3}" if i % 4 else None, *range(len(CLASHING))) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"`{c}` int" for c in CLASHING)
    docs = spark.createDataFrame(rows + rows[3:6] * 2, schema)
    spark.createDataFrame([(0, None)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)
    kept = {name: stages[name](spark, docs, str(tmp_path)) for name in ("quality", "language", "near duplicates", "source mix")}
    assert all(k.columns == docs.columns for k in kept.values())
    whole = sorted(map(tuple, docs.collect()))
    assert sorted(map(tuple, kept["quality"].collect())) == whole and sorted(map(tuple, kept["language"].collect())) == whole
    assert sorted(map(tuple, kept["near duplicates"].collect())) == rows[:12]
    mixed = [tuple(r) for r in kept["source mix"].collect()]
    assert set(mixed) <= set(rows) and max(mixed.count(r) for r in mixed) <= 2
    size = sum(len(r[1].split()) for r in rows)
    assert abs(sum(len(r[1].split()) for r in mixed) - 1.5 * size) < 0.1 * size
    assert stages["token ids"](spark, docs, str(tmp_path)).count() == len(whole)
