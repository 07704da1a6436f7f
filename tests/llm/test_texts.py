"""Encoding, quality, language and personal data operators on small made-up texts."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import tickwise.llm.byte_bpe as byte_bpe
from tickwise.llm.byte_bpe import ByteBpe, decode_ids, encode_texts, read_ranks
from tickwise.llm.disclosure import disclosures, sanitise
from tickwise.llm.language_id import identify_language, learn_languages
from tickwise.llm.quality_model import fit, learn_quality, score, score_quality
from tickwise.llm.texts import running, total

DOCS = "doc_id long, text string, source string, lang string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def reference(ranks):
    pairs = {byte_bpe.base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=pairs, special_tokens={})


def test_halves_join_to_the_same_tokens(ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "PIECE", 12)
    monkeypatch.setattr(byte_bpe, "WINDOW", 2)
    bpe, whole, rnd = ByteBpe(ranks), reference(ranks), random.Random(1)
    parts = ["'", "s", "'re", "  ", "\n", " ", "\t", "a", "é", "22", "!", "?!", "\x1c", "\u00a0", " word", "\U0001f600", "<|endoftext|>"]
    for _ in range(2000):
        text = "".join(rnd.choices(parts, k=rnd.randrange(120)))
        ids = bpe.encode(text)
        assert ids == whole.encode_ordinary(text) and bpe.decode(ids) == text.encode()


def test_texts_round_trip(spark, ranks):
    texts = [None, "", " ", "It's <|endoftext|>", "long wörds " * 9000, "x" * 40_000, "long wörds " * 9000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("old"))
    rows = decode_ids(encode_texts(docs, ranks), ranks).collect()
    whole = reference(ranks)
    assert {r.doc_id: (r.ids, bytes(r.decoded)) for r in rows} == {i: (whole.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts)}
    assert encode_texts(docs.limit(0), ranks).collect() == []


def test_running_folds(spark):
    rnd = random.Random(3)
    arrays = [[], [5], *([rnd.randrange(99) for _ in range(n)] for n in (2, 255, 256, 257, 1500))]
    rows = spark.createDataFrame([(a,) for a in arrays], "a array<int>").select("a", running(F.col("a"), total).alias("s"), running(F.col("a"), F.array_max).alias("m")).collect()
    for r in rows:
        assert r.s == np.cumsum(r.a, dtype=int).tolist() and r.m == np.maximum.accumulate(np.array(r.a, dtype=int)).tolist()


def repetitive(rnd):
    return "\n".join(" ".join(rnd.choices(["a", "b", "c#", "|", "Dé", "e"], k=rnd.randrange(9))) for _ in range(rnd.randrange(12)))


def test_trees_learn_an_interaction():
    rnd = np.random.default_rng(0)
    x = rnd.normal(size=(4000, 18))
    y = ((x[:, 2] > 0.3) ^ (x[:, 5] > 0)).astype(float)
    chance = score(fit(x[:3000], y[:3000]), x[3000:])
    assert ((chance >= 0.5) == y[3000:]).mean() > 0.95


def test_quality_is_learned_from_labels(spark):
    rnd = random.Random(6)
    good = lambda: " ".join(rnd.choices(["the", "reason", "walked.", "Home", "and", "small"], k=80))
    bad = lambda: " ".join(rnd.choices(["BUY###", "$$$", "now|", "the", "NOW"], k=80))
    rows = [(i, good() if i % 2 else bad(), None, None) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, "", None, None), (902, "one", None, None)], DOCS)
    labels = spark.createDataFrame([*((i, i % 2) for i in range(200)), (1, None), (5000, 1)], "doc_id long, quality int")
    found = {r.doc_id: r for r in score_quality(docs.withColumn("score", F.lit("old")), learn_quality(docs, labels)).collect()}
    assert len(found) == 403 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())
    assert np.mean([found[i].predicted == i % 2 for i in range(200, 400)]) > 0.98
    assert found[900].score == found[901].score
    unlearned = score_quality(docs, learn_quality(docs, labels.limit(0))).select("score").distinct().collect()
    assert [r.score for r in unlearned] == [0.5]


def test_languages(spark):
    words = {"en": ["the", "water", "house", "walking"], "de": ["das", "wasser", "häuschen", "gehend"], "es": ["el", "agua", "casita", "caminando"]}
    rnd = random.Random(7)
    rows = [(i, " ".join(rnd.choices(words[lang], k=30)), None, lang) for i in range(150) for lang in [rnd.choice(list(words))]]
    model = learn_languages(spark.createDataFrame([*rows, (999, None, None, "en"), (998, "zzz", None, None)], DOCS))
    asked = {"The WATER, the house!": "en", "walked waterhouses": "en", "häuser wassern": "de", "casas caminan": "es", None: "und", "": "und", "12 ½ !?": "und"}
    docs = spark.createDataFrame([(i, t, None, "old") for i, t in enumerate(asked)], DOCS)
    found = identify_language(docs, model).collect()
    assert {r.text: r.lang_pred for r in found} == asked and all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in identify_language(docs, learn_languages(docs.limit(0))).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    rows = [(i, "the water house walking", None, "en") for i in range(3000)] + [(5000, "el agua casita caminando", None, "es")]
    model = learn_languages(spark.createDataFrame(rows, DOCS), sample_rows=20)
    assert model.languages == ("en", "es")
    found = identify_language(spark.createDataFrame([(1, "agua caminando", None, None), (2, "water walking", None, None)], DOCS), model)
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {1: "es", 2: "en"}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(d := re.sub("[^0-9]", "", v)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(re.sub("[^0-9]", "", v)) <= 15),
}


def test_identifiers_equal_plain_matching(spark):
    # Made-up addresses and numbers, valid and not, run together at random.
    rnd = random.Random(9)
    parts = ["a@b.co", "x.y@z-1.example.org", "@", ".", "1.2.3.4", "256.1.1.1", "0255.1.2.3", "4111 1111-1111 1111", "4111111111111112", "+1 (222) 333-4444", "+12", " ", "é😀", "-", "%", "7", "word"]
    texts = [None, "", "9" * 20_000, "a" * 50_000, *("".join(rnd.choices(parts, k=rnd.randrange(30))) for _ in range(400))]
    rows = disclosures(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert [(f.kind, f.start, f.end) for f in r.found] == [(k, m.start(), m.end()) for k, (p, valid) in KINDS.items() for m in re.finditer(p, text) if valid(m[0])], text


def test_terms_that_reveal_an_identifier(spark):
    # A made-up nickname stands near one made-up number in five texts and nowhere else.
    filler = [" ".join(hashlib.md5(f"{i} {k}".encode()).hexdigest().translate(str.maketrans("0123456789", "ghijklmnop"))[:7] for k in range(12)) for i in range(60)]
    rows = [(i, f"{filler[i]} common Quickfoot answers +1 (222) 333-4444 today {filler[i + 9]}") for i in range(5)]
    rows += [(10 + i, f"{filler[i + 5]} common answers today {filler[i]}") for i in range(40)]
    rows += [(70 + i, f"{filler[50]} copied text +1 (999) 333-4444 again {filler[51]}") for i in range(6)]
    rows += [(90, None), (91, "")]
    docs = spark.createDataFrame([(*r, 5, "x") for r in rows], "doc_id long, text string, n_chars long, found string")
    clean = {r.doc_id: r for r in sanitise(docs).collect()}
    assert len(clean) == len(rows)
    assert clean[2].text == f"{filler[2]} common  answers [PHONE] today {filler[11]}" and clean[2].n_chars == len(clean[2].text)
    assert clean[73].text == f"{filler[50]} copied text [PHONE] again {filler[51]}"
    assert all(clean[i].text == text and clean[i].n_chars == 5 for i, text in rows if 10 <= i < 70 or i >= 90)


def test_terms_reveal_changing_identifiers(spark):
    # Made-up names and a made-up customer number come with a different made-up address each time, far from it.
    filler = [" ".join(hashlib.md5(f"{i} {k}".encode()).hexdigest().translate(str.maketrans("0123456789", "ghijklmnop"))[:7] for k in range(20)) for i in range(60)]
    rows = [(i, f"Dear Quickfoot, Lee, K4711: {filler[i]} the end, x{i}@mail{i}.example") for i in range(4)]
    rows += [(10, f"{filler[10]} the QUICKFOOT, LEE and k4711."), (11, f"{filler[11]} the Leeward K47110")]
    rows += [(20 + i, f"Dear all: {filler[20 + i]} the end") for i in range(30)]
    clean = {r.doc_id: r.text for r in sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[2] == f"Dear [TERM], [TERM], [TERM]: {filler[2]} the end, [EMAIL]"  # 4 of 5 texts hold an address: disclosure 0.9
    assert clean[10] == f"{filler[10]} the [TERM], [TERM] and [TERM]."
    assert all(clean[i] == text for i, text in rows if i > 10)


def test_near_copies_reveal_nothing(spark):
    # Made-up text, copied with one word changed each time, with one made-up address.
    words = [hashlib.md5(str(k).encode()).hexdigest().translate(str.maketrans("0123456789", "ghijklmnop"))[:7] for k in range(150)]
    rows = [(i, " ".join([*words[: 20 * i], f"changed{i}", *words[20 * i + 1 :], "a@mail.example"])) for i in range(7)]
    rows += [(10 + i, f"other text {i}") for i in range(60)]
    found = disclosures(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows) and not any(r.terms for r in found)
