import random
import sys

import pytest

import tickwise.llm.near_dedup as near_dedup
from tickwise.llm.components import components
from tickwise.llm.near_dedup import drop_near_duplicates, near_duplicate_groups

sys.path.insert(0, __file__.rpartition("/")[0])
import brute  # noqa: E402

SCHEMA = "doc_id long, text string"


def made_up_docs(seed, n=120):
    """Made-up texts: originals, chains of edited copies, and a passage that many share."""
    rnd = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rnd.choices(vocabulary, k=60)
    docs, texts = {}, []
    for i in range(n):
        if texts and rnd.random() < 0.6:
            words = list(rnd.choice(texts[-40:]))
            for _ in range(rnd.randrange(4)):
                words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
        else:
            words = rnd.choices(vocabulary, k=rnd.randrange(20, 90)) + passage * (rnd.random() < 0.5)
        texts.append(words)
        docs[i * 3] = " ".join(words)
    return docs


def found(spark, docs):
    return {r.doc_id: r.component_id for r in near_duplicate_groups(spark.createDataFrame(list(docs.items()), SCHEMA)).collect()}


def test_components_equal_brute_force(spark):
    docs = made_up_docs(1)
    assert found(spark, docs) == brute.components(docs)


@pytest.mark.parametrize("seed", [2, 3])
def test_groups_and_nodes_too_large_for_one_task(spark, monkeypatch, seed):
    monkeypatch.setattr(near_dedup, "GROUP_ROWS", 8)
    monkeypatch.setattr(near_dedup, "LEAF", 16)
    monkeypatch.setattr(near_dedup, "DEPTH", 3)
    docs = made_up_docs(seed)
    assert found(spark, docs) == brute.components(docs)


def test_odd_texts(spark):
    long = " ".join(f"x{i}" for i in range(60_000))
    rows = [
        (1, None), (2, ""), (3, " \n\t"), (4, "One two"), (5, "one  TWO"), (6, "one two three"), (7, "É a b c d"), (8, "é a b c d"),
        (9, long), (10, long + " end"), (4, "one two"), (None, "one two"), (None, None),
    ]
    groups = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(groups) == len(rows)
    of = {(r.doc_id, r.n_shingles): (r.component_id, r.kept) for r in groups}
    assert of[1, 0] == (1, True) and of[2, 0] == (2, True) and of[3, 0] == (3, True)
    assert of[5, 1] == (4, False) and of[4, 1] == (4, True) and of[None, 1] == (4, False)
    assert of[6, 1] == (6, True) and of[7, 1] == (7, True) and of[8, 1] == (8, True)
    assert of[10, 59_997] == (9, False)
    kept = drop_near_duplicates(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", first string")).collect()
    assert sorted((r.doc_id is None, r.doc_id, None if r.text is None else len(r.text)) for r in kept if r.doc_id) == [
        (False, 1, None), (False, 2, 0), (False, 3, 3), (False, 4, 7), (False, 6, 13), (False, 7, 9), (False, 8, 9), (False, 9, len(long)),
    ]


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_component_labels(spark):
    edges = [(5, 4), (4, 9), (9, 2), (7, 8), (3, 3), *((i, i + 1) for i in range(100, 160))]
    rows = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in rows} == {5: 2, 4: 2, 9: 2, 2: 2, 7: 7, 8: 7, **{i: 100 for i in range(100, 161)}}
