"""Passages of test items, and passages that repeat themselves, against plain searches."""

import random
import re
from fractions import Fraction

from tickwise.llm.decontamination import item_passages, remove_item_passages
from tickwise.llm.periodic_runs import collapse_runs
from tickwise.llm.queries import run_digests

ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def item_words(text):
    return ITEM_WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def searched(text, items, window):
    """Words of the text in a window of an item, and the items found."""
    words, hit, found = item_words(text), set(), set()
    for name, item in items:
        item = item_words(item)
        size = min(window, len(item))
        for i in range(len(words) - size + 1 if size else 0):
            if any(words[i : i + size] == item[j : j + size] for j in range(len(item) - size + 1)):
                hit |= set(range(i, i + size))
                found.add(str(name if name is not None else ""))
    return len(words), hit, sorted(found)


def made_up_texts(rnd, count):
    return [rnd.choice([" ", ", ", "\n"]).join(rnd.choice(["Ab", "ab", "é", "7", "x"]) for _ in range(rnd.randrange(30))) for _ in range(count)]


def test_item_passages_equal_a_plain_search(spark):
    rnd = random.Random(8)
    items = [(i // 2, text) for i, text in enumerate(made_up_texts(rnd, 30))] + [(None, "x x ab"), (90, None), (91, " .,")]
    docs = [(i, f"{text} {rnd.choice(items)[1] or ''}") for i, text in enumerate(made_up_texts(rnd, 60))] + [(100, None), (100, ""), (None, "ab"), (None, "ab")]
    frame, stored = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    expected = []
    for i, text in docs:
        n, hit, found = searched(text, items, 4)
        expected.append((i, n, len(hit), found))
    for words in (1000, 100):  # one automaton, and several in turn
        got = item_passages(frame, stored, window=4, automaton_words=words).collect()
        assert sorted([(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got], key=str) == sorted(expected, key=str)
        assert all(sum(s.end - s.start for s in r.spans) == r.n_hit for r in got)
    assert all(r.n_hit == 0 for r in item_passages(frame, stored.where("false")).collect())


def test_item_passages_are_cut_from_texts(spark):
    items = spark.createDataFrame([(1, "one two three four five")], "item_id long, text string")
    docs = [(1, "Before. One, two - THREE four! after all of that", "a"), (2, "one two three four", "b"), (3, None, "c"), (4, "nothing of it", "d")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, spans string")  # the caller's column keeps its content
    clean = {r.doc_id: (r.text, r.spans) for r in remove_item_passages(frame, items, window=4).collect()}
    assert clean == {1: ("Before. ! after all of that", "a"), 3: (None, "c"), 4: ("nothing of it", "d")}
    kept = remove_item_passages(frame, items, window=4, longest=4, coverage=1.0).collect()
    assert sorted(map(tuple, kept)) == sorted(docs)


def searched_runs(words):
    runs = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            run = words[start : at + period]
            if len(run) >= max(6, 4 * period) and all(run[d:] != run[:-d] for d in range(1, period)):
                runs.append((start, len(run), period))
            at += 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search(spark):
    rnd = random.Random(2)
    docs = [(1, None), (2, ""), (3, " \n"), (None, "a a a a a a"), (None, "a a a a a a"), (4, "a a a a a")]
    for i in range(10, 150):
        words = []
        for _ in range(rnd.randrange(5)):
            few = rnd.choice([1, 2, 5, 300])
            base = [f"w{rnd.randrange(few)}" for _ in range(rnd.choice([1, 2, 3, 7, 8, 9, 16, 31, 40]))]
            words += (base * 7)[: int(len(base) * rnd.uniform(0.5, 7))]
        docs.append((i, rnd.choice([" ", "\n", " \t"]).join(words)))
    found = collapse_runs(spark.createDataFrame([(*d, "own") for d in docs], "doc_id long, text string, found string")).collect()
    got = []
    for r in found:
        words = (r.text or "").split()
        runs = searched_runs(words)
        assert [tuple(x) for x in r.runs] == runs and r.n_words == len(words) and r.found == "own"
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        strongest = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=None)
        assert (tuple(r.strongest) if r.strongest else None) == strongest
        got.append((r.doc_id, r.text))
    assert sorted(got, key=str) == sorted(docs, key=str)


def test_run_digests(spark):
    docs = spark.createDataFrame([(1, "so a b a b a b a b a"), (2, None)], "doc_id long, text string")
    first, second = run_digests(docs).orderBy("doc_id").collect()
    assert first[1:6] == (1, 1, 9, 2, 4500) and second[1:6] == (0, None, None, None, None)
    again = spark.sql("select sha2('1,9,2\n', 256) runs, sha2('so a b', 256) kept, sha2('', 256) nothing").first()
    assert (first.runs_sha256, first.collapsed_sha256) == (again.runs, again.kept)
    assert second.runs_sha256 == second.collapsed_sha256 == again.nothing
