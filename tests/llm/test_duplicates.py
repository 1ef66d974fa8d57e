"""Exact copies, near copies and shared passages against brute force, on texts made up for the tests."""

import random
import re

import pytest

from tributary.llm.exact import drop_exact_duplicates, exact_duplicates, text_identities
from tributary.llm.neardup import drop_near_duplicates, near_duplicate_components
from tributary.llm.passages import without_repeats

SCHEMA = "doc_id long, text string, keep_id string, level int, id string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, texts):
    """Texts with columns whose names clash with those that the operators use."""
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in texts], SCHEMA)


def made_up_texts(seed=3):
    rng = random.Random(seed)
    base = [" ".join(rng.choice("ab cd ef gh ij kl mn op".split()) + str(rng.randrange(60)) for _ in range(n))
            for n in (1, 2, 7, 60, 130, 130, 400)]
    texts = [None, "", " \t\n", "ONE", "one", *base, base[3].upper(), base[4].replace(" ", "  "), base[5]]
    for text in base[4:]:
        for edits in (1, 2, 3, 6, 12, 25):
            words = text.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(words))
    texts.append(base[6] + "\n" + base[4])
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [1, 3, 1024])
def test_names_are_equal_exactly_for_equal_texts(spark, block):
    texts = [(i, t) for i, t in enumerate(["", "a", "ab", "ab", "abcdefg", "abcdefg", "abcdefh", "ébcdefg", "", "aba", "aba"])]
    named = text_identities(spark, spark.createDataFrame(texts, "id long, text string"), block).collect()
    names = {r.id: (r.level, r.name) for r in named}
    for i, one in texts:
        for j, other in texts:
            if i != j and one == other:
                assert names[i] == names[j]
            elif i != j and i in names and j in names:
                assert names[i] != names[j]


def test_exact_groups_keep_the_smallest_id(spark):
    texts = made_up_texts()
    same = {}
    for i, t in texts:
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    want = {i: (min(g), len(g), i == min(g)) for g in same.values() for i in g}
    got = exact_duplicates(spark, table(spark, texts)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want
    kept = drop_exact_duplicates(spark, table(spark, [*texts, texts[0], (None, "no id")]))
    assert kept.columns == ["doc_id", "text", "keep_id", "level", "id"]
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == sorted(i for i, w in want.items() if w[2])
    assert kept.where("doc_id IS NULL").count() == 1


def test_rows_of_one_id_go_only_with_their_own_text(spark):
    rows = [(1, "a first text"), (2, "a first  text"), (2, "another text"), (2, "another text"), (3, "another text"), (4, None), (5, "")]
    kept = drop_exact_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == [(1, "a first text"), (2, "another text"), (4, "")]


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_near_copies_equal_brute_force(spark, width, percent):
    texts = made_up_texts()
    sets = {}
    for i, t in texts:
        words = WORD.findall((t or "").lower())
        runs = [tuple(words[k:k + width]) for k in range(len(words) - width + 1)] or [tuple(words)]
        sets[i] = set(runs) if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for i, one in sets.items():
            for j, other in sets.items():
                if one and other and 100 * len(one & other) >= percent * len(one | other):
                    root[i] = root[j] = min(root[i], root[j])
    got = near_duplicate_components(spark, table(spark, texts), width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), root[i]) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_passages_equal_brute_force(spark):
    texts = made_up_texts()
    words = {i: WORD.findall(t or "") for i, t in texts}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k:k + 50]), i)
    for r in without_repeats(spark, table(spark, texts)).collect():
        own = words[r.doc_id]
        gone = {k + j for k in range(len(own) - 49) if first[tuple(own[k:k + 50])] < r.doc_id for j in range(50)}
        assert (r.n_words, r.n_removed) == (len(own), len(gone))
        assert r.kept == " ".join(w for k, w in enumerate(own) if k not in gone)


def test_empty_tables_give_empty_results(spark):
    empty = table(spark, [])
    assert exact_duplicates(spark, empty).count() == 0
    assert near_duplicate_components(spark, empty).count() == 0
    assert drop_near_duplicates(spark, empty).count() == 0
    assert without_repeats(spark, empty).count() == 0
