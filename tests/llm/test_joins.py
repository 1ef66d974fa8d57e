"""Set joins, spelling variants and hard negatives against brute force, on rows made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.test_duplicates import WORD, made_up_texts, table
from tributary.llm import hardnegatives, setjoin, spelling


def components(texts, width, percent):
    sets = {}
    for i, t in texts:
        words = WORD.findall((t or "").lower())
        runs = [tuple(words[k:k + width]) for k in range(len(words) - width + 1)] or [tuple(words)]
        sets[i] = set(runs) if words else set()
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    root, before = {i: i for i in sets}, None
    while root != before:
        before = dict(root)
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    return {i: (len(s), root[i]) for i, s in sets.items()}


def short_texts():
    """Many texts of 5 to 40 words that differ in a few, so that both small and large sets have partners."""
    rng = random.Random(11)
    texts = []
    for size in range(5, 41):
        words = [f"w{rng.randrange(1000)}" for _ in range(size)]
        for edits in (0, 0, 1, 1, 2):
            copy = list(words)
            for _ in range(edits):
                copy[rng.choice([0, len(copy) - 1, rng.randrange(len(copy))])] = f"x{rng.randrange(1000)}"
            texts.append(" ".join(copy))
        texts.append(" ".join(words[:-1]))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("make", "width", "percent"), [(made_up_texts, 5, 80), (short_texts, 3, 60)])
def test_set_join_equals_brute_force(spark, make, width, percent):
    texts = make()
    got = setjoin.similar_set_components(spark, table(spark, texts), width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == components(texts, width, percent)


@pytest.mark.parametrize("largest", [0, 22])
def test_small_and_large_sets_give_the_same_groups(spark, monkeypatch, largest):
    monkeypatch.setattr(setjoin, "_largest_small", lambda members, percent: largest)
    texts = short_texts()
    got = setjoin.similar_set_components(spark, table(spark, texts), width=1).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == components(texts, 1, 80)


def test_a_template_with_own_text_on_each_page_forms_few_pairs(spark, monkeypatch):
    rng = random.Random(5)
    template = [f"t{k}" for k in range(200)]
    pages = [(i, " ".join(template + [f"own{i}-{k}" for k in range(10 if i % 2 else 60)])) for i in range(300)]
    compared, similar = [], setjoin._similar
    monkeypatch.setattr(setjoin, "_similar", lambda s, docs, pairs, *a: compared.append(pairs.count()) or similar(s, docs, pairs, *a))
    rng.shuffle(pages)
    got = setjoin.similar_set_components(spark, table(spark, pages)).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: 1 if i % 2 else i for i, _ in pages}
    assert sum(compared) < 3 * len(pages)


def test_only_what_may_match_is_shuffled(spark):
    texts = [(i, " ".join(f"w{i}-{k}" for k in range(60))) for i in range(100)]
    texts += [(100 + i, texts[i][1] + " end") for i in range(5)]
    docs = table(spark, texts).select(F.col("doc_id").alias("id"), "text")
    sets = setjoin._rarest_first(spark, docs, 5, 80)
    places = setjoin._without_own_shingles(spark, sets).select("id", F.posexplode("first").alias("place", "shingle"))
    all_places = sets.select("id", F.posexplode("first").alias("place", "shingle"))
    shared = all_places.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    wanted = {tuple(r) for r in all_places.join(shared, "shingle").select("id", "place", "shingle").collect()}
    assert {tuple(r) for r in places.where("shingle IS NOT NULL").collect()} == wanted
    assert 0 < len({i for i, _, _ in wanted}) <= 10
    assert {r.id for r in setjoin._with_ids(spark, docs, docs.where("id IN (3, 103)").select("id")).collect()} == {3, 103}


def test_repeated_and_missing_ids_and_long_texts(spark):
    long = " ".join(f"w{k}" for k in range(50_000))
    rows = [(1, long), (2, long + " end"), (2, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (None, long), (4, None)]
    got = setjoin.similar_set_components(spark, table(spark, rows)).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (2, 1), (2, 1), (3, 1), (3, 1), (4, 4)]
    assert setjoin.similar_set_components(spark, table(spark, [])).count() == 0


def forms_by_brute_force(texts, times):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) >= 6)
    words = {w: n for w, n in counts.items() if n >= 5}

    def one_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= times * words[w]}
    rows = set()
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n, len(near[w]), words.get(form.get(w))))
    return rows


@pytest.mark.parametrize("index_words", [7, 20_000])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, index_words):
    """With tiny indexes every frequent beginning is split over several of them."""
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)
    rng = random.Random(2)
    stems = ["ababab", "bababa", "aaaaaa", "aaaaaaa", "straßenbahn", "élèves", "Élèves", "computer", "commuter", "compute"]
    words = []
    for stem in stems:
        words += [stem] * rng.choice([6, 40, 300])
        for _ in range(12):
            k, letter = rng.randrange(len(stem)), rng.choice("abé")
            words += [stem[:k] + rng.choice(["", letter, letter + stem[k]]) + stem[k + 1:]] * rng.choice([4, 5, 9, 60])
    rng.shuffle(words)
    texts = [None, "", "12 -- 34", "LONG" * 2000, *(" ".join(words[i:i + 50]) for i in range(0, len(words), 50))]
    rows = [(i, t) for i, t in enumerate(texts)]
    got = spelling.spelling_variants(spark, table(spark, rows), times=3)
    assert {tuple(r) for r in got.select("word", "form", "root", "n", "n_near", "form_n").collect()} == forms_by_brute_force(texts, 3)
    assert any(r.form != r.root for r in got.where("form IS NOT NULL").collect())
    assert spelling.spelling_variants(spark, table(spark, [])).count() == 0


def test_bit_planes_give_exact_inner_products():
    rng = np.random.default_rng(4)
    values = rng.integers(-300, 300, size=(50, 13))
    values[0], values[1] = 0, -(2**20)
    planes = hardnegatives.bit_planes(values)
    for anchor in values:
        assert (hardnegatives.plane_scores(planes, hardnegatives.subset_sums(anchor)) == values @ anchor).all()


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hardnegatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(hardnegatives, "BLOCK_ANCHORS", 4)
    rng = np.random.default_rng(8)
    vectors = np.round(rng.normal(size=(120, 5)) + 1, 1)  # rounded, so that scores tie
    rows = [(i, [float(x) for x in v], int(i % 3), "x") for i, v in enumerate(vectors)]
    bad = [(900, None, 1, "x"), (901, [1.0, None, 1.0, 1.0, 1.0], 1, "x"), (902, [float("nan")] * 5, 1, "x"),
           (903, [float("inf")] * 5, 1, "x"), (904, [1.0] * 5, None, "x"), (None, [1.0] * 5, 1, "x"), rows[0], rows[5]]
    schema = "vec_id long, embedding array<double>, label int, id string"
    found = hardnegatives.hard_negatives(spark, spark.createDataFrame(rows + bad, schema), F.col("vec_id") % 10 == 0)
    values, want = np.floor(vectors * 256).astype(int), set()
    for a in range(0, 120, 10):
        scores = values @ values[a]
        order = sorted(range(120), key=lambda i: (-scores[i], i))
        for p in [i for i in order if i % 3 == a % 3 and i != a][:5]:
            hard = [i for i in order if i % 3 != a % 3 and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:5]
            want |= {(a, p, k + 1, i, int(scores[p]), int(scores[i])) for k, i in enumerate(hard)}
    assert {tuple(r) for r in found.collect()} == want
    assert hardnegatives.hard_negatives(spark, spark.createDataFrame([], schema), F.col("vec_id") % 10 == 0).count() == 0
