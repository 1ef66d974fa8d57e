"""Toxicity, secrets, benchmark passages and license notices, on texts made up for the tests."""

import random
import string

import duckdb
import pytest
from pyspark.sql import functions as F

from tributary.llm.decontaminate import ItemIndex, benchmark_passages, drop_contaminated, edit_budget
from tributary.llm.licenses import DOCUMENTS_WITH_NOTICE_SQL, document_licenses, license_notices
from tributary.llm.secrets import fit_random_strings, fixed_spans, overlap_test, secret_spans
from tributary.llm.toxicity import document_toxicity, drop_toxic, fit_toxicity, learning_rows, toxicity_scores

LETTERS = "abcdefghij klmnop"


def edit_distance(one: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        new = [i]
        for j, b in enumerate(other, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return row[-1]


def edited(rng: random.Random, text: str, edits: int) -> str:
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        chars[at:at + 1] = rng.choice(([], [rng.choice(LETTERS)], [chars[at], rng.choice(LETTERS)]))
    return "".join(chars)


def test_every_passage_within_the_edit_budget_is_found():
    rng = random.Random(5)
    items = ["".join(rng.choices(LETTERS, k=rng.randint(12, 300))) for _ in range(20)]
    index = ItemIndex.of(list(range(20)), items)
    for _ in range(150):
        item = rng.randrange(20)
        passage = edited(rng, items[item], rng.randint(0, edit_budget(len(items[item]))))
        text = "".join(rng.choices(LETTERS, k=rng.randint(0, 90))) + passage + "".join(rng.choices(LETTERS, k=rng.randint(0, 90)))
        found = [hit for hit in index.passages(text) if hit[0] == item]
        assert found
        assert all(edit_distance(items[item], text[start:end]) == edits for _, start, end, edits in found)


def test_contaminated_documents_go(spark):
    item = "the quick brown fox jumps over the lazy dog near the river bank"
    docs = spark.createDataFrame([(1, f"before {item.upper()} after", 1), (2, "clean text", 1), (3, None, 1), (4, "", 1), (None, item, 1)],
                                 "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    assert [tuple(r) for r in benchmark_passages(spark, docs, items).collect()] == [(1, 7, 7, 7 + len(item), 0)]
    assert {r.doc_id for r in drop_contaminated(spark, docs, items).collect()} == {2, 3, 4, None}
    assert drop_contaminated(spark, docs, items.limit(0)).count() == 5
    assert benchmark_passages(spark, docs.limit(0), items).count() == 0


def test_short_items_are_found_as_whole_words_and_drop_nothing(spark):
    docs = spark.createDataFrame([(1, "Paris, not Parish; PARIS"), (2, "comparison"), (3, "paris")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "Paris"), (8, ""), (9, "paris")], "item_id long, text string")
    found = {tuple(r) for r in benchmark_passages(spark, docs, items).collect()}
    assert found == {(d, i, s, s + 5, 0) for d, s in ((1, 0), (1, 19), (3, 0)) for i in (7, 9)}
    assert drop_contaminated(spark, docs, items).count() == 3


def test_repeated_characters_are_counted_piece_by_piece(monkeypatch):
    code = ["if ready:\n" + " " * 60 + f"start({i})" for i in range(5)]
    text = " " * 200 + code[4] + " " * 200
    whole = ItemIndex.of(list(range(5)), code).passages(text)
    monkeypatch.setattr("tributary.llm.decontaminate.PAIRS_AT_ONCE", 1000)
    assert ItemIndex.of(list(range(5)), code).passages(text) == whole
    assert (4, 200, 200 + len(code[4]), 0) in whole


def test_toxicity_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = document_toxicity(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").select("score", "toxic").collect()
    toxic, other = [r.score for r in rows if r.toxic], [r.score for r in rows if not r.toxic]
    pairs = [(a > b) + 0.5 * (a == b) for a in toxic for b in other]
    assert sum(pairs) / len(pairs) > 0.98
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()


def test_toxicity_of_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    model = fit_toxicity(spark, learning_rows(docs, spark.read.parquet(f"{odd}/labels.parquet")))
    rows = spark.createDataFrame([(1, None), (2, ""), (None, "a"), (3, "x" * 200_000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in toxicity_scores(spark, rows, model).collect())
    assert drop_toxic(spark, docs, model).columns == docs.columns
    one_kind = fit_toxicity(spark, spark.createDataFrame([(1, "a", 0), (2, "b", None)], "id long, text string, toxic int"))
    assert one_kind.score("anything") < 0.1


@pytest.mark.parametrize(("text", "spans"), [  # credentials made up for the test
    ("password=abcdef", [("assign", 0, 15)]),
    ("é API_KEY: 'abc-123'", [("assign", 2, 19)]),
    ("secret: token: abcdefgh", []),
    ("password=abc", []),
    ("AKIA" + "A1" * 8, [("access", 0, 20)]),
    ("token=" + "0a" * 12, [("assign", 0, 30), ("hex", 6, 30)]),
    ("", []),
])
def test_fixed_patterns(text, spans):
    assert [(kind, start, end) for start, kind, end in fixed_spans(text)] == spans


def test_code_identifiers_are_seldom_called_random(spark, sf001):
    names = """buildShippingAddressFromOrder MAX_CONCURRENT_DOWNLOADS_PER_HOST EmployeeDirectoryController parse_optional_timestamp
        InventoryReservationService unsubscribeFromAllChannels default_partition_assignment_strategy createInvoiceLineItems
        ScheduledReportGenerator PAYMENT_GATEWAY_TIMEOUT_SECONDS normalize_phone_number_prefix LocationHistoryRepository
        validateCreditCardExpiryDate first_name_last_name_index RollingWindowAverageCalculator STATE_STORE_DIRECTORY_PREFIX
        OrderConfirmationMailTemplate convert_currency_to_euro HealthCheckEndpointConfiguration flushPendingNotifications""".split()
    rng = random.Random(11)  # keys made up for the test
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=k)) for k in (20, 24, 32, 40) * 25]
    model = fit_random_strings(spark, spark.read.parquet(f"{sf001}/documents.parquet"))
    assert sum(model.score(name) >= model.least for name in names) <= len(names) // 4
    assert sum(model.score(key) >= model.least for key in keys) >= 0.97 * len(keys)


def test_without_labelled_secrets_nothing_is_random(spark):
    docs = spark.createDataFrame([(1, "only ordinary words here, and aZ3kQ9xW7vB2nM5tR8yU1pL4")], "doc_id long, text string")
    model = fit_random_strings(spark, docs)
    assert secret_spans(spark, docs, model).first().spans == []
    assert secret_spans(spark, docs.limit(0), fit_random_strings(spark, docs.limit(0))).count() == 0


def test_random_strings_are_learned_from_every_document(spark):
    """Few of many documents have a secret: those that come last when ids are ordered by hash."""
    ids = spark.range(20_100).select(F.col("id").alias("doc_id"))
    last = {r.doc_id for r in ids.orderBy(F.xxhash64("doc_id").desc()).limit(100).collect()}
    rng = random.Random(3)  # secrets made up for the test
    rows = [(i, "secret=" + "".join(rng.choices(string.ascii_letters + string.digits, k=40)) if i in last else "ordinary_words in a line")
            for i in range(20_100)]
    model = fit_random_strings(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert model.score("".join(rng.choices(string.ascii_letters + string.digits, k=32))) >= model.least


def test_random_strings_are_told_from_identifiers(spark):
    rng = random.Random(2)
    words = ["customer", "account", "service", "message", "window", "average", "stream", "location"]
    rows = [(i, " ".join("_".join(rng.choices(words, k=4)) for _ in range(20)) + " secret=" + "".join(
        rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789", k=40))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit_random_strings(spark, docs)
    key = "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789", k=32))
    tests = spark.createDataFrame([(1, f"see {key} here"), (2, "message_average_window_location"), (3, None)], docs.schema)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_spans(spark, tests, model).collect()}
    assert got == {1: [("random", 4, 36)], 2: [], 3: []}


def test_license_notices_equal_plain_search(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{sf001}/documents.parquet'")
    found = {(r.doc_id, r.license) for r in document_licenses(spark, sf001).collect()}
    assert found == set(con.execute(DOCUMENTS_WITH_NOTICE_SQL).fetchall())


def test_every_license_line_is_found(spark, data_root):
    lines = {"Released under the MIT License.": "MIT", "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
             "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
             "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0"}
    for folder in ("sf0.1", "odd"):
        docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
        expected = {(r.doc_id, name) for r in docs for line, name in lines.items() if line in (r.text or "")}
        assert {name for _, name in expected} == set(lines.values())
        assert {(r.doc_id, r.license) for r in document_licenses(spark, f"{data_root}/{folder}").collect()} == expected


def test_wordings_of_licenses(spark):
    lines = [("# This file is distributed under the MIT license (see LICENSE)", {"MIT"}),
             ("// SPDX-License-Identifier: MIT", {"MIT"}),
             ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
             ("# under the terms of the GNU Lesser General Public License as published by\n# the Free Software Foundation; either"
              " version 3 of the License", {"LGPL-3.0"}),
             ("Creative Commons Attribution-ShareAlike 4.0 International License", {"CC-BY-SA-4.0"}),
             ("Available under the BSD 3-Clause License", {"BSD-3-Clause"}),
             ("Licensed under the Apache License, Version 1.1", set()), ("The students met at MIT. License plates were new.", set())]
    docs = spark.createDataFrame([(i, f"Some words before. {line}\nand after") for i, (line, _) in enumerate(lines)],
                                 "doc_id long, text string")
    found = license_notices(spark, docs).collect()
    assert [{r.license for r in found if r.doc_id == i} for i in range(len(lines))] == [names for _, names in lines]


def test_license_notice_places(spark):
    gpl, cc = "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY 4.0."
    rows = [(1, "one two " + gpl.upper().replace(" ", "\n ")), (2, cc), (3, "word " * 5000 + gpl), (4, None), (5, ""),
            (6, "licensed under nothing at all"), (None, gpl)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, license string")
    got = {(r.doc_id, r.license, r.first_word, r.share) for r in license_notices(spark, docs).collect()}
    assert got == {(1, "GPL-3.0", 2, 1.0), (2, "CC-BY-4.0", 0, 1.0), (3, "GPL-3.0", 5000, 1.0)}
    assert license_notices(spark, docs.limit(0)).count() == 0


def test_overlap_test_equals_comparing_every_span():
    rng = random.Random(4)
    for _ in range(300):
        spans = sorted((a, "hex", a + rng.randint(1, 9)) for a in (rng.randint(0, 40) for _ in range(rng.randint(0, 6))))
        start = rng.randint(0, 45)
        end = start + rng.randint(1, 9)
        assert overlap_test(spans)(start, end) == any(a < end and b > start for a, _, b in spans)
