"""Packing, conversations and dated lists, on rows made up for the tests."""

import datetime as dt
import os

import numpy as np
from tokenizers import Tokenizer

from tributary.llm import packing
from tributary.llm.components import first_ancestors
from tributary.llm.packing import packed_pieces
from tributary.llm.quotes import linked_conversations
from tributary.llm.urllists import captures_on_lists


def test_packing_keeps_every_token_once(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [None, "", " ", "a  b \n c", "it's 'quoted' text\n\n and   more ", "naïve café 42 <|endoftext|>", "a<|endoftext|>b  <|endoftext|> c", "word " * 3000,
             "x" * 5000, *(f"document {i} " * (i + 1) for i in range(40))]
    docs = spark.createDataFrame([(i, t, f"s{i % 3}" if i % 5 else None, 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, tokens int")
    pieces = packed_pieces(spark, docs, folder).toPandas().sort_values(["doc_id", "start"])
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        own = pieces[pieces.doc_id == i]
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (own.start == own.length.cumsum() - own.length).all() and (own.doc_tokens == len(ids)).all()
    placed = pieces.sort_values(["sequence_id", "offset"])
    assert (placed.offset == placed.groupby("sequence_id").length.cumsum() - placed.length).all()
    filled = placed.groupby("sequence_id").length.sum()
    assert (filled <= 1024).all() and (filled < 1024).sum() <= 1
    assert packed_pieces(spark, docs.limit(0), folder).count() == 0


def test_sources_keep_their_share_in_every_sequence(spark):
    rows = [(i, "some words here " * 20, "large" if i % 4 else "small") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = packed_pieces(spark, docs, os.environ["TOKENIZER_DIR"]).toPandas()
    pieces["small"] = pieces.length.where(pieces.doc_id % 4 == 0, 0)
    sequences = pieces.groupby("sequence_id")[["small", "length"]].sum()
    assert len(sequences) > 20
    assert ((sequences.small / sequences.length - 0.25).abs() < 0.01)[sequences.length == 1024].all()


def test_lots_keep_all_tokens_and_small_sources_send_useful_pieces(spark, monkeypatch):
    monkeypatch.setattr(packing, "SEQUENCES_PER_LOT", 4)
    rows = [(i, "some words here " * 60, "large") for i in range(300)] + [(i, "few words", "small") for i in range(900, 960)]
    rows += [(7, "the same id again", "large"), (7, "word " * 9000, "large")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = packed_pieces(spark, docs, os.environ["TOKENIZER_DIR"]).toPandas()
    placed = pieces.sort_values(["sequence_id", "offset"])
    assert (placed.offset == placed.groupby("sequence_id").length.cumsum() - placed.length).all()
    assert (placed.groupby("sequence_id").length.sum() <= 1024).all() and placed.sequence_id.nunique() <= pieces.length.sum() / 1024 * 1.1
    whole = pieces.groupby(["doc_id", "doc_tokens"]).length.sum().reset_index()
    assert len(whole) == len(rows) and (whole.length == whole.doc_tokens).all()
    # The end of a sequence may cut what the small source has saved up.
    assert pieces[pieces.doc_id >= 900].sequence_id.nunique() <= 2 * (60 * 3 // 32)


def test_quotes_link_replies(spark):
    rows = [  # messages made up for the test
        (1, "Shall we meet?"),
        (2, "> Shall we  MEET?\nYes, on Monday."),
        (3, ">> Shall we meet?\n> Yes, on Monday.\nFine."),
        (4, "> never said by anyone\nA new topic"),
        (5, "Shall we meet?"),
        (6, "> Yes, on Monday.\nMonday is bad.\n> Shall we meet?\nSorry."),
        (7, None), (8, ""), (None, "> Fine."),
    ]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "message_id long, text string, level int")
    got = {r.message_id: (r.conversation_id, r.parent_id, r.text) for r in linked_conversations(spark, docs).collect()}
    assert got == {1: (1, None, "Shall we meet?"), 2: (1, 1, "Yes, on Monday."), 3: (1, 2, "Fine."), 4: (4, None, "A new topic"),
                   5: (5, None, "Shall we meet?"), 6: (1, 2, "Monday is bad.\nSorry."), 7: (7, None, ""), 8: (8, None, "")}
    assert linked_conversations(spark, docs.limit(0)).count() == 0


def parents_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "message_id long, text string")
    return [r.parent_id for r in linked_conversations(spark, docs).orderBy("message_id").collect()]


def test_equal_messages_are_told_apart_by_what_they_quote(spark):
    texts = [  # messages made up for the test
        "Is it Monday?", "Is it Tuesday?", "> Is it Monday?\nYes.", "> Is it Tuesday?\nYes.",
        ">> Is it Tuesday?\n> Yes.\nGood.", ">> Is it Monday?\n> Yes.\nFine.", "> Yes.\n>> Is it Monday?\n\nAt last.",
        ">> Is it Sunday?\n> Yes.\nReally?", "Hello", "> Hello\nHi, first", "Hello", "> Hello\nHi, second", "Hello"]
    assert parents_of(spark, texts) == [None, None, 1, 2, 4, 3, 3, None, None, 9, None, 11, None]


def test_parts_of_a_message_are_quoted(spark):
    texts = [  # messages made up for the test
        "Hi all,\nthe office moves in May.\nBring boxes.\n\nWho orders\nthe van?\n\nBye", "Hi all,\nlunch is at one.\n\nBye",
        "> Bring boxes.\nHow many?", "> Who orders the van?\nI do.", "> the office moves in May.\nGood.\n> Who orders\n> the van?\nNot me.",
        "> Hi all,\n> something nobody here wrote\nWhat?", "> Hi all,\n> lunch is at one.\nSee you.",
        ">> Bring boxes.\n> How many?\nTen."]
    assert parents_of(spark, texts) == [None, None, 1, 1, 1, None, 2, 3]


def test_lists_count_as_they_stood_at_the_fetch(spark):
    def day(n):
        return dt.datetime(2025, 6, n)

    changes = spark.createDataFrame([
        ("spam", "example.com", True, day(2)), ("spam", "example.com", False, day(5)), ("spam", "example.com", True, day(9)),
        ("adult", "a.example.com", True, day(4)), ("spam", "other.org", True, day(1)), ("spam", "other.org", False, day(1)),
        (None, "x.org", True, day(1)), ("spam", "x.org", None, day(1))], "list string, domain string, listed boolean, changed_at timestamp")
    rows = [(1, "http://A.Example.com:80/x", day(1)), (2, "http://a.example.com", day(2)), (3, "https://u@a.example.com/?q", day(4)),
            (4, "http://a.example.com/", day(5)), (5, "http://notexample.com/", day(3)), (6, "http://other.org./", day(3)),
            (7, None, day(3)), (8, "no host", day(3)), (9, "http://example.com", None), (10, "http://example.com/", day(20))]
    captures = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, fetched_at timestamp, list string")
    got = {r.page_id: r.lists for r in captures_on_lists(spark, captures, changes).collect()}
    assert got == {1: [], 2: ["spam"], 3: ["adult", "spam"], 4: ["adult"], 5: [], 6: ["spam"], 7: [], 8: [], 9: [], 10: ["spam"]}
    assert captures_on_lists(spark, captures.limit(0), changes).count() == 0
    assert {r.blocked for r in captures_on_lists(spark, captures, changes.limit(0)).collect()} == {False}


def test_each_capture_of_a_page_has_its_own_lists(spark):
    days = [dt.datetime(2025, 6, n) for n in (1, 3, 6)]
    changes = spark.createDataFrame([("spam", "example.com", True, dt.datetime(2025, 6, 2)), ("spam", "example.com", False, dt.datetime(2025, 6, 5))],
                                    "list string, domain string, listed boolean, changed_at timestamp")
    captures = spark.createDataFrame([(1, "http://example.com/", day) for day in days], "page_id long, url string, fetched_at timestamp")
    got = {r.fetched_at: r.lists for r in captures_on_lists(spark, captures, changes).collect()}
    assert got == dict(zip(days, [[], ["spam"], []], strict=True))


def test_first_ancestors_of_long_and_short_branches(spark):
    parents = {i: i - 1 for i in range(1, 40)} | {100: 20, 101: 100, 201: 200}

    def root(i):
        return root(parents[i]) if i in parents else i

    rows = spark.createDataFrame(list(parents.items()), "id long, parent_id long")
    assert sorted((r.id, r.root) for r in first_ancestors(spark, rows).collect()) == sorted((i, root(i)) for i in parents)
    assert first_ancestors(spark, rows.limit(0)).count() == 0
