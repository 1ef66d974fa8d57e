"""Conversations rebuilt from messages that quote each other.

Lines that begin with ``>`` are quoted, and each further ``>`` is a level deeper.  A quoted passage is the text of an
earlier message, so its hash finds that message: the reply's parent.  Where several messages say the same, what they
quote themselves tells them apart.  The quotes are then dropped, because the parents are in the conversation themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.components import first_ancestors
from tributary.llm.tables import computed_once, saved

#: The marks before a quoted line, each with the space after it.
QUOTE_MARKS = r"^(?:>[ \t]?)++"


def passage_key(text: Column) -> Column:
    """A digest of a passage that ignores case and white space."""
    return F.unhex(F.md5(F.regexp_replace(F.lower(text), r"[\x20\x09-\x0D]+", "")))


def pieces(text: Column) -> Column:
    """The parts of a passage by which it is found: the whole, its paragraphs and its lines, without blank ones."""
    cut = F.concat(F.array(text), F.split(text, r"\n[ \t]*\n"), F.split(text, r"\n"))
    return F.array_distinct(F.filter(F.transform(cut, lambda piece: F.trim(piece)), lambda piece: piece != ""))


def context_keys(text: Column) -> Column:
    """Digests by which a passage is known as the context of another: the whole, its first line and its last."""
    lines = F.filter(F.split(text, r"\n"), lambda line: F.trim(line) != "")
    return F.array(passage_key(text), passage_key(F.get(lines, F.lit(0))), passage_key(F.element_at(lines, -1)))


def quoted_passages(messages: DataFrame) -> DataFrame:
    """``id, part, level, text, around``: runs of lines at the same quote level, numbered from the top, without blank runs.

    ``around`` has the digests of what is quoted one level deeper right before or after the run.
    Each message is cut inside its own row, so no line is shuffled.
    """
    def level(line: Column) -> Column:
        return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE_MARKS, 0), "[^>]", ""))

    def passage(start: Column, part: Column) -> Column:
        end = F.coalesce(F.get("starts", part + 1), F.size("lines"))
        lines = F.transform(F.slice("lines", start + 1, end - start), lambda line: F.regexp_replace(line, QUOTE_MARKS, ""))
        return F.struct(part.alias("part"), F.get("levels", start).alias("level"), F.array_join(lines, "\n").alias("text"))

    lines = messages.select("id", computed_once(F.split("text", r"\r?\n")).alias("lines"))
    marked = lines.select("id", "lines", computed_once(F.transform("lines", level)).alias("levels"))
    turns = F.filter(F.sequence(F.lit(0), F.size("lines") - 1),
                     lambda i: (i == 0) | (F.get("levels", i) != F.get("levels", i - 1)))
    runs = marked.select("id", "lines", "levels", computed_once(turns).alias("starts"))
    filled = runs.select("id", computed_once(F.filter(F.transform("starts", passage), lambda run: F.trim(run["text"]) != "")).alias("runs"))

    def with_context(run: Column, i: Column) -> Column:
        deeper = F.filter(F.array(F.get("runs", i - 1), F.get("runs", i + 1)), lambda other: other["level"] == run["level"] + 1)
        around = F.array_distinct(F.flatten(F.transform(deeper, lambda other: context_keys(other["text"]))))
        return F.struct(run["part"].alias("part"), run["level"].alias("level"), run["text"].alias("text"), around.alias("around"))

    return filled.select("id", F.inline(F.transform("runs", with_context)))


def piece_keys(passages: DataFrame) -> DataFrame:
    """``id, part, key, size, deep, plain, whole`` for each piece of a passage, alone and together with each context.

    ``size`` is the length of the piece and ``whole`` that of the passage; ``deep`` tells whether the key includes a
    context, and ``plain`` whether the passage has none.
    """
    cut = passages.select("id", "part", "around", F.length("text").alias("whole"), F.explode(pieces(F.col("text"))).alias("piece"))
    keyed = cut.select("id", "part", "around", "whole", F.length("piece").alias("size"), computed_once(passage_key(F.col("piece"))).alias("alone"))
    keys = F.concat(F.array(F.struct(F.col("alone").alias("key"), F.lit(False).alias("deep"))), F.transform(
        "around", lambda context: F.struct(F.unhex(F.md5(F.concat("alone", context))).alias("key"), F.lit(True).alias("deep"))))
    return keyed.select("id", "part", "size", "whole", (F.size("around") == 0).alias("plain"), F.inline(keys))


def latest_speakers(spark: SparkSession, said: DataFrame, quotes: DataFrame) -> DataFrame:
    """``quotes`` with ``said_by``, the latest earlier message with the key, and ``sure`` if no other one before has it.

    Most keys have one speaker, or speakers that all came before.  The rest are looked up by windows over a key and a
    range of ids, with the latest speaker of the earlier ranges carried on, so a frequent key is spread over many tasks.
    """
    speakers = said.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    known = saved(spark, quotes.join(speakers, "key").where("first < id"), "known-quotes")
    settled = known.where("last < id").withColumn("said_by", F.col("last"))
    between = known.where("last >= id")
    asked = between.select("key", "id").distinct()
    told = said.join(asked.select("key").distinct(), "key", "left_semi").select("key", "id", F.col("id").alias("speaker"))
    rows = asked.withColumn("speaker", F.lit(None).cast(dict(said.dtypes)["id"])).unionByName(told)
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 64)
    placed = saved(spark, rows.repartitionByRange(ranges, "id").withColumn("range", F.spark_partition_id()), "id-ranges")
    # A message's own words come after its quotes.
    inside = Window.partitionBy("key", "range").orderBy("id", F.col("speaker").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    near = placed.withColumn("near", F.max("speaker").over(inside)).where("speaker IS NULL").select("key", "range", "id", "near")
    earlier = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    far = placed.groupBy("key", "range").agg(F.max("speaker").alias("latest")).select(
        "key", "range", F.max("latest").over(earlier).alias("far"))
    answers = near.join(far, ["key", "range"]).select("key", "id", F.coalesce("near", "far").alias("said_by"))
    return settled.unionByName(between.join(answers, ["key", "id"])).withColumn("sure", F.col("said_by") == F.col("first"))


def linked_conversations(spark: SparkSession, messages: DataFrame, id_col: str = "message_id",
                         text_col: str = "text") -> DataFrame:
    """``conversation_id, id_col, parent_id, text`` for each message, without quoted lines.

    Ids must grow with time.  A message answers the latest of the messages whose own text it quotes at the first level.
    Of messages with the same text, the latest earlier one counts that also quotes what the reply quotes a level deeper.
    Without a deeper quote the text alone decides; with one, it does so only if a single earlier message has it.  A passage
    that one message alone can have said goes before one that several have said.  A reply may quote single paragraphs or
    lines of a message.  ``conversation_id`` is the first message that replies lead back
    to, and the order of ids within a conversation puts every reply after its parent.  A message that quotes nothing
    known has no parent.  A null text counts as empty.  Rows without an id are left out, and rows that repeat an id count as
    one message with all their lines.
    """
    messages = messages.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).where(
        "id IS NOT NULL")
    parts = saved(spark, quoted_passages(messages), "quoted-passages")
    own = parts.where("level = 0").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("part", "text"))).alias("parts")).select(
        "id", F.array_join(F.col("parts.text"), "\n").alias("text"))
    own = saved(spark, own, "own-texts")
    whole = own.select("id", passage_key(F.col("text")).alias("key"))
    said = saved(spark, whole.unionByName(piece_keys(parts.where("level = 0")).select("id", "key")), "said")
    quotes = latest_speakers(spark, said, piece_keys(parts.where("level = 1")))
    # Of a passage that is not found as a whole, a piece that several have said must be the larger part.
    likely = quotes.where("sure OR deep OR (plain AND 2 * size >= whole)")
    by_passage = likely.groupBy("id", "part").agg(F.max(F.struct("sure", "size", "deep", "said_by")).alias("best"))
    parents = saved(spark, by_passage.groupBy("id").agg(F.max(F.struct("best.sure", "best.said_by")).alias("best")).select(
        "id", F.col("best.said_by").alias("parent_id")), "parents")
    roots = first_ancestors(spark, parents)
    return messages.select("id").distinct().join(own, "id", "left").join(parents, "id", "left").join(
        roots, "id", "left").select(F.coalesce("root", "id").alias("conversation_id"), F.col("id").alias(id_col), "parent_id",
                                    F.coalesce("text", F.lit("")).alias("text"))
