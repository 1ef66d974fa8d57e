"""Exact duplicate detection by naming blocks of text with integers.

Each text is cut into fixed-size blocks.  The distinct blocks are sorted and numbered, so equal blocks, and only they,
share a name.  Adjacent names are then paired and the distinct pairs are numbered in the same way, until one name is
left for each document.  Two documents get the same last name exactly when their texts are equal: no hash decides.

A document leaves the naming as soon as it is known to be alone: nothing else has its length and first block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.tables import read_table, saved

BLOCK_CHARS = 1024


def normalised(text: Column) -> Column:
    """Text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _numbered(keys: DataFrame) -> DataFrame:
    """The distinct rows with a name each: sorted within partitions, then numbered without a gap between tasks to wait for."""
    return keys.distinct().sortWithinPartitions(*keys.columns).withColumn("name", F.monotonically_increasing_id())


def _named(spark: SparkSession, blocks: DataFrame, keys: list[str]) -> DataFrame:
    """Replace the key columns of each row by their common name.

    Names are stored before they are joined.  They stay the same if a task runs again, and both sides of the join are
    plain shuffles, which adaptive execution can split where one block is very frequent.
    """
    names = saved(spark, _numbered(blocks.select(*keys)), "block-names")
    same = [blocks[k].eqNullSafe(names[k]) for k in keys[1:]]
    matched = blocks[keys[0]] == names[keys[0]]
    for condition in same:
        matched = matched & condition
    return blocks.join(names, matched).select("id", "pos", "blocks", "name")


def text_identities(spark: SparkSession, texts: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``id, level, name`` for each row of ``texts`` (``id, text``) that may have an equal.

    Equal (level, name) means equal text.  Rows left out have a length and first block that no other row has.
    """
    first = texts.select("id", F.octet_length("text").alias("bytes"),
                         F.xxhash64(F.substring("text", 1, block_chars)).alias("start"))
    shared = saved(spark, first.groupBy("bytes", "start").agg(F.count("*").alias("n")).where("n > 1").drop("n"),
                   "shared-starts")
    keyed = texts.withColumns({"bytes": F.octet_length("text"),
                               "start": F.xxhash64(F.substring("text", 1, block_chars))})
    open_texts = keyed.join(shared, ["bytes", "start"], "left_semi")
    cut = F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)))
    blocks = saved(spark, open_texts.select("id", cut.alias("cut")).select(
        "id", F.size("cut").alias("blocks"), F.posexplode("cut").alias("pos", "block")), "text-blocks")
    longest = blocks.agg(F.max("blocks")).first()[0] or 0
    names = saved(spark, _named(spark, blocks, ["block"]), "names")
    level, done = 0, []
    while True:
        done.append(names.where("blocks = 1").select("id", F.lit(level).alias("level"), "name"))
        if longest <= 1:
            break
        # A last block without a partner is paired with null.
        pairs = names.where("blocks > 1").groupBy("id", "blocks", F.expr("pos div 2").alias("half")).agg(
            F.max(F.when(F.expr("pos % 2 = 0"), F.col("name"))).alias("left"),
            F.max(F.when(F.expr("pos % 2 = 1"), F.col("name"))).alias("right"))
        pairs = saved(spark, pairs.select("id", F.col("half").alias("pos"), "left", "right",
                                          F.expr("(blocks + 1) div 2").alias("blocks")), "name-pairs")
        names = saved(spark, _named(spark, pairs, ["left", "right"]), "names")
        longest = (longest + 1) // 2
        level += 1
    found = done[0]
    for part in done[1:]:
        found = found.unionByName(part)
    return found


def duplicate_members(spark: SparkSession, texts: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``id, keep_id, group_size`` for each document that has an equal; ``keep_id`` is the smallest id of the group."""
    named = saved(spark, text_identities(spark, texts, block_chars), "identities")
    groups = saved(spark, named.groupBy("level", "name").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
                   .where("group_size > 1"), "groups")
    return named.join(groups, ["level", "name"]).select("id", "keep_id", "group_size")


def exact_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document: ``id_col, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after each run of white space became one space.  A null text counts as
    empty, and empty texts equal each other.  The document with the smallest id of a group is kept.  Rows without an id
    are left out, for no result could name them.  Rows that repeat an id give one row each, and all of them count in
    ``group_size``.  Other columns are ignored, and an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text")).where("id IS NOT NULL")
    members = duplicate_members(spark, texts, block_chars)
    members = members.groupBy("id").agg(F.min("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))
    digests = texts.select("id", F.sha2("text", 256).alias("text_sha256"))
    keep = F.coalesce("keep_id", "id")
    return digests.join(members, "id", "left").select(
        F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep == F.col("id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """The documents without those whose text equals that of a document with a smaller id; all columns stay.

    Texts compare as in :func:`exact_duplicates`.  Of rows that are equal in id and text, one stays.  Rows without an id stay.
    """
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text")).where("id IS NOT NULL")
    members = duplicate_members(spark, texts)
    dropped = saved(spark, members.where("id <> keep_id").select(F.col("id").alias(id_col)).distinct(), "dropped")
    repeated = saved(spark, docs.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1")
                     .select(id_col), "repeated-ids")
    once = docs.join(repeated.unionByName(dropped), id_col, "left_anti")
    # Rows that share an id may differ in text, so only those go whose own text is that of an earlier document.
    own = docs.join(repeated, id_col, "left_semi").withColumn("_text", normalised(F.col(text_col))).dropDuplicates([id_col, "_text"])
    kept_texts = members.where("id <> keep_id").select(F.col("id").alias(id_col), "keep_id").distinct().join(
        repeated, id_col, "left_semi").join(texts.select(F.col("id").alias("keep_id"), F.col("text").alias("_text")), "keep_id")
    again = own.join(kept_texts, [id_col, "_text"], "left_anti")
    return once.unionByName(again.drop("_text")).select(*docs.columns)


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which one of each group stays."""
    return exact_duplicates(spark, read_table(spark, base_dir, "documents"))


#: The same groups from the digest of each whole text.
DOCUMENT_COPIES_SQL = r"""
WITH t AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size, doc_id = min(doc_id) OVER g AS kept, text_sha256
FROM t WINDOW g AS (PARTITION BY text_sha256)
"""
