"""Exact duplicates by progressive refinement: text length, then a hash of the beginning, then the full hash.

Length and beginning leave white space out. Each step looks only at rows that shared the key of the step before with another row.
Which keys are shared travels as a bitmap of fixed size, so rows are tested where they
are read and no text is shuffled. Two keys can share a bit; such a row goes one step
further than it needs to, which changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.llm.text import one_spaced

#: Bits per row of the bitmap, as ``bitmap_construct_agg`` makes them.
ROW_BITS = 32_768


def text_hash(text: Column) -> Column:
    """SHA-256 of the text with white space runs as one space (NULL: empty text)."""
    return F.sha2(one_spaced(text), 256)


def _bare(text: Column) -> Column:
    """The text without white space: the same for all texts that differ in white space only."""
    for blank in " \t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


def _sharing(rows: DataFrame, among: Column, key: list[str], bitmap_rows: int) -> DataFrame:
    """``rows`` with ``shares``: whether another row ``among`` them has the same ``key``; a few others are marked, too."""
    keyed = rows.withColumn("bit", F.when(among, F.pmod(F.xxhash64(*key), F.lit(bitmap_rows * ROW_BITS))))
    bitmap = keyed.where("bit is not null").groupBy("bit").count().where("count > 1").groupBy(F.expr(f"bit div {ROW_BITS}").alias("part")).agg(
        F.bitmap_construct_agg(F.col("bit") % ROW_BITS).alias("bits"))
    byte = F.conv(F.hex(F.expr(f"substring(bits, cast(bit % {ROW_BITS} div 8 as int) + 1, 1)")), 16, 10).cast("int")
    return keyed.withColumn("part", F.expr(f"bit div {ROW_BITS}")).join(F.broadcast(bitmap), "part", "left").withColumn(
        "shares", F.coalesce(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1, F.lit(False))).drop("part", "bits", "bit")


def _alike(rows: DataFrame, beginning: int, bitmap_rows: int) -> DataFrame:
    """``rows`` (with ``text``) and ``shares``: whether another row has a text of the same length and beginning, white space aside."""
    sized = rows.withColumn("length", F.length(_bare(F.col("text"))))
    as_long = _sharing(sized, F.lit(True), ["length"], bitmap_rows)
    begun = as_long.withColumn("begins", F.when(F.col("shares"), F.substring(_bare(F.col("text")), 1, beginning)))
    return _sharing(begun.drop("shares"), F.col("begins").isNotNull(), ["length", "begins"], bitmap_rows).drop("length", "begins")


def copy_groups(docs: DataFrame, doc_id: Column, text: Column, *, beginning: int = 64, bitmap_rows: int = 256) -> DataFrame:
    """Texts that more than one row has: ``text_sha256``, ``keep_id`` (smallest id) and ``group_size``.

    Texts are equal when they agree after each run of white space becomes one space; NULL is an
    empty text. A text of one row only has no group here. ``keep_id`` is NULL if all ids are.
    ``beginning`` is the number of code points that the second step hashes; ``bitmap_rows`` times
    4 KB is the size of a step's bitmap, which every executor holds.
    """
    alike = _alike(docs.select(doc_id.alias("id"), F.coalesce(text, F.lit("")).alias("text")), beginning, bitmap_rows)
    return alike.where("shares").groupBy(text_hash(F.col("text")).alias("text_sha256")).agg(
        F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")


def _first(row: str, schema: StructType, *before: Column) -> Column:
    """One of a group's rows, the same on every run: the smallest by ``before``, then by all columns that have an order."""
    ordered = [f.name for f in schema if not any(kind in f.dataType.simpleString() for kind in ("map<", "variant"))]
    return F.min_by(row, F.struct(F.lit(0), *before, *[F.col(row)[name] for name in ordered]))


def distinct_texts(docs: DataFrame, doc_id: Column, text: Column, *, beginning: int = 64, bitmap_rows: int = 256) -> DataFrame:
    """The row with the smallest id for every text (white space may differ), all columns unchanged.

    Texts are equal as in ``copy_groups``. Rows without an id come last. Only texts that share length and beginning with another
    are hashed and shuffled; of a group of copies, each task sends on one row.
    """
    rows = docs.select(F.struct("*").alias("row"), doc_id.alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    alike = _alike(rows, beginning, bitmap_rows)
    firsts = alike.where("shares").groupBy(text_hash(F.col("text"))).agg(
        _first("row", docs.schema, F.col("id").isNull(), F.col("id")).alias("row"))
    return alike.where("not shares").select("row.*").union(firsts.select("row.*"))


def resolve_copies(docs: DataFrame, doc_id: Column, text: Column) -> DataFrame:
    """One row per document: ``doc_id``, ``text_sha256``, ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the row with the smallest id is kept; of rows that agree in id and text, one.
    """
    hashed = docs.select(doc_id.alias("doc_id"), text_hash(text).alias("text_sha256"))
    same_row = Window.partitionBy("text_sha256", "doc_id").orderBy("text_sha256")
    # Numbered before the join: its shuffle by text and id spreads a large group, and a join at the end can still be split.
    numbered = hashed.withColumn("repeat", F.row_number().over(same_row))
    return numbered.join(copy_groups(docs, doc_id, text), "text_sha256", "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")) & (F.col("repeat") == 1)).alias("kept"),
        "text_sha256")


def keep_rows(docs: DataFrame, doc_id: Column, text_key: Column, keepers: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``keepers`` (``doc_id``, ``text_key``) names, each once, all columns unchanged.

    ``text_key`` is a hash of the text. Since rows are matched by id too, a large group of copies spreads over many tasks.
    """
    known = lambda column: F.coalesce(column.cast("string"), F.lit("none")).alias("known")
    keyed = docs.select(F.struct("*").alias("row"), known(doc_id), text_key.alias("text_key"))
    return keyed.join(keepers.select(known(F.col("doc_id")), "text_key"), ["known", "text_key"], "left_semi").groupBy(
        "known", "text_key").agg(_first("row", docs.schema).alias("row")).select("row.*")
