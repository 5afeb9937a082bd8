"""Exact duplicates: texts that are identical once runs of white space count as one space.

Rows are grouped by a 128-bit content hash together with the text itself, so bytes are compared
inside every hash group and a collision cannot merge two texts. Counts are combined before the
shuffle: a group of copies of any size reaches the next stage as one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.components import whole_rows

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with each run of white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), WHITE_SPACE, " ")


def content_hash(text: Column) -> Column:
    """128 bits of a text, as binary."""
    return F.unhex(F.md5(text))


def duplicate_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                     hash_text=content_hash) -> DataFrame:
    """One row per input row: the row that stays for its text, the group's size, and whether it stays.

    The smallest id stays; a null id stays only in a group without any other. Rows that repeat an
    id and text are all counted, and all say that they stay (``drop_duplicates`` keeps one).
    Texts whose ``hash_text`` collides are told apart: the groups by their bytes, and the rows
    assigned to them by SHA-256 next to the hash.
    """
    text = normalised(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("_id"), text.alias("_text")).withColumn(
        "_hash", hash_text(F.col("_text")))
    sha = F.sha2("_text", 256).alias("text_sha256")
    groups = (rows.groupBy("_hash", "_text")
              .agg(F.min("_id").alias("keep_id"), F.count("*").alias("group_size"))
              .select("_hash", sha, "keep_id", "group_size"))
    return (rows.select("_id", "_hash", sha).join(groups, ["_hash", "text_sha256"])
            .select(F.col("_id").alias(id_col), "keep_id", "group_size",
                    F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay, with all their columns; of rows repeating an id and text one stays."""
    kept = (duplicate_groups(docs, id_col=id_col, text_col=text_col).where("kept")
            .select(F.col(id_col).alias("kept_id"), F.col("text_sha256").alias("kept_sha")).distinct())
    rows = whole_rows(docs, id=F.col(id_col), sha=F.sha2(normalised(F.col(text_col)), 256))
    same = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("sha") == F.col("kept_sha"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "sha"]).select("row.*")


def documents_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate groups of the whole ``documents`` table."""
    return duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
