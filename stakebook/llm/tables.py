"""Readers for the corpus tables, and helpers for joining row keys back to their documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    struct,
    xxhash64,
)

_MAX_BITMAP_WORDS = 1 << 20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``documents.parquet``: ``doc_id, text, lang, source``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``embeddings.parquet``, with columns ``vec_id, embedding, label``."""
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def read_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``conversations.parquet``, with columns ``conv_id, turn, role, text``."""
    return spark.read.parquet(f"{folder}/conversations.parquet")


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return docs.select(col("doc_id").cast("long"), or_empty("text").alias("text"))


def row_key() -> Column:
    """Build a composite key that distinguishes null or duplicate ids by the hash of their text."""
    text_hash = xxhash64(or_empty("text")).alias("text_hash")
    return struct(col("doc_id").cast("long").alias("doc_id"), text_hash).alias(
        "row_key"
    )


def join_texts(keys_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join the document ``text`` onto ``keys_df``, which must be unique on ``row_key``.

    A bitmap of the requested keys, at most 2**20 words in size, filters out most other documents
    before their texts are shuffled. It has no false negatives, even when saturated.
    """
    word_index = expr(
        f"pmod(shiftright(xxhash64(row_key), 6), {_MAX_BITMAP_WORDS}) AS word"
    )
    bit_mask = expr("shiftleft(1L, int(xxhash64(row_key) & 63))")
    bitmap = keys_df.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    candidates = (
        select_texts(docs)
        .select(row_key(), "text")
        .select("*", word_index)
        .join(broadcast(bitmap), "word")
        .filter(col("bits").bitwiseAND(bit_mask) != 0)
        .select("row_key", "text")
    )
    return keys_df.join(candidates.dropDuplicates(["row_key"]), "row_key")


def filter_by_row_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``row_key`` in ``keys_df``."""
    rows = docs.select(row_key(), struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("row_key").orderBy(tie_breaker(docs))
    )
    ranked = rows.join(keys_df.select("row_key"), "row_key", "left_semi").withColumn(
        "nth", row_number
    )
    return ranked.filter("nth = 1").select("row.*")


def tie_breaker(docs: DataFrame) -> Column:
    """Build a deterministic sort key for ``row`` structs that share the same id and text."""
    non_text_columns = [col("row")[name] for name in docs.columns if name != "text"]
    return xxhash64(*(column.cast("string") for column in non_text_columns))
