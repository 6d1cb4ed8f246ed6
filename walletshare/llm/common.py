"""What the document operators share: the tables, word splitting and shared work folders."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletshare.session import checkpoint_root

#: Characters that separate words: space, tab, newline, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text, in order: what stands between blanks. A null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{BLANKS}+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def stored(df: DataFrame, kind: str, **how: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back; ``how`` goes to the Parquet writer.

    This cuts the lineage, so a lost executor costs a reread instead of the
    work before it, and several readers share one computation.
    """
    path = f"{checkpoint_root(df.sparkSession)}/walletshare/llm/{kind}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path, **how)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: the deal of documents into folds. Null ids give null."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(divisor))


def with_text_hash(docs: DataFrame) -> DataFrame:
    """Add ``_text_hash``. With ``doc_id`` it names a row even where ids are null or repeated; equal rows share it."""
    return docs.withColumn("_text_hash", F.xxhash64("text"))


def join_rows(docs: DataFrame, facts: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` with ``facts`` about its rows, both with ``doc_id`` and ``_text_hash``; keeps one copy of these."""
    facts = facts.withColumnsRenamed({"doc_id": "_id_of", "_text_hash": "_hash_of"})
    same = F.col("doc_id").eqNullSafe(F.col("_id_of")) & F.col("_text_hash").eqNullSafe(F.col("_hash_of"))
    return docs.join(facts, same, how).drop("_id_of", "_hash_of")
