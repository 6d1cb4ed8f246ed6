"""Removal of lines that many sites repeat, such as licence notes and navigation.

A HyperLogLog sketch per line counts the distinct sites it stands on. Sketches
merge in partial aggregates, so a line on every page costs one row per task.
Lines whose estimate is near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletshare.llm.common import join_rows, let, read_table, stored, with_text_hash

MIN_SITES = 4
#: A line of at least two letters or digits, in any script.
LONG_ENOUGH = r"[\p{L}\p{N}][^\p{L}\p{N}]*+[\p{L}\p{N}]"
#: Log2 of a sketch's registers: a standard error of about 3 %.
SKETCH_BITS = 10


def _lines() -> Column:
    return F.split("text", "\n")


def _occurrences(docs: DataFrame) -> DataFrame:
    """One row per line that is long enough: its row's key, place, hash and site. A null source is a site of its own."""
    site = F.when(F.col("source").isNull(), "n").otherwise(F.concat(F.lit("s"), F.col("source")))
    placed = with_text_hash(docs).select("doc_id", "_text_hash", site.alias("site"), F.posexplode_outer(_lines()).alias("place", "line"))
    return (placed.filter(F.col("line").rlike(LONG_ENOUGH))
            .select("doc_id", "_text_hash", "site", "place", F.xxhash64(F.trim("line")).alias("line_hash"),
                    F.length("line").alias("chars")))


def widespread_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Lines on at least ``min_sites`` distinct sites: ``line_hash``, ``home`` and ``few_pages``.

    ``home`` is the smallest id of a document that has the line. ``few_pages``
    tells that fewer than ``min_sites`` different texts have it, so that it
    came to most of its sites with copies of a whole page.
    """
    facts = ["line_hash", "home", "few_pages"]
    found = _occurrences(docs)
    sketched = (found.groupBy("line_hash")
                .agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"), F.hll_sketch_agg("_text_hash", SKETCH_BITS).alias("pages"),
                     F.min("doc_id").alias("home"))
                .select("line_hash", "home", (F.hll_sketch_estimate("pages") < min_sites).alias("few_pages"),
                        F.hll_sketch_estimate("sites").alias("estimate")))
    margin = max(1, round(0.15 * min_sites))
    # A stored table has no partitioning to keep, so joins with it can split or broadcast a line that is everywhere.
    sketched = stored(sketched.filter(F.col("estimate") >= min_sites - margin), "line-sketches")
    sure = sketched.filter(F.col("estimate") > min_sites + margin).select(facts)
    near = sketched.filter(F.col("estimate").between(min_sites - margin, min_sites + margin))
    exact = (found.select("line_hash", "site").join(near.select(facts), "line_hash")
             .groupBy(*facts, "site").agg(F.lit(1).alias("one"))
             .groupBy(facts).agg(F.count("one").alias("n")).filter(F.col("n") >= min_sites))
    return stored(sure.unionByName(exact.select(facts)), "widespread-lines")


def _copied_texts(docs: DataFrame) -> DataFrame:
    """``_text_hash`` of the texts that documents with different ids share."""
    ids = (with_text_hash(docs).groupBy("_text_hash")
           .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("doc_id").alias("named"), F.count(F.lit(1)).alias("n")))
    return ids.filter((F.col("low") < F.col("high")) | F.col("named").between(1, F.col("n") - 1)).select("_text_hash")


def remove_widespread_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with widespread lines cut from ``text``, and the number of lines cut in ``n_removed``.

    Each line stays in the document with the smallest id that has it, so none
    leaves the corpus. Exact copies of a page keep the lines that hardly any
    other page has, for a near-duplicate step to judge, and lose the others.
    Lines of fewer than two letters or digits stay. Null and empty texts stay as they
    are, and repeated rows are treated alike.
    """
    spread = widespread_lines(docs, min_sites)
    places = (_occurrences(docs).join(spread, "line_hash")
              .filter(~F.col("doc_id").eqNullSafe(F.col("home")))
              .groupBy("doc_id", "_text_hash")
              .agg(F.collect_set("place").alias("all"), F.collect_set(F.when(~F.col("few_pages"), F.col("place"))).alias("common")))
    copied = _copied_texts(docs).withColumn("copied", F.lit(True))
    cut = places.join(copied, "_text_hash", "left").select(
        "doc_id", "_text_hash", F.sort_array(F.when(F.col("copied"), F.col("common")).otherwise(F.col("all"))).alias("_cut"))
    joined = join_rows(with_text_hash(docs), cut, "left")

    def rest(lines: Column) -> Column:
        ends = F.concat("_cut", F.array(F.size(lines)))
        after = lambda i: F.coalesce(F.get("_cut", i - 1) + 1, F.lit(0))
        return F.array_join(F.flatten(F.transform(ends, lambda end, i: F.slice(lines, after(i) + 1, end - after(i)))), "\n")

    return (joined.withColumn("n_removed", F.when(F.col("_cut").isNotNull(), F.size("_cut")).otherwise(0))
            .withColumn("text", F.when(F.col("n_removed") > 0, let(_lines(), rest)).otherwise(F.col("text")))
            .drop("_text_hash", "_cut"))


def site_spread_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its text after widespread lines are cut, and how many were."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return remove_widespread_lines(docs).select("doc_id", "n_removed", "text")
