"""Benchmark passages inside training documents, found even where some words were replaced.

Fixed masks hash some words of a window and ignore others, so a replaced word
leaves the windows that ignore it equal. Windows of documents meet those of
the benchmark in a join, and every meeting is extended word by word in both
directions before it counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletshare.llm.common import join_rows, let, read_table, stored, with_text_hash

#: Word places of a window that are compared (1) or ignored (0).
MASKS = ("11011011", "111000111")
#: Least score of an overlap: a point for each equal word, less one for each replaced word.
MIN_SCORE = 10
#: An item shorter than the masks must be there word for word; one of fewer words than this says too little to look for.
MIN_WORDS = 4
#: Most benchmark windows that are sent to all executors at once; more go in further blocks.
BLOCK_WINDOWS = 1 << 21


def _word_hashes(text: Column) -> Column:
    """Hashes of the words of a text: runs of letters and digits, whatever their case."""
    parts = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(parts, lambda w: F.xxhash64(w))


def _windows(df: DataFrame, hashes: Column, masks: Sequence[str]) -> DataFrame:
    """One row per mask and word a window starts at: ``seed`` and the ``place`` of that word; columns of ``df`` stay.

    The outer form of explode keeps Spark from adding a filter that would
    compute the windows once more; its null seeds meet nothing in a join.
    """
    def of_mask(h: Column, mask: str) -> Column:
        places = [i for i, x in enumerate(mask) if x == "1"]
        last = F.size(h) - len(mask)
        starts = F.when(last >= 0, F.sequence(F.lit(0), last))
        return F.transform(starts, lambda i: F.struct(
            i.alias("place"), F.xxhash64(F.lit(mask), *[F.get(h, i + p) for p in places]).alias("seed")))

    seeds = let(hashes, lambda h: F.concat(*[F.coalesce(of_mask(h, mask), F.array()) for mask in masks]))
    return df.select("*", F.explode_outer(seeds).alias("_w")).select("*", "_w.place", "_w.seed").drop("_w")


def _overlap_score(doc: Column, item: Column, shift: Column) -> Column:
    """Best sum over a run of the item's words laid on the document at ``shift``."""
    equal = F.transform(item, lambda w, j: F.coalesce(w == F.get(doc, shift + j), F.lit(False)))
    start = F.struct(F.lit(0).alias("run"), F.lit(0).alias("best"))

    def step(a: Column, same: Column) -> Column:
        run = F.greatest(F.lit(0), a["run"] + F.when(same, 1).otherwise(-1))
        return F.struct(run.alias("run"), F.greatest(a["best"], run).alias("best"))

    return F.aggregate(equal, start, step, lambda a: a["best"])


def find_overlaps(docs: DataFrame, benchmark: DataFrame, min_score: int = MIN_SCORE) -> DataFrame:
    """Rows of ``docs`` (doc_id, _text_hash) that hold a passage of a benchmark item, with the best score per item.

    An item with fewer than ``min_score`` words must be there whole. A longer
    passage is found if its replaced words leave one window of a mask equal.
    Items of fewer than ``MIN_WORDS`` words are not looked for; null and empty
    texts neither hold nor give passages. Repeated items count once per
    ``item_id``. Hashes and places of the benchmark's windows go to the
    executors in blocks of bounded size, and each block meets every document;
    the items' words follow only where windows met.
    """
    items = benchmark.select("item_id", _word_hashes(F.col("text")).alias("item")).filter(F.size("item") >= MIN_WORDS)
    items = stored(items.withColumn("item_row", F.monotonically_increasing_id()), "benchmark")
    span = min(map(len, MASKS))
    short = {"1" * r.n: F.size("item") == r.n for r in items.filter(F.size("item") < span).select(F.size("item").alias("n")).distinct().collect()}
    long = _windows(items.filter(F.size("item") >= span), F.col("item"), MASKS)
    seeds = reduce(DataFrame.unionByName, [_windows(items.filter(own), F.col("item"), [mask]) for mask, own in short.items()], long)
    seeds = stored(seeds.dropna(subset="seed").select("seed", "item_row", F.col("place").alias("item_place")), "benchmark-windows")
    blocks = max(1, math.ceil(seeds.count() / BLOCK_WINDOWS))
    texts = with_text_hash(docs).select("doc_id", "_text_hash", "text")
    windows = _windows(texts, _word_hashes(F.col("text")), [*MASKS, *short]).drop("text")
    in_block = lambda df, k: df.filter(F.pmod("seed", F.lit(blocks)) == k) if blocks > 1 else df
    met = reduce(DataFrame.unionByName, [windows.join(F.broadcast(in_block(seeds, k)), "seed") for k in range(blocks)])
    shifts = (met.groupBy("doc_id", "_text_hash", "item_row").agg(F.collect_set(F.col("place") - F.col("item_place")).alias("shifts")))
    found = (shifts.join(items, "item_row").groupBy("doc_id", "_text_hash")
             .agg(F.collect_list(F.struct("item_id", "item", "shifts")).alias("met")))
    scores = let(_word_hashes(F.col("text")), lambda doc: F.transform("met", lambda m: F.struct(
        m["item_id"].alias("item_id"), F.size(m["item"]).alias("n"),
        F.array_max(F.transform(m["shifts"], lambda shift: _overlap_score(doc, m["item"], shift))).alias("score"))))
    return (join_rows(texts, found, "inner").select("doc_id", "_text_hash", F.explode_outer(scores).alias("o"))
            .select("doc_id", "_text_hash", "o.*").filter(F.col("score") >= F.least(F.lit(min_score), F.col("n")))
            .groupBy("doc_id", "_text_hash", "item_id").agg(F.max("score").alias("score")))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of the benchmark, unchanged."""
    leaked = find_overlaps(docs, benchmark).select("doc_id", "_text_hash").distinct()
    return join_rows(with_text_hash(docs), leaked, "left_anti").drop("_text_hash")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item: one row per document and item, with the overlap's score."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_overlaps(docs, read_table(spark, tables_dir, "benchmark")).drop("_text_hash")
