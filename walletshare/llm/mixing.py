"""Mixing of sources to target weights, dealt into shards that each hold the same mix.

Documents of a source fall into blocks by a hash, which is a random order that
reruns repeat. A source's target is met by whole rounds over its blocks and a
last partial round. Block quotas are then split down a binary tree of output
shards by multivariate hypergeometric draws, so every shard is a fair random
sample of the whole mix and no block is used twice in one round.

The driver handles one row per source and a fixed number of blocks, whatever
the size of the documents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletshare.llm.common import read_table, stored, words

WEIGHTS = (5, 2, 1)
MAX_ROUNDS = 3
SHARDS = 64
BLOCKS = 4096
#: Parts into which the block at the edge of the last round is cut.
CUTS = 1024
#: Words of a shard that one task shuffles and writes; larger shards come in several parts.
PART_WORDS = 20_000_000
SEED = 17
#: Documents are placed on a line of this many points.
POINTS = 1 << 40

#: Columns that the assignment adds.
NAMES = ("size", "source_size", "target", "shards")
PLAN_SCHEMA = "_source string, _block long, _shards array<int>, _last_shard int, _last_below long"


def target_sizes(sizes: Sequence[int], weights: Sequence[float], max_rounds: float = MAX_ROUNDS) -> list[float]:
    """Share the sum of ``sizes`` by weight, none above ``max_rounds`` times its own size.

    What a capped source cannot take is shared again among the others by weight.
    """
    targets, free, rest = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        unit = rest / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit > max_rounds * sizes[i]}
        for i in full or free:
            targets[i] = float(max_rounds * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        free -= full
        rest -= sum(targets[i] for i in full)
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks that each shard gets of each source: one row per shard, rows of nearly equal sums.

    Halves the shards again and again; at each node a multivariate
    hypergeometric draw decides which blocks go left.
    """
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    draw = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.vstack([split_quotas(draw, left, rng), split_quotas(quotas - draw, shards - left, rng)])


@dataclass
class _Source:
    name: str | None
    size: int
    target: float
    blocks: int


def _point(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(POINTS))


def _source_table(spark: SparkSession, sources: list[_Source]) -> DataFrame:
    rows = [(s.name, s.size, s.target, s.blocks) for s in sources]
    return spark.createDataFrame(rows, "_source string, source_size long, target double, _blocks long")


def _with_block(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each row's source facts and its block. ``sources`` has one row per source."""
    joined = df.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    return joined.withColumn("_block", F.floor(F.col("_point") * F.col("_blocks") / F.lit(POINTS)))


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, shards: int = SHARDS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """The sources with their sizes and targets, and the shards to which each block of a source goes.

    ``docs`` needs ``source``, ``size`` in words and ``_point``. Sources take
    the weights in turn, ordered by code point with null last.
    """
    spark = docs.sparkSession
    found = docs.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found = sorted(found, key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in found]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(found))])
    per_block = max(1.0, sum(sizes) / BLOCKS)
    sources = [_Source(r["source"], r["size"], t, max(1, round(r["size"] / per_block))) for r, t in zip(found, targets)]
    table = _source_table(spark, sources)
    placed = _with_block(docs, table)
    blocks: dict[str | None, dict[int, int]] = {s.name: {} for s in sources}
    for r in placed.groupBy("source", "_block").agg(F.sum("size").alias("size")).collect():
        blocks[r["source"]][r["_block"]] = r["size"]

    rng = np.random.default_rng(seed)
    draws, edges = [], {}
    for s in sources:
        rounds = min(MAX_ROUNDS, int(s.target // s.size)) if s.size else 0
        order = [b for _ in range(rounds) for b in rng.permutation(s.blocks).tolist()]
        left, spare = s.target - rounds * s.size, []
        for b in rng.permutation(s.blocks).tolist() if rounds < MAX_ROUNDS else []:
            size = blocks[s.name].get(b, 0)
            (order if size <= left else spare).append(b)
            left -= size if size <= left else 0
        if spare and left > 0:
            order.append(min(spare, key=blocks[s.name].get))
            edges[s.name] = (order[-1], left)
        draws.append(order)

    below = _cut_edges(placed, sources, edges)
    quotas = split_quotas(np.array([len(d) for d in draws], dtype=np.int64), shards, rng) if draws else np.zeros((shards, 0), np.int64)
    rows = []
    for i, (s, order) in enumerate(zip(sources, draws)):
        shard_of = np.repeat(np.arange(shards), quotas[:, i]).tolist()
        goes: dict[int, list[int]] = {}
        for b, shard in zip(order[: len(order) - (s.name in edges)], shard_of):
            goes.setdefault(b, []).append(shard)
        edge = edges[s.name][0] if s.name in edges else None
        rows += [(s.name, b, goes.get(b, []), *((shard_of[-1], below[s.name]) if b == edge else (None, None)))
                 for b in goes.keys() | ({edge} if edge is not None else set())]
    return table, spark.createDataFrame(rows, PLAN_SCHEMA)


def _cut_edges(placed: DataFrame, sources: list[_Source], edges: dict) -> dict[str | None, int]:
    """For each source, the point below which its last, partly taken block is taken."""
    if not edges:
        return {}
    spark = placed.sparkSession
    blocks = {s.name: s.blocks for s in sources}
    start = {name: -(-b * POINTS // blocks[name]) for name, (b, _) in edges.items()}
    width = {name: max(1, POINTS // blocks[name] // CUTS) for name in edges}
    table = spark.createDataFrame([(n, b, start[n], width[n]) for n, (b, _) in edges.items()],
                                  "_source string, _edge long, _start long, _width long")
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_edge"))
    part = F.floor((F.col("_point") - F.col("_start")) / F.col("_width"))
    sizes = (placed.join(F.broadcast(table), same)
             .groupBy("source", part.alias("part")).agg(F.sum("size").alias("size")).collect())
    below = {}
    for name, (_, left) in edges.items():
        end = start[name]
        for r in sorted((r for r in sizes if r["source"] == name), key=lambda r: r["part"]):
            if r["size"] > 2 * left:  # taking it would miss the target by more than leaving it
                break
            left -= r["size"]
            end = start[name] + (r["part"] + 1) * width[name]
        below[name] = end
    return below


def _assigned(docs: DataFrame, weights: Sequence[float], shards: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """``docs`` with the columns ``NAMES``, and the table of sources."""
    sized = docs.drop(*NAMES).withColumns({"size": F.size(words(F.col("text"))).cast("long"), "_point": _point(seed)})
    sources, plan = plan_mix(stored(sized.select("source", "size", "_point"), "mix-sizes"), weights, shards, seed)
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("_at") == F.col("_block"))
    dealt = (_with_block(sized, sources).withColumnRenamed("_block", "_at")
             .join(F.broadcast(plan), same, "left"))
    last = F.when(F.col("_point") < F.col("_last_below"), F.array("_last_shard")).otherwise(F.array().cast("array<int>"))
    taken = F.concat(F.coalesce("_shards", F.array().cast("array<int>")), last)
    return dealt.withColumn("shards", taken).select(*[c for c in docs.columns if c not in NAMES], *NAMES), sources


def assign_shards(docs: DataFrame, weights: Sequence[float] = WEIGHTS, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``docs`` with ``size``, its source's ``source_size`` and ``target``, and ``shards``: one entry for each time it is taken.

    A null or blank text has size 0. Null sources form one source, and equal
    rows are taken alike. Columns of these names are replaced.
    """
    return _assigned(docs, weights, shards, seed)[0]


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """The mixed documents, each as often as it is taken, shuffled within each ``shard``.

    ``copy`` numbers the times a document is taken. A shard of more than
    ``PART_WORDS`` words is dealt at random into parts, numbered by ``part``,
    so that no task has to sort a whole shard. Columns of these names are
    replaced.
    """
    own = [c for c in docs.columns if c not in ("copy", "shard", "part")]
    assigned, sources = _assigned(docs, weights, shards, seed)
    total = sources.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    parts = max(1, math.ceil(total / shards / PART_WORDS))
    copies = assigned.select(*own, F.posexplode("shards").alias("copy", "shard"))
    part = F.pmod(F.xxhash64(F.lit(seed + 1), "copy", "doc_id", "text"), F.lit(parts)).cast("int")
    order = F.xxhash64(F.lit(seed), "copy", "doc_id", "text")
    return copies.withColumn("part", part).repartition("shard", "part").sortWithinPartitions("shard", "part", order)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words that the mix takes of it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return assign_shards(docs).select("doc_id", "size", "source_size", "target",
                                      (F.col("size") * F.size("shards")).alias("taken"), "shards")
