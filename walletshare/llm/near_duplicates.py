"""Near-duplicate documents by circulant MinHash.

A document is the set of its word shingles. Two permutations stand in for
hundreds of hash functions: the first scatters the shingles over a ring, the
second gives each place of the ring a rank, and signature coordinate k is the
smallest rank among the shingles after the ring is turned by k places. Bands
of coordinates put similar documents into common buckets, and every link is
confirmed by the exact Jaccard similarity of the whole sets.

Large groups stay cheap. Documents with equal sets count as one. In a bucket
each member is first compared with one hub, the member that shares most
buckets with others. Members still in different groups after that are compared
with each other if the bucket is small, and where they share rare shingles if
it is large, so a group of n copies costs about n comparisons.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletshare.llm.common import read_table, stored
from walletshare.llm.text_arrays import scramble, word_hashes

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BANDS = 64
#: Coordinates in a band. Documents of similarity 0.8 miss each other in all bands once in 100,000 times.
BAND_SIZE = 8
RING = 1 << 20
#: Members of a bucket up to this size are compared with each other; in larger ones rare shingles choose the pairs.
SMALL_BUCKET = 16
#: Bits of a shingle that choose its place in the table of how common shingles are.
RARITY_BITS = 18


_made: list[tuple[np.ndarray, np.ndarray]] = []


def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """Place of each shingle slot on the ring; and for each place, the ranks from there on. Made once per worker."""
    if not _made:
        rng = np.random.default_rng(5)
        place = rng.permutation(RING)
        rank = rng.permutation(RING).astype(np.uint32)
        ring = np.concatenate([rank, rank[: BANDS * BAND_SIZE]])
        _made.append((place, np.lib.stride_tricks.sliding_window_view(ring, BANDS * BAND_SIZE)[:RING]))
    return _made[0]


def _signature(shingles: np.ndarray) -> np.ndarray:
    place, turned = _permutations()
    at = place[(shingles >> np.uint64(44)).astype(np.int64)]
    least = turned[at[:512]].min(axis=0)
    for i in range(512, len(at), 512):
        np.minimum(least, turned[at[i : i + 512]].min(axis=0), out=least)
    return least


def _band_hashes(signature: np.ndarray) -> np.ndarray:
    rows = signature.reshape(BANDS, BAND_SIZE).astype(np.uint64)
    total = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_SIZE):
        total = scramble(total * np.uint64(31) + rows[:, k])
    return total.view(np.int64)


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, one without words has none."""
    for chunk in word_hashes(texts):
        run = chunk.hashes.copy()
        for k in range(1, size):
            run[:-k] = scramble(run[:-k] * np.uint64(3) + chunk.hashes[k:])
        for a, b in zip(chunk.ends[:-1], chunk.ends[1:]):
            if b - a >= size:
                yield np.unique(run[a : b - size + 1])
            elif b > a:
                whole = np.uint64(b - a)
                for h in chunk.hashes[a:b]:
                    whole = scramble(np.array([whole * np.uint64(3) + h], dtype=np.uint64))[0]
                yield np.array([whole], dtype=np.uint64)
            else:
                yield np.zeros(0, dtype=np.uint64)


def _profile(size: int) -> Callable:
    """Per document: number of shingles, a fingerprint of the whole set, and its bands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                n, left, right, bands = [], [], [], []
                for s in _shingle_sets(batch.column("text"), size):
                    n.append(len(s))
                    left.append(int(scramble(s).sum().view(np.int64)) if len(s) else None)
                    right.append(int(scramble(s ^ np.uint64(0x5851F42D4C957F2D)).sum().view(np.int64)) if len(s) else None)
                    bands.append(_band_hashes(_signature(s)) if len(s) else None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(left, pa.int64()),
                     pa.array(right, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "left", "right", "bands"])
    return run


def _sets(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                sets = [s.tobytes() for s in _shingle_sets(batch.column("text"), size)]
                yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.binary())], ["node", "shingles"])
    return run


def _confirm(percent: int) -> Callable:
    """Keep the pairs whose sets are similar enough."""
    def similar(a: bytes, b: bytes) -> bool:
        x, y = (np.frombuffer(v, dtype=np.uint64) for v in (a, b))
        if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
            return False
        both = np.concatenate([x, y])
        both.sort(kind="stable")
        common = int((both[1:] == both[:-1]).sum())
        return 100 * common >= percent * (len(both) - common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [similar(a.as_py(), b.as_py()) for a, b in zip(batch.column("x_set"), batch.column("y_set"))]
            yield pa.RecordBatch.from_arrays([batch.column("x"), batch.column("y")], ["x", "y"]).filter(pa.array(keep, pa.bool_()))
    return run


def _all_settled(edges: DataFrame) -> bool:
    """Whether every node has one link at most, and it leads to a node that has none."""
    ends = edges.select(F.col("x").alias("node"), F.lit(1).alias("up")).unionByName(edges.select(F.col("y").alias("node"), F.lit(0).alias("up")))
    links = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return links.filter("up > 1 or (up = 1 and least = 0)").isEmpty()


def connected(links: DataFrame) -> DataFrame:
    """Component of each node of ``links`` (x, y): the smallest node that links lead to, as (node, component).

    Alternates two steps until every node is linked with its component alone:
    larger neighbours move to the smallest neighbour, then smaller ones do.
    Both are joins with aggregates: a task holds the links of a node, never a whole component.
    """
    edges = stored(links.select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y")).filter("x != y").distinct(), "links")
    while not _all_settled(edges):
        both = edges.unionByName(edges.select(F.col("y").alias("x"), F.col("x").alias("y")))
        least = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
        large = both.filter("y > x").join(least, "x").select(F.col("y").alias("x"), F.col("m").alias("y")).distinct()
        down = large.filter("x != y")
        least = down.groupBy("x").agg(F.min("y").alias("m"))
        small = down.join(least, "x").select(F.col("y").alias("x"), F.col("m").alias("y")).unionByName(least.select("x", F.col("m").alias("y")))
        edges = stored(small.filter("x != y").distinct(), "links")
    nodes = edges.select(F.col("x").alias("node"), F.col("y").alias("component"))
    return nodes.unionByName(nodes.select(F.col("component").alias("node"), "component").distinct())


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (x, y) whose whole sets are similar enough."""
    with_sets = (pairs.join(sets.withColumnsRenamed({"node": "x", "shingles": "x_set"}), "x")
                 .join(sets.withColumnsRenamed({"node": "y", "shingles": "y_set"}), "y"))
    return with_sets.select("x", "y", "x_set", "y_set").mapInArrow(_confirm(percent), "x long, y long")


def _ordered(a: str, b: str) -> list:
    return [F.greatest(a, b).alias("x"), F.least(a, b).alias("y")]


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - RARITY_BITS)).astype(np.int64)


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slot, n = np.unique(_slots(np.frombuffer(b"".join(batch.column("shingles").to_pylist()), dtype=np.uint64)), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(n)], ["slot", "n"])


def _rarest(sent, percent: int) -> Callable:
    """The rarest shingles of each set, of which it shares one with every similar set, and how many follow each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, 5), dtype=np.int64)]
            for node, group, packed in zip(*(batch.column(name).to_pylist() for name in ("node", "group", "shingles"))):
                shingles = np.frombuffer(packed, dtype=np.uint64)
                spread, n = sent.value[_slots(shingles)], len(shingles)
                first = np.lexsort((shingles, spread))[: n + percent * -n // 100 + 1]
                place = np.flatnonzero(spread[first] > 1)
                found.append(np.stack([np.full(len(place), x) for x in (node, group, n)] + [n - place, shingles[first[place]].view(np.int64)], axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found).T.copy()], ["node", "group", "n", "left", "shingle"])
    return run


def _pairs_by_rare_shingles(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of ``nodes`` in different groups that may be similar, without comparing all with all.

    If two sets are similar, they share one of the first shingles of each in any
    common order: so many that the rest alone is too small a part. The order
    here puts rare ones first, by counts in a table of fixed size. Copies that
    differ in their own edits have those first, and so don't meet. The first
    shingle that two sets share leaves at most the shingles after it to be
    shared too; pairs for which these are too few are left out.
    """
    packed = stored(sets.join(nodes, "node").select("node", "group", "shingles"), "divided-sets")
    counted = packed.select("shingles").mapInArrow(_count_slots, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    spread = np.zeros(1 << RARITY_BITS, dtype=np.int64)
    spread[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    sent = nodes.sparkSession.sparkContext.broadcast(spread)
    rare = stored(packed.mapInArrow(_rarest(sent, percent), "node long, group long, n long, left long, shingle long"), "rare")
    # Only groups that share a shingle meet, each pair of them once, so the members of one group never do. A node
    # seeks the groups in which a member can be similar, by the extremes of the group, and then those members.
    groups = rare.groupBy("shingle", F.col("group").alias("other_group")).agg(
        F.min("n").alias("least_n"), F.max("n").alias("most_n"), F.max("left").alias("most_left"))

    def may_be_similar(least_n: str, most_n: str, left: str) -> Column:
        """Sets of n and m shingles are similar if they share percent / (100 + percent) of n + m."""
        near_size = (F.col("n") * 100 >= F.col(least_n) * percent) & (F.col("n") * percent <= F.col(most_n) * 100)
        return near_size & (F.least("left", left) * (100 + percent) >= (F.col("n") + F.col(least_n)) * percent)

    sought = rare.join(groups, "shingle").filter((F.col("group") > F.col("other_group")) & may_be_similar("least_n", "most_n", "most_left"))
    other = rare.select("shingle", F.col("node").alias("other"), F.col("group").alias("other_group"), F.col("n").alias("other_n"), F.col("left").alias("other_left"))
    return sought.join(other, ["shingle", "other_group"]).filter(may_be_similar("other_n", "other_n", "other_left")).select(*_ordered("node", "other")).distinct()


def _link_classes(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Component of every node that some bucket brings together with a similar one.

    ``members`` has ``node``, ``n_shingles`` and ``band``; ``texts`` has ``node`` and ``text``.
    """
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = stored(members.join(shared, "band"), "buckets")
    degree = members.groupBy("node").agg(F.sum("n").alias("degree"))
    sets = stored(texts.join(degree, "node").select("node", "text").mapInArrow(_sets(size), "node long, shingles binary"), "shingles")

    hubs = members.join(degree, "node").groupBy("band").agg(F.max_by("node", F.struct("degree", "node")).alias("hub"))
    to_hub = stored(members.join(hubs, "band").filter("node != hub").select(*_ordered("node", "hub")).distinct(), "pairs")
    links = stored(_confirmed(to_hub, sets, percent), "confirmed")

    first = connected(links)
    groups = members.join(first, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    divided = groups.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low != high")
    divided = stored(groups.join(divided.select("band"), "band"), "divided")
    small = divided.filter(F.col("n") <= SMALL_BUCKET)
    other = small.select("band", F.col("node").alias("other"), F.col("group").alias("other_group"))
    listed = small.join(other, "band").filter("node > other and group != other_group").select(*_ordered("node", "other")).distinct()
    large = divided.filter(F.col("n") > SMALL_BUCKET).select("node", "group").distinct()
    more = listed.unionByName(_pairs_by_rare_shingles(large, sets, percent)).distinct().join(to_hub, ["x", "y"], "left_anti")
    known = first.select(F.col("node").alias("x"), F.col("component").alias("y"))
    return connected(known.unionByName(_confirmed(more, sets, percent)))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id (smallest id that links lead to) and kept.

    Two documents are linked if their shingle sets share at least
    ``min_percent`` hundredths of their union. A text shorter than a shingle
    is one shingle; a null, empty or blank one has none and is linked with
    nothing. Rows that share a ``doc_id`` count as one document. A row without
    an id is kept and has no component.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = stored(texts.mapInArrow(_profile(shingle_words), "doc_id long, n_shingles long, left long, right long, bands array<long>"), "profiles")
    known = profiles.filter("doc_id is not null and n_shingles > 0")
    classes = stored(known.groupBy("left", "right").agg(F.min("doc_id").alias("node")), "classes")
    node_of = known.select("doc_id", "left", "right").distinct().join(classes, ["left", "right"]).select("doc_id", "node")
    nodes = known.join(classes.select("node").distinct(), F.col("doc_id") == F.col("node"))
    members = nodes.select("node", "n_shingles", F.explode("bands").alias("band")).dropDuplicates(["node", "band"])
    one_text = texts.join(classes.select("node").distinct(), F.col("doc_id") == F.col("node"))
    found = _link_classes(members, one_text.select("node", "text"), shingle_words, min_percent)
    component = (node_of.join(found, "node", "left").groupBy("doc_id")
                 .agg(F.min(F.coalesce("component", "node")).alias("component_id")))
    return (profiles.select("doc_id", "n_shingles").join(component, "doc_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``docs`` without the near-duplicates of documents that have a smaller id.

    Of rows with the same id and text one stays. Rows that share an id but not
    the text stay or go together, and rows without an id all stay.
    """
    dropped = stored(near_duplicates(docs, shingle_words, min_percent).filter("not kept").select("doc_id").distinct(), "dropped")
    repeated = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1 and doc_id is not null").select("doc_id")
    kept = docs.join(dropped, "doc_id", "left_anti")
    return (kept.join(repeated, "doc_id", "left_anti")
            .unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by their two-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)
