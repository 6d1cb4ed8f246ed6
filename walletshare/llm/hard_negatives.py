"""Hard negatives for embedding training: rows of another label that are nearly as close to an anchor as its positives.

Anchors meet all rows in tiles of whole numbers, multiplied by Strassen's
method: seven products of half-size tiles instead of eight, down to small
tiles. Additions of 64-bit integers are exact, so scores are too. Each task
keeps the best rows of every list in heaps, and heaps of different tasks merge
by rank.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletshare.llm.common import read_table, stored

POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least so many hundredths of the positive's score, and at most as much as it.
MIN_PERCENT = 80
#: Fractions of components that are kept.
SCALE = 256
#: Numbers in the anchors that are sent to all tasks at once; more anchors go in further blocks.
BLOCK_NUMBERS = 1 << 20
#: Rows that a task compares with a block of anchors.
TASK_ROWS = 1 << 13
TILE_ANCHORS, TILE_ROWS = 512, 2048
#: Tiles with a side up to this length are multiplied directly.
LEAF = 16
LEAST, NO_ID = np.iinfo(np.int64).min + 1, np.iinfo(np.int64).max


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two integer matrices; sides of odd length are padded with zeros."""
    if min(*a.shape, b.shape[1]) <= LEAF:
        return a @ b
    (m, k), n = a.shape, b.shape[1]
    if m % 2 or k % 2 or n % 2:
        return strassen(np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2))))[:m, :n]
    m, k, n = m // 2, k // 2, n // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    p1, p2 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11)
    p3, p4 = strassen(a11, b12 - b22), strassen(a22, b21 - b11)
    p5, p6, p7 = strassen(a11 + a12, b22), strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])


class Heaps:
    """The best rows of many lists: higher scores first, equal ones by smaller id."""

    def __init__(self, lists: int, size: int):
        self.score = np.full((lists, size), LEAST)
        self.id = np.full((lists, size), NO_ID)

    def push(self, lists: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        size = self.score.shape[1]
        touched, place = np.unique(lists, return_inverse=True)
        place = np.concatenate([np.repeat(np.arange(len(touched)), size), place])
        score = np.concatenate([self.score[touched].ravel(), score])
        ids = np.concatenate([self.id[touched].ravel(), ids])
        order = np.lexsort((ids, -score, place))
        rank = np.arange(len(order)) - np.searchsorted(place[order], np.arange(len(touched)))[place[order]]
        best = order[rank < size]
        self.score[touched], self.id[touched] = score[best].reshape(-1, size), ids[best].reshape(-1, size)

    def rows(self, names: list[str]) -> pa.RecordBatch:
        lists, at = np.nonzero(self.id != NO_ID)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (lists, self.id[lists, at], self.score[lists, at])], names)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; those shorter than ``width`` end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), width), dtype=np.int64)
    rows[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return rows


def _largest(rows: np.ndarray) -> float:
    return float(np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1)).max(initial=0))


def _score_tiles(batches: Iterator[pa.RecordBatch], anchors: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Tiles of scores: the anchors they hold, the rows' ids and labels, and the scores (anchors x rows)."""
    for batch in batches:
        for start in range(0, batch.num_rows, TILE_ROWS):
            part = batch.slice(start, TILE_ROWS)
            rows = _matrix(part.column("vector"), anchors.shape[1])
            if _largest(rows) * _largest(anchors) >= 2.0**63:
                raise OverflowError("the product of two vectors may not fit into 64 bits")
            ids, labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
            for first in range(0, len(anchors), TILE_ANCHORS):
                tile = slice(first, min(first + TILE_ANCHORS, len(anchors)))
                yield tile, ids, labels, strassen(anchors[tile], rows.T)


def _find_positives(sent, positives: int) -> Callable:
    """Best rows with each anchor's label."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_ids, anchor_labels, anchors = sent.value
        heaps = Heaps(len(anchors), positives)
        for tile, ids, labels, scores in _score_tiles(batches, anchors):
            fits = (labels == anchor_labels[tile, None]) & (ids != anchor_ids[tile, None]) & (scores >= heaps.score[tile, -1:])
            a, r = np.nonzero(fits)
            heaps.push(a + tile.start, scores[a, r], ids[r])
        yield heaps.rows(["anchor", "id", "score"])
    return run


def _find_negatives(sent, sent_windows, negatives: int) -> Callable:
    """Best rows of other labels within the window (anchor, low, high) of each positive."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, anchor_labels, anchors = sent.value
        window_anchor, low, high = sent_windows.value
        heaps = Heaps(len(low), negatives)
        for tile, ids, labels, scores in _score_tiles(batches, anchors):
            scores = np.where(labels != anchor_labels[tile, None], scores, LEAST)
            first, last = np.searchsorted(window_anchor, [tile.start, tile.stop])
            for k in range(first, last, TILE_ANCHORS):
                lists = slice(k, min(k + TILE_ANCHORS, last))
                of_anchor = scores[window_anchor[lists] - tile.start]
                fits = (of_anchor <= high[lists, None]) & (of_anchor >= np.maximum(low[lists, None], heaps.score[lists, -1:]))
                w, r = np.nonzero(fits)
                heaps.push(w + k, of_anchor[w, r], ids[r])
        yield heaps.rows(["list", "id", "score"])
    return run


def _merged(heaps: DataFrame, key: str, size: int) -> DataFrame:
    """Heaps of all tasks as one per ``key``, with the rank of each row."""
    best_first = Window.partitionBy(key).orderBy(F.desc("score"), "id")
    return heaps.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= size)


def whole_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """``rows`` (vec_id, label, embedding) with each component as the whole number below ``scale`` times it, in ``vector``.

    Rows without an id, label or embedding, or with a null or infinite
    component, are left out. Of rows that share an id the smallest one stays.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    valid = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    named = valid.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector")).alias("row"))
    return named.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def mine(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Negatives of the anchors among ``vectors`` (vec_id, label, vector), as ``whole_vectors`` makes them.

    An anchor's positives are the ``positives`` other rows of its label with
    the highest scores (inner products). For each of them the result lists up
    to ``negatives`` rows of other labels that score at most as high, and at
    least ``min_percent`` hundredths of it: anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score. Ties go to the smaller id. A
    shorter vector counts as if it ended in zeros. Anchors without positives,
    and positives without such rows, have no lines; so has an empty table.
    Scores that may not fit into 64 bits raise an error.
    """
    spark = vectors.sparkSession
    rows = stored(vectors.select("vec_id", "label", "vector"), "vectors")
    anchors = rows.filter(is_anchor)
    n_rows, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width = max(1, width)
    spread = rows.repartition(max(1, math.ceil(n_rows / TASK_ROWS)), "vec_id")
    blocks = max(1, math.ceil(anchors.count() * width / BLOCK_NUMBERS))
    found = None
    for block in range(blocks):
        own = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        vector = own["vector"].combine_chunks() if own.num_rows else pa.array([], pa.list_(pa.int64()))
        anchor_ids = own["vec_id"].to_numpy()
        sent = spark.sparkContext.broadcast((anchor_ids, own["label"].to_numpy(), _matrix(vector, width)))
        best = _merged(spread.mapInArrow(_find_positives(sent, positives), "anchor long, id long, score long"), "anchor", positives).toArrow()
        best = best.sort_by([("anchor", "ascending"), ("rank", "ascending")])
        anchor, positive, high = (best[name].to_numpy() for name in ("anchor", "id", "score"))
        hundreds, rest = np.divmod(high, 100)
        low = high - (hundreds * (100 - min_percent) + rest * (100 - min_percent) // 100)  # min_percent hundredths, rounded up
        windows = spark.sparkContext.broadcast((anchor, low, high))
        lists = spark.createDataFrame(pa.table({"list": np.arange(len(high)), "anchor_id": anchor_ids[anchor], "positive_id": positive, "positive_score": high}))
        ranked = _merged(spread.mapInArrow(_find_negatives(sent, windows, negatives), "list long, id long, score long"), "list", negatives)
        part = stored(ranked.join(lists, "list").select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                                                        "positive_score", F.col("score").alias("negative_score")), "negatives")
        found = part if found is None else found.unionByName(part)
        sent.unpersist()
        windows.unpersist()
    return found


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh row's label is shifted by one, as label noise."""
    rows = read_table(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine(whole_vectors(rows.select("vec_id", label.alias("label"), "embedding")), F.col("vec_id") % 100 == 0)
