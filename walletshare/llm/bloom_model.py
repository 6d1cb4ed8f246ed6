"""Log-probability of texts under a word-pair model kept in a log-frequency Bloom filter.

The filter stores how often a word pair was seen as a level on a logarithmic
scale: a pair of level q is entered with 1, 2, ... q, and a reader probes these
in turn until one is missing. It goes to every worker in slices of bounded size.
Probabilities are smoothed by absolute discounting: what the stored pairs of a
word leave over is spread by the exact single-word probabilities. A level stands
for the least count it can mean, so what can follow a word never adds up to more
than 1, but for the filter's few false hits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletshare.llm.common import hash_remainder, read_table, stored
from walletshare.llm.text_arrays import scramble, word_hashes

#: Every worker has the exact counts of the words that make up this share of all tokens: there are never more of them.
#: What the model needs of other words is in the filter, beside their pairs.
FREQUENT = 1 << 20
#: Pairs seen less often stay out of the filter.
MIN_COUNT = 2
#: Bits of the filter that are in memory at once; a larger filter is made and read in slices.
SLICE_BITS = 1 << 29
DISCOUNT = 0.75
BITS_PER_LEVEL = 12
#: Stands for the end of a text.
END = np.uint64(1)
#: Turn a word into the keys of its count and of the share that its pairs leave over.
COUNT_KEY, LEFT_KEY = 0x2545F4914F6CDD1D, 0x5851F42D4C957F2D

PARTS = "_row long, doc_id long, slice int, before array<long>, tokens array<long>"
TERMS = "_row long, doc_id long, n_tokens long, base double, full double, rare array<long>, alone array<boolean>"


def _stream(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Token hashes of a chunk of texts with an end after each, and where each text's tokens begin."""
    for chunk in word_hashes(texts):
        yield chunk.first, np.insert(chunk.hashes, chunk.ends[1:], END), chunk.ends[:-1] + np.arange(len(chunk.ends) - 1)


def _before(tokens: np.ndarray) -> np.ndarray:
    """The token before each one; an end comes before every text."""
    return np.concatenate([[END], tokens[:-1]])


def _pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return scramble(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = [tokens for _, tokens, _ in _stream(batch.column("text"))]
        token, n = np.unique(np.concatenate(chunks) if chunks else np.zeros(0, np.uint64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(n)], ["token", "n"])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = [(before, _pair_keys(before, tokens)) for _, tokens, _ in _stream(batch.column("text")) for before in [_before(tokens)]]
        if chunks:
            before, keys = (np.concatenate(column) for column in zip(*chunks))
            key, at, n = np.unique(keys, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(before[at].view(np.int64)), pa.array(key.view(np.int64)), pa.array(n)], ["first", "key", "n"])


def _places(tokens: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Place of each token in the sorted vocabulary, or -1."""
    if not len(vocabulary):
        return np.full(len(tokens), -1)
    at = np.searchsorted(vocabulary, tokens)
    at[at == len(vocabulary)] = 0
    return np.where(vocabulary[at] == tokens, at, -1)


def _probe(keys: np.ndarray, level: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the filter keeps a key's level: the number of a 64-bit word, and three bits in it."""
    h = scramble(keys.astype(np.uint64) + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
    one, six, low = np.uint64(1), np.uint64(6), np.uint64(63)
    bits = one << (h & low) | one << (h >> six & low) | one << (h >> np.uint64(12) & low)
    return (h >> np.uint64(20)).astype(np.int64) % words, bits


def read_levels(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Stored level of each key, 0 for those that were never entered."""
    levels, active, level = np.zeros(len(keys), dtype=np.int64), np.arange(len(keys)), 1
    while len(active):
        at, bits = _probe(keys[active], level, len(table))
        active = active[table[at] & bits == bits]
        levels[active] = level
        level += 1
    return levels


def _entries(words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, top = batch.column("key").to_numpy(), batch.column("level").to_numpy()
            for level in range(1, int(top.max(initial=0)) + 1):
                at, bits = _probe(keys[top >= level], level, words)
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(bits.view(np.int64))], ["word", "bits"])
    return run


def _filter_slice(entries: DataFrame, k: int) -> np.ndarray:
    """The filter of what belongs to slice ``k``."""
    part = entries.filter(F.col("slice") == k)
    levels = part.agg(F.coalesce(F.sum("level"), F.lit(0))).first()[0]
    table = np.zeros(max(1, levels * BITS_PER_LEVEL // 64), dtype=np.uint64)
    filled = (part.select("key", "level").mapInArrow(_entries(len(table)), "word long, bits long")
              .groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow())
    table[filled["word"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return table


def _least_count(level):
    """Least count that a level stands for; levels are a factor of the square root of 2 apart."""
    return MIN_COUNT * 2.0 ** ((level - 1) / 2)


def train(docs: DataFrame) -> tuple[DataFrame, dict]:
    """Exact counts of all tokens (token, n), and the model: frequent words and the entries of the filter.

    Counting covers every token and pair of ``docs``, and every pair seen
    ``MIN_COUNT`` times or more is in the filter at any size of the input. The
    driver gets no more than ``FREQUENT`` words.
    """
    texts = docs.select("text")
    counts = stored(texts.mapInArrow(_count_tokens, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")), "token-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    steps = 2 * F.log2(F.col("n") / MIN_COUNT)
    pairs = stored(texts.mapInArrow(_count_pairs, "first long, key long, n long").groupBy("first", "key").agg(F.sum("n").alias("n"))
                   .filter(F.col("n") >= MIN_COUNT).select("first", "key", (F.floor(steps + 1e-9) + 1).cast("int").alias("level")), "pairs")

    used = pairs.groupBy("first").agg(F.sum(MIN_COUNT * F.pow(F.lit(2.0), (F.col("level") - 1) / 2) - DISCOUNT).alias("used"))
    is_frequent = F.col("n") * FREQUENT >= total
    words = stored(counts.join(used, F.col("token") == F.col("first"), "left").filter(is_frequent | F.col("used").isNotNull())
                   .select("token", "n", F.coalesce("used", F.lit(0.0)).alias("used")), "pair-words")
    frequent = words.filter(is_frequent).toArrow()
    vocabulary, count = frequent["token"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    order = np.argsort(vocabulary)

    rare = words.filter(~is_frequent).withColumn("level", (F.ceil(steps - 1e-9) + 1).cast("int"))
    left = 1 - F.col("used") / (MIN_COUNT * F.pow(F.lit(2.0), (F.col("level") - 1) / 2))
    of_word = lambda key, level: rare.select(F.col("token").alias("first"), F.col("token").bitwiseXOR(F.lit(key)).alias("key"), level.alias("level"))
    entries = pairs.union(of_word(COUNT_KEY, F.col("level"))).union(of_word(LEFT_KEY, F.ceil(-2 * F.log2(left)).cast("int")))
    slices = max(1, math.ceil(entries.agg(F.coalesce(F.sum("level"), F.lit(0))).first()[0] * BITS_PER_LEVEL / SLICE_BITS))
    entries = entries.withColumn("slice", F.pmod("first", F.lit(slices)).cast("int"))
    if slices > 1:
        entries = stored(entries.repartition("slice"), "filter-entries", partitionBy="slice")
    return counts, {"total": total, "distinct": distinct, "vocabulary": vocabulary[order], "count": count[order],
                    "left": (1 - frequent["used"].to_numpy() / count)[order], "entries": entries, "slices": slices}


def _split(batches: Iterator[pa.RecordBatch], slices: int) -> Iterator[tuple]:
    """The tokens of each text by the slice that knows the word before them: row, doc_id, slice, words before, tokens, starts."""
    for batch in batches:
        row, doc_id = batch.column("_row"), batch.column("doc_id")
        for first, tokens, starts in _stream(batch.column("text")):
            before = _before(tokens)
            if slices > 1:
                text = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(tokens))))
                group = text * slices + before.view(np.int64) % slices
                order = np.argsort(group, kind="stable")
                starts = np.flatnonzero(np.diff(group[order], prepend=-1))
                before, tokens, group = before[order], tokens[order], group[order][starts]
            else:
                group = np.arange(len(starts))
            at = pa.array(first + group // slices)
            yield row.take(at), doc_id.take(at), pa.array((group % slices).astype(np.int32)), before, tokens, starts


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(np.append(starts, len(values)), pa.array(values)).cast(pa.list_(pa.from_numpy_dtype(values.dtype)))


def _write_parts(slices: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, doc_id, part, before, tokens, starts in _split(batches, slices):
            yield pa.RecordBatch.from_arrays([row, doc_id, part, _lists(before.view(np.int64), starts), _lists(tokens.view(np.int64), starts)],
                                             ["_row", "doc_id", "slice", "before", "tokens"])
    return run


def _read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        if batch.num_rows:
            before, tokens = (batch.column(name).flatten().to_numpy().view(np.uint64) for name in ("before", "tokens"))
            lengths = batch.column("tokens").value_lengths().to_numpy()
            yield batch.column("_row"), batch.column("doc_id"), None, before, tokens, np.cumsum(lengths) - lengths


def _pair_terms(m: dict, table: np.ndarray, before: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the pair of each token and the word before it gives, and the share left to single words after that word."""
    head = _places(before, m["vocabulary"])
    count, left = np.append(m["count"], 0).astype(np.float64)[head], np.append(m["left"], 1.0)[head]
    rare = np.flatnonzero(head < 0)
    levels = read_levels(table, before[rare] ^ np.uint64(COUNT_KEY))
    rare, levels = rare[levels > 0], levels[levels > 0]  # other rare words have no pairs
    count[rare] = _least_count(levels)
    left[rare] = 2.0 ** (-read_levels(table, before[rare] ^ np.uint64(LEFT_KEY)) / 2)
    seen, paired = np.zeros(len(tokens)), np.flatnonzero(count > 0)
    levels = read_levels(table, _pair_keys(before[paired], tokens[paired]))
    seen[paired] = np.where(levels > 0, _least_count(levels) - DISCOUNT, 0) / count[paired]
    return seen, left


def _score_parts(sent, table, parts: Callable) -> Callable:
    """Sum the log terms of the tokens that ``parts`` yields, and list the rare ones, whose exact counts come later.

    A rare token that its pair accounts for is not ``alone``: its own small
    probability adds nothing to that of the pair.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        room = m["total"] + 0.5 * (m["distinct"] + 1)
        for row, doc_id, _, before, tokens, starts in parts(batches):
            at = _places(tokens, m["vocabulary"])
            known = at >= 0
            single = np.where(known, (np.append(m["count"], 0)[at] + 0.5) / room, 1.0)
            seen, left = _pair_terms(m, table.value, before, tokens)
            alone = seen == 0
            terms = np.log10(np.minimum(seen + np.where(known | alone, left * single, 0), 1.0))
            n_rare = np.concatenate([[0], np.cumsum(~known)])[starts]
            yield pa.RecordBatch.from_arrays(
                [row, doc_id, pa.array(np.diff(np.append(starts, len(tokens)))), pa.array(np.add.reduceat(np.log10(single), starts)),
                 pa.array(np.add.reduceat(terms, starts)), _lists(tokens[~known].view(np.int64), n_rare), _lists(alone[~known], n_rare)],
                ["_row", "doc_id", "n_tokens", "base", "full", "rare", "alone"])
    return run


def score(docs: DataFrame, counts: DataFrame, model: dict) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, n_known, train_tokens, base_score and score, both log10 probabilities.

    ``base_score`` uses single words only. A null or empty text is its end
    alone. Rare words get their exact counts from a join, in which no word can
    be frequent. Equal rows get equal scores, but for the rounding of sums.

    Texts are read once. If the filter has several slices, the tokens are
    written once, by slice, and each slice reads only its own.
    """
    context, slices = docs.sparkSession.sparkContext, model["slices"]
    sent = context.broadcast({name: part for name, part in model.items() if name != "entries"})
    tokens = docs.select("doc_id", "text").withColumn("_row", F.monotonically_increasing_id())
    if slices > 1:
        tokens = stored(tokens.mapInArrow(_write_parts(slices), PARTS), "tokens-by-slice", partitionBy="slice")
    scored = []
    for k in range(slices):
        table = context.broadcast(_filter_slice(model["entries"], k))
        part = tokens.filter(F.col("slice") == k).drop("slice") if slices > 1 else tokens
        parts = _read_parts if slices > 1 else lambda batches: _split(batches, 1)
        scored.append(stored(part.mapInArrow(_score_parts(sent, table, parts), TERMS), "scored"))
        table.unpersist()
    scored = reduce(DataFrame.union, scored)
    single = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(model["total"] + 0.5 * (model["distinct"] + 1)))
    rare = (scored.select("_row", F.explode(F.arrays_zip("rare", "alone")).alias("r")).select("_row", "r.*")
            .join(counts, F.col("rare") == F.col("token"), "left").groupBy("_row")
            .agg(F.sum(single).alias("more"), F.sum(F.when(F.col("alone"), single)).alias("more_alone"),
                 F.count(F.when(F.col("n").isNull(), 1)).alias("unknown")))
    whole = scored.groupBy("_row").agg(F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in ("n_tokens", "base", "full")])
    or_zero = lambda name: F.coalesce(name, F.lit(0))
    return whole.join(rare, "_row", "left").select(
        "doc_id", "n_tokens", (F.col("n_tokens") - or_zero("unknown")).alias("n_known"),
        F.lit(model["total"]).cast("long").alias("train_tokens"),
        (F.col("base") + or_zero("more")).alias("base_score"), (F.col("full") + or_zero("more_alone")).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document, learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(hash_remainder(F.col("doc_id"), 5) == 1, F.lit(False))
    scores = score(docs, *train(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
