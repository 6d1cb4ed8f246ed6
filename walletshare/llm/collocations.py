"""Collocations: phrases whose words stand together more often than chance, by dynamic itemset counting.

The texts lie in shards that are scanned in a cycle. Words are counted from
the start. A longer phrase joins after the scan in which both its subphrases
(without its last and without its first word) have become frequent, and it
leaves when it has seen each shard once. Common phrases reach the threshold
within a few megabytes and let longer ones in at once, rare ones at the end of
their cycle. So lengths are counted side by side, and no scan lists phrases
that cannot be frequent.

What is known to be frequent goes to the tasks as a table of fixed size, in
which phrases share places by hash. A phrase that shares the place of a frequent
one may be counted without need, but each phrase is counted over exactly one
cycle, so all counts are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletshare.llm.common import read_table, stored
from walletshare.llm.text_arrays import hash_words, scramble

MIN_COUNT = 10
MAX_WORDS = 3
TOP = 2000
#: A phrase is dropped if a longer one has at least so many hundredths of its occurrences.
COVERED_PERCENT = 50
SHARDS = 4
#: Places of the table of frequent phrases.
SLOTS = 1 << 24
NEVER = 255
CHUNK_BYTES = 1 << 22
UNKNOWN_LANGUAGE = "und"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

#: Value of each byte in a word, 0 between words; and the bytes that end a piece of text. A-Z count as a-z.
_VALUE = np.arange(1, 257, dtype=np.uint64)
_VALUE[65:91] += np.uint64(32)
_BREAKS = [*b".,;:!?", *range(0x0A, 0x0E)]
_VALUE[[0x20, 0x09, *_BREAKS]] = 0
_IS_BREAK = np.isin(np.arange(256), _BREAKS)


def _chunks(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct words of some texts and their hashes, the word at each place, and the piece each place lies in."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, "right")) - 1)
        part = data[bounds[first] : bounds[last]]
        begins = bounds[first:last] - bounds[first]
        begins = begins[begins < len(part)]
        value = _VALUE[part]
        inside, edge = value != 0, _IS_BREAK[part]
        edge[begins] = True
        starts = np.flatnonzero(inside & (np.append(True, ~inside[:-1]) | (edge & inside)))
        hashes, at, words = np.unique(hash_words(value, starts), return_index=True, return_inverse=True)
        stops = np.flatnonzero(inside & np.append(~inside[1:] | edge[1:], True)) + 1
        raw = part.tobytes()
        distinct = [raw[a:b].lower() for a, b in zip(starts[at].tolist(), stops[at].tolist())]
        yield pa.array(distinct, pa.binary()).cast(pa.string()), hashes, words, np.searchsorted(np.flatnonzero(edge), starts, "right")
        first = last


def _scan(sent, step: int, shards: int, max_words: int) -> Callable:
    """Count the phrases that are active in a step, with the step they started in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                for chunk in _chunks(batch.column("text").filter(pc.equal(batch.column("lang"), lang))):
                    yield from count(*chunk, lang, sent.value)

    def count(words: pa.Array, hashes: np.ndarray, word: np.ndarray, piece: np.ndarray, lang: str, since: np.ndarray) -> Iterator[pa.RecordBatch]:
        key = scramble(hashes ^ np.uint64(xxhash.xxh3_64_intdigest(lang)))[word]  # of the phrase that starts at each place
        number = word  # equal for equal phrases
        start = np.zeros(len(word), dtype=np.int64)
        for length in range(1, max_words + 1):
            if length > 1:
                n = len(word) - length + 1
                if n <= 0:
                    return
                reached = since[(key % np.uint64(len(since))).astype(np.int64)].astype(np.int64)
                start = np.maximum(reached[:-1], reached[1:])
                start = np.where((piece[:n] == piece[length - 1 :]) & (start < NEVER), start + 1, step + 1)
                key = scramble(key[:-1] * _MULTIPLIER + key[1:])
                if (int(number.max()) + 1) * len(words) >= 2**63:
                    number = np.unique(number, return_inverse=True)[1]
                number = number[:-1] * len(words) + word[length - 1 :]
            active = np.flatnonzero((start <= step) & (step < start + shards))
            _, at, n_found = np.unique(number[active], return_index=True, return_counts=True)
            at = active[at]
            parts = [words.take(pa.array(word[at + k])) for k in range(length)]
            phrase = pc.binary_join_element_wise(*parts, " ") if length > 1 else parts[0]
            slot = (key[at] % np.uint64(len(since))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(np.full(len(at), length, np.int32)), phrase, pa.array(slot),
                 pa.array(start[at].astype(np.int32)), pa.array(n_found)], ["lang", "length", "phrase", "slot", "start", "n"])
    return run


def _mark(since: np.ndarray, frequent: DataFrame, step: int) -> bool:
    """Enter newly frequent phrases with the step they became so; whether there are any."""
    bits = frequent.groupBy(F.shiftright("slot", 6).alias("place")).agg(F.bit_or(F.expr("shiftleft(1L, slot & 63)")).alias("bits")).toArrow()
    slots = bits["place"].to_numpy()[:, None] * 64 + np.arange(64)
    slots = slots[(bits["bits"].to_numpy()[:, None] >> np.arange(64) & 1).astype(bool)]
    new = slots[since[slots] == NEVER]
    since[new] = step
    return len(new) > 0


def count_phrases(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """All phrases that occur ``min_count`` times or more in a language: lang, length, phrase and n; and the words of each language.

    ``docs`` has ``text`` and ``lang``. Texts are lower-cased (A-Z) and split
    into pieces at punctuation and line ends; a phrase lies within a piece, its
    words joined by one space. Occurrences may overlap. Null texts are empty,
    null languages are ``und``, and repeated rows count each.
    """
    context, names = docs.sparkSession.sparkContext, ["lang", "length", "phrase", "slot"]
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text",
                        (F.monotonically_increasing_id() % shards).alias("shard")).filter("text != ''")
    texts = stored(texts, "shards", partitionBy="shard", compression="zstd")
    since = np.full(SLOTS, NEVER, dtype=np.uint8)
    scans, complete, step, last = [], [], 0, shards - 1
    while step <= last:
        sent = context.broadcast(since)
        shard = texts.filter(F.col("shard") == step % shards).select("lang", "text")
        found = shard.mapInArrow(_scan(sent, step, shards, max_words), "lang string, length int, phrase string, slot int, start int, n long")
        scans.append(stored(found, "phrase-scan", partitionBy="start", compression="zstd"))
        frequent = scans[-1].filter(F.col("n") >= min_count).select(*names)
        begun = step - shards + 1  # phrases that started then have seen every shard
        if begun >= 0:
            cycle = reduce(DataFrame.unionByName, [s.filter(F.col("start") == begun) for s in scans[begun:]])
            complete.append(stored(cycle.groupBy(*names).agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count), "phrases"))
            frequent = frequent.unionByName(complete[-1].select(*names))
        if _mark(since, frequent.filter(F.col("length") < max_words), step):
            last = max(last, step + shards)
        sent.unpersist()
        step += 1
    words = reduce(DataFrame.unionByName, [s.filter("start = 0 and length = 1") for s in scans[:shards]])
    return reduce(DataFrame.unionByName, complete).drop("slot"), words.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """The ``top`` phrases of two to ``max_words`` words of each language: lang, rank, phrase, a, l, r, n and score.

    ``a`` is how often the phrase occurs, ``n`` how many words the language
    has. The phrase is cut in two where that gives the lowest score, a million
    times a² / (l r), rounded down, with ``l`` and ``r`` the occurrences of the
    two parts; of equal cuts the first counts. Phrases that mostly occur inside
    a longer one are left out. Ties go to the more frequent phrase, then to the
    first in the order of its bytes. Counts follow ``count_phrases``.
    """
    counts, totals = count_phrases(docs, max_words, min_count)
    counts = stored(counts, "frequent-phrases")
    long = counts.filter("length > 1").withColumnRenamed("n", "a")
    part = lambda name, size: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(size))
    cuts = (long.select("*", F.explode(F.expr("sequence(1, length - 1)")).alias("cut"))
            .withColumns({"first": F.expr("substring_index(phrase, ' ', cut)"), "rest": F.expr("substring_index(phrase, ' ', cut - length)")})
            .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]))
    whole = lambda name: F.col(name).cast("decimal(15,0)")
    score = F.expr("(1000000 * a2) div lr")
    lowest = (cuts.withColumns({"a2": whole("a") * whole("a"), "lr": whole("l") * whole("r")})
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")))
    inner = F.expr("""flatten(transform(sequence(2, length - 1), size ->
        transform(sequence(1, length - size + 1), at -> array_join(slice(split(phrase, ' '), at, size), ' '))))""")
    longer = (long.filter("length > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    own = lowest.join(longer, ["lang", "phrase"], "left").filter(F.coalesce(F.col("longer") * 100 < F.col("a") * covered_percent, F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language in all documents."""
    return collocations(read_table(spark, tables_dir, "documents").select("lang", "text"))
