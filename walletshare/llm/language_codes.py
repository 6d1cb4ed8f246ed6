"""Language identification by error-correcting output codes.

Each language has a codeword. One binary classifier per bit weighs letter
n-grams for or against the languages whose codeword has that bit set. A text
gets the language whose codeword loses least against all classifiers, each
weighted by how well it separates its two sides, so a few wrong bits don't
change the answer. A text for which the two best codewords are close is
flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletshare.llm.common import hash_remainder, read_table

#: Letter n-grams fall into so many slots.
SLOTS = 1 << 15
#: Up to so many languages get every possible split of them as a bit.
ALL_SPLITS = 5
AMBIGUOUS = 0.6
CHUNK_CHARS = 1 << 19
UNDETERMINED = "und"


@dataclass(frozen=True)
class CodeModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits, 1 or -1
    weights: np.ndarray  # slots x bits, evidence for 1
    trust: np.ndarray  # per bit


def codewords(n: int) -> np.ndarray:
    """Codewords of ``n`` languages: all ways to split a few, random even splits of many."""
    if n <= ALL_SPLITS:
        splits = np.arange(1, max(2, 1 << max(0, n - 1)))
        return np.where((splits[None, :] >> np.arange(n)[:, None]) & 1, 1, -1)
    bits = int(10 * np.ceil(np.log2(n)))
    half = np.where(np.arange(n) % 2, 1, -1)
    rng = np.random.default_rng(11)
    return np.stack([rng.permutation(half) for _ in range(bits)], axis=1)


def _slots(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number of the first text, slots of its and the next texts' letter pairs and triples, and where each text's begin."""
    first = 0
    while first < len(texts):
        last, chars = first, 0
        while last < len(texts) and (last == first or chars + len(texts[last]) <= CHUNK_CHARS):
            chars += len(texts[last])
            last += 1
        marked = "".join(f"  {t.lower()} " for t in texts[first:last]) + "  "  # so the last text ends like the others
        points = np.frombuffer(marked.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        sizes = np.array([len(t.lower()) + 3 for t in texts[first:last]])
        points = np.where((points < 65) | ((points > 90) & (points < 97)) | ((points > 122) & (points < 170)), np.uint32(32), points)
        pair = points[:-1] * np.uint32(0x9E3779B1) ^ points[1:] * np.uint32(0x85EBCA6B)
        triple = pair[:-1] * np.uint32(0xC2B2AE35) ^ points[2:] * np.uint32(0x27D4EB2F)
        slots = np.empty(2 * len(triple), dtype=np.int64)
        slots[0::2] = (pair ^ pair >> np.uint32(15))[:-1] % SLOTS
        slots[1::2] = (triple ^ triple >> np.uint32(15)) % SLOTS
        yield first, slots, 2 * np.concatenate([[0], np.cumsum(sizes)[:-1]])
        first = last


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        by_lang: dict[str, list[str]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            by_lang.setdefault(lang, []).append(text)
        for lang, texts in by_lang.items():
            seen = totals.setdefault(lang, np.zeros(SLOTS, dtype=np.int64))
            for _, slots, _ in _slots(texts):
                seen += np.bincount(slots, minlength=SLOTS)
    for lang, seen in totals.items():
        slot = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slot)), pa.array(slot), pa.array(seen[slot])], ["lang", "slot", "n"])


def train(docs: DataFrame) -> CodeModel:
    """Learn from the texts and languages of ``docs``; rows without either are left out.

    The counts that reach the driver are one number per language and slot,
    whatever the number of documents.
    """
    known = docs.select("text", "lang").filter("text is not null and lang is not null")
    rows = known.mapInArrow(_count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(rows["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), SLOTS))
    for i, lang in enumerate(languages):
        own = rows.filter(pc.equal(rows["lang"], lang))
        counts[i, own["slot"].to_numpy()] = own["n"].to_numpy()
    codes = codewords(len(languages))
    if len(languages) < 2:
        return CodeModel(languages, codes, np.zeros((SLOTS, codes.shape[1]), np.float32), np.ones(codes.shape[1]))
    share = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    sides = [np.stack([share[codes[:, b] == side].mean(axis=0) for b in range(codes.shape[1])], axis=1) for side in (1, -1)]
    weights = np.log(sides[0] / sides[1])
    trust = ((sides[0] - sides[1]) * weights).sum(axis=0)  # how far apart the two sides lie on average
    return CodeModel(languages, codes, (weights / trust * 2).astype(np.float32), trust / trust.sum())


def decode(model: CodeModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best language and its share among all, from the bits' margins (texts x bits)."""
    loss = (np.exp(-np.clip(margins[:, None, :] * model.codes[None, :, :], -8, 8)) * model.trust).sum(axis=2)
    fit = np.exp(-4 * (loss - loss.min(axis=1, keepdims=True)))
    return loss.argmin(axis=1), fit.max(axis=1) / fit.sum(axis=1)


def identify(docs: DataFrame, model: CodeModel) -> DataFrame:
    """Per row of ``docs``: doc_id, lang_pred, score (0 to 1) and ambiguous.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if nothing was learned. Equal texts get equal answers.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model.languages, model.codes, model.weights, model.trust))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = CodeModel(*sent.value)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            lang, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if model.languages:
                for first, slots, starts in _slots(texts):
                    sums = np.add.reduceat(model.weights[slots], starts, axis=0)
                    best, share = decode(model, sums / np.diff(np.append(starts, len(slots)))[:, None])
                    for k in range(len(starts)):
                        if any(map(str.isalpha, texts[first + k])):
                            lang[first + k], score[first + k] = model.languages[best[k]], share[k]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lang), pa.array(score), pa.array(score < AMBIGUOUS)],
                ["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(hash_remainder(F.col("doc_id"), 4) == 2, F.lit(False))
    answers = identify(docs, train(docs.filter(~held_out)))
    return answers.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
