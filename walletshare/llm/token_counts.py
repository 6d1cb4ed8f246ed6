"""Exact number of tokens of every prefix of a text.

Byte-pair encoding obeys a rule that dynamic programming can use: the tokens of
a prefix are those of a shorter prefix and one last token, and of all tokens
that end the prefix exactly one fits. So one pass over a word gives the count
at each of its places. Texts are made of such words, and common ones are
counted once per worker. With the counts stored, questions about truncation
and budgets are lookups: nothing is encoded again.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from walletshare.llm.common import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
#: How the tokenizer cuts a text into words before it encodes them.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
BLANK = regex.compile(r"\p{White_Space}")
#: The sign that stands for each byte in the tokenizer's vocabulary: visible ones for themselves, others by number from 256.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
SIGNS = {b: b if b in VISIBLE else 256 + sum(x not in VISIBLE for x in range(b)) for b in range(256)}
#: Words up to this length are remembered, and so many of them.
REMEMBERED_CHARS, REMEMBERED_WORDS = 32, 1 << 19
REMEMBERED_PAIRS = 1 << 20
#: Most characters whose counts are sent back at once; a longer text is sent alone.
CHUNK_CHARS = 1 << 21


class Neighbours(dict):
    """Whether two tokens side by side stay as they are."""

    def __init__(self, model):
        super().__init__()
        self.model = model

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= REMEMBERED_PAIRS:
            self.clear()
        stay = self[pair] = [t.value for t in self.model.tokenize("".join(pair))] == [*pair]
        return stay


class PrefixCounter(dict):
    """Counts at every prefix of a word, as the bytes of 32-bit numbers; for whole texts see ``of_text``."""

    def __init__(self, definition: str):
        """``definition`` is the JSON text of a byte-level BPE tokenizer."""
        super().__init__()
        parts = json.loads(definition)
        cut = parts["pre_tokenizer"] or {}
        if parts["normalizer"] or parts["model"]["type"] != "BPE" or (cut.get("type"), cut.get("add_prefix_space"), cut.get("use_regex")) != ("ByteLevel", False, True):
            raise ValueError("not a byte-level BPE tokenizer without a normalizer")
        if any(t[flag] for t in parts["added_tokens"] for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that depend on what surrounds them are not supported")
        self.model = Tokenizer.from_str(definition).model
        self.ends = ahocorasick.Automaton()
        for token in parts["model"]["vocab"]:
            self.ends.add_word(token, token)
        self.ends.make_automaton()
        added = sorted((t["content"] for t in parts["added_tokens"]), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.fits = Neighbours(self.model)

    def _in_word(self, word: str) -> list[int]:
        """Tokens of each prefix of a word that the tokenizer encodes as one piece."""
        signs, fits = word.encode().decode("latin-1").translate(SIGNS), self.fits
        last, count, done = [], [], -1
        for end, token in self.ends.iter(signs):
            if end > done:
                start = end - len(token)  # where the shorter prefix ends
                if start < 0 or fits[last[start], token]:
                    last.append(token)
                    count.append(count[start] + 1 if start >= 0 else 1)
                    done = end
        if len(signs) == len(word):
            return count
        return [count[end - 1] for end in accumulate(len(c.encode()) for c in word)]

    def __missing__(self, word: str) -> bytes:
        if len(word) > 2 and word[0] == "'" and word[1].isalpha():  # 'll: its prefix 'l is two pieces
            counts = array("I", [1, 2, *self._in_word(word)[2:]]).tobytes()
        else:
            counts = array("I", self._in_word(word)).tobytes()
        if len(word) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = counts
        return counts

    def _of_plain(self, text: str) -> np.ndarray:
        """Tokens of each prefix of a text without added tokens, the empty one first."""
        words = WORDS.findall(text)
        if not words:
            return np.zeros(1, dtype=np.uint32)
        inside = np.frombuffer(b"".join([self[w] for w in words]), dtype=np.uint32)
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ends = np.cumsum(sizes)
        before = np.cumsum(inside[ends - 1], dtype=np.uint32) - inside[ends - 1]
        counts = np.concatenate([np.zeros(1, dtype=np.uint32), inside + np.repeat(before, sizes)])
        # Blanks that end a text are one word, though the last of several goes with what follows.
        for k in [k for k, word in enumerate(words[:-1]) if word.isspace()]:
            if BLANK.match(words[k]) and BLANK.match(words[k + 1]):
                counts[ends[k] + 1] = before[k] + np.frombuffer(self[words[k] + words[k + 1][0]], dtype=np.uint32)[-1]
        return counts

    def of_text(self, text: str) -> np.ndarray:
        """Tokens of each prefix of ``text``: of none of its characters, one, two, and so on to all."""
        parts, start, total = [np.zeros(1, dtype=np.uint32)], 0, 0
        for added in self.added.finditer(text) if self.added else ():
            counts = self._of_plain(text[start : added.end() - 1])  # until it is complete, an added token is plain text
            parts.append(total + counts[1:])
            total += int(counts[added.start() - start]) + 1
            parts.append(np.array([total], dtype=np.uint32))
            start = added.end()
        parts.append(total + self._of_plain(text[start:])[1:])
        return np.concatenate(parts).astype(np.int32)


def prefix_counts(docs: DataFrame, definition: str) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes (UTF-8) and ``counts``, the tokens of each prefix of the text.

    ``counts`` has one number more than the text has characters; the first is
    0, the last that of the whole text. A null text counts as empty. Repeated
    rows are answered each. ``definition`` is the JSON text of a byte-level BPE
    tokenizer; no tokens are added at begin or end, and special strings in a
    text count as one token, as the tokenizer's library does by default.
    """
    sent = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(sent.value)

        def rows(ids: list, sizes: list, counts: list) -> pa.RecordBatch:
            offsets = np.concatenate([[0], np.cumsum([len(c) for c in counts])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(counts)))
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), lists], ["doc_id", "n_bytes", "counts"])

        for batch in batches:
            ids, sizes, counts, chars = [], [], [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py() or ""
                if counts and chars + len(text) > CHUNK_CHARS:
                    yield rows(ids, sizes, counts)
                    ids, sizes, counts, chars = [], [], [], 0
                ids.append(doc_id)
                sizes.append(len(text.encode()))
                counts.append(counter.of_text(text))
                chars += len(text)
            if counts:
                yield rows(ids, sizes, counts)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_bytes long, counts array<int>")


def tokens_of_first(counts: Column, chars: Column) -> Column:
    """Tokens of a text cut after ``chars`` characters, from its prefix counts; of the whole text if it is shorter."""
    return F.get(counts, F.greatest(F.lit(0), F.least(chars, F.size(counts) - 1)).cast("int"))


def longest_within(counts: Column, tokens: int) -> Column:
    """Characters of the longest beginning of a text that has at most ``tokens`` tokens."""
    return F.size(counts) - 1 - F.array_position(F.reverse(F.transform(counts, lambda n: n <= tokens)), True).cast("int") + 1


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, whether they exceed the limit, and how many characters stay within it.

    The tokenizer's file lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        found = prefix_counts(read_table(spark, tables_dir, "documents"), file.read())
    n_tokens = F.element_at("counts", -1).cast("long")
    return found.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > TOKEN_LIMIT).alias("over_limit"),
                        longest_within(F.col("counts"), TOKEN_LIMIT).cast("long").alias("chars_within_limit"))
