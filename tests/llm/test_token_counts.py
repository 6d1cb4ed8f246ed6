"""Prefix counts against the tokenizer library itself. All texts are made up for the tests."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from walletshare.llm import token_counts

with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE), encoding="utf-8") as file:
    DEFINITION = file.read()
TOKENIZER, COUNTER = Tokenizer.from_str(DEFINITION), token_counts.PrefixCounter(DEFINITION)
PIECES = ["a", "the", "ing", "er", "l", " ", "  ", "\n", "\t", "　", "\x1c", "'", "'ll", "'re", "'s", "1", "23", "é", "中文", "😀", "-", "==", "!",
          "<|endoftext|>", "<|endof", "|>"]


def tokens(text):
    return len(TOKENIZER.encode(text, add_special_tokens=False).ids)


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.lists(st.sampled_from(PIECES), max_size=14).map("".join), st.text(max_size=20)))
def test_every_prefix_counts_as_the_library_counts_it(text):
    text = text.encode("utf-8", "ignore").decode()
    assert COUNTER.of_text(text).tolist() == [tokens(text[:n]) for n in range(len(text) + 1)]


def test_table_answers_budget_and_truncation(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", 5000)
    long = "".join(f"word{i} und so weiter, " for i in range(3000)) + "x" * 3000
    texts = [None, "", "It's  a test.\n\nNext: <|endoftext|> 中文 😀", long, "same", "same"]
    docs = spark.createDataFrame([(i if i else None, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, counts int")
    counts = token_counts.prefix_counts(docs, DEFINITION)
    answers = counts.select("doc_id", "n_bytes", F.size("counts").alias("size"), F.element_at("counts", -1).alias("n"), "counts",
                            token_counts.tokens_of_first(F.col("counts"), F.lit(9)).alias("first"),
                            token_counts.longest_within(F.col("counts"), 6).alias("within")).collect()
    assert len(answers) == len(texts)
    for r in answers:
        text = texts[r.doc_id or 0] or ""
        assert (r.n_bytes, r["size"], r.n, r["first"]) == (len(text.encode()), len(text) + 1, tokens(text), tokens(text[:9]))
        assert r.within == max(n for n in range(min(len(text), 100) + 1) if tokens(text[:n]) <= 6)
    assert token_counts.prefix_counts(docs.limit(0), DEFINITION).count() == 0


def test_other_kinds_of_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError):
            token_counts.PrefixCounter(file.read())
