"""Collocations against a plain count. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from walletshare.llm import collocations

DOCS = "doc_id long, text string, lang string, phrase int"


def plain(rows, max_words, min_count, top):
    """Collocations by counting every phrase; also the counts."""
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if a >= min_count}
        ranked = []
        for p, a in frequent.items():
            inside = lambda q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
            if len(p) > 1 and not any(100 * b >= 50 * a and inside(q) for q, b in frequent.items()):
                cuts = [(10**6 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p))]
                score, _, l, r = min(cuts)
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return out, {(lang, " ".join(p)): n for lang, c in counts.items() for p, n in c.items() if n >= min_count}


@pytest.mark.parametrize("slots, max_words", [(1 << 24, 3), (64, 4)])
def test_equals_a_plain_count(spark, monkeypatch, slots, max_words):
    monkeypatch.setattr(collocations, "SLOTS", slots)  # few slots: phrases share them
    rng = random.Random(5)
    vocabulary = ["New", "york", "city", "of", "the", "a", "é", "ß", "x", "中文", "#1"] + [f"w{i}" for i in range(30)]
    ends = [" ", " ", " ", "  ", "\t", ", ", ". ", "\n", "\r\n", "!"]
    text = lambda n: "".join(rng.choice(vocabulary[: rng.randrange(1, 41)]) + rng.choice(ends) for _ in range(n))
    rows = [(i, text(rng.randrange(30)), rng.choice(["en", "de", None]), 1) for i in range(300)]
    rows += [(400, None, "en", 1), (401, "", None, 1), (402, " . ", "xx", None), (403, text(5000), "en", 1), (404, "x x x x x x", "fr", 1)]
    rows += [(500, "late words meet late", "de", 1)] * 12
    docs = spark.createDataFrame(rows, DOCS).repartition(7)
    expected, frequent = plain(rows, max_words, 10, 25)
    got = collocations.collocations(docs, max_words=max_words, top=25).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    counts, _ = collocations.count_phrases(docs, max_words)
    assert {(r.lang, r.phrase): r.n for r in counts.collect()} == frequent


def test_no_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCS)).count() == 0
