"""Near duplicates, mixing, language models and classifiers against brute force. All texts are made up for the tests."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from walletshare.llm import bloom_model, language_codes, mixing, near_duplicates, private_data, rule_ensemble

DOCS = "doc_id long, text string, source string, lang string"


def make(spark, rows):
    return spark.createDataFrame([(*r, None, None)[:4] for r in rows], DOCS)


@pytest.mark.parametrize("small_bucket", [16, 1])
def test_components_equal_brute_force(spark, monkeypatch, small_bucket):
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", small_bucket)
    rng = random.Random(3)
    base = [[f"w{rng.randrange(400)}" for _ in range(80)] for _ in range(6)]
    rows = []
    for i in range(90):
        words = list(base[i % 6])
        for _ in range(rng.randrange(9)):
            words[rng.randrange(80)] = f"new{rng.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    rows += [(100, None), (101, " \n"), (102, "one"), (103, "ONE"), (104, rows[3][1])]
    sets = {i: set(zip(w, w[1:])) or ({tuple(w)} if w else set()) for i, t in rows for w in [(t or "").lower().split()]}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    docs = make(spark, rows)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, 2).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert {r.doc_id for r in near_duplicates.keep_one_of_each(docs, 2).collect()} == {i for i in sets if group[i] == i}


def test_members_of_a_group_do_not_meet(spark):
    """Pairs grow with the copies times the outliers near them, not with the square of the copies."""
    sets = lambda copies: ([(i, 0, [*range(50), 1000 + i]) for i in range(copies)]
                           + [(5000 + i, 1 + i, [*range(45), *range(2000 + 9 * i, 2009 + 9 * i)]) for i in range(3)])
    for copies in (20, 80):
        rows = sets(copies)
        nodes = spark.createDataFrame([(n, g) for n, g, _ in rows], "node long, group long")
        packed = spark.createDataFrame([(n, np.array(s, dtype=np.int64).tobytes()) for n, _, s in rows], "node long, shingles binary")
        pairs = near_duplicates._pairs_by_rare_shingles(nodes, packed, 60)
        group = {n: g for n, g, _ in rows}
        found = {(r.x, r.y) for r in pairs.collect()}
        assert all(group[x] != group[y] for x, y in found) and len(found) == 3 * copies + 3


def test_targets_share_what_capped_sources_leave():
    assert mixing.target_sizes([100, 10, 90], [1, 8, 1]) == pytest.approx([85, 30, 85])
    assert mixing.target_sizes([], []) == []
    quotas = np.array([50, 7, 0, 300])
    split = mixing.split_quotas(quotas, 5, np.random.default_rng(1))
    assert (split.sum(axis=0) == quotas).all() and np.ptp(split.sum(axis=1)) <= 2


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(1)
    docs = make(spark, [(i, "w " * rng.randrange(1, 40), f"s{i % 3}" if i % 10 else None) for i in range(900)] + [(901, None, "s1")])
    got = mixing.assign_shards(docs, shards=4).collect()
    assert len(got) == 901
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert sum(r.size * len(r.shards) for r in own) == pytest.approx(own[0].target, rel=0.02)
        assert max(len(r.shards) for r in own) <= 3
    again = {r.doc_id: r.shards for r in mixing.assign_shards(docs, shards=4).collect()}
    assert again == {r.doc_id: r.shards for r in got}
    assert mixing.mix(docs, shards=4).count() == sum(len(r.shards) for r in got)
    assert mixing.assign_shards(docs.limit(0)).count() == 0


def test_large_shards_come_in_parts(spark, monkeypatch):
    monkeypatch.setattr(mixing, "PART_WORDS", 100)
    docs = make(spark, [(i, "one two three", f"s{i % 2}") for i in range(400)]).selectExpr("*", "7 as shard")
    whole = mixing.assign_shards(docs, shards=2).selectExpr("doc_id", "explode(shards) as shard").collect()
    mixed = mixing.mix(docs, shards=2).collect()
    assert {r.part for r in mixed} == set(range(6))
    assert sorted((r.doc_id, r.shard) for r in mixed) == sorted(map(tuple, whole))


def test_base_score_equals_exact_counts(spark):
    texts = ["The cat sat on the mat", "the cat ran", None, "", "unseen words only"]
    train = make(spark, list(enumerate(texts[:4])))
    counts = Counter(w for t in texts[:4] for w in [*(t or "").lower().split(), "<end>"])
    total, room = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    got = {r.doc_id: r for r in bloom_model.score(make(spark, list(enumerate(texts))), *bloom_model.train(train)).collect()}
    for i, t in enumerate(texts):
        tokens = [*(t or "").lower().split(), "<end>"]
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / room) for w in tokens))
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert got[i].score < 0


def _plain_scores(train, texts, frequent):
    """The word-pair model with exact dictionaries instead of a filter; ``frequent`` words have exact counts."""
    tokens = lambda t: [*(t or "").lower().split(), "<end>"]
    pairs_of = lambda t: list(zip(["<end>", *tokens(t)], tokens(t)))
    one, two = Counter(w for t in train for w in tokens(t)), Counter(p for t in train for p in pairs_of(t))
    total, room = sum(one.values()), sum(one.values()) + 0.5 * (len(one) + 1)
    kept = {p: 2 * 2 ** (math.floor(2 * math.log2(n / 2) + 1e-9) / 2) - 0.75 for p, n in two.items() if n >= 2}
    common = {w for w, n in one.items() if n * frequent >= total}
    used = Counter()
    for (first, _), n in kept.items():
        used[first] += n
    scores = []
    for t in texts:
        logs = 0
        for first, w in pairs_of(t):
            count, left = one[first], 1
            if first in common:
                left = 1 - used[first] / count
            elif first in used:
                count = 2 * 2 ** (math.ceil(2 * math.log2(count / 2) - 1e-9) / 2)
                left = 2 ** (-math.ceil(-2 * math.log2(1 - used[first] / count)) / 2)
            seen = kept.get((first, w), 0) / count if (first, w) in kept else 0
            logs += math.log10(seen + (left * (one[w] + 0.5) / room if w in common or not seen else 0))
        scores.append(logs)
    return scores


@pytest.mark.parametrize("frequent, slice_bits", [(1 << 20, 1 << 29), (30, 1 << 29), (30, 1 << 12), (1, 1 << 12)])
def test_scores_equal_a_plain_model(spark, monkeypatch, frequent, slice_bits):
    """Few false hits of the filter aside, for frequent and rare words and for any number of slices."""
    monkeypatch.setattr(bloom_model, "FREQUENT", frequent)
    monkeypatch.setattr(bloom_model, "SLICE_BITS", slice_bits)
    rng = random.Random(7)
    text = lambda: " ".join(f"w{int(60 * rng.random() ** 2)} x{rng.randrange(9)}" for _ in range(30))
    texts = [*(text() for _ in range(60)), None, "", "nobody wrote these words", "w1"]
    train = texts[:40] + texts[60:62]
    counts, model = bloom_model.train(make(spark, list(enumerate(train))))
    assert (model["slices"] > 1) == (slice_bits < 1 << 29)
    rows = [*enumerate(texts), (None, texts[0]), (None, texts[0])]
    got = bloom_model.score(make(spark, rows), counts, model).collect()
    by_id = {r.doc_id: r for r in got}
    assert len(got) == len(rows)
    assert by_id[None].score == pytest.approx(by_id[0].score)
    plain = _plain_scores(train, texts, frequent)
    assert [by_id[i].score for i in range(len(texts))] == pytest.approx(plain, rel=0.05)
    assert sum(by_id[i].score for i in range(len(texts))) == pytest.approx(sum(plain), rel=0.01)
    assert bloom_model.score(make(spark, rows).limit(0), counts, model).count() == 0


def test_nothing_learned_still_scores(spark):
    docs = make(spark, [(1, "some words"), (2, None)])
    got = {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens) for r in bloom_model.score(docs, *bloom_model.train(docs.limit(0))).collect()}
    assert got == {1: (3, 0, 0), 2: (1, 0, 0)}


def test_filter_never_reads_less_than_was_stored():
    pairs, levels = np.arange(500, dtype=np.int64) * 977, np.arange(500) % 7 + 1
    table = np.zeros(600, dtype=np.uint64)
    for level in range(1, 8):
        at, bits = bloom_model._probe(pairs[levels >= level], level, len(table))
        np.bitwise_or.at(table, at, bits)
    read = bloom_model.read_levels(table, pairs)
    assert (read >= levels).all() and (read == levels).mean() > 0.9


def test_languages_are_told_apart(spark):
    words = {"aa": "wal wul wil", "bb": "tor ter tar", "cc": "sne sno sna", "dd": "gri gra gru", "ee": "pli plo pla", "ff": "kve kva kvo"}
    rng = random.Random(2)
    text = lambda lang: " ".join(rng.choice(words[lang].split()) for _ in range(30))
    rows = [(i, text(lang), None, lang) for i, lang in enumerate(list(words) * 20)]
    model = language_codes.train(make(spark, rows + [(999, None, None, "aa"), (998, "x", None, None)]))
    asked = [(i, text(lang), None, lang) for i, lang in enumerate(words)] + [(50, None), (51, "12 !"), (52, "")]
    got = {r.doc_id: r for r in language_codes.identify(make(spark, asked), model).collect()}
    assert [got[i].lang_pred for i in range(6)] == list(words)
    assert [got[i].lang_pred for i in (50, 51, 52)] == ["und"] * 3
    nothing = language_codes.train(make(spark, rows).limit(0))
    assert {r.lang_pred for r in language_codes.identify(make(spark, asked), nothing).collect()} == {"und"}


def test_equal_texts_get_equal_answers_wherever_they_lie(spark):
    rng = random.Random(3)
    texts = ["no", "si", "ja gut", "a longer text of several words"]
    rows = [(i, rng.choice(texts), None, rng.choice(["aa", "bb", "cc"])) for i in range(60)]
    model = language_codes.train(make(spark, rows))
    answers = {(rows[r.doc_id][1], r.lang_pred, r.score) for n in (1, 7, 30)
               for r in language_codes.identify(make(spark, rows).repartition(n), model).collect()}
    assert len(answers) == len(texts)


def test_fixed_formats_equal_plain_patterns():
    rng = random.Random(4)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(3000):
        text = "".join(rng.choice("a1.@_- +(") for _ in range(30))
        found = private_data.fixed_formats(text)
        assert [(a, b) for k, a, b in found if k == "email"] == [m.span() for m in email.finditer(text)]
    got = private_data.fixed_formats("x@@y.z 1.2.3.4.5 300.1.1.1 x 4111 1111 1111 1111, +1 (555) 123-4567")
    assert got == [("ip", 7, 14), ("card", 29, 48), ("phone", 50, 67)]
    assert private_data.fixed_formats("a" * 100_000 + "@" + "1" * 100_000) == []


def test_patterns_of_seeds_find_further_secrets(spark):
    rng = random.Random(5)
    value = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(18))
    rows = [(i, f"some words password={value()} and more") for i in range(8)] + [(20, f"left alone {value()} here"), (21, "plain words"), (22, None)]
    got = {r.doc_id: len(r.learned) for r in private_data.find_private_data(make(spark, rows)).collect()}
    assert got == {**{i: 1 for i in range(8)}, 20: 1, 21: 0, 22: 0}


def test_values_after_a_key_are_found_whole(spark):
    # All secrets here are made up for the test.
    values = ["hunter2", "correcthorsebattery", "x1" * 150, "ab/cd+ef12==", "12345"]
    rows = [(i, f"my password={v} 12345 hunter2") for i, v in enumerate(values)] + [(9, 'a "pwd": "two words" b')]
    got = {r.doc_id: [(s.start, s.end) for s in r.learned] for r in private_data.find_private_data(make(spark, rows)).collect()}
    assert got == {**{i: [(12, 12 + len(v))] for i, v in enumerate(values)}, 9: [(10, 19)]}


def test_prose_after_a_key_is_no_secret(spark):
    # All secrets here are made up for the test.
    rows = [(1, "The token: never give up"), (2, "Password: required field."), (3, "pwd: correcthorsebattery"), (4, "password: hunter2 works"),
            (5, 'secret: "open sesame now"')]
    got = {r.doc_id: len(r.learned) for r in private_data.find_private_data(make(spark, rows)).collect()}
    assert got == {1: 0, 2: 0, 3: 1, 4: 1, 5: 1}


def test_numbers_are_learned_from_their_context(spark):
    # All numbers here are made up for the test.
    rows = [(i, f"of member {n} with token={n}") for i, n in enumerate(range(518273640, 518273648))]
    rows += [(20, "of member 907182736 only"), (21, "in the year 2024 of 1234 people")]
    got = {r.doc_id: len(r.learned) for r in private_data.find_private_data(make(spark, rows)).collect()}
    assert got == {**{i: 2 for i in range(8)}, 20: 1, 21: 0}


def test_rules_classify_held_out_texts(spark):
    rng = random.Random(6)
    good = lambda: " ".join(rng.choice("abcdefgh") * rng.randrange(2, 9) for _ in range(80))
    rows = [(i, good() if i % 2 else good().upper().replace(" ", "!! ")) for i in range(120)]
    stats = rule_ensemble.statistics(make(spark, rows + [(500, None), (501, "")]))
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, quality int")
    model = rule_ensemble.train(stats.join(labels, "doc_id"))
    got = {r.doc_id: r.score for r in stats.select("doc_id", model.score().alias("score")).collect()}
    assert all((got[i] >= 0.5) == bool(i % 2) for i in range(80, 120)) and 0 <= got[500] <= 1
    assert rule_ensemble.train(stats.join(labels.limit(0), "doc_id")).rules == []
