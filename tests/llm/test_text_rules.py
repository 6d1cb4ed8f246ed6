"""Quality rules, line removal, benchmark passages and URL lists on small tables. All texts are made up for the tests."""

import random
import re
from collections import Counter
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from walletshare.llm import quality_rules, site_spread, spaced_seeds, url_validity

DOCS = "doc_id long, text string, source string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    words = WORD.findall(text or "")
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text("ab é#|\n\t", max_size=80)), min_size=1, max_size=30))
def test_measurements_equal_a_plain_count(spark, texts):
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    rows = {r.doc_id: r for r in quality_rules.build_ledger(docs).collect()}
    for i, t in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured(t)


def test_policies_and_ablation_read_the_same_bits(spark):
    good = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, good, "a"), (2, "short", "a"), (3, "a b " * 60, "a"), (4, None, None), (4, None, None)], DOCS)
    ledger = quality_rules.build_ledger(docs)
    kept = {r.doc_id for r in ledger.filter(quality_rules.passes(quality_rules.BASE_POLICY)).collect()}
    assert kept == {1}
    alone = {r.rule: (r.failed, r.only_this) for r in quality_rules.ablation(ledger, quality_rules.BASE_POLICY).collect()}
    assert alone == {"few_words": (3, 3), "repeated_phrases": (1, 1)}
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_widespread_line_stays_once_and_copies_stay_whole(spark):
    own = lambda i: " ".join(f"own{i}x{k}" for k in range(20))
    note = "All rights reserved here."
    rows = [(i, f"{note}\n{own(i)}\n{note}", f"s{i}") for i in range(6)]
    rows += [(10 + i, "the same page on many sites\nwith two lines of text", f"s{i}") for i in range(6)]
    rows += [(20, None, "s1"), (21, "", None), (5, rows[5][1], "s5")]
    got = site_spread.remove_widespread_lines(spark.createDataFrame(rows, DOCS)).collect()
    texts = {r.doc_id: r.text for r in got}
    assert len(got) == len(rows)
    assert texts[0] == rows[0][1] and all(texts[i] == own(i) for i in range(1, 6))
    assert texts[10] == texts[15] == rows[6][1]
    assert texts[20] is None and texts[21] == ""


def test_widespread_lines_are_cut_whatever_their_share(spark):
    shared = "\n".join(f"line {k} of a long passage that many sites repeat" for k in range(5))
    rows = [(i, f"{shared}\nown text {i}", f"s{i}") for i in range(6)]
    rows += [(10 + i, f"{shared}\na page that was copied\nto many sites", f"s{i}") for i in range(6)]
    got = {r.doc_id: r.text for r in site_spread.remove_widespread_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[0] == rows[0][1] and all(got[i] == f"own text {i}" for i in range(1, 6))
    assert all(got[10 + i] == "a page that was copied\nto many sites" for i in range(6))


def test_short_lines_and_unspaced_scripts_are_cut(spark):
    rows = [(i, f"Contact\n版权所有保留一切权利\n}}\nown text {i}", f"s{i}") for i in range(6)]
    got = {r.doc_id: r.text for r in site_spread.remove_widespread_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[0] == rows[0][1] and all(got[i] == f"}}\nown text {i}" for i in range(1, 6))


def test_line_on_too_few_sites_stays(spark):
    rows = [(i, f"a line on few sites\nown text number {i} is long enough to stay", f"s{i % 3}") for i in range(30)]
    assert site_spread.remove_widespread_lines(spark.createDataFrame(rows, DOCS)).filter("n_removed > 0").count() == 0


def test_passage_is_found_with_replaced_words(spark):
    item = [f"item{i}" for i in range(24)]
    edited = [w if i % 6 != 5 else "other" for i, w in enumerate(item)]
    fill = [f"fill{i}" for i in range(40)]
    rows = [(1, " ".join(fill + item + fill), "a"), (2, " ".join(fill + edited), "a"), (3, " ".join(fill), "a"),
            (4, None, "a"), (5, "", "a"), (None, " ".join(item), None), (6, " ".join(item[:6] + fill), "a")]
    docs = spark.createDataFrame(rows, DOCS)
    benchmark = spark.createDataFrame([(7, " ".join(item).upper()), (7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    assert {r.doc_id for r in spaced_seeds.find_overlaps(docs, benchmark).collect()} == {1, 2, None}
    assert {r.doc_id for r in spaced_seeds.decontaminate(docs, benchmark).collect()} == {3, 4, 5, 6}
    assert spaced_seeds.decontaminate(docs, benchmark.limit(0)).count() == len(rows)


def test_passage_is_found_wherever_it_starts(spark):
    short, item = [f"short{i}" for i in range(8)], [f"item{i}" for i in range(14)]
    edited = [w if i not in (2, 6) else "other" for i, w in enumerate(item)]
    rows = [(10 * k + at, " ".join([f"fill{i}" for i in range(at)] + passage + ["end"]), "a")
            for k, passage in enumerate((short, edited)) for at in range(4)]
    benchmark = spark.createDataFrame([(0, " ".join(short)), (1, " ".join(item))], "item_id long, text string")
    found = spaced_seeds.find_overlaps(spark.createDataFrame(rows, DOCS), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.score) for r in found} == {(10 * k + at, k, (8, 10)[k]) for k in (0, 1) for at in range(4)}


def test_short_and_long_items_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(spaced_seeds, "BLOCK_WINDOWS", 4000)  # several blocks
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(60)]
    items = [[rng.choice(vocabulary) for _ in range(n)] for n in (3, 4, 5, 7, 8, 9)] + [[f"long{i}" for i in range(5000)]]
    fill = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    texts = [fill(5) + (item if k % 2 else item[:-1]) + fill(5) for item in items[:-1] for k in range(4)]
    texts += [fill(20) + items[-1][1000:1012] + fill(9), items[-1][10:19], items[-1], []]
    docs = spark.createDataFrame([(i, " ".join(t), None) for i, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    inside = lambda item, text: any(text[i : i + len(item)] == item for i in range(len(text) - len(item) + 1))
    whole = {(i, k) for i, t in enumerate(texts) for k, item in enumerate(items[1:-1], 1) if inside(item, t)}
    got = {(r.doc_id, r.item_id) for r in spaced_seeds.find_overlaps(docs, benchmark).collect()}
    assert got == whole | {(20 + 4, 6), (20 + 6, 6)}


def test_hosts_of_odd_urls(spark):
    hosts = {"http://1.2.3.4:80/x": ["1.2.3.4"], "http://[2001:db8::1]/": ["[2001:db8::1]"], "a.example/x": ["a.example", "example"],
             "//u:p@B.example.?q": ["b.example", "example"], "mailto:x@y.example": None, "two words": None, "": None}
    got = spark.createDataFrame([(u,) for u in hosts], "url string").select("url", url_validity.host_of(F.col("url")).alias("host"))
    assert {r.url: r.domains for r in got.select("url", url_validity.domains_of(F.col("host")).alias("domains")).collect()} == hosts


def test_capture_is_judged_by_the_lists_of_its_day(spark):
    day = lambda n: datetime(2024, 1, 1 + n)
    entries = spark.createDataFrame(
        [("ads", "Bad.example", "add", day(3)), ("ads", "bad.example", "remove", day(6)), ("ads", "bad.example", "add", day(3)),
         ("spam", "x.bad.example", "add", day(5)), (None, "good.example", "add", day(0))], "list string, domain string, action string, at timestamp")
    urls = ["http://www.bad.example/a", "https://X.bad.example:80/", "http://good.example", None, "no url"]
    captures = spark.createDataFrame([(u, day(n)) for u in urls for n in range(8)] + [(urls[0], None)], "url string, fetched_at timestamp")
    got = url_validity.judge_captures(captures, entries).collect()
    assert len(got) == captures.count()
    blocked = Counter(r.url for r in got if r.blocked)
    assert blocked == {urls[0]: 3, urls[1]: 5}
    assert {r.matched.domain for r in got if r.url == urls[1] and r.fetched_at == day(5)} == {"x.bad.example"}
