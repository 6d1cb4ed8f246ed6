"""All stages from raw documents to the training mix, and each document query, on small tables. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline
from walletshare.llm import (
    bloom_model, collocations, language_codes, mixing, near_duplicates, private_data, quality_rules, rule_ensemble, site_spread, spaced_seeds,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, measured string, failures long"


def prose(rng, n=200):
    return " ".join("".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randrange(3, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean documents 0 to 19, copies, a benchmark passage, poor texts and rows of nulls."""
    rng = random.Random(11)
    texts = {i: prose(rng) for i in range(20)}
    passage = prose(rng, 40)
    texts |= {30: texts[3], 31: texts[4].replace(texts[4].split()[90], "other"), 32: f"{prose(rng)} {passage} {prose(rng)}",
              33: "too short", 34: "again and again " * 60, 35: "", 36: None}
    rows = [(i, t, "en", "site", len(t or ""), f"m{i}", -i) for i, t in texts.items()]
    rows += [rows[5], (None,) * 7]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(20)] + [(None, None)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_pipeline_keeps_clean_documents_once(spark, folder):
    mixed = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(20))
    assert all((r.measured, r.failures) == (f"m{r.doc_id}", -r.doc_id) for r in mixed)


def test_pipeline_takes_an_empty_table(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("query", [
    language_codes.document_languages, bloom_model.document_scores, quality_rules.document_quality_rules,
    near_duplicates.near_duplicate_documents, mixing.source_mix, private_data.document_private_data, rule_ensemble.document_quality,
], ids=lambda q: q.__name__)
def test_queries_give_every_row_an_answer(spark, folder, query):
    ids = [r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    by_id = lambda i: (i is None, i or 0)
    assert sorted((r.doc_id for r in query(spark, folder).collect()), key=by_id) == sorted(ids, key=by_id)


@pytest.mark.parametrize("query", [spaced_seeds.benchmark_leaks, site_spread.site_spread_line_dedup, collocations.document_collocations],
                         ids=lambda q: q.__name__)
def test_other_queries_take_odd_rows(spark, folder, query):
    rows = query(spark, folder).collect()
    if query is spaced_seeds.benchmark_leaks:
        assert {r.doc_id for r in rows} >= {32}
