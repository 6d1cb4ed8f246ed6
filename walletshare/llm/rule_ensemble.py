"""Quality classifier made of rules: short conjunctions over text statistics with sparse weights.

Trees grown on labelled documents propose the rules, one for each path. A
logistic model with an L1 penalty keeps the few that help. The result is a
Spark column expression, so scoring is part of the plan and runs no model code.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletshare.llm.common import hash_remainder, read_table, stored
from walletshare.llm.quality_rules import measure

#: Most labelled documents that a model is fitted on; beyond that an even sample by id is taken.
MAX_LABELLED = 200_000
TREES, DEPTH, PENALTY, SEED = 12, 3, 0.001, 7

#: Statistics that rules may test, as parts of the measurements; a text without words has zeros.
STATISTICS = {
    "words": "n_words", "word_length": "word_chars / n_words", "symbols": "n_symbols / n_words",
    "repeated_lines": "n_dup_lines / n_lines", "repeated_words": "n_repeat_words / n_words",
    "upper_case": "n_upper / word_chars", "exclamation": "n_exclaim / n_words",
}


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules, each an SQL condition over the statistics, and the weight of no rule."""

    intercept: float
    rules: list[tuple[str, float]]

    def score(self) -> Column:
        """Probability of good quality, as an expression over the statistics."""
        total = F.lit(self.intercept)
        for condition, weight in self.rules:
            total = total + F.when(F.expr(condition), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of each text."""
    flat = measure(docs.select("doc_id", "text")).select("doc_id", "measured.*")
    safe = {name: F.coalesce(F.expr(re.sub(r"/ (\w+)", r"/ nullif(\1, 0)", how)).cast("double"), F.lit(0.0)) for name, how in STATISTICS.items()}
    return flat.select("doc_id", *[value.alias(name) for name, value in safe.items()])


def tree_rules(description: str) -> list[str]:
    """The condition of every path in the printed form of Spark's trees."""
    names, path, rules = list(STATISTICS), [], set()
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1]) - 4
            path = path[:depth] + [f"{names[int(found[2])]} {found[3]} {float(found[4])!r}D"]
            rules.add(" and ".join(path))
    return sorted(rules)


def train(labelled: DataFrame) -> RuleModel:
    """Fit rules to ``labelled`` (the statistics, doc_id and ``quality``, 1 for good).

    Without labels of both kinds every text scores the share of good ones, or
    one half if there are none. At most ``MAX_LABELLED`` rows are used.
    """
    labelled = labelled.filter("quality is not null")
    n, good = labelled.agg(F.count(F.lit(1)), F.coalesce(F.avg("quality"), F.lit(0.5))).first()
    if n == 0 or good in (0.0, 1.0):
        odds = F.log(F.lit((good * n + 0.5) / ((1 - good) * n + 0.5)))
        return RuleModel(float(labelled.sparkSession.range(1).select(odds).first()[0]), [])
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1, MAX_LABELLED / n))
    rows = labelled.filter(part).withColumn("label", F.col("quality").cast("double"))
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, featureSubsetStrategy="onethird").fit(vectors.select("features", "label"))
    rules = tree_rules(forest.toDebugString)
    flags = rows.select("label", *[F.expr(r).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    inputs = VectorAssembler(inputCols=flags.columns[1:], outputCol="features").transform(flags).select("features", "label")
    fit = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60).fit(inputs)
    return RuleModel(float(fit.intercept), [(r, float(w)) for r, w in zip(rules, fit.coefficients) if w])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two thirds of them.

    Null and empty texts are scored like any other, by statistics of zero.
    """
    all_stats = stored(statistics(read_table(spark, tables_dir, "documents")), "statistics")
    held_out = F.coalesce(hash_remainder(F.col("doc_id"), 3) == 1, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    model = train(all_stats.filter(~held_out).join(labels, "doc_id"))
    score = model.score()
    return all_stats.select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
