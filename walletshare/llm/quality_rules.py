"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule, so a new policy (which rules reject a document) or
an ablation (what a rule alone removes) is bitwise arithmetic on the ledger and
never reads the texts again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletshare.llm.common import let, read_table, words

#: Name of each rule and its failure condition over the measurements; a rule's place is its bit, so new rules go last.
RULES: list[tuple[str, Callable[[Column], Column]]] = [
    ("few_words", lambda m: m["n_words"] < 50),
    ("repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    ("symbols", lambda m: m["n_symbols"] > 0.2 * m["n_words"]),
    ("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    ("odd_word_length", lambda m: (m["word_chars"] > 15 * m["n_words"]) | (m["word_chars"] < 2 * m["n_words"])),
    ("shouting", lambda m: 2 * m["n_upper"] > m["word_chars"]),
    ("exclamation", lambda m: m["n_exclaim"] > 0.3 * m["n_words"]),
]
BASE_RULES = ("few_words", "repeated_phrases")


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of the rules that reject a document."""

    name: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        bits = {rule: 1 << i for i, (rule, _) in enumerate(RULES)}
        return sum(bits[rule] for rule in self.rules)


BASE_POLICY = Policy("base-1", BASE_RULES)
DEFAULT_POLICY = Policy("strict-1", tuple(rule for rule, _ in RULES))


#: Low bits of a packed window that hold its place in the text.
PLACE_BITS = 24


def _equal_neighbours(ordered: Column, key: Callable[[Column], Column]) -> Column:
    """The elements of a sorted array whose key also belongs to the one before or after."""
    return F.filter(ordered, lambda x, k: F.coalesce(key(x) == key(F.get(ordered, k + 1)), F.lit(False))
                    | F.coalesce(key(x) == key(F.get(ordered, k - 1)), F.lit(False)))


def _repeated_words(n_words: Column, tokens: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text.

    Sorting brings equal windows together, so the cost is O(n log n) per text
    and no row is made per word. A first sort of plain numbers (part of the
    hash, and the place) leaves the few windows that may repeat; a second one
    over their whole hashes decides. The places that repeat are then walked in
    order, each adding the words that the last one did not cover.
    """
    hashes = F.slice(
        F.transform(tokens, lambda w, i: F.xxhash64(w, F.get(tokens, i + 1), F.get(tokens, i + 2))),
        F.lit(1), F.greatest(n_words - 2, F.lit(0)))
    low, high = (F.lit(bits).cast("long") for bits in ((1 << PLACE_BITS) - 1, -1 << PLACE_BITS))

    def covered(h: Column) -> Column:
        packed = F.transform(h, lambda x, i: x.bitwiseAND(high).bitwiseOR(i.cast("long")))
        suspects = let(F.sort_array(packed), lambda s: F.transform(
            _equal_neighbours(s, lambda x: F.shiftright(x, PLACE_BITS)), lambda x: x.bitwiseAND(low).cast("int")))
        suspects = F.when(n_words < 1 << PLACE_BITS, suspects).otherwise(F.transform(h, lambda _, i: i))
        whole = F.transform(suspects, lambda i: F.struct(F.get(h, i).alias("h"), i.alias("i")))
        again = let(F.sort_array(whole), lambda s: _equal_neighbours(s, lambda x: x["h"]))
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
        step = lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(3), p - a["last"])).alias("n"))
        return F.aggregate(F.sort_array(F.transform(again, lambda x: x["i"])), start, step, lambda a: a["n"])

    return F.when(n_words < 4, F.lit(0).cast("long")).otherwise(let(hashes, covered))


def _count_chars(text: Column, pattern: str) -> Column:
    """Characters of ``text`` in the regular-expression class body ``pattern``."""
    return F.length(F.regexp_replace(text, f"[^{pattern}]+", "")).cast("long")


def measurements() -> Column:
    """A struct with every number the rules look at, from the column ``text``.

    A null text counts as empty: all measurements are 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    tokens = words(F.col("text"))

    def numbers(w: Column) -> Column:
        joined = F.array_join(w, "")
        n = F.size(w)
        lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        return F.struct(
            n.cast("long").alias("n_words"),
            F.length(joined).cast("long").alias("word_chars"),
            _count_chars(text, r"#*$%&|<>").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.size(lines).cast("long").alias("n_lines"),
            _repeated_words(n, w).alias("n_repeat_words"),
            _count_chars(joined, r"\p{Lu}").alias("n_upper"),
            _count_chars(text, "!").alias("n_exclaim"),
        )

    return let(tokens, numbers)


def measure(docs: DataFrame) -> DataFrame:
    """Add the measurements as ``measured``; other columns stay."""
    return docs.withColumn("measured", measurements())


def _failure_bits(measured: Column) -> Column:
    """A bit for each rule that the measurements fail."""
    bits = [F.when(failed(measured), F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, failed) in enumerate(RULES)]
    return sum(bits[1:], bits[0]).cast("long")


def build_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: its columns but the text, the measurements and ``failures``, a bit for each failed rule.

    Works row by row without a shuffle, so hot sources and repeated documents
    cost nothing extra. Columns of ``docs`` that have the name of a measurement,
    or are named ``failures`` or ``measured``, are replaced. Repeated rows give repeated rows; an empty table gives none.
    """
    measured = measure(docs)
    names = measured.schema["measured"].dataType.names
    flat = measured.withColumn("failures", _failure_bits(F.col("measured")))
    return flat.withColumns({name: F.col("measured")[name] for name in names}).drop("measured", "text")


def passes(policy: Policy, failures: Column | None = None) -> Column:
    """Whether the failure bits, by default those of a ledger row, break none of the policy's rules."""
    return (F.col("failures") if failures is None else failures).bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and documents that only it rejects.

    The ledger is first reduced to counts per bit pattern (at most two to the
    number of rules), so this costs one partial aggregation at any size.
    """
    failed = F.col("failures").bitwiseAND(F.lit(policy.mask))
    patterns = ledger.groupBy(failed.alias("pattern")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, (rule, _) in enumerate(RULES) if rule in policy.rules])
    has = F.col("pattern").bitwiseAND(F.col("r.bit")) != 0
    return (patterns.select("pattern", "n", F.explode(rules).alias("r"))
            .groupBy(F.lit(policy.name).alias("policy"), F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(has, F.col("n"))), F.lit(0)).alias("failed"),
                 F.coalesce(F.sum(F.when(F.col("pattern") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("only_this")))


def keep_good(docs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The documents that pass ``policy``, with all their own columns, whatever these are named."""
    return docs.filter(passes(policy, let(measurements(), _failure_bits)))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failure bits and the verdict of the default policy for every document."""
    ledger = build_ledger(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE_POLICY)).alias("base_failed"),
        (passes(BASE_POLICY) & passes(DEFAULT_POLICY)).alias("kept"),
        "failures", "n_lines", "n_upper", "n_exclaim")
