"""Personal data and secrets in texts: fixed formats, and identifiers found by their context.

Fixed formats (email, ip, card, phone) are matched directly. Other identifiers
are learned from a few seeds: values after a telling key such as ``password=``.
Seeds vouch for the lexical patterns around and in them, patterns vouch for
further values, and after some rounds over this graph the patterns with high
confidence mark every value that shows them.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletshare.llm.common import read_table, stored

KINDS = ("email", "ip", "card", "phone")
LEARNED = "secret"
#: Keys and beginnings of values that make a seed.
SEED_KEYS = ("password", "passwd", "pwd", "secret", "token", "api_key", "apikey", "access_key")
SEED_STARTS = ("AKIA", "ghp_", "sk_live_", "xoxb-")
ROUNDS = 3
MIN_CONFIDENCE = 0.8
MIN_VALUES = 3

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A seed key and its value: what stands between quotes, or else all up to a blank or quote.
_SEEDED = re.compile(rf"""(?<![A-Za-z0-9_])({"|".join(SEED_KEYS)})["']?\x20?[=:]\x20?(?:"([^"\n]+)"|'([^'\n]+)'|["']?([^\x20\x09-\x0D"']+))""", re.I)
#: Any other value after a key, and without one a value that has a digit or is a long word.
_VALUE = re.compile(r"""(?<![A-Za-z0-9_])(?:([A-Za-z_]{2,}+)["']?\x20?[=:]\x20?["']?([A-Za-z0-9_-]++)|((?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]++|[A-Za-z_-]{12,}+))""")
#: A plain word that a sentence goes on after, as in "the token: never give up".
_PROSE = re.compile(r"[A-Za-z]+,?\x20[a-z]+(?![A-Za-z0-9=:_-])")
_WORD_BEFORE = re.compile(r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]+$")

SPAN = "struct<kind:string,start:long,end:long>"
VALUE = "struct<start:long,end:long,value:string,seed:boolean,patterns:array<string>>"


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ outwards, which takes one pass where a pattern would try each start of a long word."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def fixed_formats(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of the fixed formats, by kind and place."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for kind, pattern, low, high in (("card", _CARD, 13, 19), ("phone", _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if low <= len(digits) <= high and (kind == "phone" or _passes_luhn(digits)):
                found.append((kind, *m.span()))
    return found


def _shape(value: str) -> str:
    """What a value is made of, and how long it is."""
    for name, chars in (("digits", r"[0-9]+"), ("hex", r"[0-9a-f]+"), ("HEX", r"[0-9A-F]+"), ("upper", r"[0-9A-Z]+"), ("lower", r"[0-9a-z]+")):
        if re.fullmatch(chars, value):
            return f"{name}{len(value)}"
    return f"mixed{len(value)}"


def _value(text: str, begin: int, span: tuple[int, int], key: str, seed: bool) -> tuple | None:
    """A value with its patterns; ``begin`` is where its key starts, or itself.

    A value of nine characters or more with a digit is the same wherever it
    stands. Plain words and short numbers are told apart by the key or word
    before them, so one that was once a password marks no other use.
    """
    value = text[slice(*span)].rstrip(".,;:!?)]}") or text[slice(*span)]
    before = _WORD_BEFORE.search(text, max(0, begin - 40), begin)
    patterns = [f"key {key}"] if key else []
    if before:
        patterns.append(f"after {before[1].lower()} {_shape(value)}")
    if len(value) >= 9 and re.search("[0-9]", value):
        patterns += [f"shape {_shape(value)}", f"start {value[:4]} {len(value)}"]
    elif patterns:
        value = f"{key or before[1].lower()} {value}"
    return (*span, value, seed, patterns) if patterns else None


def _values(text: str, taken: list[tuple[str, int, int]]) -> Iterator[tuple]:
    """Values that could be identifiers, outside the spans already found."""
    def reaches(spans: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
        """Where spans begin, and how far the first k of them reach."""
        spans = sorted(spans)
        return [a for a, _ in spans], [0, *accumulate((b for _, b in spans), max)]

    spans = [(a, b) for _, a, b in taken]
    begins, reach = reaches(spans)
    for m in _SEEDED.finditer(text):
        span = m.span(m.lastindex)
        if m.lastindex == 4 and text[span[0] - 1] == " " and _PROSE.match(text, span[0]):
            continue
        if reach[bisect_right(begins, span[0])] < span[1]:
            spans.append(span)
            yield _value(text, m.start(), span, m[1].lower(), True)
    begins, reach = reaches(spans)
    for m in _VALUE.finditer(text):
        span = m.span(m.lastindex)
        value = text[slice(*span)]
        if reach[bisect_left(begins, span[1])] <= span[0] and value.strip("_-"):
            found = _value(text, m.start(), span, (m[1] or "").lower(), len(value) >= 12 and value.startswith(SEED_STARTS))
            if found:
                yield found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    value_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("value", pa.string()), ("seed", pa.bool_()), ("patterns", pa.list_(pa.string()))]))
    for batch in batches:
        spans, values = [], []
        for text in batch.column("text").to_pylist():
            found = fixed_formats(text or "")
            spans.append([dict(zip(("kind", "start", "end"), s)) for s in found])
            values.append([dict(zip(("start", "end", "value", "seed", "patterns"), v)) for v in _values(text or "", found)])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, span_type), pa.array(values, value_type)], ["doc_id", "spans", "candidates"])


def trusted_patterns(candidates: DataFrame) -> DataFrame:
    """Patterns that mark identifiers, from ``candidates`` (value, seed, patterns), with their confidence.

    A pattern's confidence is the mean trust of the distinct values that show
    it; a value that is no seed is trusted as much as its patterns on average.
    """
    graph = stored(candidates.groupBy("value").agg(F.max("seed").alias("seed"), F.array_distinct(F.flatten(F.collect_set("patterns"))).alias("patterns"))
                   .select("value", "seed", F.explode("patterns").alias("pattern")), "patterns")
    trust = graph.select("value", F.col("seed").cast("double").alias("trust")).distinct()
    for _ in range(ROUNDS):
        scored = (graph.join(trust, "value").groupBy("pattern").agg(F.avg("trust").alias("confidence"), F.count(F.lit(1)).alias("values"))
                  .filter(F.col("values") >= MIN_VALUES))
        scored = stored(scored, "confidence")
        trust = (graph.join(scored, "pattern", "left").groupBy("value", "seed").agg(F.avg(F.coalesce("confidence", F.lit(0.0))).alias("mean"))
                 .select("value", F.when(F.col("seed"), 1.0).otherwise(F.col("mean")).alias("trust")))
    return scored.filter(F.col("confidence") >= MIN_CONFIDENCE)


def find_private_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, ``spans`` of the fixed formats and ``learned`` spans, both in code points.

    A null text is empty and has none. Each value is judged once for all its
    occurrences, and repeated rows get equal spans.
    """
    scanned = docs.select("doc_id", "text").mapInArrow(_scan, f"doc_id long, spans array<{SPAN}>, candidates array<{VALUE}>")
    scanned = stored(scanned.withColumn("_row", F.monotonically_increasing_id()), "spans")
    candidates = scanned.select("_row", F.explode("candidates").alias("c")).select("_row", "c.*")
    trusted = trusted_patterns(candidates)
    by_pattern = candidates.select("value", F.explode("patterns").alias("pattern")).distinct()
    secret = by_pattern.join(trusted, "pattern").select("value").unionByName(candidates.filter("seed").select("value")).distinct()
    span = F.struct(F.lit(LEARNED).alias("kind"), "start", "end")
    learned = candidates.join(secret, "value").groupBy("_row").agg(F.array_sort(F.collect_set(span)).alias("learned"))
    return (scanned.drop("candidates").join(learned, "_row", "left").drop("_row")
            .withColumn("learned", F.coalesce("learned", F.array().cast(f"array<{SPAN}>"))))


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, fingerprint and list of the personal data in every document; counts are of the fixed formats."""
    found = find_private_data(read_table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("spans"), 256).alias("base_sha256"),
                        listed(F.concat("spans", "learned")).alias("spans"), F.size("learned").cast("long").alias(f"n_{LEARNED}"))
