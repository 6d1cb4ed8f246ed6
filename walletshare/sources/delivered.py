"""Transaction files delivered as whole comma-separated texts: records, and a verdict per file.

A file is taken or refused as a whole. Fields are separated by commas and may
stand in double quotes, inside which a doubled quote is one quote and commas and
line breaks are text. Records end with LF or CRLF. A file is refused for the
first of these reasons:

* ``quoting``: a quote stands inside an unquoted field, or is never closed;
* ``header``: the first record isn't the list of expected columns;
* ``field_count``: some record has another number of fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_PLAIN = r'[^",\r\n]*+(?:\r(?!\n)[^",\r\n]*+)*+'
_FIELD = f"(?:{_QUOTED}|{_PLAIN})"
#: A record with its end. Matches follow each other, so they cover a text only if its quoting is right.
_RECORD = rf"\G{_FIELD}(?:,{_FIELD})*+(?:\r?\n|\z)"


def _fields(record: Column) -> Column:
    """The fields of one record, an empty one as null."""
    bare = F.regexp_replace(record, r"\r?\n\z", "")
    found = F.regexp_extract_all(F.concat(F.lit(","), bare), F.lit(rf"\G,({_FIELD})"), F.lit(1))
    inner = lambda x: F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
    return F.transform(found, lambda x: F.nullif(F.when(x.startswith('"'), inner(x)).otherwise(x), F.lit("")))


def read_files(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per row of ``files`` (file_name, content, ...): ``records``, header included, and ``reason``, null if it is taken.

    Other columns stay. Blank lines are skipped. A null or empty text has no
    header and is refused.
    """
    text = F.coalesce("content", F.lit(""))
    raw = files.withColumn("_raw", F.regexp_extract_all(text, F.lit(_RECORD), F.lit(0)))
    covered = F.aggregate("_raw", F.lit(0), lambda n, r: n + F.length(r)) == F.length(text)
    parsed = raw.withColumn("_covered", covered).withColumn(
        "records", F.transform(F.filter("_raw", lambda r: ~r.isin("", "\n", "\r\n")), _fields))
    reason = (F.when(~F.col("_covered"), "quoting")
              .when(~F.get("records", F.lit(0)).eqNullSafe(F.array(*map(F.lit, columns))), "header")
              .when(F.exists("records", lambda r: F.size(r) != len(columns)), "field_count"))
    return parsed.withColumn("reason", reason).drop("_raw", "_covered", "content")


def taken_rows(read: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The data records of the files that were taken, field for field, with their ``file_name``."""
    data = F.slice("records", F.lit(2), F.greatest(F.size("records") - 1, F.lit(0)))
    rows = read.filter(F.col("reason").isNull()).select("file_name", F.explode(data).alias("_r"))
    return rows.select(*[F.col("_r")[i].alias(c) for i, c in enumerate(columns)], "file_name")


def refused_files(read: DataFrame) -> DataFrame:
    """The files that were refused, and why."""
    return read.filter(F.col("reason").isNotNull()).select("file_name", "reason")
