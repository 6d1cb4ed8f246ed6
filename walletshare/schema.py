"""Column lists, schemas and the serving-table contract."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

#: Business fields of a delivered transaction row, in file order.
TXN_COLUMNS = ("txn_id", "customer_id", "txn_date", "merchant_id", "merchant_category", "amount")

#: Business fields of the customer master, in file order.
CUSTOMER_COLUMNS = ("customer_id", "city", "card_type", "age_band")

#: Columns of the spend mart, in export order.
MART_COLUMNS = (
    "customer_id", "city", "card_type", "age_band", "month", "merchant_category",
    "txns", "spend", "customer_month_spend", "spend_share", "is_dominant",
)

#: Reject reasons, in the order the cleaning rules apply them.
REJECT_REASONS = ("missing_key", "unknown_customer", "unparseable_amount", "unparseable_date")

AMOUNT_TYPE = "decimal(12,2)"


def text_schema(columns) -> T.StructType:
    """All-text schema: every delivered field is read as a nullable string."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


CARD_TXNS_SCHEMA = T.StructType(
    list(text_schema(TXN_COLUMNS).fields)
    + [T.StructField("source_file", T.StringType(), True),
       T.StructField("received_at", T.TimestampType(), True)]
)
CARDHOLDERS_SCHEMA = text_schema(CUSTOMER_COLUMNS)
CATEGORY_LIST_SCHEMA = T.StructType([
    T.StructField("category", T.StringType(), True),
    T.StructField("position", T.IntegerType(), True),
])
STAGED_EXPORTS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("staged_at", T.TimestampType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])


@dataclass(frozen=True)
class TextRule:
    """A text column of the serving table: not null, at most ``max_chars`` characters."""

    name: str
    max_chars: int


@dataclass(frozen=True)
class DecimalRule:
    """A numeric column of the serving table: not null, fits decimal(precision, scale)."""

    name: str
    precision: int
    scale: int

    @property
    def sql_type(self) -> str:
        return f"decimal({self.precision},{self.scale})"


@dataclass(frozen=True)
class ServingContract:
    """Typed, not-null layout of the serving table; any violation aborts a load."""

    texts: tuple[TextRule, ...]
    decimals: tuple[DecimalRule, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(r.name for r in self.texts) + tuple(r.name for r in self.decimals)

    @property
    def row_type(self) -> T.StructType:
        return T.StructType([T.StructField(r.name, T.StringType()) for r in self.texts]
                            + [T.StructField(r.name, T.DecimalType(r.precision, r.scale)) for r in self.decimals])


#: The serving table's contract: string lengths, then decimal precisions.
SERVING_CONTRACT = ServingContract(
    texts=(
        TextRule("customer_id", 16),
        TextRule("city", 32),
        TextRule("card_type", 16),
        TextRule("age_band", 16),
        TextRule("month", 7),
        TextRule("merchant_category", 32),
    ),
    decimals=(
        DecimalRule("txns", 10, 0),
        DecimalRule("spend", 14, 2),
        DecimalRule("customer_month_spend", 14, 2),
        DecimalRule("spend_share", 9, 6),
        DecimalRule("is_dominant", 1, 0),
    ),
)
