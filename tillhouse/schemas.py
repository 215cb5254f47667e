"""Explicit input schemas. All columns are nullable."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE_TYPE = DecimalType(18, 4)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A typed invoice line. Timestamps have no time zone, so the session time zone has no effect.
INVOICE_LINES = _build_schema(
    invoice=StringType(),
    stock_code=StringType(),
    description=StringType(),
    quantity=IntegerType(),
    invoice_date=TimestampNTZType(),
    price=PRICE_TYPE,
    customer_id=LongType(),
    country=StringType(),
)
LINE_COLUMNS = tuple(INVOICE_LINES.names)

# A raw invoice line before casting, with all columns as strings.
INVOICE_TEXT = _build_schema(**dict.fromkeys(LINE_COLUMNS, StringType()))

# A line from the at-least-once feed. Rows with the same line_id are redeliveries of one line.
INVOICE_FEED = StructType(
    _build_schema(line_id=LongType(), sent_at=TimestampNTZType()).fields
    + INVOICE_LINES.fields
)

# A physical line of a source file, as raw bytes. Line 1 is the header.
SOURCE_LINES = _build_schema(
    file_name=StringType(), line_no=LongType(), line_bytes=BinaryType()
)

# A segmentation rule with inclusive bounds on the RFM scores. Null means unbounded.
SEGMENT_RULES = _build_schema(
    rule_id=LongType(),
    rule_set=StringType(),
    priority=IntegerType(),
    segment=StringType(),
    **dict.fromkeys(
        ("r_min", "r_max", "f_min", "f_max", "m_min", "m_max"), IntegerType()
    ),
)
