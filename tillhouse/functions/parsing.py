"""Parsers for source strings. Invalid or out-of-range values become null and never fail a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import PRICE_TYPE

# Stricter than Spark's casts, which also accept exponents, bare years, zone offsets and more.
_PLAIN_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
_ISO_DATE_TIME = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]++)?)?\z"
)


def parse_integer(text: Column, integer_type: str) -> Column:
    """Parse a plain decimal and truncate it, since spreadsheets export the ID 123 as ``123.0``."""
    trimmed = F.trim(text)
    integer_part = F.substring_index(trimmed, ".", 1)
    digits = F.when(integer_part.isin("", "+", "-"), "0").otherwise(integer_part)
    return F.when(trimmed.rlike(_PLAIN_DECIMAL), digits.try_cast(integer_type))


def parse_price(text: Column) -> Column:
    """Parse a plain decimal, rounding half-up to four decimal places."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_PLAIN_DECIMAL), trimmed.try_cast(PRICE_TYPE))


def parse_iso_timestamp(text: Column) -> Column:
    """Strictly parse an ISO timestamp with a space or ``T`` separator and optional seconds."""
    return F.when(text.rlike(_ISO_DATE_TIME), text.try_cast("timestamp_ntz"))


def parse_time(text: Column, extra_format: str | None = None) -> Column:
    """Parse an ISO ``timestamp_ntz``, falling back to the Spark pattern ``extra_format``."""
    trimmed = F.trim(text)
    if extra_format is None:
        return parse_iso_timestamp(trimmed)
    # Spark's only error-tolerant pattern parser returns instants, and would shift a time in a DST
    # gap of the session time zone. Parsing as UTC preserves the original wall-clock time.
    utc_timestamp = F.try_to_timestamp(
        F.concat(trimmed, F.lit(" Z")), F.lit(f"{extra_format} X")
    )
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    ntz_timestamp = F.timestamp_add("MICROSECOND", F.unix_micros(utc_timestamp), epoch)
    return F.coalesce(parse_iso_timestamp(trimmed), ntz_timestamp)


def typed_line_columns(extra_date_format: str | None = None) -> dict[str, Column]:
    """Return parsing expressions for the four non-string invoice line columns."""
    return {
        "quantity": parse_integer(F.col("quantity"), "int"),
        "invoice_date": parse_time(F.col("invoice_date"), extra_date_format),
        "price": parse_price(F.col("price")),
        "customer_id": parse_integer(F.col("customer_id"), "bigint"),
    }
