"""Daily sales totals that close after a grace period, with late lines tracked separately.

Lateness is based on ``sent_at``, not processing time, so replaying the feed in any order produces
the same daily totals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import line_amount, cast_decimals_to_double
from tillhouse.operators.totals import InvoiceTotals
from tillhouse.sources.lakehouse import Dataset, Lakehouse
from tillhouse.streaming.live_totals import LiveTotals
from tillhouse.streaming.runtime import (
    Pace,
    append_to_table,
    deduplicate_stream,
    read_feed,
)

LATE_LINES = Dataset("silver", "late_lines")


def _daily_facts(feed: DataFrame) -> DataFrame:
    is_late = F.col("is_late")
    amount = F.coalesce(line_amount(), F.lit(0))
    return feed.withColumns(
        {
            "sales_day": F.to_date("invoice_date"),
            "invoice": F.when(~is_late, F.col("invoice")),
            "line_count": (~is_late).cast("bigint"),
            "net_sales": F.when(~is_late, amount).otherwise(0),
            "late_lines": is_late.cast("bigint"),
            "late_amount": F.when(is_late, amount).otherwise(0),
        }
    )


_DAILY_SUMS = ("line_count", "net_sales", "late_lines", "late_amount")
LIVE_DAYS = LiveTotals(
    "live_daily_sales",
    InvoiceTotals(("sales_day",), _daily_facts, "total_invoice", _DAILY_SUMS),
)


def stream_daily_sales_close(
    lake: Lakehouse, folder: str, pace: Pace = Pace(), open_days: int = 3
) -> list[StreamingQuery]:
    """Start streams that update daily totals and append deduplicated late lines to a side table."""
    days_until_sent = F.datediff("sent_at", "invoice_date")
    feed = read_feed(lake.spark, folder, pace).withColumn(
        "is_late", F.coalesce(days_until_sent > open_days, F.lit(False))
    )
    late_lines_df = deduplicate_stream(
        feed.where("is_late").drop("is_late"), ["line_id"]
    )
    return [
        LIVE_DAYS.start(lake, feed, pace),
        append_to_table(late_lines_df, lake, LATE_LINES, pace),
    ]


def current_daily_sales(lake: Lakehouse) -> DataFrame:
    """Return daily on-time line, sales and invoice totals, plus late line counts and amounts."""
    on_time_cols = ["line_count", "net_sales", "total_invoice"]
    late_cols = ["late_lines", "late_amount"]
    return cast_decimals_to_double(
        LIVE_DAYS.table(lake).read().select("sales_day", *on_time_cols, *late_cols)
    )
