"""Streaming Gold aggregates with exact distinct invoice counts."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.customers.rfm import CUSTOMER_TOTALS, METRICS, with_recency
from tillhouse.customers.silver import silver_customer
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.incremental.keyed_table import KeyedTable
from tillhouse.operators.totals import InvoiceTotals
from tillhouse.sales.gold import BY_MONTH_AND_COUNTRY, format_gold_sales, sales_totals
from tillhouse.sales.silver import silver_sales
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.streaming.runtime import Pace, deduplicate_stream, read_feed, start


class LiveTotals(NamedTuple):
    """A Gold table ``name`` with running ``totals`` over all lines processed by its stream."""

    name: str
    totals: InvoiceTotals

    def table(self, lake: Lakehouse) -> KeyedTable:
        """Return the keyed table that stores the totals."""
        return KeyedTable(lake.spark, lake.path("gold", self.name), self.totals.keys)

    def start(
        self, lake: Lakehouse, silver_df: DataFrame, pace: Pace
    ) -> StreamingQuery:
        """Start a stream that upserts updated totals from Silver rows with a ``line_id`` column.

        Streaming aggregations do not support distinct counts, so each line is exploded into two
        events: one with its ID and measures, and one with its invoice. A single deduplication then
        removes both redelivered lines and repeated invoices, making plain sums and counts exact.
        Upserts write full totals, not increments, so replaying a batch after a crash is idempotent.
        """
        totals, is_line = self.totals, F.col("is_line")
        events_df = (
            totals.facts(silver_df)
            .withColumn("is_line", F.explode(F.lit([True, False])))
            .select(
                *totals.keys,
                *(
                    F.when(is_line, F.col(c)).alias(c)
                    for c in ("line_id", *totals.measures)
                ),
                F.when(~is_line, F.col("invoice")).alias("invoice"),
            )
        )
        updates_df = (
            deduplicate_stream(events_df, [*totals.keys, "line_id", "invoice"])
            .groupBy(*totals.keys)
            .agg(
                *totals.merged_measures(),
                F.count("invoice").alias(totals.invoice_count),
            )
        )
        writer = updates_df.writeStream.outputMode("update").foreachBatch(
            self.table(lake).upsert
        )
        return start(writer, lake, self.name, pace)


LIVE_SALES = LiveTotals(
    "live_monthly_country_sales", sales_totals(BY_MONTH_AND_COUNTRY)
)
LIVE_CUSTOMERS = LiveTotals("live_customer_metrics", CUSTOMER_TOTALS)


def stream_monthly_country_sales(
    lake: Lakehouse, folder: str, pace: Pace = Pace()
) -> list[StreamingQuery]:
    """Start a stream that aggregates sales from the feed by month and country."""
    sales_df = silver_sales(read_feed(lake.spark, folder, pace), keep=["line_id"])
    return [LIVE_SALES.start(lake, sales_df, pace)]


def current_monthly_country_sales(lake: Lakehouse) -> DataFrame:
    """Return sales by month and country as of the latest micro-batch."""
    return format_gold_sales(LIVE_SALES.table(lake).read(), BY_MONTH_AND_COUNTRY)


def stream_customer_metrics(
    lake: Lakehouse, folder: str, pace: Pace = Pace()
) -> list[StreamingQuery]:
    """Start a stream that updates each customer's last purchase, frequency and spend."""
    purchases_df = silver_customer(
        read_feed(lake.spark, folder, pace), keep=["line_id"]
    )
    return [LIVE_CUSTOMERS.start(lake, purchases_df, pace)]


def current_customer_metrics(lake: Lakehouse) -> DataFrame:
    """Return customer metrics as of the latest micro-batch.

    Recency is computed on read, since storing it would require updating every customer daily.
    """
    metrics_df = with_recency(LIVE_CUSTOMERS.table(lake).read())
    return cast_decimals_to_double(
        metrics_df.select("customer_id", "last_purchase", *METRICS)
    )
