"""Alerts for stock codes with a high cancellation rate over a sliding window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import sum_or_zero
from tillhouse.incremental.keyed_table import KeyedTable
from tillhouse.products.gold import cancelled_share, has_min_volume
from tillhouse.products.silver import is_sale, silver_product, units
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.streaming.runtime import Pace, deduplicate_stream, read_feed, start

_TABLE_NAME = "live_return_alerts"


def _alert_table(lake: Lakehouse) -> KeyedTable:
    return KeyedTable(
        lake.spark, lake.path("gold", _TABLE_NAME), ("stock_code", "window_start")
    )


def stream_return_alerts(
    lake: Lakehouse,
    folder: str,
    pace: Pace = Pace(),
    window_days: int = 7,
    min_rate: float = 0.2,
) -> list[StreamingQuery]:
    """Upsert an alert per stock code and window whose cancellation rate reaches ``min_rate``.

    The alert is deleted if later sales bring the rate back below the threshold.
    """
    is_cancelled = F.col("is_cancelled")
    movements_df = (
        silver_product(
            read_feed(lake.spark, folder, pace), keep=["line_id", "invoice_date"]
        )
        .where(
            F.col("is_product_code")
            & (is_cancelled | is_sale())
            & F.isnotnull("invoice_date")
        )
        .select(
            "line_id",
            "stock_code",
            "invoice_date",
            is_cancelled,
            units().alias("units"),
        )
    )
    windowed_df = (
        deduplicate_stream(movements_df, ["line_id"])
        .groupBy("stock_code", F.window("invoice_date", f"{window_days} days", "1 day"))
        .agg(
            sum_or_zero(F.when(~is_cancelled, F.col("units"))).alias("sold_quantity"),
            sum_or_zero(F.when(is_cancelled, F.col("units"))).alias(
                "cancelled_quantity"
            ),
        )
        .select(
            "stock_code",
            F.to_date("window.start").alias("window_start"),
            "sold_quantity",
            "cancelled_quantity",
            cancelled_share().alias("cancellation_rate"),
        )
    )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        # Volume never decreases, so a window below the minimum has no existing alert to delete.
        is_below_threshold = F.col("cancellation_rate") < min_rate
        _alert_table(lake).upsert(
            batch_df.where(has_min_volume()), batch_id, delete=is_below_threshold
        )

    writer = windowed_df.writeStream.outputMode("update").foreachBatch(update_alerts)
    return [start(writer, lake, _TABLE_NAME, pace)]


def current_return_alerts(lake: Lakehouse) -> DataFrame:
    """Return the active alerts as of the latest micro-batch."""
    return _alert_table(lake).read().drop("batch")
