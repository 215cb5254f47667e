"""Monthly forecasts for large numbers of short time series.

Most series are too short and noisy to estimate their own seasonality, so all share the seasonal
indices of the aggregate. Each series has its own level: a deseasonalised, exponentially weighted
mean since its first month, with missing months counted as zero. The full history is used. Isolated
spikes are capped, while a series with a sustained upward level shift restarts at its new level.
"""

from collections import defaultdict
from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import cast_decimals_to_double, sum_or_zero
from tillhouse.functions.periods import (
    month_number,
    date_to_month_number,
    split_month_number,
)
from tillhouse.products.silver import is_sale
from tillhouse.sources.scratch import materialize

# Weight of each month relative to the following month.
MONTHLY_DECAY = 0.8

# A month is an outlier when it exceeds this multiple of its series' median absolute total.
SPIKE_FACTOR = 3

# A series has a level shift when this many of its most recent months are all outliers.
RAMP_UP_MONTHS = 3

# Smoothing prior: shrinks each seasonal index towards 1 by adding this many average months.
_SEASON_PRIOR = 0.5


def product_demand_forecast(
    goods: DataFrame, cutoff: date, months: int = 3
) -> DataFrame:
    """Return monthly forecast and actual units for each stock code sold before the cutoff."""
    forecast = seasonal_forecast(
        goods.where(is_sale()), "stock_code", "quantity", cutoff, months
    )
    renames = {"forecast": "forecast_quantity", "actual": "actual_quantity"}
    return forecast.withColumnsRenamed(renames)


def country_sales_forecast(
    silver_sales: DataFrame, cutoff: date, months: int = 3
) -> DataFrame:
    """Return monthly forecast and actual net sales for each country seen before the cutoff."""
    forecast = seasonal_forecast(
        silver_sales, "country", "total_amount", cutoff, months
    )
    renames = {"forecast": "forecast_sales", "actual": "actual_sales"}
    return cast_decimals_to_double(forecast.withColumnsRenamed(renames))


def seasonal_forecast(
    lines: DataFrame, key: str, measure: str, cutoff: date, months: int
) -> DataFrame:
    """Return forecast and actual sums of ``measure`` per ``key`` and month from the cutoff."""
    if cutoff.day != 1:
        raise ValueError(f"The cutoff must be the first day of a month, not {cutoff}")
    cutoff_month = date_to_month_number(cutoff)
    month_idx, total = F.col("number"), F.col("total")
    monthly = (
        lines.where(month_number() < cutoff_month + months)
        .groupBy(key, month_number().alias("number"))
        .agg(sum_or_zero(measure).alias("total"))
    )
    series = materialize(
        _with_fitted_history(monthly, key, cutoff_month), "monthly-series"
    )
    seasonal_indices = F.lit(_compute_seasonal_indices(series.where("NOT took_off")))

    def get_seasonal_index(month: Column) -> Column:
        return seasonal_indices[F.pmod(month, F.lit(12))]

    def get_decay_weight(month: Column) -> Column:
        return F.pow(MONTHLY_DECAY, cutoff_month - 1 - month)

    actuals = [
        sum_or_zero(F.when(month_idx == cutoff_month + step, total))
        for step in range(months)
    ]
    summaries = series.groupBy(key).agg(
        F.min(F.when(F.isnotnull("fitted"), month_idx)).alias("began"),
        sum_or_zero(get_decay_weight(month_idx) * F.col("fitted")).alias(
            "weighted_total"
        ),
        F.array(*actuals).alias("actuals"),
    )
    weighted_months = F.aggregate(
        F.sequence("began", F.lit(cutoff_month - 1)),
        F.lit(0.0),
        lambda acc, month: acc + get_decay_weight(month) * get_seasonal_index(month),
    )
    target_month = cutoff_month + F.col("step")
    return (
        summaries.where(F.col("began") < cutoff_month)
        .withColumn("level", F.col("weighted_total") / weighted_months)
        .select(key, "level", F.posexplode("actuals").alias("step", "actual"))
        .select(
            key,
            *split_month_number(target_month),
            F.round(F.col("level") * get_seasonal_index(target_month), 3).alias(
                "forecast"
            ),
            "actual",
        )
    )


def _with_fitted_history(monthly: DataFrame, key: str, cutoff_month: int) -> DataFrame:
    """Add a level shift flag (``took_off``) and a ``fitted`` value for each historical month.

    An outlier relative to both the median and its two neighbours is probably a data entry error,
    so it is capped at the outlier threshold. Months before a level shift are not fitted. Window
    partition size is bounded by the number of months.
    """
    series_window = Window.partitionBy(key)
    ordered_window = series_window.orderBy("number")
    past_total = F.when(F.col("number") < cutoff_month, F.col("total").cast("double"))
    magnitude = F.abs(past_total)
    is_recent = F.col("number") >= cutoff_month - RAMP_UP_MONTHS
    neighbours = F.lag(magnitude).over(ordered_window), F.lead(magnitude).over(
        ordered_window
    )
    is_recent_outlier = is_recent & (past_total > SPIKE_FACTOR * F.col("typical"))
    capped = F.signum(past_total) * F.least(
        magnitude, SPIKE_FACTOR * F.greatest("typical", *neighbours)
    )
    return (
        monthly.withColumn("typical", F.median(magnitude).over(series_window))
        .withColumn(
            "took_off",
            F.count_if(is_recent_outlier).over(series_window) == RAMP_UP_MONTHS,
        )
        .withColumn("fitted", F.when(is_recent | ~F.col("took_off"), capped))
    )


def _compute_seasonal_indices(series: DataFrame) -> list[float]:
    """Return each calendar month's ratio to the monthly average over all series, January first.

    Only one total per fitted month is collected to the driver.
    """
    rows = (
        series.dropna(subset="fitted").groupBy("number").agg(F.sum("fitted")).collect()
    )
    monthly_totals = {month_idx: max(total, 0.0) for month_idx, total in rows}
    if not any(monthly_totals.values()):
        return [1.0] * 12
    average = fmean(monthly_totals.values())
    ratios = defaultdict(list)
    for month_idx, month_total in monthly_totals.items():
        ratios[month_idx % 12].append(month_total / average)
    return [
        round(
            (sum(ratios[month]) + _SEASON_PRIOR) / (len(ratios[month]) + _SEASON_PRIOR),
            6,
        )
        for month in range(12)
    ]
