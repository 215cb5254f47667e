"""Tests for model row coverage, accuracy against baselines on holdout data, and data leakage."""

from collections import defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import odd_data
from tests.support import (
    assert_results_equal,
    create_df,
    make_line,
    collect_sorted_rows,
    run_sql,
)
from tillhouse.models import queries
from tillhouse.models.forecasts import seasonal_forecast
from tillhouse.models.recommendations import product_recommendations
from tillhouse.products.silver import goods_lines

CUSTOMER_OUTCOMES = """
    WITH aged AS (
        SELECT *, invoice_date::DATE - DATE '2023-12-14' AS day FROM ${customers/purchases}
    )
    SELECT customer_id, count(*) FILTER (day BETWEEN 0 AND 89) = 0 AS churned,
           coalesce(sum(total_amount) FILTER (day BETWEEN -90 AND -1), 0)::DOUBLE AS previous_spend,
           coalesce(sum(total_amount) FILTER (day BETWEEN 0 AND 89), 0)::DOUBLE AS actual_spend
    FROM aged
    GROUP BY customer_id
    HAVING min(day) < 0
"""
RETURN_OUTCOMES = """
    WITH days AS (SELECT *, invoice_date::DATE AS day FROM ${products/customer_movements})
    SELECT DISTINCT customer_id, stock_code, day AS sale_day, EXISTS (
        FROM days AS later
        WHERE later.is_cancelled AND later.customer_id = sale.customer_id
          AND later.stock_code = sale.stock_code AND later.day - sale.day BETWEEN 0 AND 30
    ) AS returned
    FROM days AS sale
    WHERE NOT is_cancelled AND day - DATE '2023-12-14' BETWEEN 0 AND 59
"""
PURCHASED_CODES = """
    SELECT DISTINCT invoice_date < '2023-12-14', customer_id, stock_code
    FROM ${products/sale_lines}
    WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
"""


def build_monthly_outcomes_sql(source_query, key, measure, sql_type):
    """Build SQL for the actual, last-month and prior-year totals per key and forecast month."""
    return f"""
        WITH asked AS (
            SELECT *, date_diff('month', DATE '2023-12-01', invoice_date) AS number,
                   unnest([0, 1, 2]) AS step
            FROM ${{{source_query}}}
        )
        SELECT {key}, year(DATE '2023-12-01' + to_months(step))::INTEGER AS year,
               month(DATE '2023-12-01' + to_months(step))::INTEGER AS month,
               coalesce(sum({measure}) FILTER (number = step), 0)::{sql_type} AS actual,
               coalesce(sum({measure}) FILTER (number = -1), 0)::{sql_type} AS last_month,
               coalesce(sum({measure}) FILTER (number = step - 12), 0)::{sql_type} AS last_year
        FROM asked
        GROUP BY {key}, step
        HAVING min(number) < 0
    """


DEMAND_OUTCOMES = build_monthly_outcomes_sql(
    "products/sale_lines", "stock_code", "quantity", "BIGINT"
)
SALES_OUTCOMES = build_monthly_outcomes_sql(
    "sales/valued_lines", "country", "total_amount", "DOUBLE"
)

# Query name -> (reference SQL for the non-predicted columns, prediction column, its lower bound).
PREDICTIONS = {
    "churn_risk": (CUSTOMER_OUTCOMES, "churn_probability", 0),
    "customer_spend_forecast": (CUSTOMER_OUTCOMES, "predicted_spend", 0),
    "return_risk": (RETURN_OUTCOMES, "return_probability", 0),
    "product_demand_forecast": (
        f"SELECT *, actual AS actual_quantity FROM ({DEMAND_OUTCOMES})",
        "forecast_quantity",
        0,
    ),
    "country_sales_forecast": (
        f"SELECT *, actual AS actual_sales FROM ({SALES_OUTCOMES})",
        "forecast_sales",
        -np.inf,
    ),
}


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def forecast_errors(forecast_df, outcomes_df):
    """Return total absolute errors for the forecast and the last-month and last-year baselines."""
    predicted = np.array([row[3] for row in collect_sorted_rows(forecast_df)])
    actual, last_month, last_year = np.array(
        [row[3:] for row in collect_sorted_rows(outcomes_df)]
    ).T
    return [
        np.abs(estimate - actual).sum()
        for estimate in (predicted, last_month, last_year)
    ]


def codes_by_customer(data_dir):
    """Return the stock codes each customer bought before the cutoff, and on or after it."""
    before, after = defaultdict(set), defaultdict(set)
    for is_history, customer, code in collect_sorted_rows(
        run_sql(PURCHASED_CODES, data_dir)
    ):
        (before if is_history else after)[customer].add(code)
    return before, after


@pytest.fixture(scope="module")
def one_line_dir(tmp_path_factory):
    lines = [
        make_line(invoice_date="2023-11-30 12:00"),
        make_line(invoice_date="2023-12-14"),
    ]
    return odd_data.write_data_dir(
        tmp_path_factory.mktemp("one"), {"invoice_lines": lines}
    )


@pytest.mark.parametrize("folder", ["odd_dir", "one_line_dir", "empty_dir"])
@pytest.mark.parametrize("name", PREDICTIONS)
def test_outcomes_match_reference_and_predictions_are_in_range(
    spark, request, name, folder
):
    data_dir = request.getfixturevalue(folder)
    outcomes_sql, prediction_col, lower_bound = PREDICTIONS[name]
    result_df = getattr(queries, name)(spark, data_dir)
    outcomes_df = result_df.drop(prediction_col)
    assert_results_equal(
        outcomes_df, run_sql(outcomes_sql, data_dir).select(outcomes_df.columns)
    )
    values = result_df.toArrow()[prediction_col].to_numpy()
    upper_bound = 1 if prediction_col.endswith("probability") else np.inf
    assert (
        np.isfinite(values) & (lower_bound <= values) & (values <= upper_bound)
    ).all()


@pytest.mark.parametrize("name", [*PREDICTIONS, "product_recommendations"])
def test_future_data_does_not_leak_into_predictions(spark, tmp_path, odd_dir, name):
    is_monthly = name in ("product_demand_forecast", "country_sales_forecast")
    cutoff = datetime(2023, 12, 1 if is_monthly else 14)

    def is_model_input(row):
        is_scored_sale = name == "return_risk" and not (
            row["invoice"] or ""
        ).startswith(("C", "c"))
        return is_scored_sale or (row["invoice_date"] or cutoff) < cutoff

    input_lines = list(
        filter(is_model_input, odd_data.generate_edge_case_tables()["invoice_lines"])
    )
    past_dir = odd_data.write_data_dir(tmp_path, {"invoice_lines": input_lines[::-1]})
    outcome_cols = [
        "churned",
        "returned",
        "actual_spend",
        "actual_quantity",
        "actual_sales",
    ]
    full_df, past_df = (
        getattr(queries, name)(spark, d).drop(*outcome_cols)
        for d in (odd_dir, past_dir)
    )
    assert collect_sorted_rows(full_df) == collect_sorted_rows(past_df) != []


def test_churn_risk_meets_auc_threshold(spark, sample_dir):
    result = queries.churn_risk(spark, sample_dir).toPandas()
    assert area_under_roc(result.churn_probability, result.churned) >= 0.82


def test_spend_forecast_beats_previous_period_baseline(spark, sample_dir):
    result = queries.customer_spend_forecast(spark, sample_dir).toPandas()
    errors = (
        result[["predicted_spend", "previous_spend"]]
        .sub(result.actual_spend, axis=0)
        .abs()
    )
    assert result.predicted_spend.rank().corr(result.actual_spend.rank()) >= 0.45
    assert errors.predicted_spend.sum() < 0.8 * errors.previous_spend.sum()


def test_demand_forecast_beats_last_month_and_last_year_baselines(spark, sample_dir):
    forecast_df = queries.product_demand_forecast(spark, sample_dir)
    error, *naive_errors = forecast_errors(
        forecast_df, run_sql(DEMAND_OUTCOMES, sample_dir)
    )
    assert error < 0.9 * min(naive_errors)


def test_country_forecast_beats_last_month_baseline(spark, sample_dir):
    forecast_df = queries.country_sales_forecast(spark, sample_dir)
    error, last_month_error, _ = forecast_errors(
        forecast_df, run_sql(SALES_OUTCOMES, sample_dir)
    )
    assert error < 0.5 * last_month_error


def test_forecast_preserves_constant_series_and_rejects_mid_month_cutoff(spark):
    lines_df = create_df(
        spark,
        [make_line(quantity=8, invoice_date=f"2023-0{m}-09") for m in range(3, 9)],
    )
    forecast_df = seasonal_forecast(
        lines_df, "country", "quantity", date(2023, 9, 1), months=2
    )
    assert collect_sorted_rows(forecast_df) == [
        ("Northland", 2023, 9, 8.0, 0),
        ("Northland", 2023, 10, 8.0, 0),
    ]
    with pytest.raises(ValueError, match="first day"):
        seasonal_forecast(lines_df, "country", "quantity", date(2023, 9, 2), months=2)


def forecast_next_month(spark, quantities):
    """Return the January 2024 forecast for a monthly series ending in December 2023."""
    months = (
        divmod(2024 * 12 - len(quantities) + n, 12) for n in range(len(quantities))
    )
    days = (f"{year}-{month + 1:02}-09" for year, month in months)
    lines_df = create_df(
        spark,
        [make_line(quantity=q, invoice_date=day) for q, day in zip(quantities, days)],
    )
    return (
        seasonal_forecast(lines_df, "country", "quantity", date(2024, 1, 1), 1)
        .first()
        .forecast
    )


def test_forecast_tracks_level_shift_and_ignores_outlier(spark):
    assert forecast_next_month(spark, [1] * 7 + [500] * 4) == 500
    assert forecast_next_month(spark, [1] * 8 + [500] + [1] * 2) < 2


def test_seasonality_is_learned_from_full_history(spark):
    january_peak_series = ([25] + [10] * 11) * 8
    assert forecast_next_month(spark, january_peak_series + [10] * 48) > 18


def test_models_generalize_to_cutoff_not_used_for_tuning(spark, sample_dir):
    cutoff = date(2023, 9, 1)
    churn = queries.churn_risk(spark, sample_dir, cutoff).toPandas()
    spend = queries.customer_spend_forecast(spark, sample_dir, cutoff).toPandas()
    returns = queries.return_risk(spark, sample_dir, cutoff).toPandas()
    assert area_under_roc(churn.churn_probability, churn.churned) >= 0.78
    assert spend.predicted_spend.rank().corr(spend.actual_spend.rank()) >= 0.4
    assert area_under_roc(returns.return_probability, returns.returned) >= 0.62
    for forecast_fn, outcomes_sql, max_error_ratio in [
        (queries.product_demand_forecast, DEMAND_OUTCOMES, 1.0),
        (queries.country_sales_forecast, SALES_OUTCOMES, 0.8),
    ]:
        outcomes_df = run_sql(
            outcomes_sql.replace("2023-12-01", str(cutoff)), sample_dir
        )
        error, last_month_error, _ = forecast_errors(
            forecast_fn(spark, sample_dir, cutoff), outcomes_df
        )
        assert error < max_error_ratio * last_month_error


def test_return_risk_meets_auc_threshold(spark, sample_dir):
    result = queries.return_risk(spark, sample_dir).toPandas()
    assert area_under_roc(result.return_probability, result.returned) >= 0.7


def test_clusters_are_compact_and_numbered_by_spend(spark, sample_dir):
    result = queries.rfm_clusters(spark, sample_dir).toPandas()
    log_features = np.log1p(result[["recency", "frequency", "monetary"]])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(result.cluster).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert result.groupby("cluster").monetary.mean().is_monotonic_decreasing
    assert (distances.argmin(axis=1) + 1 == result.cluster).mean() >= 0.98
    assert (
        distances[result.index, result.cluster - 1].sum()
        <= 0.3 * (points.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize("folder", ["odd_dir", "one_line_dir", "empty_dir"])
def test_every_customer_with_recency_is_assigned_a_cluster(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    clustered_df = queries.rfm_clusters(spark, data_dir).where(
        F.col("cluster").between(1, 6)
    )
    expected_df = run_sql(
        "FROM ${customers/customer_metrics} WHERE recency IS NOT NULL", data_dir
    )
    assert_results_equal(clustered_df.drop("cluster"), expected_df)


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    before, after = codes_by_customer(sample_dir)
    catalogue = set().union(*before.values())
    popular = sorted(
        catalogue, key=lambda code: (-sum(code in c for c in before.values()), code)
    )
    baseline_hits = sum(
        len(
            after[customer].intersection(
                [code for code in popular if code not in purchased][:10]
            )
        )
        for customer, purchased in before.items()
    )
    recommendations = collect_sorted_rows(
        queries.product_recommendations(spark, sample_dir)
    )
    assert (
        sum(code in after[customer] for customer, _, code in recommendations)
        >= 1.4 * baseline_hits
    )


@pytest.mark.parametrize("folder", ["odd_dir", "one_line_dir", "empty_dir"])
def test_recommends_up_to_ten_unpurchased_products_per_customer(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    before, _ = codes_by_customer(data_dir)
    recommendations = defaultdict(dict)
    for customer, rank, code in collect_sorted_rows(
        queries.product_recommendations(spark, data_dir)
    ):
        recommendations[customer][code] = rank
    assert recommendations.keys() <= before.keys()
    for customer, purchased in before.items():
        candidates = set().union(*before.values()) - purchased
        assert recommendations[customer].keys() <= candidates
        assert list(recommendations[customer].values()) == list(
            range(1, min(10, len(candidates)) + 1)
        )


def test_recommends_remaining_products_when_nearly_all_are_purchased(spark):
    reseller_lines = [
        make_line(invoice=str(n), stock_code=f"1{n:04}", customer_id=1)
        for n in range(2500)
    ]
    goods_df = goods_lines(
        create_df(
            spark, [*reseller_lines, make_line(stock_code="99999", customer_id=2)]
        )
    )
    recommendations_df = product_recommendations(goods_df, date(2024, 1, 1), k=2)
    assert collect_sorted_rows(recommendations_df) == [
        (1, 1, "99999"),
        (2, 1, "10000"),
        (2, 2, "10001"),
    ]
