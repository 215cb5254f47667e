"""K-means customer clustering, as an alternative to rule-based segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.customers.rfm import METRICS
from tillhouse.functions.money import cast_decimals_to_double

# Training stops once no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.01


def rfm_clusters(metrics: DataFrame, n_clusters: int = 6, seed: int = 7) -> DataFrame:
    """Assign a ``cluster`` to each customer with a non-null recency; 1 has the highest mean spend.

    The metrics are log-transformed and standardised so that neither the currency unit nor a few
    very large customers dominate the clustering.
    """
    customers = metrics.where(F.col("recency").isNotNull())
    log_metrics = [F.log1p(metric) for metric in METRICS]
    moments = customers.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in log_metrics)
    ).first()
    if not any(stddev for _, stddev in moments):
        return cast_decimals_to_double(customers.withColumn("cluster", F.lit(1)))

    scaled_metrics = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, (mean, stddev) in zip(log_metrics, moments, strict=True)
    ]
    features = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_metrics))
    )
    model = KMeans(
        k=n_clusters, seed=seed, maxIter=100, tol=_CONVERGENCE_TOLERANCE
    ).fit(features)
    predictions = model.transform(features)

    # Collects only one row per cluster to the driver.
    mean_spends = predictions.groupBy("prediction").agg(F.avg("monetary")).collect()
    ranked_labels = [
        label for label, _ in sorted(mean_spends, key=lambda row: (-row[1], row[0]))
    ]
    cluster_id = F.array_position(F.lit(ranked_labels), F.col("prediction")).cast("int")
    return cast_decimals_to_double(
        predictions.select(*customers.columns, cluster_id.alias("cluster"))
    )
