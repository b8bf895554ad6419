"""MLlib models trained on the daily returns of all series."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    signum,
    sqrt,
    stddev_pop,
    struct,
)

from tickvault.functions.numbers import stddev_or_null
from tickvault.functions.times import Instant, timestamp_literal, utc_date
from tickvault.operators.series import daily_series_window, get_daily_closes
from tickvault.scaling.scratch import materialize
from tickvault.schemas import SERIES_KEY

# Clip larger daily returns so that a tick that is off by a factor of 100 cannot dominate the fit.
_MAX_MOVE = 0.1
_MIN_RETURNS = 5
_RETURN_DECIMALS = 9
_MAX_ITERATIONS = 200
# Distances up to this value, in standard deviations, are treated as zero.
_CONVERGENCE_TOLERANCE = 1e-6


def compute_daily_returns(points: DataFrame) -> DataFrame:
    """Return positive daily closes with ``move``, the log return since the previous close, if any."""
    closes = get_daily_closes(points.where(col("close") > 0))
    log_close = log("close")
    return closes.withColumn(
        "move", log_close - lag(log_close).over(daily_series_window())
    )


def _build_direction_examples(points: DataFrame) -> DataFrame:
    """Label each daily close with the direction of the next return. Features have no look-ahead."""
    close = col("close")
    log_return = col("move")
    window = daily_series_window()
    features = [
        (close > lag(close).over(window)).cast("double"),
        (close < lag(close).over(window)).cast("double"),
        least(greatest(log_return, lit(-_MAX_MOVE)), lit(_MAX_MOVE)),
        coalesce(signum(lag(log_return).over(window)), lit(0.0)),
        avg(signum(log_return)).over(window.rowsBetween(-9, 0)),
    ]
    examples = compute_daily_returns(points).select(
        *SERIES_KEY,
        "trade_date",
        "move",
        array(*features).alias("features"),
        lead("trade_date").over(window).alias("next_date"),
        (lead(close).over(window) > close).alias("went_up"),
    )
    return examples.dropna(subset=["move", "next_date"])


def predict_direction(
    points: DataFrame, split_time: Instant
) -> tuple[DataFrame, float]:
    """Predict the probability of a higher next daily close, from the date of ``split_time`` onward.

    Fits a single logistic regression across all series, using only examples whose label is also
    dated before the split. Returns the predictions and the positive rate of the training set.
    """
    examples = materialize(_build_direction_examples(points)).withColumn(
        "label", col("went_up").cast("double")
    )
    split_date = utc_date(timestamp_literal(split_time))
    train_df = examples.where(col("next_date") < split_date)
    test_df = examples.where(col("trade_date") >= split_date)

    base_rate = train_df.agg(avg("label")).first()[0]
    if base_rate in (None, 0.0, 1.0):
        base_rate = 0.5 if base_rate is None else base_rate
        p_up = lit(base_rate)
    else:
        estimator = LogisticRegression(regParam=1e-3, tol=1e-4)
        model = estimator.fit(
            train_df.withColumn("features", array_to_vector(col("features")))
        )
        # Score manually: the model references its session, which is not serializable after observing a metric.
        terms = (
            col("features")[i] * float(weight)
            for i, weight in enumerate(model.coefficients)
        )
        p_up = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    return (
        test_df.select(*SERIES_KEY, "trade_date", "went_up", p_up.alias("p_up")),
        base_rate,
    )


def direction_errors(predictions: DataFrame, base_rate: float) -> DataFrame:
    """Return the mean squared error of the predictions and of a constant base-rate baseline."""
    label = col("went_up").cast("double")
    return predictions.agg(
        count("*").alias("examples"),
        avg(F.pow(col("p_up") - label, 2)).alias("model_error"),
        avg(F.pow(base_rate - label, 2)).alias("baseline_error"),
    )


def compute_return_stats(points: DataFrame) -> DataFrame:
    """Return the mean and the standard deviation of the daily log returns of each series."""
    stats = (
        compute_daily_returns(points)
        .groupBy(*SERIES_KEY)
        .agg(
            count("move").alias("return_count"),
            F.round(avg("move"), _RETURN_DECIMALS).alias("drift"),
            F.round(stddev_pop("move"), _RETURN_DECIMALS).alias("volatility"),
        )
    )
    return stats.where(col("return_count") >= _MIN_RETURNS)


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def distance_to(centroid: list[float]) -> Column:
        return sqrt(
            sum((col("place")[dim] - value) ** 2 for dim, value in enumerate(centroid))
        )

    candidates = [
        struct(distance_to(c).alias("distance"), lit(i).alias("id"))
        for i, c in enumerate(centroids)
    ]
    return array_min(array(*candidates))


def refine_clusters(
    features_df: DataFrame, centroids: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Continue k-means on the ``place`` column, reseeding an empty cluster at the row farthest from its centroid.

    Returns fewer than ``num_clusters`` centroids only if there are fewer distinct feature vectors.
    """
    for _ in range(_MAX_ITERATIONS):
        mean = array(*[avg(col("place")[dim]) for dim in range(len(centroids[0]))])
        by_cluster = features_df.select(
            "place", _nearest_centroid(centroids).alias("nearest")
        ).groupBy("nearest.id")
        cluster_stats = sorted(
            by_cluster.agg(mean, F.max(struct("nearest.distance", "place"))).collect()
        )
        updated = [row[1] for row in cluster_stats]
        farthest = max(row[2] for row in cluster_stats)
        if len(updated) < num_clusters and farthest.distance > _CONVERGENCE_TOLERANCE:
            updated.append(farthest.place)
        if (
            len(updated) == len(centroids)
            and max(map(math.dist, updated, centroids)) <= _CONVERGENCE_TOLERANCE
        ):
            break
        centroids = updated
    return centroids


def cluster_series(points: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster the series with k-means on drift and volatility, each scaled to unit standard deviation."""
    stats = materialize(compute_return_stats(points))
    feature_cols = ("drift", "volatility")
    stddevs = stats.agg(*[stddev_or_null(name) for name in feature_cols]).first()
    scaled_features = [
        col(name) / stddev for name, stddev in zip(feature_cols, stddevs) if stddev
    ]
    if not scaled_features:
        return stats.withColumn("cluster_id", lit(0))

    features_df = stats.withColumn("place", array(*scaled_features))
    estimator = KMeans(
        k=num_clusters, seed=0, maxIter=_MAX_ITERATIONS, tol=_CONVERGENCE_TOLERANCE
    )
    model = estimator.fit(
        features_df.withColumn("features", array_to_vector(col("place")))
    )
    # All initial centroids can land on a few outlier series, leaving some clusters empty.
    centroids = refine_clusters(
        features_df,
        [centroid.tolist() for centroid in model.clusterCenters()],
        num_clusters,
    )
    return features_df.withColumn(
        "cluster_id", _nearest_centroid(centroids)["id"]
    ).drop("place")
