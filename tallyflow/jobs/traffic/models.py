"""ML models trained on traffic readings, evaluated against a simple baseline where possible."""

from __future__ import annotations

import logging
import math

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.times import HOUR, MINUTE
from tallyflow.jobs.evaluation import Evaluation
from tallyflow.jobs.traffic.metrics import VOLUME, WINDOW_KEY, aggregate_window_totals
from tallyflow.jobs.traffic.readings import (
    CONGESTION_LEVELS,
    READING_KEY_COLUMNS,
    is_congested,
    level_name,
)
from tallyflow.operators.profile import moments
from tallyflow.operators.timeseries import TrailingAggregate, with_trailing_aggregates
from tallyflow.plans.staging import materialize

log = logging.getLogger(__name__)

SEED = 7
HOLDOUT_START_MINUTE = 48
TREE_DEPTH = 5

# Incomplete windows make historical sums noisy, so vehicles per reading and readings per window
# are also estimated separately and multiplied.
FORECAST_FEATURES = (
    "previous_count",
    "recent_vehicles",
    "hourly_vehicles",
    "previous_count / previous_readings * full_readings",
    "recent_vehicles / recent_readings * full_readings",
    "recent_vehicles / recent_readings * hourly_readings",
)

NUM_ROAD_CLUSTERS = 4
CLUSTER_FEATURES = ("mean_count", "mean_speed", "high_share")
CLUSTER_TOLERANCE = 1e-6


def _to_feature_vector(*cols: Column) -> Column:
    return array_to_vector(F.array(*[col.cast("double") for col in cols]))


def _with_level_features(readings: DataFrame) -> DataFrame:
    return readings.withColumn(
        "features", _to_feature_vector(F.col("vehicle_count"), F.col("average_speed"))
    )


def predict_levels(
    readings: DataFrame, model: DecisionTreeClassificationModel | str
) -> DataFrame:
    """Add ``predicted_level`` to batch or streaming readings, given a model or its saved path."""
    if isinstance(model, str):
        model = DecisionTreeClassificationModel.load(model)
    predicted_level = level_name(F.col("prediction")).alias("predicted_level")
    return model.transform(_with_level_features(readings)).select(
        *readings.columns, predicted_level
    )


def train_congestion_classifier(
    readings: DataFrame, model_path: str
) -> tuple[DataFrame, Evaluation]:
    """Train and save a decision tree for the congestion level, then score every reading.

    The features are vehicle count and speed. The last twelve minutes of each hour are held out to
    measure accuracy. ``model_path`` must not exist yet, because a streaming query may still be
    using the model saved by an earlier run.
    """
    second_of_hour = F.pmod(F.unix_seconds("event_time"), F.lit(HOUR))
    examples = materialize(
        readings.select(
            *READING_KEY_COLUMNS, "vehicle_count", "average_speed", "level_no"
        )
    ).withColumns(
        {
            "given_level": level_name(F.col("level_no")),
            "held_out": second_of_hour >= HOLDOUT_START_MINUTE * MINUTE,
        }
    )
    train_df = examples.filter("level_no IS NOT NULL AND NOT held_out")
    if train_df.isEmpty():
        log.warning(
            "No readings to learn the congestion level from; no model was saved"
        )
        scored_df = examples.withColumn("predicted_level", F.lit(None).cast("string"))
    else:
        label_metadata = {
            "ml_attr": {"type": "nominal", "vals": list(CONGESTION_LEVELS)}
        }
        label = F.col("level_no").cast("double").alias("label", metadata=label_metadata)
        classifier = DecisionTreeClassifier(maxDepth=TREE_DEPTH, maxBins=64, seed=SEED)
        model = classifier.fit(_with_level_features(train_df).select("features", label))
        model.save(model_path)
        scored_df = predict_levels(examples, model)
    scored_df = scored_df.select(
        *READING_KEY_COLUMNS, "given_level", "held_out", "predicted_level"
    )
    return scored_df, _evaluate_level_accuracy(scored_df)


def _evaluate_level_accuracy(scored_df: DataFrame) -> Evaluation:
    level_counts = (
        scored_df.filter("given_level IS NOT NULL")
        .groupBy("given_level")
        .agg(
            F.expr("count_if(NOT held_out) AS trained"),
            F.expr("count_if(held_out) AS tested"),
            F.expr("count_if(held_out AND predicted_level = given_level) AS correct"),
        )
    )
    scores = level_counts.selectExpr(
        "coalesce(sum(tested), 0)",
        "try_divide(sum(correct), sum(tested))",
        "try_divide(max_by(tested, struct(trained, given_level)), sum(tested))",
    )
    return Evaluation("accuracy", "the commonest level", *scores.first()).logged()


def forecast_volume(readings: DataFrame) -> tuple[DataFrame, Evaluation]:
    """Forecast each sensor's next five-minute volume from its previous hour of readings.

    A single linear regression is trained on the earliest 80% of windows and predicts the last 20%.
    """
    totals = aggregate_window_totals(readings, VOLUME)
    windows = materialize(totals.select(*WINDOW_KEY, "readings", "vehicles"))
    previous_lookback, recent_lookback, hourly_lookback = (
        n * VOLUME.width + 1 for n in (1, 3, 12)
    )
    lag_features = {
        "previous_count": TrailingAggregate(F.sum("vehicles"), previous_lookback),
        "previous_readings": TrailingAggregate(F.sum("readings"), previous_lookback),
        "recent_vehicles": TrailingAggregate(F.avg("vehicles"), recent_lookback),
        "recent_readings": TrailingAggregate(F.avg("readings"), recent_lookback),
        "hourly_vehicles": TrailingAggregate(F.avg("vehicles"), hourly_lookback),
        "hourly_readings": TrailingAggregate(F.avg("readings"), hourly_lookback),
        "full_readings": TrailingAggregate(F.max("readings"), hourly_lookback),
    }
    examples = materialize(
        with_trailing_aggregates(
            windows, ["sensor_id"], "window_start", lag_features, include_current=False
        )
        .filter("previous_count IS NOT NULL")
        .withColumn("held_out", F.col("window_start") >= _get_holdout_start(windows))
    ).withColumn("features", _to_feature_vector(*map(F.expr, FORECAST_FEATURES)))

    train_df = examples.filter("NOT held_out")
    holdout_df = examples.filter("held_out")
    if train_df.agg(F.expr("max(vehicles) > min(vehicles)")).first()[0]:
        regression = LinearRegression(
            labelCol="vehicles", regParam=0.01, solver="normal"
        )
        predictions = regression.fit(train_df).transform(holdout_df)
    else:
        log.warning(
            "Too little history to fit a forecast; using the mean of recent windows"
        )
        predictions = holdout_df.withColumn("prediction", F.col("recent_vehicles"))

    forecasts = predictions.selectExpr(
        *WINDOW_KEY,
        "vehicles AS actual_count",
        "previous_count",
        "greatest(prediction, 0D) AS forecast_count",
    )
    error_metrics = forecasts.selectExpr(
        "count(*)",
        "sqrt(avg(pow(forecast_count - actual_count, 2)))",
        "sqrt(avg(pow(previous_count - actual_count, 2)))",
    )
    return (
        forecasts,
        Evaluation("RMSE", "the previous window", *error_metrics.first()).logged(),
    )


def _get_holdout_start(windows: DataFrame) -> Column:
    # An unpartitioned window is safe here: its input is only one row per five minutes of history.
    quintile = F.ntile(5).over(Window.orderBy(F.desc("window_start")))
    window_starts = (
        windows.select("window_start").distinct().withColumn("fifth", quintile)
    )
    return window_starts.filter("fifth = 1").agg(F.min("window_start")).scalar()


def cluster_sensors(
    readings: DataFrame, num_clusters: int = NUM_ROAD_CLUSTERS
) -> DataFrame:
    """Cluster sensors into road types with k-means on standardised volume, speed and congestion."""
    sensor_features = materialize(
        readings.groupBy("sensor_id").agg(
            F.avg("vehicle_count").alias("mean_count"),
            F.avg("average_speed").alias("mean_speed"),
            F.avg(is_congested().cast("int")).alias("high_share"),
        )
    )
    points = sensor_features.select(*CLUSTER_FEATURES)
    effective_k = len(points.distinct().take(num_clusters))
    if effective_k < 2:
        return sensor_features.withColumn("cluster_no", F.lit(0))

    standardised_cols = [
        (
            (F.col(row.column_name) - row.mean_value) / row.std_value
            if row.std_value
            else F.lit(0)
        )
        for row in moments(points).take(len(CLUSTER_FEATURES))
    ]
    point = F.array(*[col.cast("double") for col in standardised_cols])
    points = sensor_features.select(
        point.alias("point"), array_to_vector(point).alias("features")
    )
    initial_model = KMeans(
        k=effective_k, seed=SEED, maxIter=300, tol=CLUSTER_TOLERANCE
    ).fit(points)
    initial_centroids = [
        centroid.tolist() for centroid in initial_model.clusterCenters()
    ]
    centroids = refine_centroids(points, initial_centroids, effective_k)
    return sensor_features.withColumn(
        "cluster_no", _find_nearest_centroid(point, centroids)["cluster_no"]
    )


def _find_nearest_centroid(point: Column, centroids: list[list[float]]) -> Column:
    """Return a struct of the nearest centroid's squared distance (``gap``) and ``cluster_no``."""
    sq_distances = [
        sum((point[dim] - coord) ** 2 for dim, coord in enumerate(centroid))
        for centroid in centroids
    ]
    candidates = [
        F.struct(dist.alias("gap"), F.lit(i).alias("cluster_no"))
        for i, dist in enumerate(sq_distances)
    ]
    return F.array_min(F.array(*candidates))


def refine_centroids(
    points: DataFrame, centroids: list[list[float]], count: int
) -> list[list[float]]:
    """Run Lloyd's algorithm until the centroids converge and ``count`` clusters are non-empty.

    An empty cluster is reseeded at the point farthest from its assigned centroid. Both updating
    and reseeding reduce the within-cluster sum of squares, so the loop terminates provided there
    are at least ``count`` distinct points.
    """
    point = F.col("point")
    mean_point = F.array(*[F.avg(point[dim]) for dim in range(len(centroids[0]))])
    while True:
        assignments = points.select(
            point, F.inline(F.array(_find_nearest_centroid(point, centroids)))
        )
        farthest_point = F.max(F.struct("gap", "point"))
        clusters = sorted(
            assignments.groupBy("cluster_no").agg(mean_point, farthest_point).collect()
        )
        new_centroids = [centroid for _, centroid, _ in clusters]
        if len(new_centroids) < count:
            new_centroids.append(max(outlier for *_, outlier in clusters).point)
        elif max(map(math.dist, new_centroids, centroids)) <= CLUSTER_TOLERANCE:
            return centroids
        centroids = new_centroids
