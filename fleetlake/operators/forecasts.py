"""Forecasts from the fleet's own history: failures, days until the next one, repair hours.

Models are trained on rows whose outcome was known before the forecast period, so their quality
can be checked on that period.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window, functions as F

from fleetlake.operators.downtime import repairs_per_failure
from fleetlake.schemas import SENSOR_COLUMNS

HISTORY_FEATURES = ["failures_7d", "failures_30d", "repairs_30d", "avg_engine_temp_7d",
                    "avg_engine_temp_30d", "parts_cost_30d", "days_since_last_repair",
                    "truck_age_years"]
MODEL_INPUTS = [f"input_{name}" for name in HISTORY_FEATURES]
#: Stands for a missing feature; no feature reaches it, so trees can split missing rows off.
MISSING = -1000.0
#: What is known of a failure when it happens.
FAILURE_CATEGORIES = ["failure_type", "severity", "weather_condition"]
FAILURE_READINGS = [*SENSOR_COLUMNS, "truck_year"]


def with_model_inputs(features: DataFrame) -> DataFrame:
    """Add the history features as numbers without NULLs."""
    return features.withColumns({
        target: F.coalesce(F.col(name).cast("double"), F.lit(MISSING))
        for name, target in zip(HISTORY_FEATURES, MODEL_INPUTS)})


def in_fixed_order(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Order rows by ``keys`` alone, because forests draw their samples by position.

    The same rows then give the same model, whatever other rows the tables hold.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, *keys).sortWithinPartitions(*keys)


def days_to_next_failure(features: DataFrame, failures: DataFrame) -> DataFrame:
    """Add ``next_failure``, the truck's first later failure date, and the days until then."""
    failed = (failures.filter(F.col("failure_timestamp").isNotNull())
              .select("truck_id", F.to_date("failure_timestamp").alias("feature_date")).distinct()
              .withColumn("failed_on", F.col("feature_date")))
    later = (Window.partitionBy("truck_id").orderBy(F.unix_date("feature_date"))
             .rangeBetween(1, Window.unboundedFollowing))
    both = features.withColumn("is_feature", F.lit(True)).unionByName(
        failed, allowMissingColumns=True)
    return (both.withColumn("next_failure", F.min("failed_on").over(later)).filter("is_feature")
            .drop("is_feature", "failed_on")
            .withColumn("days_to_failure", F.datediff("next_failure", "feature_date")))


def fit_next_failure(training: DataFrame, seed: int = 42) -> PipelineModel:
    """A regression forest of ``days_to_failure`` on the history features."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=MODEL_INPUTS, outputCol="features"),
        RandomForestRegressor(labelCol="days_to_failure", predictionCol="estimate", numTrees=50,
                              maxDepth=5, minInstancesPerNode=20, seed=seed),
    ]).fit(training)


def repair_hours(failures: DataFrame, repairs: DataFrame) -> DataFrame:
    """Failures with the end and the hands-on hours of their repairs, and whether they are open."""
    done = repairs_per_failure(repairs).select(
        "_fid", "repair_count", "last_repair_end",
        (F.col("_repair_us") / F.lit(3_600_000_000.0)).alias("actual_hours"))
    return (failures.join(done, F.col("failure_id") == F.col("_fid"), "left")
            .select("event_id", "failure_id", "truck_id", "failure_timestamp", "last_repair_end",
                    "actual_hours", F.col("repair_count").isNull().alias("is_open"),
                    *FAILURE_CATEGORIES,
                    *[F.col(c).cast("double").alias(c) for c in FAILURE_READINGS]))


def fit_repair_hours(training: DataFrame, seed: int = 42) -> PipelineModel:
    """A regression forest of repair hours on what is known when a failure happens.

    Categories are hashed, so new ones need no retraining; missing values count as zero.
    """
    return Pipeline(stages=[
        FeatureHasher(inputCols=[*FAILURE_CATEGORIES, *FAILURE_READINGS], outputCol="features",
                      numFeatures=256),
        RandomForestRegressor(labelCol="actual_hours", predictionCol="estimate", numTrees=20,
                              maxDepth=5, minInstancesPerNode=20, seed=seed),
    ]).fit(training)
