"""Model jobs: train, explain, score and evaluate the failure classifier; repair models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlake.operators import forecasts, ml, survival
from fleetlake.operators.reliability import repair_durations
from fleetlake.plans.maintenance import MaintenanceModel
from fleetlake.plans.refresh import publish
from fleetlake.plans.versioned import list_names, path_exists
from fleetlake.session import checkpoint_root
from fleetlake.sources.tables import read_table, stored


def saved_model_path(spark: SparkSession, name: str) -> str:
    """The newest complete model saved as ``name``; later runs load it from there."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/models/{name}"
    saved = [int(v[2:]) for v in list_names(spark, folder) if v.startswith("v=")
             and path_exists(spark, f"{folder}/{v}/metadata/_SUCCESS")]
    if not saved:
        raise FileNotFoundError(f"no model {name} under {folder}")
    return f"{folder}/v={max(saved)}"


def save_model(spark: SparkSession, model, name: str, path: str | None = None) -> None:
    """Save ``model`` at ``path``, by default as the next version of ``name``."""
    if path is None:
        folder = f"{checkpoint_root(spark).rstrip('/')}/models/{name}"
        taken = [int(v[2:]) for v in list_names(spark, folder) if v.startswith("v=")]
        path = f"{folder}/v={max(taken, default=0) + 1}"
        model.write().save(path)
    else:
        model.write().overwrite().save(path)


def saved_scores(spark: SparkSession, scores: DataFrame, name: str, target: str | None) -> DataFrame:
    """Write scores to ``target``, by default as the gold table ``name``, and read them back."""
    if target is None:
        tables = f"{checkpoint_root(spark).rstrip('/')}/tables"
        return publish(spark, scores, tables, name, "gold", "maintenance")
    scores.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


SCORE_COLUMNS = ["reading_id", "truck_id", "prediction", "failure_probability", "failure_risk"]


def fit_failure_classifier(spark: SparkSession, root: str, model_path: str | None = None):
    """Fit the classifier on the labelled readings and save it; returns (model, labelled)."""
    labelled = ml.labelled_readings(read_table(spark, root, "equipment_health"))
    model = ml.train_failure_classifier(labelled.filter(~F.col("is_holdout")))
    save_model(spark, model, "failure-classifier", model_path)
    return model, labelled


def failure_classifier_train_table(spark: SparkSession, root: str) -> DataFrame:
    model, labelled = fit_failure_classifier(spark, root)
    return ml.classifier_summary(model, labelled)


def feature_importance_table(spark: SparkSession, root: str) -> DataFrame:
    model, _ = fit_failure_classifier(spark, root)
    return ml.feature_importance(model, spark)


def score_failure_risk_table(spark: SparkSession, root: str, model_path: str | None = None,
                             target: str | None = None) -> DataFrame:
    """Score readings with unknown outcome and write them to a gold table."""
    if model_path:
        model = PipelineModel.load(model_path)
    else:
        model, _ = fit_failure_classifier(spark, root)
    pending = read_table(spark, root, "equipment_health").filter(F.col("will_fail").isNull())
    scores = ml.score_readings(model, pending).select(*SCORE_COLUMNS)
    return saved_scores(spark, scores, "failure_risk", target)


def evaluate_failure_classifier_table(spark: SparkSession, root: str) -> DataFrame:
    model, labelled = fit_failure_classifier(spark, root)
    return ml.evaluate_predictions(model, labelled)


def repair_points(spark: SparkSession, root: str) -> DataFrame:
    return ml.repair_points(MaintenanceModel(spark, root).fact_repair_event)


def cluster_repairs_table(spark: SparkSession, root: str) -> DataFrame:
    return ml.cluster_repairs(repair_points(spark, root))


def cluster_summary_table(spark: SparkSession, root: str) -> DataFrame:
    return ml.cluster_summary(cluster_repairs_table(spark, root))


def cluster_outliers_table(spark: SparkSession, root: str) -> DataFrame:
    return ml.cluster_outliers(cluster_repairs_table(spark, root))


def estimate_repair_cost_table(spark: SparkSession, root: str,
                               model_path: str | None = None) -> DataFrame:
    """Fit the parts-cost regression, save it, and list its coefficients."""
    repairs = repair_durations(MaintenanceModel(spark, root).repairs)
    training = ml.repair_cost_training_rows(repairs).cache()
    model = ml.estimate_repair_cost(training)
    save_model(spark, model, "repair-cost", model_path)
    terms = ml.regression_terms(model, training)
    training.unpersist()
    return terms


def equipment_features_table(spark: SparkSession, root: str) -> DataFrame:
    m = MaintenanceModel(spark, root)
    return ml.equipment_features(m.failures, repair_durations(m.repairs))


def failure_labels_table(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    m = MaintenanceModel(spark, root)
    features = ml.equipment_features(m.failures, repair_durations(m.repairs))
    return ml.failure_labels(features, m.failures, days)


#: Lets a classifier know both classes even if the training rows hold only one.
BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": "will_fail"}}


def failure_forecast_table(spark: SparkSession, root: str, model_path: str | None = None,
                           target: str | None = None, days: int = 7) -> DataFrame:
    """Forecast which trucks fail within ``days`` days; saves the model and the forecast.

    Covers the last 28 labelled days and all days after them, from a model of outcomes known
    before.  Without such outcomes the forecast is NULL.
    """
    m = MaintenanceModel(spark, root)
    failures = stored(m.failures, "forecast-failures")
    features = stored(ml.equipment_features(failures, repair_durations(m.repairs)),
                      "forecast-features")
    labels = ml.failure_labels(features, failures, days)
    rows = forecasts.with_model_inputs(stored(
        features.join(labels, ["truck_id", "feature_date"], "left"), "forecast-rows"))
    start = rows.filter("will_fail IS NOT NULL").agg(
        F.date_sub(F.max("feature_date"), 27)).first()[0]
    known = rows.filter(F.col("will_fail").isNotNull()
                        & (F.date_add("feature_date", days) <= F.lit(start).cast("date")))
    pending = rows.filter(F.col("feature_date") >= F.lit(start).cast("date"))
    if known.isEmpty():
        scores = pending.withColumns({"failure_probability": F.lit(None).cast("double"),
                                      "failure_risk": F.lit(None).cast("string")})
    else:
        training = forecasts.in_fixed_order(known, ["truck_id", "feature_date"]).withColumn(
            "label", F.col("will_fail").cast("double").alias("label", metadata=BINARY_LABEL))
        model = ml.train_failure_classifier(training, features=forecasts.MODEL_INPUTS)
        save_model(spark, model, "failure-forecast", model_path)
        scores = ml.score_readings(model, pending)
    return saved_scores(spark, scores.select(
        "truck_id", "feature_date", "will_fail", "failure_probability", "failure_risk"),
        "failure_forecast", target)


def estimates(model_fit, training: DataFrame, keys: list[str], rows: DataFrame, name: str,
              path: str | None) -> DataFrame:
    """``rows`` with ``estimate``, never negative, from a model that is fitted and saved.

    Without any training rows the estimate is 0.
    """
    if training.isEmpty():
        return rows.withColumn("estimate", F.lit(0.0))
    model = model_fit(forecasts.in_fixed_order(training, keys))
    save_model(rows.sparkSession, model, name, path)
    return model.transform(rows).withColumn("estimate", F.greatest("estimate", F.lit(0.0)))


def estimate_next_failure_table(spark: SparkSession, root: str,
                                model_path: str | None = None) -> DataFrame:
    """Days until each truck's next failure: for its latest day and all of the last 28 days."""
    m = MaintenanceModel(spark, root)
    failures = stored(m.failures, "next-failure-events")
    features = ml.equipment_features(failures, repair_durations(m.repairs))
    rows = forecasts.with_model_inputs(stored(
        forecasts.days_to_next_failure(features, failures), "next-failure-rows"))
    end = failures.agg(F.to_date(F.max("failure_timestamp"))).first()[0]
    start = F.date_sub(F.lit(end).cast("date"), 28)
    latest = rows.groupBy("truck_id").agg(F.max("feature_date").alias("latest"))
    wanted = rows.join(latest, "truck_id").filter(
        (F.col("feature_date") >= start) | (F.col("feature_date") == F.col("latest")))
    return estimates(forecasts.fit_next_failure, rows.filter(F.col("next_failure") < start),
                     ["truck_id", "feature_date"], wanted,
                     "next-failure", model_path).select(
        "truck_id", "feature_date", "days_to_failure", F.col("estimate").alias("estimated_days"))


def estimate_repair_duration_table(spark: SparkSession, root: str,
                                   model_path: str | None = None) -> DataFrame:
    """Repair hours of open failures and of those of the last 14 days, from earlier repairs."""
    m = MaintenanceModel(spark, root)
    rows = stored(forecasts.repair_hours(m.failures, m.repairs), "repair-hours")
    end = rows.agg(F.to_date(F.max("failure_timestamp"))).first()[0]
    start = F.date_sub(F.lit(end).cast("date"), 14).cast("timestamp")
    training = rows.filter((F.col("last_repair_end") < start) & (F.col("actual_hours") >= 0))
    wanted = rows.filter(F.col("is_open") | (F.col("failure_timestamp") >= start))
    return estimates(forecasts.fit_repair_hours, training, ["event_id"], wanted,
                     "repair-hours", model_path).select(
        "event_id", "failure_id", "truck_id", "actual_hours",
        F.col("estimate").alias("estimated_hours"))


def cost_trend_features_table(spark: SparkSession, root: str) -> DataFrame:
    """The trend of each truck's repair costs, for the days of its features."""
    m = MaintenanceModel(spark, root)
    repairs = stored(repair_durations(m.repairs), "repairs-with-cost")
    return ml.cost_trends(ml.equipment_features(m.failures, repairs), repairs)


def failure_time_drivers_table(spark: SparkSession, root: str,
                               model_path: str | None = None) -> DataFrame:
    """How traits of a truck lengthen or shorten the time to its next failure.

    Without a failure that followed another one there is no model and no row.
    """
    rows = stored(survival.survival_rows(MaintenanceModel(spark, root).failures), "failure-times")
    if rows.filter("censor = 1").isEmpty():
        return spark.createDataFrame([], "term string, coefficient double, intervals long, "
                                         "failures long, log_likelihood double")
    model = survival.fit_failure_times(rows)
    save_model(spark, model, "failure-times", model_path)
    return survival.failure_time_drivers(rows, model)
