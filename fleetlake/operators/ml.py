"""Failure prediction, repair clustering, cost regression and point-in-time features.

Models are fitted with MLlib on DataFrames; metrics are computed exactly with
aggregations (no binned approximations), and features use only rows before
their day.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetlake.sources.tables import stored

HEALTH_FEATURES = ["equipment_age_days", "avg_temperature", "vibration_level",
                   "maintenance_count"]
#: Bands of equal width that split the scores from 0 to 1 where they must be ordered.
SCORE_BANDS = 1000


def complete(columns: list[str]):
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def labelled_readings(health: DataFrame) -> DataFrame:
    """Readings with a known outcome and every feature, with a held-out flag."""
    return (health.filter(F.col("will_fail").isNotNull() & complete(HEALTH_FEATURES))
            .withColumn("is_holdout", (F.col("reading_id") % 5) == 0)
            .withColumn("label", F.col("will_fail").cast("double")))


def train_failure_classifier(train: DataFrame, trees: int = 20, depth: int = 5, seed: int = 42,
                             features: list[str] = HEALTH_FEATURES,
                             label: str = "label") -> PipelineModel:
    """Random forest that predicts ``label`` (0 or 1) from the columns ``features``."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
        RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=trees,
                               maxDepth=depth, seed=seed),
    ])
    return pipeline.fit(train)


def model_features(model: PipelineModel) -> list[str]:
    """The columns that a trained classifier reads."""
    return model.stages[0].getInputCols()


def score_readings(model: PipelineModel, readings: DataFrame) -> DataFrame:
    """Add ``failure_probability``, ``prediction`` and ``failure_risk``.

    Rows lacking a feature keep NULL scores.
    """
    scored = model.transform(readings)
    ok = complete(model_features(model))
    prob = F.when(ok, vector_to_array(F.col("probability"))[1])
    return (scored.withColumn("failure_probability", prob)
            .drop("features", "rawPrediction", "probability", "prediction")
            .withColumn("prediction", F.when(F.col("failure_probability") > 0.5, 1.0)
                        .when(F.col("failure_probability").isNotNull(), 0.0))
            .withColumn("failure_risk", F.when(F.col("prediction") == 1.0, "HIGH RISK")
                        .when(F.col("prediction").isNotNull(), "LOW RISK")))


def exact_auc(scored: DataFrame, group: list[str]) -> DataFrame:
    """Area under the ROC curve per group, exact, ties counted half.

    Scores are first reduced to (group, score) counts of positives and
    negatives.  Those are ordered within narrow bands of scores, each of which
    adds the negatives of all lower bands.
    """
    per_score = scored.groupBy(*group, "failure_probability").agg(
        F.count_if(F.col("label") == 1.0).alias("pos"),
        F.count_if(F.col("label") == 0.0).alias("neg")).withColumn(
        "_band", F.coalesce(F.floor(F.col("failure_probability") * SCORE_BANDS), F.lit(-1)))

    def below(part: list[str], order: str) -> Column:
        return F.coalesce(F.sum("neg").over(
            Window.partitionBy(*part).orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    bands = (per_score.groupBy(*group, "_band").agg(F.sum("neg").alias("neg"))
             .select(*[F.col(c).alias(f"_of_{c}") for c in [*group, "_band"]],
                     below(group, "_band").alias("_lower")))
    same_band = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in [*group, "_band"]]
    ranked = per_score.join(bands, same_band).withColumn(
        "neg_below", F.col("_lower") + below([*group, "_band"], "failure_probability"))
    return ranked.groupBy(*group).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_num"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n")
    ).select(*group, F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                            F.col("_num") / (F.col("_p") * F.col("_n"))).alias("auc"))


def classifier_summary(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    """Training and held-out sizes and the held-out AUC, in one row."""
    held = score_readings(model, labelled.filter("is_holdout")).withColumn("_all", F.lit(1))
    auc = exact_auc(held, ["_all"])
    sizes = labelled.agg(F.count_if(~F.col("is_holdout")).cast("bigint").alias("training_rows"),
                         F.count_if("is_holdout").cast("bigint").alias("holdout_rows"))
    return sizes.crossJoin(auc.select(F.col("auc").alias("holdout_auc")))


def feature_importance(model: PipelineModel, spark) -> DataFrame:
    """Normalized forest importances per feature, ranked highest first."""
    importances = model.stages[-1].featureImportances.toArray().tolist()
    rows = list(zip(model_features(model), [float(x) for x in importances]))
    df = spark.createDataFrame(rows, "feature string, importance double")
    return df.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("importance"), F.asc("feature"))).cast("int"))


def evaluate_predictions(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and AUC on held-out rows, overall and per month."""
    held = score_readings(model, labelled.filter("is_holdout"))
    by_period = held.select("*", F.explode(F.array(
        F.lit("all"), F.date_format("observed_on", "yyyy-MM"))).alias("period"))
    label, pred = F.col("label"), F.col("prediction")
    counts = by_period.groupBy("period").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(pred == label).alias("_correct"),
        F.count_if((pred == 1.0) & (label == 1.0)).alias("_tp"),
        F.count_if(pred == 1.0).alias("_pp"),
        F.count_if(label == 1.0).alias("_ap"))
    auc = exact_auc(by_period, ["period"])
    out = counts.join(auc, "period", "left")
    return out.select(
        "period", "rows", (F.col("_correct") / F.col("rows")).alias("accuracy"),
        F.when(F.col("_pp") > 0, F.col("_tp") / F.col("_pp")).alias("precision"),
        F.when(F.col("_ap") > 0, F.col("_tp") / F.col("_ap")).alias("recall"), "auc")


def repair_points(repair_facts: DataFrame) -> DataFrame:
    """(duration_hours, cost_usd) of repairs with a cost and a non-negative duration."""
    return (repair_facts.filter(F.col("repair_cost").isNotNull()
                                & F.col("repair_duration_hours").isNotNull()
                                & (F.col("repair_duration_hours") >= 0))
            .select("repair_event_id", F.col("repair_duration_hours").alias("duration_hours"),
                    F.col("repair_cost").alias("cost_usd")))


#: Distinct points from which the first centers are found.
START_POINTS = 10_000


def nearest_center(centers: list[tuple[float, float]]) -> Column:
    """Position in ``centers`` (duration, cost) of the one nearest to a row; the first of equals."""
    distances = F.array(*[(F.col("duration_hours") - hours) ** 2 + (F.col("cost_usd") - cost) ** 2
                          for hours, cost in centers])
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def cluster_repairs(points: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """K-means on unscaled (duration, cost), run until no center moves.

    Every row then sits in its nearest center's cluster and each center is its members' mean.
    The first centers come from a fixed choice of up to ``START_POINTS`` distinct points, by
    hash; all rows move them from there.  Sums are decimals, which don't depend on the order of
    their parts, so reruns give equal centers however the rows are spread, and the centers
    must come to rest or return to an earlier place.  Clusters are numbered from 0 by
    ascending center cost.
    """
    cols = ["duration_hours", "cost_usd"]
    places = stored(points.groupBy(*cols).count(), "repair-points")
    if places.isEmpty():
        return points.select("repair_event_id", *cols, F.lit(None).cast("int").alias("cluster"))
    start = places.orderBy(F.xxhash64(*cols, F.lit(seed)), *cols).limit(START_POINTS)
    model = KMeans(k=k, seed=seed, weightCol="count").fit(
        VectorAssembler(inputCols=cols, outputCol="features").transform(start).coalesce(1))
    centers = [(float(hours), float(cost)) for hours, cost in model.clusterCenters()]
    seen = set()
    while tuple(centers) not in seen:
        seen.add(tuple(centers))
        sums = places.groupBy(nearest_center(centers).alias("cluster")).agg(
            F.sum("count").alias("rows"),
            *[F.sum((F.col(c) * F.col("count")).cast("decimal(28,6)")).alias(c) for c in cols])
        for r in sums.collect():
            centers[r.cluster] = (float(r.duration_hours) / r.rows, float(r.cost_usd) / r.rows)
    centers.sort(key=lambda c: (c[1], c[0]))
    return points.select("repair_event_id", *cols, nearest_center(centers).alias("cluster"))


def cluster_summary(clustered: DataFrame) -> DataFrame:
    return (clustered.groupBy("cluster")
            .agg(F.count(F.lit(1)).cast("bigint").alias("event_count"),
                 F.avg("duration_hours").alias("avg_duration_hrs"),
                 F.avg("cost_usd").alias("avg_cost_usd"),
                 F.min("duration_hours").alias("min_duration"),
                 F.max("duration_hours").alias("max_duration"))
            .orderBy("cluster"))


def cluster_outliers(clustered: DataFrame, z: float = 3.0) -> DataFrame:
    """Rows farther from their cluster's mean than mean + z sample deviations."""
    centers = clustered.groupBy("cluster").agg(F.avg("duration_hours").alias("_cd"),
                                               F.avg("cost_usd").alias("_cc"))
    d = clustered.join(centers, "cluster").withColumn(
        "distance", F.sqrt((F.col("duration_hours") - F.col("_cd")) ** 2
                           + (F.col("cost_usd") - F.col("_cc")) ** 2))
    stats = d.groupBy("cluster").agg(
        (F.avg("distance") + F.lit(z) * F.stddev_samp("distance")).alias("threshold"))
    return (d.join(stats, "cluster").filter(F.col("distance") > F.col("threshold"))
            .select("repair_event_id", "cluster", "distance", "threshold"))


COST_TERMS = ["labor_hours", "repair_duration_hours", "parts_lines"]


def repair_cost_training_rows(repairs_with_cost: DataFrame) -> DataFrame:
    return (repairs_with_cost
            .withColumn("parts_lines", F.coalesce(F.size("parts_used"), F.lit(0))
                        .cast("double"))
            .filter(F.col("repair_cost").isNotNull() & F.col("labor_hours").isNotNull()
                    & F.col("repair_duration_hours").isNotNull()))


def estimate_repair_cost(training: DataFrame):
    """Ordinary least squares of parts cost on labor hours, duration and part lines."""
    data = VectorAssembler(inputCols=COST_TERMS, outputCol="features").transform(training)
    model = LinearRegression(featuresCol="features", labelCol="repair_cost", regParam=0.0,
                             elasticNetParam=0.0, solver="normal", fitIntercept=True,
                             standardization=False).fit(data)
    return model


def regression_terms(model, training: DataFrame) -> DataFrame:
    spark = training.sparkSession
    rows = [("intercept", float(model.intercept))] + [
        (t, float(c)) for t, c in zip(COST_TERMS, model.coefficients.toArray().tolist())]
    n = training.count()
    return spark.createDataFrame(rows, "term string, coefficient double").withColumn(
        "training_rows", F.lit(n).cast("bigint"))


def _day_index(col):
    return F.datediff(col, F.lit("1970-01-01"))


def _while_recent(rows: DataFrame, happened: str, days: int, values: dict[str, str]) -> DataFrame:
    """Changes to running totals of ``values`` over what happened in the last ``days`` days.

    A row enters once both the day it happened on and the day of its event have passed, and
    leaves when it is more than ``days`` days old.
    """
    start = F.to_date(happened)
    known = F.greatest(start, F.to_date("event_timestamp"))
    changes = F.array(F.struct(known.alias("day"), F.lit(1).alias("sign")),
                      F.struct(F.date_add(start, days).alias("day"), F.lit(-1).alias("sign")))
    return (rows.filter(start.isNotNull() & (known < F.date_add(start, days)))
            .withColumn("change", F.explode(changes))
            .select("truck_id", F.col("change.day").alias("day"),
                    *[(F.col("change.sign") * F.expr(value)).cast("decimal(28,6)").alias(name)
                      for name, value in values.items()]))


def equipment_features(failures: DataFrame, repairs_with_cost: DataFrame) -> DataFrame:
    """Point-in-time features per truck and event day, from strictly earlier events.

    A failure or repair counts only if its event, too, lies before the day: a repair that goes on
    past midnight is not known until it ends.  Events are first reduced to one row per truck and
    day, so the ordered windows run over days of one truck, not over its raw events.
    """
    temperature = {"temp_sum": "engine_temp_f", "temp_n": "if(engine_temp_f is null, 0, 1)"}
    totals = [_while_recent(failures, "failure_timestamp", days,
                            {f"fails_{days}": "1", **{f"{k}_{days}": v
                                                      for k, v in temperature.items()}})
              for days in (7, 30)]
    totals.append(_while_recent(repairs_with_cost, "repair_start_timestamp", 30,
                                {"reps": "1", "cost": "repair_cost"}))
    ended = repairs_with_cost.filter(F.col("repair_end_timestamp").isNotNull()).select(
        "truck_id", F.greatest(F.to_date("repair_end_timestamp"), F.to_date("event_timestamp"))
        .alias("day"), F.to_date("repair_end_timestamp").alias("end_day"))
    events = failures.select("truck_id", "event_timestamp", "event_id", "truck_year").unionByName(
        repairs_with_cost.select("truck_id", "event_timestamp", "event_id", "truck_year"))
    seen = events.select("truck_id", F.to_date("event_timestamp").alias("day"),
                         F.lit(1).alias("anchor"),
                         F.struct("event_timestamp", "event_id", "truck_year").alias("last_event"))
    changes = seen
    for part in [*totals, ended]:
        changes = changes.unionByName(part, allowMissingColumns=True)
    sums = [c for part in totals for c in part.columns if c not in ("truck_id", "day")]
    daily = (changes.filter(F.col("truck_id").isNotNull() & F.col("day").isNotNull())
             .groupBy("truck_id", "day")
             .agg(F.max("anchor").alias("anchor"), *[F.sum(c).alias(c) for c in sums],
                  F.max("end_day").alias("end_day"), F.max("last_event").alias("last_event"))
             .withColumn("_d", _day_index(F.col("day"))))
    before = (Window.partitionBy("truck_id").orderBy("_d")
              .rangeBetween(Window.unboundedPreceding, -1))
    known = daily.select(
        "truck_id", "day", "anchor",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in sums],
        F.max("end_day").over(before).alias("end_day"),
        F.max("last_event").over(before)["truck_year"].alias("truck_year"))
    mean = lambda days: F.when(F.col(f"temp_n_{days}") > 0, F.col(f"temp_sum_{days}").cast("double")
                               / F.col(f"temp_n_{days}").cast("double"))
    return known.filter(F.col("anchor") == 1).select(
        "truck_id", F.col("day").alias("feature_date"),
        F.col("fails_7").cast("bigint").alias("failures_7d"),
        F.col("fails_30").cast("bigint").alias("failures_30d"),
        F.col("reps").cast("bigint").alias("repairs_30d"),
        mean(7).alias("avg_engine_temp_7d"), mean(30).alias("avg_engine_temp_30d"),
        F.col("cost").cast("double").alias("parts_cost_30d"),
        F.datediff("day", "end_day").cast("int").alias("days_since_last_repair"),
        (F.year("day") - F.col("truck_year")).cast("int").alias("truck_age_years"))


def failure_labels(features: DataFrame, failures: DataFrame, days: int = 7) -> DataFrame:
    """``will_fail`` = 1 when the truck fails in ``[d, d + days)``; unknowable rows left out."""
    f = (failures.filter(F.col("failure_timestamp").isNotNull() & F.col("truck_id").isNotNull())
         .groupBy("truck_id", F.to_date("failure_timestamp").alias("day"))
         .agg(F.count(F.lit(1)).alias("fails")))
    anchors = features.select("truck_id", F.col("feature_date").alias("day"),
                              F.lit(1).alias("anchor"), F.lit(0).cast("bigint").alias("fails"))
    u = (f.select("truck_id", "day", F.lit(0).alias("anchor"), "fails").unionByName(anchors)
         .groupBy("truck_id", "day").agg(F.max("anchor").alias("anchor"),
                                          F.sum("fails").alias("fails"))
         .withColumn("_d", _day_index(F.col("day"))))
    w = Window.partitionBy("truck_id").orderBy("_d").rangeBetween(0, days - 1)
    last = failures.agg(F.to_date(F.max("failure_timestamp")).alias("_last"))
    labelled = (u.withColumn("_ahead", F.sum("fails").over(w)).filter(F.col("anchor") == 1)
                .crossJoin(last)
                .filter(F.date_add(F.col("day"), days) <= F.col("_last")))
    return labelled.select("truck_id", F.col("day").alias("feature_date"),
                           (F.col("_ahead") > 0).cast("int").alias("will_fail"))


def cost_trends(features: DataFrame, repairs_with_cost: DataFrame,
                windows: tuple[int, ...] = (30, 90)) -> DataFrame:
    """For each truck and day of ``features``, the slope of daily repair costs in the days before.

    Days without repairs count as 0.  The slope of a line through all days of a window follows
    from two running sums, of cost and of cost times day, so no daily rows are needed.
    """
    start = "datediff(repair_start_timestamp, '1970-01-01')"
    changes = features.select("truck_id", F.col("feature_date").alias("day"), F.lit(1).alias("anchor"))
    for days in windows:
        changes = changes.unionByName(_while_recent(
            repairs_with_cost.filter("truck_id IS NOT NULL"), "repair_start_timestamp", days,
            {f"cost_{days}": "repair_cost", f"moment_{days}": f"repair_cost * {start}"}),
            allowMissingColumns=True)
    sums = [f"{name}_{days}" for days in windows for name in ("cost", "moment")]
    daily = changes.groupBy("truck_id", "day").agg(
        F.max("anchor").alias("anchor"), *[F.sum(c).alias(c) for c in sums]).withColumn(
        "_d", _day_index(F.col("day")))
    before = Window.partitionBy("truck_id").orderBy("_d").rangeBetween(Window.unboundedPreceding, -1)
    known = daily.select("truck_id", "day", "anchor", "_d", *[
        F.coalesce(F.sum(c).over(before), F.lit(0)).cast("double").alias(c) for c in sums])

    def slope(days: int) -> Column:
        middle = F.col("_d") - (days + 1) / 2
        return ((F.col(f"moment_{days}") - middle * F.col(f"cost_{days}"))
                / (days * (days * days - 1) / 12)).alias(f"cost_trend_{days}d")

    return known.filter("anchor = 1").select(
        "truck_id", F.col("day").alias("feature_date"), *map(slope, windows))
