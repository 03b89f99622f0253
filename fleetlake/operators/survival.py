"""How long trucks run before they fail again, counting those that have not failed since.

Each failure starts an interval that its truck's next failure ends.  The last interval of a truck
is cut off where the data end: it lasted at least so long.  Leaving such intervals out would
make trucks look worse than they are.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import AFTSurvivalRegression, AFTSurvivalRegressionModel
from pyspark.sql import DataFrame, Window, functions as F

from fleetlake.functions.ordered import next_min

HOUR = 3_600_000_000
TRAITS = {
    "truck_age": "year(failure_timestamp) - truck_year",
    "odometer": "truck_odometer_miles / 100000",
    "engine": "truck_engine_hours / 10000",
}


def failure_intervals(failures: DataFrame) -> DataFrame:
    """Failures with ``failed_again`` and ``length``, the microseconds to the next one or the end."""
    known = failures.filter("truck_id IS NOT NULL AND failure_timestamp IS NOT NULL")
    end = known.agg(F.max("failure_timestamp").alias("_end"))
    following = next_min(known, ["truck_id"], "failure_timestamp", ["event_id"],
                         "failure_timestamp", "_next")
    return following.join(F.broadcast(end)).withColumn("failed_again", F.col("_next").isNotNull()).withColumn(
        "length", F.unix_micros(F.coalesce("_next", "_end")) - F.unix_micros("failure_timestamp")
    ).drop("_next", "_end")


def failure_survival(failures: DataFrame) -> DataFrame:
    """Product-limit survival of trucks by model and whole days since their last failure."""
    lasting = failure_intervals(failures).select(
        F.concat("truck_make", F.lit(" "), "truck_model").alias("truck_model"),
        F.expr(f"cast(length div {24 * HOUR} as int)").alias("day"), "failed_again")
    daily = lasting.groupBy("truck_model", "day").agg(
        F.count("*").alias("ended"), F.count_if("failed_again").alias("failures"))
    by_day = Window.partitionBy("truck_model").orderBy("day")
    at_risk = F.sum("ended").over(by_day.rowsBetween(0, Window.unboundedFollowing))
    return (daily.withColumn("at_risk", at_risk).filter("failures > 0")
            .withColumn("survival", F.product(1 - F.col("failures") / F.col("at_risk")).over(
                by_day.rowsBetween(Window.unboundedPreceding, 0)))
            .select("truck_model", "day", "at_risk", "failures", "survival"))


def survival_rows(failures: DataFrame) -> DataFrame:
    """Intervals of known traits in ``hours``, with ``censor`` 1 where a failure ended them."""
    return (failure_intervals(failures).withColumns(
        {name: F.expr(value).cast("double") for name, value in TRAITS.items()})
        .select(*TRAITS, (F.col("length") / HOUR).alias("hours"),
                F.col("failed_again").cast("double").alias("censor"))
        .filter("hours > 0").dropna())


def fit_failure_times(rows: DataFrame) -> AFTSurvivalRegressionModel:
    """An accelerated failure time model: traits stretch or shrink a Weibull time to failure."""
    data = VectorAssembler(inputCols=list(TRAITS), outputCol="features").transform(rows)
    return AFTSurvivalRegression(labelCol="hours", censorCol="censor", maxIter=1000, tol=1e-12).fit(data)


def failure_time_drivers(rows: DataFrame, model: AFTSurvivalRegressionModel) -> DataFrame:
    """The model's terms, beside the number of intervals and the log-likelihood of ``rows``."""
    terms = {"intercept": model.intercept, **dict(zip(TRAITS, model.coefficients.toArray().tolist())),
             "scale": model.scale}
    expected = sum((F.col(c) * terms[c] for c in TRAITS), F.lit(terms["intercept"]))
    z = (F.log("hours") - expected) / terms["scale"]
    fit = rows.agg(
        F.count("*").alias("intervals"), F.sum("censor").cast("long").alias("failures"),
        F.sum(F.col("censor") * (z - F.log("hours") - F.log(F.lit(terms["scale"]))) - F.exp(z))
        .alias("log_likelihood"))
    named = rows.sparkSession.createDataFrame(
        [(t, float(c)) for t, c in terms.items()], "term string, coefficient double")
    return named.join(F.broadcast(fit))
