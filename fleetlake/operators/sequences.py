"""Failure codes that follow one another on many trucks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from fleetlake.sources.tables import stored

DAY = 86_400_000_000


def failure_sequences(failures: DataFrame, days: int = 7, share: float = 0.05,
                      least: int = 3) -> DataFrame:
    """Patterns of codes, each at most ``days`` after the one before, and the trucks that follow them.

    Listed are patterns of at least ``share`` of all trucks and ``least`` trucks.  Patterns grow by one code
    at a time, if all their parts are listed, since no pattern has more trucks than a part of it.  Of a
    listed pattern, the instants at which it can end on a truck are kept.  A later failure only meets the
    last end before it, by truck and day, so a truck with very many failures is shared out.
    """
    span = days * DAY
    known = failures.filter("truck_id IS NOT NULL AND failure_timestamp IS NOT NULL "
                            "AND failure_code IS NOT NULL")
    seen = stored(known.select("truck_id", F.col("failure_code").alias("code"),
                               F.unix_micros("failure_timestamp").alias("at")).distinct(), "failure-codes")
    trucks = seen.select("truck_id").distinct().count()
    enough = max(least, share * trucks)
    later = seen.select("truck_id", "code", F.col("at").alias("next"), F.expr(f"at div {DAY}").alias("day"))

    def listed_among(longer: DataFrame, followed: DataFrame) -> DataFrame:
        """Patterns of ``longer``, made of pattern ``id`` and ``code``, that enough trucks follow."""
        counts = followed.select("truck_id", "id", "code").distinct().groupBy("id", "code").agg(
            F.count("*").alias("trucks")).filter(F.col("trucks") >= enough)
        return stored(counts.join(longer, ["id", "code"]).select(
            F.monotonically_increasing_id().alias("longer"), "id", "code", "pattern", "trucks", "before"),
            "patterns")

    steps = seen.select("truck_id", F.lit(0).cast("long").alias("id"), "code", F.col("at").alias("next"))
    codes = steps.select("id", "code", F.array("code").alias("pattern"),
                         F.lit(None).cast("long").alias("before")).distinct()
    listed = listed_among(codes, steps)
    found = [listed]
    while not listed.isEmpty():
        ends = stored(steps.join(listed.select("id", "code", "longer"), ["id", "code"]).select(
            "truck_id", F.col("longer").alias("id"), F.col("next").alias("at")), "pattern-ends")
        parts = listed.select(F.expr("slice(pattern, 1, size(pattern) - 1)").alias("part"),
                              F.element_at("pattern", -1).alias("code"))
        longer = stored(listed.drop("id", "code").withColumn(
            "part", F.expr("slice(pattern, 2, size(pattern))")).join(parts, "part").select(
            F.col("longer").alias("id"), "code", F.concat("pattern", F.array("code")).alias("pattern"),
            F.col("trucks").alias("before")), "longer-patterns")
        following = F.lead("at").over(Window.partitionBy("truck_id", "id").orderBy("at"))
        steps = (ends.withColumn("until", F.least(following, F.col("at") + span))
                 .withColumn("day", F.explode(F.sequence(F.expr(f"at div {DAY}"), F.expr(f"until div {DAY}"))))
                 .join(later, ["truck_id", "day"])
                 .filter((F.col("next") > F.col("at")) & (F.col("next") <= F.col("until")))
                 .select("truck_id", "id", "code", "next"))
        listed = listed_among(longer, steps.join(longer.select("id", "code"), ["id", "code"]))
        found.append(listed)
    patterns = found[0]
    for longer in found[1:]:
        patterns = patterns.union(longer)
    return patterns.select("pattern", "trucks", (F.col("trucks") / max(trucks, 1)).alias("support"),
                           (F.col("trucks") / F.col("before")).alias("confidence"))
