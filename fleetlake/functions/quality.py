"""Named data quality rules: drop, warn, count and quarantine.

A rule is a name, a SQL predicate and an action.  A row passes a rule only
when the predicate is TRUE; NULL counts as a violation.  Every rule of a
dataset is evaluated on the same rows, before that dataset's drops.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    action: str  # "drop" or "warn"

    def passes(self) -> Column:
        return F.coalesce(F.expr(self.predicate), F.lit(False))


# Rules guarding the deduplicated events.
CLEAN_RULES = [
    Rule("valid_event_id", "event_id IS NOT NULL", "drop"),
    Rule("valid_event_type", "event_type IS NOT NULL", "drop"),
    Rule("valid_event_timestamp", "event_timestamp IS NOT NULL", "drop"),
    Rule("valid_truck_id", "truck_id IS NOT NULL", "drop"),
    Rule("failure_has_data", "event_type != 'FAILURE' OR failure IS NOT NULL", "warn"),
    Rule("repair_has_data", "event_type != 'REPAIR' OR repair IS NOT NULL", "warn"),
]
# Rules guarding the failure split.
FAILURE_RULES = [
    Rule("has_failure_details", "failure_id IS NOT NULL", "drop"),
    Rule("has_failure_type", "failure_type IS NOT NULL", "warn"),
    Rule("has_severity", "severity IS NOT NULL", "warn"),
]
# Rules guarding the repair split.
REPAIR_RULES = [
    Rule("has_repair_details", "repair_id IS NOT NULL", "drop"),
    Rule("has_addresses_failure_id", "addresses_failure_id IS NOT NULL", "warn"),
    Rule("has_repair_timestamps",
         "repair_start_timestamp IS NOT NULL AND repair_end_timestamp IS NOT NULL", "warn"),
    Rule("valid_repair_time_order", "repair_end_timestamp >= repair_start_timestamp", "warn"),
]
# Rules guarding derived downtime per failure.
DOWNTIME_RULES = [
    Rule("valid_total_downtime", "total_downtime_hours >= 0 OR total_downtime_hours IS NULL",
         "warn"),
    Rule("valid_repair_duration",
         "repair_duration_hours >= 0 OR repair_duration_hours IS NULL", "warn"),
    Rule("valid_diagnostic_wait",
         "diagnostic_wait_hours >= 0 OR diagnostic_wait_hours IS NULL", "warn"),
]


def drop_rules(rules: list[Rule]) -> list[Rule]:
    return [r for r in rules if r.action == "drop"]


def expect_or_drop(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Keep the rows that pass every drop rule in ``rules``."""
    kept = [r.passes() for r in drop_rules(rules)]
    if not kept:
        return df
    cond = kept[0]
    for c in kept[1:]:
        cond = cond & c
    return df.filter(cond)


def violation_counts(df: DataFrame, rules: list[Rule], dataset: str) -> DataFrame:
    """One row per rule: dataset, rule, action, rows_checked, violations.

    A single aggregation pass (partial counts per task, one tiny final merge).
    """
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(~r.passes()).alias(f"_v{i}") for i, r in enumerate(rules)]
    counted = df.agg(*aggs)
    stack = ", ".join(f"'{r.name}', '{r.action}', _v{i}" for i, r in enumerate(rules))
    return counted.selectExpr(
        f"'{dataset}' AS dataset",
        f"stack({len(rules)}, {stack}) AS (rule, action, violations)",
        "_rows AS rows_checked",
    ).select("dataset", "rule", "action", F.col("rows_checked").cast("bigint"),
             F.col("violations").cast("bigint"))


def broken_rules(rules: list[Rule]) -> Column:
    """Sorted names of the drop rules a row breaks (empty array when none)."""
    names = sorted(r.name for r in drop_rules(rules))
    by_name = {r.name: r for r in rules}
    return F.array_compact(F.array(*[
        F.when(~by_name[n].passes(), F.lit(n)) for n in names]))


def quarantine(df: DataFrame, rules: list[Rule], stage: str) -> DataFrame:
    """Rows that the drop rules remove, with ``stage`` and ``broken_rules``."""
    return (df.withColumn("broken_rules", broken_rules(rules))
              .filter(F.size("broken_rules") > 0)
              .withColumn("stage", F.lit(stage)))
