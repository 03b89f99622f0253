"""Schema exploration of landed JSON lines, without a fixed schema.

Each task reads its lines once and sums up what it finds at each path: the kinds of value, and
how many lines hold one.  Such summaries merge in any order, so only they are shuffled.  Paths
name fields at any depth, with ``[]`` for array elements.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: Paths that a task remembers before it passes them on, for lines whose keys are data.
MAX_PATHS = 100_000


def kind_of(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "bigint" if value == value // 1 else "double"
    return {dict: "object", list: "array"}.get(type(value), "string")


def not_json(constant: str):
    raise ValueError(f"{constant} is not JSON")


def kinds_by_path(text: str | None) -> set[tuple[str, str]]:
    """(path, kind) of every value in a line; nothing if the line isn't a single JSON object.

    Under a repeated key the last value counts.
    """
    try:
        root = json.loads(text or "", parse_constant=not_json)
    except (ValueError, RecursionError):
        return set()
    found, left = set(), [("", root)] if isinstance(root, dict) else []
    while left:
        path, value = left.pop()
        inside = ([(f"{path}.{key}", v) for key, v in value.items()] if isinstance(value, dict)
                  else [(f"{path}[]", v) for v in value])
        for below, v in inside:
            found.add((below[1:], kind_of(v)))
            if isinstance(v, (dict, list)):
                left.append((below, v))
    return found


def summarize_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``path``, the ``kinds`` seen there and the number of ``lines`` that fill it."""
    kinds, lines = defaultdict(set), defaultdict(int)

    def summary() -> pd.DataFrame:
        # Half a surrogate pair in a key has no UTF-8 form.
        return pd.DataFrame({"path": [p.encode("utf-8", "replace").decode() for p in kinds],
                             "kinds": [sorted(k) for k in kinds.values()],
                             "lines": [lines[p] for p in kinds]})

    for batch in batches:
        for text in batch["value"]:
            found = kinds_by_path(text)
            for path, kind in found:
                kinds[path].add(kind)
            for path in {p for p, kind in found if kind not in ("null", "object", "array")}:
                lines[path] += 1
            if len(kinds) > MAX_PATHS:
                yield summary()
                kinds.clear()
                lines.clear()
    if kinds:
        yield summary()


def explore_event_schema(lines: DataFrame) -> DataFrame:
    """Every leaf field path with its inferred type and the lines that fill it."""
    paths = (lines.select("value")
             .mapInPandas(summarize_paths, "path string, kinds array<string>, lines long")
             .groupBy("path").agg(F.array_distinct(F.flatten(F.collect_set("kinds"))).alias("kinds"),
                                  F.sum("lines").alias("non_null_lines")))
    scalars = F.array_except("kinds", F.array(*map(F.lit, ["null", "object", "array"])))
    container = F.arrays_overlap("kinds", F.array(F.lit("object"), F.lit("array")))
    numbers = F.size(F.array_except(scalars, F.array(F.lit("bigint"), F.lit("double")))) == 0
    inferred = (F.when(container | (F.size(scalars) == 0), "string")
                .when(F.size(scalars) == 1, scalars[0])
                .when(numbers, "double").otherwise("string"))
    return paths.filter(~container | (F.size(scalars) > 0)).select(
        F.col("path").alias("field_path"), inferred.alias("inferred_type"), "non_null_lines")
