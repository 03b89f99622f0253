"""JSON helpers: object detection and rescue of data the fixed schema cannot hold."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, functions as F
from pyspark.sql import types as T


def is_json_object(text: Column) -> Column:
    """True when the text is one well-formed JSON object and nothing else (repeated keys allowed).

    Parsers stop at the object's end, so it must also be the only element of an array and the only
    member of an object; no text after it fits both.
    """
    element = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    member = F.size(F.json_object_keys(F.concat(F.lit('{"x":'), text, F.lit("}"))))
    return F.coalesce(F.ltrim(text).startswith("{") & (element == 1) & (member == 1), F.lit(False))


def evaluated_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


ENTRIES = T.ArrayType(T.StructType([
    T.StructField("path", T.StringType()), T.StructField("value", T.VariantType())]))


def _lost(var: Column, typed: Column) -> Column:
    """Whether a value was sent but not read.  Most are read, so that is asked first."""
    return typed.isNull() & var.isNotNull() & ~F.is_variant_null(var)


def _member_entries(members: Column, typed: Column, schema: T.StructType, prefix: Column) -> Column:
    """What ``typed`` lost of an object's members: unknown ones, then the others as declared.

    Members and simple values are looked at one by one only where an object has something to rescue.
    """
    names, empty = [F.lit(n) for n in sorted(schema.names)], F.array().cast(ENTRIES)
    unknown = F.transform(
        F.map_entries(F.map_filter(members, lambda k, v: ~F.array_contains(F.array(*names), k))),
        lambda e: F.struct(F.concat(prefix, e["key"]).alias("path"), e["value"].alias("value")))
    parts = [F.when(F.map_keys(members) == F.array(*names), empty).otherwise(unknown)]
    for nested, fields in groupby(schema.fields, lambda f: isinstance(f.dataType, (T.StructType, T.ArrayType))):
        fields = list(fields)
        entries = [_entries_for(members[f.name], typed[f.name], f.dataType,
                                F.concat(prefix, F.lit(f.name))) for f in fields]
        if not nested:
            lost = reduce(or_, [_lost(members[f.name], typed[f.name]) for f in fields])
            entries = [F.when(lost, F.concat(*entries)).otherwise(empty)]
        parts += entries
    return F.concat(*parts)


def _entries_for(var: Column, typed: Column, dtype: T.DataType, path: Column) -> Column:
    """``array<struct<path, value variant>>`` of the parts of ``var`` that ``typed`` lost."""
    whole = F.array(F.struct(path.alias("path"), var.alias("value")))
    empty = F.array().cast(ENTRIES)

    def in_members(members: Column) -> Column:
        return F.when(members.isNull(), whole).otherwise(
            _member_entries(members, typed, dtype, F.concat(path, F.lit("."))))

    def in_items(items: Column) -> Column:
        return F.when(items.isNull(), whole).otherwise(F.flatten(F.transform(
            items, lambda x, i: _entries_for(x, typed[i], dtype.elementType,
                                             F.concat(path, F.lit("["), i.cast("string"), F.lit("]"))))))

    found = F.when(_lost(var, typed), whole).when(var.isNull() | F.is_variant_null(var), empty)
    if isinstance(dtype, T.StructType):
        return found.otherwise(evaluated_once(F.try_variant_get(var, "$", "map<string,variant>"), in_members))
    if isinstance(dtype, T.ArrayType):
        return found.otherwise(evaluated_once(F.try_variant_get(var, "$", "array<variant>"), in_items))
    return found.otherwise(empty)


def with_columns_once(df, **columns: Column):
    """Add columns evaluated exactly once per row.

    A one-element ``inline`` is a generator, which Catalyst does not inline
    into later expressions; without it an expensive expression referenced
    from many branches (such as a JSON parse) is re-evaluated per reference.
    """
    keep = [F.col(c) for c in df.columns]
    extra = [e.alias(n) for n, e in columns.items()]
    return df.select(F.inline(F.array(F.struct(*keep, *extra))))


def top_level_members(text: Column) -> Column:
    """``map<string, variant>`` of a JSON object's members; NULL if not an object."""
    return F.try_variant_get(F.try_parse_json(text), "$", "map<string,variant>")


def rescue_parts(text: Column, parsed: Column, schema: T.StructType, members: Column) -> Column:
    """``struct<whole boolean, entries array<struct<path, value variant>>>``.

    ``whole`` is true when the line is not a JSON object or cannot be read
    unambiguously (for example a repeated key); ``entries`` lists unknown
    fields and type mismatches by dotted path, with array positions as ``[i]``.
    ``members`` are the line's :func:`top_level_members`.
    """
    return F.struct(
        (members.isNull() & text.isNotNull()).alias("whole"),
        evaluated_once(members, lambda m: F.when(m.isNotNull(), _member_entries(
            m, parsed, schema, F.lit("")))).alias("entries"))


def rescued_data(text: Column, parts: Column) -> Column:
    """JSON object of ``path -> value`` for data the schema could not hold.

    The whole line when it could not be read as one object; NULL when nothing
    was lost.  Example: ``{"service.technicians[0].role":"Lead"}``.  ``parts``
    is a column of :func:`rescue_parts`; it is used several times.
    """
    nothing = F.lit(None).cast("string")
    return (F.when(text.isNull(), nothing)
            .when(parts["whole"], text)
            .when(F.coalesce(F.size(parts["entries"]), F.lit(0)) <= 0, nothing)
            .otherwise(F.to_json(F.map_from_entries(parts["entries"]))))
