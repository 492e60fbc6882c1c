"""Uploaded JSON array files: strict parsing into one record per element.

A file body must be one strict JSON value (double-quoted strings only,
nothing but white space around it) that is an array of flat objects. Spark's
JSON readers are lenient about trailing content and re-render numbers, so the
per-body check uses the standard library parser in a Python helper; it
returns, for each body, its problem (if any) and the requested keys of each
element as text: strings as their content, numbers as their JSON text, null
or a missing key as NULL. The helper gets the bodies by the hundred: an Arrow
batch would hold thousands of parsed files at once. Exploding, converting and
loading the elements happens in Spark.

Problems: ``not_json`` (not one valid JSON value), ``not_array`` (valid JSON
that is not an array), ``non_object_element`` (an array holding a
non-object). ``[]`` is well formed and has no elements.
"""

from __future__ import annotations

import json
import re
import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's helpers with the tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The element keys a load reads, in the order they are returned.
ELEMENT_KEYS = ("id", "name", "birthday", "sex", "room")

ELEMENT = T.StructType(
    [T.StructField("is_object", T.BooleanType())] + [T.StructField(k, T.StringType()) for k in ELEMENT_KEYS]
)
PARSED = T.StructType(
    [
        T.StructField("problem", T.StringType()),
        T.StructField("elements", T.ArrayType(ELEMENT)),
    ]
)


# Half of a surrogate pair, which JSON can escape but no text can hold.
LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _reject_constant(name: str):
    raise ValueError(f"not strict JSON: {name}")


def _as_text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, str):  # numbers arrive here as their source text too
        return LONE_SURROGATE.sub("\ufffd", value)
    if isinstance(value, bool):
        return "true" if value else "false"
    return LONE_SURROGATE.sub("\ufffd", json.dumps(value, ensure_ascii=False, separators=(",", ":")))


def parse_array(body: str | None) -> tuple[str | None, list | None]:
    """(problem, elements) of one body."""
    if body is None:
        return "not_json", None
    try:
        value = json.loads(body, parse_int=str, parse_float=str, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "not_json", None
    if not isinstance(value, list):
        return "not_array", None
    elements = []
    problem = None
    for item in value:
        if isinstance(item, dict):
            elements.append((True, *[_as_text(item.get(k)) for k in ELEMENT_KEYS]))
        else:
            problem = "non_object_element"
            elements.append((False, *([None] * len(ELEMENT_KEYS))))
    return problem, elements


_parse_body = F.udf(parse_array, PARSED, useArrow=False)


def parse_bodies(body: Column) -> Column:
    """Struct ``(problem, elements)`` for each file body."""
    return _parse_body(body)


def parsed_files(files: DataFrame) -> DataFrame:
    """Upload files with their parse result: ``file_id, kind, upload_run, problem, elements``."""
    return files.select("file_id", "kind", "upload_run", parse_bodies(F.col("body")).alias("parsed")).select(
        "file_id", "kind", "upload_run", "parsed.problem", "parsed.elements"
    )


def elements(parsed: DataFrame) -> DataFrame:
    """One row per element of every parsed array: ``file_id, kind, upload_run, pos, is_object, <keys>``."""
    exploded = parsed.where(F.col("elements").isNotNull()).select(
        "file_id", "kind", "upload_run", F.posexplode("elements").alias("pos", "el")
    )
    return exploded.select(
        "file_id", "kind", "upload_run", F.col("pos").cast("int").alias("pos"), "el.is_object", *[f"el.{k}" for k in ELEMENT_KEYS]
    )


def json_array_scan(files: DataFrame) -> DataFrame:
    """Elements of every well-formed upload (a strict array of objects), every field as text."""
    parsed = parsed_files(files)
    ok = parsed.where(F.col("problem").isNull())
    return elements(ok).select("file_id", "kind", "pos", *ELEMENT_KEYS)


def malformed_files(files: DataFrame) -> DataFrame:
    """Uploads that are not one strict JSON array of objects, with the way each fails."""
    return parsed_files(files).where(F.col("problem").isNotNull()).select("file_id", "upload_run", "kind", "problem")
