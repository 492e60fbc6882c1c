"""Links tool calls in conversations to their results and writes canonical chats.

Built-in column functions only. Calls and results are joined by their
identifier, ordered so that a call follows the calls whose results it uses,
checked against the tools' schemas, and written as JSON with sorted keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.session import materialize


def link_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """``calls`` with the ``result`` of the same conversation and ``call_id``, null if it never came.

    Of several results for a call the first counts, by turn and then by text.
    """
    key = F.col("call_id").isNotNull() & F.col("conv_id").isNotNull()
    first = results.where(key).groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "result")).alias("_first"))
    joined = calls.join(first, ["conv_id", "call_id"], "left")
    return joined.select(*calls.columns, F.col("_first.result").alias("result"), F.col("_first.turn").alias("result_turn"))


def topological_level(calls: DataFrame) -> DataFrame:
    """``calls`` with ``level``: 0 for a call that needs no other, else one more than the highest it needs.

    ``needs`` lists the identifiers of calls in the same conversation. One
    round settles all calls whose needs are settled, so there are as many
    rounds as the longest chain has calls. A call in a cycle, or after one,
    has no level. Needs that name no call are ignored.
    """
    names = calls.select("conv_id", "call_id").distinct()
    needs = calls.select("conv_id", "call_id", F.explode("needs").alias("need")).distinct()
    known = names.withColumnRenamed("call_id", "need")
    edges = materialize(needs.join(known, ["conv_id", "need"]), "call-needs")
    blocked = edges.select("conv_id", "call_id").distinct()
    settled = names.join(blocked, ["conv_id", "call_id"], "left_anti").withColumn("level", F.lit(0))
    settled = materialize(settled, "call-levels")
    level = 0
    while True:
        done = settled.select("conv_id", F.col("call_id").alias("need"), F.lit(True).alias("done"))
        waiting = edges.join(settled.select("conv_id", "call_id"), ["conv_id", "call_id"], "left_anti")
        ready = waiting.join(done, ["conv_id", "need"], "left").groupBy("conv_id", "call_id")
        ready = ready.agg(F.bool_and(F.coalesce("done", F.lit(False))).alias("ready")).where("ready")
        level += 1
        ready = materialize(ready.select("conv_id", "call_id", F.lit(level).alias("level")), "call-levels")
        if ready.isEmpty():
            return calls.join(settled, ["conv_id", "call_id"], "left").select(*calls.columns, "level")
        settled = settled.unionByName(ready)


def value_kind(value: Column) -> Column:
    """The JSON kind of a variant value."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "STRING", "string")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "BIGINT", "integer")
        .when(kind == "VOID", "null")
        .otherwise("number")
    )


def check_arguments(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """``calls`` with ``parsed``, the arguments read as JSON, and ``errors``, what the tool's schema objects to.

    ``tools(tool, parameters, required)`` gives each tool's parameters as a map
    from name to kind (string, integer, number, boolean, object, array) and the
    names it needs. Errors are ``unknown_tool``, ``not_an_object``, and
    ``missing:``, ``unknown:`` or ``kind:`` with a name, in ascending order.
    """
    tools = tools.select("tool", "parameters", F.coalesce("required", F.array().cast("array<string>")).alias("required"))
    read = calls.join(tools.dropDuplicates(["tool"]), "tool", "left").withColumn("parsed", F.try_parse_json("arguments"))
    kinds = F.transform_values(F.try_variant_get("parsed", "$", "map<string, variant>"), lambda _, value: value_kind(value))
    read = read.withColumn("_kinds", kinds)
    given, allowed = F.map_keys("_kinds"), F.map_keys("parameters")

    def wrong(name: Column) -> Column:
        wanted, found = F.element_at("parameters", name), F.element_at("_kinds", name)
        return (wanted != found) & ~((wanted == "number") & (found == "integer"))

    def told(kind: str, names: Column) -> Column:
        return F.transform(names, lambda name: F.concat(F.lit(f"{kind}:"), name))

    errors = F.concat(
        told("missing", F.array_except("required", given)),
        told("unknown", F.array_except(given, allowed)),
        told("kind", F.filter(F.array_intersect(given, allowed), wrong)),
    )
    errors = (
        F.when(F.col("parameters").isNull(), F.array(F.lit("unknown_tool")))
        .when(F.col("_kinds").isNull(), F.array(F.lit("not_an_object")))
        .otherwise(F.array_sort(errors))
    )
    return read.select(*calls.columns, "parsed", errors.alias("errors"))


def format_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One canonical JSON line for every tool call.

    ``calls(conv_id, turn, call_id, tool, arguments, needs)`` and
    ``results(conv_id, turn, call_id, result)`` may hold nulls and repeated
    rows; a repeated call (same conversation and identifier) counts once, its
    first turn. Calls without conversation or identifier, and results without a
    call, are left out; ``format_chats`` has them too.
    Columns: ``conv_id``, ``turn``, ``call_id``, ``level`` (a call comes after all
    calls of lower level in its conversation; null in a cycle), ``valid``,
    ``errors`` and ``line``, a JSON object with ascending names and no spaces,
    whose arguments are written alike, or as text under ``raw`` if they
    are no JSON. Nulls are left out.
    """
    call = F.struct("turn", "tool", "arguments", F.coalesce("needs", F.array().cast("array<string>")).alias("needs"))
    rows = calls.where("conv_id is not null and call_id is not null").groupBy("conv_id", "call_id")
    rows = materialize(rows.agg(F.min(call).alias("call")).select("conv_id", "call_id", "call.*"), "tool-calls")
    placed = topological_level(check_arguments(link_results(rows, results), tools))
    fields = [
        F.col("parsed").alias("arguments"),
        "errors",
        F.col("call_id").alias("id"),
        F.when(F.col("parsed").isNull(), F.col("arguments")).alias("raw"),
        "result",
        "tool",
    ]
    line = F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
    return placed.select("conv_id", "turn", "call_id", "level", (F.size("errors") == 0).alias("valid"), "errors", line.alias("line"))


def format_chats(messages: DataFrame, calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Whole conversations: the lines of ``format_calls``, and one for everything else that was said.

    ``messages(conv_id, turn, role, text)`` are turns that neither call a tool
    nor answer a call. Calls and results that cannot be linked keep a line of
    their own, with one of the errors ``no_id`` (a call without conversation or
    identifier), ``no_call`` (a result without a call), ``repeated_call`` and
    ``repeated_result`` (another one than the first for the same identifier).
    Equal calls, and equal results, count once.
    """
    calls = calls.withColumn("needs", F.coalesce("needs", F.array().cast("array<string>")))
    names = calls.where("conv_id is not null and call_id is not null").select("conv_id", "call_id", F.lit(True).alias("_called"))
    raw = F.col("arguments").alias("raw")
    spare_calls = not_first(calls, ["turn", "tool", "arguments", "needs"]).withColumn(
        "errors", F.array(F.when(F.col("_first").isNull(), "no_id").otherwise("repeated_call"))
    )
    spare_results = not_first(results, ["turn", "result"], names.distinct()).withColumn(
        "errors", F.array(F.when(F.col("_called").isNull(), "no_call").otherwise("repeated_result"))
    )
    said = messages.withColumn("call_id", F.lit(None).cast("string")).withColumn("errors", F.array().cast("array<string>"))

    def lines(rows: DataFrame, *fields: Column | str) -> DataFrame:
        line = F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}).alias("line")
        level = F.lit(None).cast("int").alias("level")
        return rows.select("conv_id", "turn", "call_id", level, (F.size("errors") == 0).alias("valid"), "errors", line)

    name = F.col("call_id").alias("id")
    return (
        format_calls(calls, results, tools)
        .unionByName(lines(spare_calls, "errors", name, raw, "tool"))
        .unionByName(lines(spare_results, "errors", name, "result"))
        .unionByName(lines(said, "role", "text"))
    )


def not_first(rows: DataFrame, fields: list[str], names: DataFrame | None = None) -> DataFrame:
    """Different rows that are not the first of their identifier, or, with ``names``, not of a name in there."""
    key = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    first = rows.where(key).groupBy("conv_id", "call_id").agg(F.min(F.struct(*fields)).alias("_first"))
    joined = rows.select("conv_id", "call_id", *fields).distinct().join(first, ["conv_id", "call_id"], "left")
    spare = ~F.struct(*fields).eqNullSafe(F.col("_first"))
    if names is not None:
        joined = joined.join(names, ["conv_id", "call_id"], "left")
        spare = spare | F.col("_called").isNull()
    return joined.where(spare)
