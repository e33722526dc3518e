"""Linking tool calls with their results for chat training data.

Calls and results meet in a join by conversation and identifier. A call whose
arguments hold ``{"$result": "<call id>"}`` uses another call's result, which
puts calls into a topological order: ``step`` 0 uses none, and each further
step only uses earlier ones. Arguments are validated against the tools'
schemas, and every call is serialised with its result as canonical JSON: keys
in order, no white space.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.operators.lineage import checkpointed

#: What ``schema_of_variant`` calls values of each type that a schema may name.
_KINDS = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DECIMAL.*|DOUBLE|FLOAT",
    "boolean": "BOOLEAN",
    "array": "ARRAY.*",
    "object": "OBJECT.*",
}
_USES = r'"\$result"\s*:\s*"([^"]+)"'


def argument_errors(name: Column, arguments: Column, schemas: Mapping[str, Mapping[str, str]]) -> Column:
    """What is wrong with the JSON text ``arguments`` of a call to tool ``name``: an array of messages.

    ``schemas`` gives each tool's parameters and their types; a type that ends
    in ``?`` marks an optional one. A reference to another call's result fits
    any type.
    """
    value = F.try_parse_json(arguments)
    checks = F.when(name.isNull(), F.array(F.lit("no tool is named")))
    for tool, parameters in schemas.items():
        errors = []
        for parameter, kind in parameters.items():
            kept = F.try_variant_get(value, F.lit(f"$['{parameter}']"), "variant")
            found = F.schema_of_variant(kept)
            fits = found.rlike(f"^({_KINDS[kind.rstrip('?')]})$") | found.startswith("OBJECT<`$result`")
            fits = fits | found.startswith("OBJECT<$result")
            missing = F.lit(None) if kind.endswith("?") else F.lit(f"{parameter} is missing")
            absent = kept.isNull() | (found == "VOID")
            errors.append(F.when(absent, missing).when(~fits, F.lit(f"{parameter} is not of type {kind.rstrip('?')}")))
        unknown = F.array_except(F.json_object_keys(arguments), F.array(*[F.lit(p) for p in parameters]))
        errors = F.array_compact(F.array(*errors).cast("array<string>"))
        unknown = F.transform(F.coalesce(unknown, F.array().cast("array<string>")), lambda k: F.concat(k, F.lit(" is unknown")))
        checks = checks.when(name == tool, F.concat(errors, unknown))
    checks = checks.otherwise(F.array(F.concat(F.lit("there is no tool "), name)))
    is_object = F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))
    return F.when(is_object, checks).otherwise(F.array(F.lit("arguments are not a JSON object")))


def _chains(singles: DataFrame) -> DataFrame:
    """Follow calls that use one other call to the first that does not: ``conversation, call_id, to, far``.

    ``singles`` has a row with ``to``, the used call, for each such call. Every
    round doubles the distance ``far`` covered, so a chain of a thousand calls
    takes ten. Chains that never end, because they run in a circle, are left out.
    """
    chains = checkpointed(singles.withColumns({"far": F.lit(1).cast("long"), "done": F.lit(False)}))
    longest, covered = chains.count(), 1
    while covered <= 2 * longest and not chains.where("not done").isEmpty():
        onward = chains.select("conversation", F.col("call_id").alias("to"), F.col("to").alias("next"), F.col("far").alias("more"))
        chains = checkpointed(
            chains.join(onward, ["conversation", "to"], "left").select(
                "conversation",
                "call_id",
                F.coalesce("next", "to").alias("to"),
                (F.col("far") + F.coalesce("more", F.lit(0))).alias("far"),
                F.col("next").isNull().alias("done"),
            )
        )
        covered *= 2
    return chains.where("done").drop("done")


def call_steps(calls: DataFrame) -> DataFrame:
    """``conversation, call_id, step`` for calls given with ``uses``, an array of the calls they use.

    Calls that are not there do not hold others up. A call that uses itself,
    directly or through others, never gets a step and is left out, as are
    calls that use it. Chains of calls that each use one other are followed as
    a whole; only calls that bring several results together take a round each
    time one builds on another.
    """
    key = ["conversation", "call_id"]
    ids = calls.select(*key)
    uses = calls.select("conversation", F.col("call_id").alias("user"), F.explode("uses").alias("call_id")).distinct()
    uses = uses.join(ids, key, "left_semi").select("conversation", F.col("user").alias("call_id"), F.col("call_id").alias("to"))
    degrees = uses.groupBy(*key).agg(F.count("*").alias("n"), F.min("to").alias("to"))
    degrees = checkpointed(degrees)
    singles = degrees.where("n = 1").select(*key, "to")
    chains = checkpointed(_chains(singles))

    # What calls with several uses wait for: the end of each chain, and how far it is.
    through = chains.select("conversation", F.col("call_id").alias("to"), F.col("to").alias("end"), "far")
    circular = singles.join(chains, key, "left_anti").select("conversation", F.col("call_id").alias("to"), F.lit(True).alias("lost"))
    waiting = checkpointed(
        uses.join(degrees.where("n > 1").select(*key), key, "left_semi")
        .join(through, ["conversation", "to"], "left")
        .join(circular, ["conversation", "to"], "left")
        .select(
            *key,
            F.when(F.col("lost").isNull(), F.coalesce("end", "to")).alias("end"),
            (F.coalesce("far", F.lit(0)) + 1).alias("far"),
        )
    )
    steps = checkpointed(ids.join(degrees, key, "left_anti").withColumn("step", F.lit(0).cast("long")))
    while not waiting.isEmpty():
        known = steps.select("conversation", F.col("call_id").alias("end"), "step")
        reached = waiting.join(known, ["conversation", "end"], "left").groupBy(*key)
        ready = checkpointed(
            reached.agg(F.max(F.col("step") + F.col("far")).alias("step"), F.count_if(F.col("step").isNull()).alias("open"))
            .where("open = 0").select(*key, "step")
        )
        if ready.isEmpty():
            break
        steps = checkpointed(steps.unionByName(ready))
        waiting = checkpointed(waiting.join(ready, key, "left_anti"))
    ends = steps.select("conversation", F.col("call_id").alias("to"), "step")
    chained = chains.join(ends, ["conversation", "to"]).select(*key, (F.col("step") + F.col("far")).alias("step"))
    return steps.unionByName(chained)


def linked_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """One row per call, and one per result without a call, with its ``state`` and canonical ``json``.

    ``calls`` has ``conversation, call_id, turn, name, arguments`` and
    ``results`` has ``conversation, call_id, turn, content``. Of rows that
    share a conversation and an identifier the earliest counts, the least one
    of equals. Rows without either are left out. ``state`` is the first that
    holds of ``no call``, ``circular`` (uses its own result; has no ``step``),
    ``invalid`` (see ``errors``), ``no result``, ``early`` (the result stands
    before the call) and ``linked``. A null content is an empty result.
    """
    key = ["conversation", "call_id"]

    def first(rows: DataFrame, *columns: str) -> DataFrame:
        row = F.min(F.struct("turn", *columns)).alias("row")
        return rows.dropna(subset=key).groupBy(*key).agg(row).select(*key, "row.*")

    calls = first(calls, "name", "arguments").withColumn(
        "uses", F.coalesce(F.regexp_extract_all("arguments", F.lit(_USES)), F.array().cast("array<string>"))
    )
    calls = checkpointed(calls.withColumn("errors", argument_errors(F.col("name"), F.col("arguments"), schemas)))
    results = first(results, "content").withColumnRenamed("turn", "result_turn").withColumn("answered", F.lit(True))
    linked = calls.join(call_steps(calls), key, "left").join(results, key, "full")
    state = (
        F.when(F.col("uses").isNull(), "no call")
        .when(F.col("step").isNull(), "circular")
        .when(F.size("errors") > 0, "invalid")
        .when(F.col("answered").isNull(), "no result")
        .when(F.col("result_turn") < F.col("turn"), "early")
        .otherwise("linked")
    )
    record = F.struct(
        F.try_parse_json("arguments").alias("arguments"),
        F.col("call_id").alias("id"),
        F.col("name"),
        F.when(F.col("answered"), F.coalesce("content", F.lit(""))).alias("result"),
        F.col("step"),
    )
    return linked.select(*key, "step", "turn", "name", state.alias("state"), "errors", F.to_json(record).alias("json"))
