"""Chats with tool calls: results linked to calls, put in order, checked and written as canonical JSON.

Only DataFrame functions are used.  A conversation is never gathered in one
place: each message gets the key that sorts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored

#: JSON types as the variant functions name them.
JSON_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN",
              "object": "OBJECT.*", "array": "ARRAY.*"}


def _chains(calls: DataFrame) -> DataFrame:
    """How deep each call stands in its chain, and the latest turn among what it waits for.

    Returns ``conv_id, call_id, depth, ready, cyclic``.  ``calls`` has ``after``, the
    call whose result is used, and ``done``, the turn by which a call and its result
    are known.  Every round doubles the stretch that is followed, so long chains
    take few rounds.  What still waits when all calls could have been passed is a cycle.
    """
    known = calls.select("conv_id", F.col("call_id").alias("up"))
    links = calls.select("conv_id", "call_id", F.col("after").alias("up"), "done").join(
        known.withColumn("there", F.lit(True)), ["conv_id", "up"], "left")
    now = stored(links.select("conv_id", "call_id", F.when(F.col("there"), F.col("up")).alias("up"),
                              F.when(F.col("there"), 1).otherwise(0).alias("depth"), F.col("done").alias("latest")), "chains")
    reach, n = 1, now.count()
    while reach <= n and not now.where("up is not null").isEmpty():
        above = now.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"),
                           F.col("depth").alias("more"), F.col("latest").alias("later"))
        now = stored(now.join(above, ["conv_id", "up"], "left").select(
            "conv_id", "call_id", F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.greatest("latest", "later").alias("latest")), "chains")
        reach *= 2
    return now.select("conv_id", "call_id", "depth", "latest", F.col("up").isNotNull().alias("cyclic"))


def _faults(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """``calls`` with ``faults``: what is wrong with the arguments by the tool's schema."""
    kind = F.lit(None).cast("string")
    for name, pattern in JSON_TYPES.items():
        kind = F.when(F.col("type") == name, pattern).otherwise(kind)
    schema = tools.groupBy("tool").agg(F.sort_array(F.collect_set(F.struct(
        "parameter", F.coalesce("required", F.lit(False)).alias("required"), kind.alias("kind")))).alias("wanted"))
    rows = calls.join(schema, "tool", "left").withColumn("given", F.when(
        F.schema_of_variant("arguments").startswith("OBJECT"), F.col("arguments").cast("map<string,variant>")))
    given = F.transform(F.map_entries("given"), lambda x: F.struct(
        x["key"].alias("name"), F.schema_of_variant(x["value"]).alias("kind")))
    rows = rows.withColumn("given", given)
    wanted, names = F.col("wanted"), F.transform("given", lambda x: x["name"])
    missing = F.filter(wanted, lambda w: w["required"] & ~F.array_contains(names, w["parameter"]))
    unknown = F.filter(names, lambda n: ~F.exists(wanted, lambda w: w["parameter"] == n))
    wrong = F.filter("given", lambda g: F.exists(wanted, lambda w: (w["parameter"] == g["name"]) & ~F.rlike(
        g["kind"], F.concat(F.lit("^("), w["kind"], F.lit(")$")))))
    told = F.concat(F.transform(missing, lambda w: F.concat(F.lit("missing "), w["parameter"])),
                    F.transform(unknown, lambda n: F.concat(F.lit("unknown "), n)),
                    F.transform(wrong, lambda g: F.concat(F.lit("wrong type of "), g["name"])))
    return rows.withColumn("faults", F.when(F.col("wanted").isNull(), F.array(F.lit("unknown tool"))).when(
        F.col("given").isNull(), F.array(F.lit("arguments are not a JSON object"))).otherwise(told)).drop("wanted", "given")


def formatted(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One canonical JSON line per message, in an order where results follow their calls.

    ``messages`` has ``conv_id, turn, role, text`` and, for calls (role ``call``),
    ``call_id, tool, arguments`` (JSON text) and ``after`` (the call whose result it
    uses, or null); for results (role ``result``), ``call_id``.  ``tools`` has ``tool,
    parameter, type, required``, one row per parameter.

    Returns ``conv_id, turn, place, status, faults, json``.  Sorting a conversation by
    ``place`` puts a call after what it waits for and a result after its call.
    ``status`` is ``ok``, ``no call`` (a result without one), ``no result``,
    ``invalid`` (see ``faults``), ``repeated`` (an id already used by an earlier call
    of the conversation), or ``cyclic``.  A call or result without an id has no
    partner.  JSON keys are sorted and nulls left out.  No row is dropped.
    """
    rows = stored(messages.select(
        "conv_id", "turn", "role", "text", "call_id", "after", "tool", F.try_parse_json("arguments").alias("arguments"),
        F.monotonically_increasing_id().alias("row")), "messages")
    asked = F.when(F.col("role") == "call", F.struct("turn", "row"))
    ids = rows.where("call_id is not null and role in ('call', 'result')").groupBy("conv_id", "call_id").agg(
        F.min(asked).alias("first"), F.min_by("after", asked).alias("after"),
        F.min(F.when(F.col("role") == "result", F.col("turn"))).alias("answered"))
    calls = ids.where("first is not null").withColumn("done", F.greatest("first.turn", "answered"))
    chains = _chains(calls)
    before = chains.select("conv_id", F.col("call_id").alias("after"), F.col("latest").alias("ready"))
    linked = (calls.join(chains, ["conv_id", "call_id"]).join(before, ["conv_id", "after"], "left")
              .select("conv_id", "call_id", "first", "answered", "depth", "latest", "ready", "cyclic"))
    rows = _faults(rows, tools).join(linked, ["conv_id", "call_id"], "left")
    is_call, is_result = (F.col("role").eqNullSafe(role) for role in ("call", "result"))
    waits, step = F.when(is_call, F.col("ready")).when(is_result, F.col("latest")), 2 * F.coalesce("depth", F.lit(0))
    place = F.struct(F.greatest("turn", waits).alias("turn"), F.when(is_call, step).when(is_result, step + 1).otherwise(-1)
                     .alias("step"), F.col("turn").alias("own_turn"), "row")
    status = (F.when(is_result & F.col("first").isNull(), "no call").when(~(is_call | is_result) | is_result, "ok")
              .when(F.col("first.row") != F.col("row"), "repeated").when(F.col("cyclic"), "cyclic")
              .when(F.size("faults") > 0, "invalid").when(F.col("answered").isNull(), "no result").otherwise("ok"))
    line = F.to_json(F.struct("arguments", "call_id", F.col("text").alias("content"), "role", "tool"))
    faults = F.when(is_call, F.col("faults")).otherwise(F.array().cast("array<string>"))
    return rows.select("conv_id", "turn", place.alias("place"), F.coalesce(status, F.lit("ok")).alias("status"),
                       faults.alias("faults"), line.alias("json"))
