"""Tool calls in chats: link them with their results, order and check them, and write them as canonical JSON.

Calls and results meet in hash joins on conversation and call id, so a very
long conversation spreads over all tasks. How deep a call lies in the chain of
calls that it builds on is found by pointer doubling, in as many joins as the
logarithm of the longest chain. Everything runs inside the JVM.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changewatch.session import shared_dir

#: JSON types by the beginning of the engine's type names.
_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "BIGINT": "integer", "DECIMAL": "number", "DOUBLE": "number", "FLOAT": "number", "ARRAY": "array", "OBJECT": "object", "VOID": "null"}


def depths(calls: DataFrame) -> DataFrame:
    """How many calls each call builds on, one after another; null in and behind a circle.

    ``calls`` has ``conv_id``, ``call_id`` and ``after``, the call built on. An
    ``after`` that names no call of the conversation counts as none.
    """
    shared_dir(calls.sparkSession)
    known = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("known"))
    at = calls.select("conv_id", "call_id", "after").join(known.hint("shuffle_hash"), ["conv_id", "after"], "left")
    at = at.select("conv_id", "call_id", F.when(F.col("known"), F.col("after")).alias("to")).withColumn("depth", F.col("to").isNotNull().cast("long")).checkpoint()
    open_ = at.where("to is not null").count()
    for _ in range(math.ceil(math.log2(open_ + 1)) if open_ else 0):
        jump = at.select("conv_id", F.col("call_id").alias("to"), F.col("to").alias("next"), F.col("depth").alias("more"))
        at = at.join(jump.hint("shuffle_hash"), ["conv_id", "to"], "left").select("conv_id", "call_id", F.col("next").alias("to"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")).checkpoint()
        if at.where("to is not null").isEmpty():
            break
    return at.select("conv_id", "call_id", F.when(F.col("to").isNull(), F.col("depth")).alias("depth"))


def canonical_numbers(json: Column) -> Column:
    """JSON text with one form for each number: whole ones below 2**53 have neither a point nor an exponent.

    The text is cut at its quotation marks, so numbers inside strings stay as they
    are; no pattern has to run over a whole string, however long it is.
    """
    backslash, mark = "\u0001", "\u0002"  # JSON text has no such characters
    parts = F.split(F.replace(F.replace(json, F.lit("\\\\"), F.lit(backslash)), F.lit('\\"'), F.lit(mark)), '"', -1)

    def number(token: Column) -> Column:
        value = token.try_cast("double")
        whole = (F.abs(value) < 2**53) & (value == F.floor(value))
        return F.when(token.rlike("^-?[0-9]+[.eE]"), F.when(whole, value.cast("bigint").cast("string")).otherwise(value.cast("string"))).otherwise(token)

    outside = lambda part: F.array_join(F.transform(F.split(part, r"(?<=[\[,:])|(?=[\],}])"), number), "")
    parts = F.transform(parts, lambda part, k: F.when((k % 2 == 0) & part.rlike("[0-9][.eE]"), outside(part)).otherwise(part))
    return F.replace(F.replace(F.array_join(parts, '"'), F.lit(mark), F.lit('\\"')), F.lit(backslash), F.lit("\\\\"))


def problems(arguments: Column, schema: Column) -> Column:
    """What is wrong with a call's arguments, in order.

    ``arguments`` is a map of variants, null if the text was no JSON object;
    ``schema`` maps each parameter to its ``type`` and whether it is ``required``.
    """
    def kind(value: Column) -> Column:
        own = F.schema_of_variant(value)
        found = F.lit("other")
        for start, name in _TYPES.items():
            found = F.when(own.startswith(start), name).otherwise(found)
        amount = F.try_variant_get(value, "$", "double")
        return F.when((found == "number") & (amount == F.floor(amount)), "integer").otherwise(found)

    required = F.map_keys(F.map_filter(schema, lambda _, p: p["required"]))
    missing = F.transform(F.array_except(required, F.map_keys(arguments)), lambda k: F.concat(F.lit("missing "), k))
    unknown = F.transform(F.array_except(F.map_keys(arguments), F.map_keys(schema)), lambda k: F.concat(F.lit("unknown "), k))
    fits = lambda wanted, own: (wanted == own) | ((wanted == "number") & (own == "integer"))
    wrong = F.filter(F.map_keys(arguments), lambda k: F.array_contains(F.map_keys(schema), k) & ~fits(F.element_at(schema, k)["type"], kind(F.element_at(arguments, k))))
    wrong = F.transform(wrong, lambda k: F.concat(F.lit("wrong type of "), k))
    every = F.concat(*[F.sort_array(x) for x in (missing, unknown, wrong)])
    return F.when(schema.isNull(), F.array(F.lit("unknown tool"))).when(arguments.isNull(), F.array(F.lit("arguments are no object"))).otherwise(every)


def meant_calls(calls: DataFrame, references: DataFrame) -> DataFrame:
    """The call that an id means at a turn: the latest with that id before the turn, or else the first of all.

    ``calls`` has ``conv_id``, ``call_id``, ``turn`` and ``node``, which names a call
    and sorts by turn; ``references`` has the first three. Only these short rows of
    one id in one conversation meet in a task.
    """
    both = calls.select("conv_id", "call_id", "turn", "node", F.lit(True).alias("call")).unionByName(references.distinct().withColumn("call", F.lit(False)), allowMissingColumns=True)
    same = Window.partitionBy("conv_id", "call_id").orderBy("turn", "call", "node")
    before = F.last("node", ignorenulls=True).over(same.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = F.first("node", ignorenulls=True).over(same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return both.select("conv_id", "call_id", "turn", "call", F.coalesce(before, first).alias("node")).where("not call and node is not null").drop("call")


def linked_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame, messages: DataFrame | None = None) -> DataFrame:
    """One row for each call, each result and each plain message, ready to be written in order.

    ``calls`` has ``conv_id``, ``call_id``, ``turn``, ``name``, ``arguments`` (JSON
    text) and ``after`` (the call whose result it builds on, or null);
    ``results`` has ``conv_id``, ``call_id``, ``turn`` and ``content``;
    ``parameters`` has ``name``, ``parameter``, ``type`` (a JSON type) and
    ``required``. ``messages``, the turns that are neither, has ``conv_id``,
    ``turn``, ``role``, ``content`` and ``after``. Other columns are ignored.

    Sorted by ``conv_id``, ``level``, ``turn``, ``call_id``, a result follows its
    call, and a call or message follows the result that it builds on. ``json`` is canonical:
    sorted keys, no spaces, one form for each number. Arguments that are no valid JSON
    are written as they are, as one string. ``linked`` says whether a
    call has a result, or a result or message its call; ``problems`` lists what is wrong
    with the arguments.

    Equal rows count once. Where different calls of a conversation have one id, it
    means the latest of them before the turn that names it. Rows without a
    conversation or call id stay, unlinked, as do results of unknown calls and
    calls in a circle; their level is null where it can't be told.
    """
    fields = ("turn", "name", "arguments", "after")
    whole = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    calls = calls.select("conv_id", "call_id", *fields).distinct()
    known = calls.where(whole).withColumn("node", F.struct("turn", "call_id", F.xxhash64("name", "arguments", "after").alias("mark")))
    results = results.select("conv_id", "call_id", "turn", "content").distinct()
    named = [known.select("conv_id", F.col("after").alias("call_id"), "turn"), results.select("conv_id", "call_id", "turn")]
    if messages is not None:
        messages = messages.select("conv_id", "turn", "role", "content", "after").distinct()
        named.append(messages.select("conv_id", F.col("after").alias("call_id"), "turn"))
    shared_dir(calls.sparkSession)
    meant = meant_calls(known, reduce(DataFrame.unionByName, named).where(whole)).checkpoint()

    def joined(rows: DataFrame, by: str, told: DataFrame) -> DataFrame:
        """Rows with what is told of the call that their column ``by`` names."""
        told = told.withColumnsRenamed({"conv_id": "_conv", "call_id": "_call", "turn": "_turn"}).hint("shuffle_hash")
        return rows.join(told, (F.col("conv_id") == F.col("_conv")) & (F.col(by) == F.col("_call")) & F.col("turn").eqNullSafe(F.col("_turn")), "left").drop("_conv", "_call", "_turn")

    answered = results.where(whole).select("conv_id", "call_id", "turn").distinct()
    answered = joined(answered, "call_id", meant).where("node is not null").select("conv_id", "node").distinct().withColumn("linked", F.lit(True))
    schema = parameters.where("name is not null and parameter is not null").groupBy("name", "parameter").agg(F.min("type").alias("type"), F.max("required").alias("required"))
    schema = schema.groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("parameter", F.struct("type", F.coalesce("required", F.lit(False)).alias("required"))))).alias("schema"))

    steps = joined(known.select("conv_id", "turn", "after", F.col("node").alias("call")), "after", meant).select("conv_id", F.col("call").alias("call_id"), F.col("node").alias("after"))
    deep = depths(steps).withColumnRenamed("call_id", "node")
    placed = known.join(deep.hint("shuffle_hash"), ["conv_id", "node"], "left").join(answered.hint("shuffle_hash"), ["conv_id", "node"], "left").drop("node")
    loose = calls.where(~whole).select("*", F.lit(None).cast("long").alias("depth"), F.lit(False).alias("linked"))
    checked = placed.unionByName(loose).join(schema, "name", "left").withColumn("value", F.try_parse_json("arguments"))
    checked = checked.withColumn("map", F.try_variant_get("value", "$", "map<string,variant>"))
    written = lambda arguments: F.to_json(F.struct(F.col(arguments).alias("arguments"), F.col("call_id").alias("id"), "name", F.lit("call").alias("type")))
    call_rows = checked.select(
        "conv_id", (2 * F.col("depth")).alias("level"), "turn", "call_id", F.lit("call").alias("kind"), F.coalesce("linked", F.lit(False)).alias("linked"), problems(F.col("map"), F.col("schema")).alias("problems"),
        F.when(F.col("value").isNull() & F.col("arguments").isNotNull(), written("arguments")).otherwise(canonical_numbers(written("value"))).alias("json"),
    )
    own = meant.join(deep.hint("shuffle_hash"), ["conv_id", "node"]).select("conv_id", "call_id", "turn", "depth", F.lit(True).alias("linked"))
    result_rows = joined(results, "call_id", own).select(
        "conv_id", (2 * F.col("depth") + 1).alias("level"), "turn", "call_id", F.lit("result").alias("kind"), F.coalesce("linked", F.lit(False)).alias("linked"), F.array().cast("array<string>").alias("problems"),
        F.to_json(F.struct("content", F.col("call_id").alias("id"), F.lit("result").alias("type"))).alias("json"),
    )
    rows = call_rows.unionByName(result_rows).withColumn("role", F.lit(None).cast("string"))
    if messages is None:
        return rows
    message_rows = joined(messages, "after", own).select(
        "conv_id", F.when(F.col("linked"), 2 * F.col("depth") + 2).otherwise(0).alias("level"), "turn", F.lit(None).cast("string").alias("call_id"), F.lit("message").alias("kind"), F.coalesce("linked", F.lit(False)).alias("linked"), F.array().cast("array<string>").alias("problems"),
        F.to_json(F.struct("content", "role", F.lit("message").alias("type"))).alias("json"), "role",
    )
    return rows.unionByName(message_rows)
