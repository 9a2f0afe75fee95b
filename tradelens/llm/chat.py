"""Format conversations with tool calls for training: calls linked to their
results, in an order that respects what they build on, as canonical JSON."""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict}


def canonical_json(value: Any) -> str:
    """The one JSON text of a value: keys sorted, no spaces, no escapes that
    aren't needed."""
    return json.dumps(value, sort_keys=True, ensure_ascii=False, separators=(",", ":"))


def referred_calls(arguments: Any) -> set[str]:
    """Ids in {"$result": id} anywhere in the arguments."""
    if isinstance(arguments, dict):
        own = {arguments["$result"]} if isinstance(arguments.get("$result"), str) else set()
        return own.union(*map(referred_calls, arguments.values()))
    return set().union(*map(referred_calls, arguments)) if isinstance(arguments, list) else set()


def schema_error(value: Any, schema: dict[str, Any], path: str = "arguments") -> str | None:
    """First way in which a value breaks a JSON schema (type, enum, required,
    properties, additionalProperties, items), or None.  A reference to another
    call's result fits any schema."""
    if isinstance(value, dict) and set(value) == {"$result"}:
        return None
    kind = schema.get("type")
    if kind in _TYPES and (not isinstance(value, _TYPES[kind]) or isinstance(value, bool) and kind != "boolean"):
        return f"{path} is not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{path} is not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{path}.{name} is missing"
        for name in sorted(value):
            if name not in known and schema.get("additionalProperties", True) is False:
                return f"{path}.{name} is not known"
            if name in known and (error := schema_error(value[name], known[name], f"{path}.{name}")):
                return error
    if isinstance(value, list) and "items" in schema:
        return next((e for i, x in enumerate(value) if (e := schema_error(x, schema["items"], f"{path}[{i}]"))), None)
    return None


def ordered_calls(calls: list[dict[str, Any]], schemas: dict[str, dict]) -> list[dict[str, Any]]:
    """The calls of one message with parsed arguments, each after those whose
    results it uses, else in the given order, and what is wrong with each."""
    read = []
    for place, call in enumerate(calls):
        error = None
        try:
            arguments = json.loads(call["arguments"] or "{}")
        except ValueError:
            arguments, error = call["arguments"], "arguments are not JSON"
        if error is None:
            error = (schema_error(arguments, schemas[call["name"]]) if call["name"] in schemas
                     else "the tool is not known")
        read.append({"id": call["id"], "name": call["name"], "arguments": arguments, "error": error,
                     "needs": referred_calls(arguments), "place": place})
    own, done, out = {c["id"] for c in read}, set(), []
    while read:
        ready = [c for c in read if not (c["needs"] & own) - done]
        if not ready:
            for c in read:
                c["error"] = c["error"] or "calls wait for each other"
            ready = read[:]
        out += ready
        done |= {c["id"] for c in ready}
        read = [c for c in read if not any(c is x for x in ready)]
    return out


def _read_calls(schemas: dict[str, dict]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(conv, turn, step + 1, c["id"], c["name"], canonical_json(c["arguments"]), c["error"])
                    for conv, turn, calls in zip(batch["conv"], batch["turn"], batch["calls"])
                    for step, c in enumerate(ordered_calls([x for x in calls if x is not None], schemas))]
            yield pd.DataFrame(rows, columns=["conv", "turn", "step", "call_id", "name", "arguments", "error"])
    return run


def _write_json(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        lines = []
        for r in batch.itertuples(index=False):
            if r.step:
                lines.append(canonical_json({
                    "role": "tool_call", "id": r.call_id, "name": r.name, "arguments": json.loads(r.arguments),
                    "result": r.content if r.answered else None}))
            else:
                lines.append(canonical_json({"role": r.role, "content": r.content}))
        yield batch[["conv", "turn", "step", "call_id", "error"]].assign(json=lines)


def format_tool_chats(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per message and tool call of ``messages``, as canonical JSON.

    ``messages`` has conv_id, turn, role, text; tool_calls, an array of
    (id, name, arguments as JSON text); and call_id, which says what call a
    message of role ``tool`` answers.  Calls and results are joined on
    conversation and identifier.  ``schemas`` has the JSON schema of each
    tool's arguments.

    Returns (conv_id, turn, step, call_id, error, json); a conversation is
    read in the order of turn and step.  Step 0 is the message, its calls
    follow, each with its result.  ``error`` says what is wrong: arguments
    that aren't JSON or break the schema, an unknown tool, calls that wait for
    each other, no result, or a result without a call, which is kept as a
    message.  Of several results the earliest counts, of equal ones the
    smallest text; of several calls with one id each gets the result.  Null
    texts and roles stay null; rows without a conversation stay single.
    """
    rows = messages.select(F.col("conv_id").cast("long").alias("conv"), F.col("turn").cast("long").alias("turn"), "role",
                           F.col("text").alias("content"), F.col("tool_calls").alias("calls"), "call_id")
    calls = rows.where(F.size("calls") > 0).select("conv", "turn", "calls").mapInPandas(
        _read_calls(schemas), "conv long, turn long, step int, call_id string, name string, arguments string, error string")
    is_result = F.coalesce((F.col("role") == "tool") & F.col("call_id").isNotNull(), F.lit(False))
    results = rows.where(is_result).groupBy("conv", "call_id").agg(
        F.min(F.struct("turn", "content")).alias("first"), F.count("*").alias("n"))
    linked = calls.join(results, ["conv", "call_id"], "left").select(
        "conv", "turn", "step", "call_id", F.lit(None).cast("string").alias("role"), F.col("first.content").alias("content"),
        "name", "arguments", F.col("n").isNotNull().alias("answered"),
        F.coalesce("error", F.when(F.col("n").isNull(), "no result")).alias("error"))
    known = calls.select("conv", "call_id").distinct()
    orphans = rows.where(is_result).join(known, ["conv", "call_id"], "left_anti").withColumn("error", F.lit("no call"))
    plain = rows.where(~is_result).withColumns({"call_id": F.lit(None).cast("string"), "error": F.lit(None).cast("string")})
    said = plain.unionByName(orphans.select(*plain.columns)).select(
        "conv", "turn", F.lit(0).alias("step"), "call_id", "role", "content", F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("arguments"), F.lit(False).alias("answered"), "error")
    return (said.unionByName(linked).mapInPandas(
        _write_json, "conv long, turn long, step int, call_id string, error string, json string")
        .withColumnRenamed("conv", "conv_id"))
