"""Links tool calls in chats to their results, in an order in which they can run.

A call is joined to its result by conversation and identifier. Calls may use the
results of others (an argument ``{"$result": "<id>"}``), which gives each call a
step: 0 without such uses, else one more than the latest call it needs. Steps
are found by repeated joins over the calls still open, so a conversation with
very many calls is spread like any other. Arguments are checked against the
tool's schema and written as canonical JSON: sorted keys, no spare white space.

Every call row gives one result row. ``step`` is null for calls in a circle or
behind one; a reference to an unknown call is an error and does not delay the
step. When an identifier comes up more than once in a conversation, its first
result counts and every call row is linked to it. Calls or results without an
identifier are never linked. Text that is not a JSON object is an error of the
call, as is JSON nested too deeply to be read; null is an empty object. Halves of
surrogate pairs, which no text can hold, stay written as escapes. Extra columns are ignored and empty tables give an
empty result.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.llm.shared import map_rows, stored

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}
CHECKED = "conv_id long, turn long, call_id string, tool string, arguments string, errors array<string>, uses array<string>"


def as_text(value: str) -> str:
    """``value`` with surrogates that have no partner written as escapes."""
    return re.sub("[\ud800-\udfff]", lambda m: f"\\u{ord(m[0]):04x}", value)


def canonical(value: object) -> str:
    return as_text(json.dumps(value, sort_keys=True, ensure_ascii=False, separators=(",", ":")))


def used_results(value: object) -> set[str]:
    """Identifiers of the calls whose results ``value`` uses."""
    if isinstance(value, dict):
        if set(value) == {"$result"} and isinstance(value["$result"], str):
            return {value["$result"]}
        value = list(value.values())
    return set().union(*map(used_results, value)) if isinstance(value, list) else set()


def schema_errors(value: object, schema: dict, path: str = "arguments") -> list[str]:
    """Where ``value`` breaks a JSON schema of types, enums, properties, required keys and items."""
    if used_results(value) and isinstance(value, dict) and set(value) == {"$result"}:
        return []  # known only when the other call has run
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, TYPES[k]) and not (isinstance(value, bool) and k in ("integer", "number")) for k in kinds):
        return [f"{path}: not of type {' or '.join(kinds)}"]
    errors = [f"{path}: not an allowed value"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{path}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name, own in sorted(value.items()):
            if name in known:
                errors += schema_errors(own, known[name], f"{path}.{name}")
            elif schema.get("additionalProperties") is False:
                errors.append(f"{path}.{name}: unknown")
    if isinstance(value, list) and "items" in schema:
        errors += [e for i, own in enumerate(value) for e in schema_errors(own, schema["items"], f"{path}[{i}]")]
    return errors


def check_arguments(calls: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Calls with canonical arguments, schema errors and the identifiers of the calls they use."""

    def check(tool: str | None, text: str | None) -> tuple[str | None, list[str], list[str]]:
        try:
            value = json.loads(text or "{}")
            errors = schema_errors(value, {"type": "object", **schemas[tool]}) if tool in schemas else ["tool: unknown"]
            return canonical(value), [as_text(e) for e in errors], sorted(map(as_text, used_results(value)))
        except (ValueError, RecursionError):
            return text, ["arguments: not JSON"], []

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            checked = [check(tool, text) for tool, text in zip(batch["tool"], batch["arguments"])]
            yield batch.drop(columns="arguments").assign(**{name: [c[i] for c in checked] for i, name in enumerate(("arguments", "errors", "uses"))})

    columns = calls.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "call_id", "tool", "arguments")
    return map_rows(columns, run, CHECKED)


def call_steps(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id``, ``step`` for every call identifier that is not in or behind a circle."""
    known = calls.where("conv_id is not null and call_id is not null")
    ids = known.select("conv_id", "call_id").distinct()
    uses = known.select("conv_id", "call_id", F.explode("uses").alias("used")).distinct()
    waiting = stored(uses.join(ids.withColumnRenamed("call_id", "used"), ["conv_id", "used"], "left_semi"), "waiting-calls")
    ready = stored(ids.join(waiting, ["conv_id", "call_id"], "left_anti").withColumn("step", F.lit(0)), "ready-calls")
    steps = ready
    step = 0
    while not ready.isEmpty() and not waiting.isEmpty():
        step += 1
        left = stored(waiting.join(ready.select("conv_id", F.col("call_id").alias("used")), ["conv_id", "used"], "left_anti"), "waiting-calls")
        free = waiting.select("conv_id", "call_id").distinct().join(left, ["conv_id", "call_id"], "left_anti")
        ready = stored(free.withColumn("step", F.lit(step)), "ready-calls")
        steps, waiting = steps.unionByName(ready), left
    return steps


def _json_text(name: str) -> Column:
    listed = F.to_json(F.array(F.coalesce(name, F.lit(""))))
    return F.when(F.col(name).isNull(), "null").otherwise(F.substring(listed, F.lit(2), F.length(listed) - 2))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call with its step, checked arguments, result and canonical record.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``tool``, ``arguments`` (JSON
    text); ``results`` has ``conv_id``, ``turn``, ``call_id``, ``content``.
    """
    checked = stored(check_arguments(calls, schemas), "checked-calls")
    first = results.where("conv_id is not null and call_id is not null").groupBy("conv_id", "call_id").agg(
        F.min(F.struct("turn", "content")).alias("first"), F.count("*").alias("n_results")
    )
    answers = first.select("conv_id", "call_id", F.col("first.turn").alias("result_turn"), F.col("first.content").alias("result"), "n_results")
    known = checked.where("conv_id is not null and call_id is not null").select("conv_id", F.col("call_id").alias("used")).distinct()
    missing = checked.select("conv_id", "call_id", F.explode("uses").alias("used")).distinct().join(known, ["conv_id", "used"], "left_anti")
    missing = missing.groupBy("conv_id", "call_id").agg(F.sort_array(F.collect_set(F.concat(F.lit("arguments: no call "), "used"))).alias("missing"))
    linked = checked.join(call_steps(checked), ["conv_id", "call_id"], "left").join(answers, ["conv_id", "call_id"], "left").join(missing, ["conv_id", "call_id"], "left")
    errors = F.concat("errors", F.coalesce("missing", F.array().cast("array<string>")))
    arguments = F.when(F.array_contains("errors", "arguments: not JSON"), _json_text("arguments")).otherwise(F.col("arguments"))
    members = {"arguments": arguments, "id": _json_text("call_id"), "name": _json_text("tool"), "result": _json_text("result")}  # in alphabetical order
    record = F.concat(F.lit("{"), F.concat_ws(",", *(F.concat(F.lit(f'"{name}":'), value) for name, value in members.items())), F.lit("}"))
    return linked.select("conv_id", "turn", "call_id", "tool", "step", "result_turn", F.coalesce("n_results", F.lit(0)).alias("n_results"), errors.alias("errors"), record.alias("record"))
