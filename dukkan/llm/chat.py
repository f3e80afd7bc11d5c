"""Linking tool calls to their results in conversations.

Calls and results arrive as separate messages in any order.  They are joined by conversation
and call id, put into an order in which every call follows the call whose result it uses,
checked against the tools' schemas, and written as canonical JSON (sorted keys, no spaces).
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dukkan.operators.common import materialize, running_sum

_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool,
          "object": dict, "array": list, "null": type(None)}


def canonical_json(value: object) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False,
                      allow_nan=False)


def _number(text: str) -> None:
    raise ValueError(f"{text} is no JSON number")


def parsed(text: str | None) -> tuple[bool, object]:
    """Whether a text is JSON that can be written again, and its value.

    Cut-off characters, numbers that aren't finite and JSON nested too deeply to read are not."""
    try:
        value = json.loads(text or "", parse_constant=_number)
        canonical_json(value).encode()
    except (ValueError, RecursionError):
        return False, text
    return True, value


def _is_of(value: object, kind: str) -> bool:
    if isinstance(value, bool) and kind in ("integer", "number"):
        return False
    return isinstance(value, _TYPES.get(kind, object))


def argument_errors(text: str | None, schema: dict | None) -> list[str]:
    """What is wrong with a call's JSON arguments: required and unknown properties, types and
    allowed values."""
    right, given = parsed(text)
    if not right:
        return ["arguments are not JSON"]
    if schema is None:
        return ["unknown tool"]
    if not isinstance(given, dict):
        return ["arguments are not an object"]
    known = schema.get("properties", {})
    errors = [f"{name} is missing" for name in schema.get("required", []) if name not in given]
    for name in sorted(given):
        rule, value = known.get(name), given[name]
        if rule is None:
            if schema.get("additionalProperties", True) is False:
                errors.append(f"{name} is unknown")
            continue
        kinds = rule.get("type") or []
        kinds = [kinds] if isinstance(kinds, str) else kinds
        if kinds and not any(_is_of(value, kind) for kind in kinds):
            errors.append(f"{name} is not of type {' or '.join(kinds)}")
        elif "enum" in rule and value not in rule["enum"]:
            errors.append(f"{name} has a value that isn't allowed")
    return errors


def _depths(calls: DataFrame) -> DataFrame:
    """Calls with ``depth``: how many calls stand before each in its chain of parents.

    Pointers double in every pass, so a chain of n calls takes about log2(n) passes.  A call
    in a cycle, or after one, gets NULL."""
    up = calls.select(F.col("conv_id").alias("_c"), F.col("call_id").alias("_up"),
                      F.lit(True).alias("_there"))
    state = materialize(
        calls.join(up, (F.col("conv_id") == F.col("_c")) & (F.col("parent_id") == F.col("_up")),
                   "left")
        .withColumn("_to", F.when(F.col("_there"), F.col("parent_id")))
        .withColumn("depth", F.when(F.col("_there"), 1).otherwise(0).cast("long"))
        .drop("_c", "_up", "_there"))
    passes = max(1, state.count()).bit_length() + 1
    for _ in range(passes):
        if state.filter(F.col("_to").isNotNull()).isEmpty():
            break
        ahead = state.select(F.col("conv_id").alias("_c"), F.col("call_id").alias("_k"),
                             F.col("_to").alias("_next"), F.col("depth").alias("_more"))
        state = materialize(
            state.join(ahead, (F.col("conv_id") == F.col("_c")) & (F.col("_to") == F.col("_k")),
                       "left")
            .withColumn("depth", F.col("depth") + F.coalesce("_more", F.lit(0)))
            .withColumn("_to", F.col("_next")).drop("_c", "_k", "_next", "_more"))
    return (state.withColumn("depth", F.when(F.col("_to").isNull(), F.col("depth")))
            .drop("_to"))


def link_tool_calls(messages: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """One row per tool call, with its result.

    ``messages`` has ``conv_id``, ``turn``, ``kind`` (``call`` or ``result``; other rows are
    ignored), ``call_id``, ``name``, ``arguments`` (JSON text), ``parent_id`` (the call whose
    result this call uses, or NULL) and ``content`` (a result's text).  ``tools`` maps tool names
    to the schemas of their arguments.

    Returns ``conv_id``, ``position`` (from 0 in each conversation; parents come first, then
    by turn and id), ``call_id``, ``answered``, ``errors`` (of the arguments, ``no result`` or
    ``calls form a cycle``) and ``json``.  Rows without a conversation or call id are dropped;
    of repeated calls or results with one id the earliest turn counts.  A parent that doesn't
    exist is ignored.  Cyclic calls come last in their conversation.
    """

    def earliest(kind: str, *fields: Column) -> DataFrame:
        return (messages.filter((F.col("kind") == kind) & F.col("conv_id").isNotNull()
                                & F.col("call_id").isNotNull())
                .groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", *fields)).alias("_m"))
                .select("conv_id", "call_id", "_m.*"))

    calls = materialize(earliest("call", F.col("name"), F.col("arguments"), F.col("parent_id")))
    depths = _depths(calls.select("conv_id", "call_id", "parent_id")).drop("parent_id")
    calls = calls.join(depths, ["conv_id", "call_id"])
    results = earliest("result", F.col("content")).withColumnRenamed("turn", "result_turn")
    linked = (calls.join(results, ["conv_id", "call_id"], "left")
              .withColumn("_last", F.coalesce("depth", F.lit(2 ** 31)))
              .withColumn("_turn", F.coalesce("turn", F.lit(0)).cast("long")))
    # Long conversations are numbered in chunks of a thousand turns.
    placed = running_sum(
        linked, {"position": F.lit(1).cast("long")}, ["conv_id"],
        ["_last", "_turn", "call_id"],
        F.col("_last") * 2 ** 31 + F.floor(F.col("_turn") / 1000), exclusive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples():
                errors = argument_errors(r.arguments, tools.get(r.name))
                if not r.answered:
                    errors.append("no result")
                if r.cyclic:
                    errors.append("calls form a cycle")
                rows.append((errors, canonical_json(
                    {"id": r.call_id, "name": r.name, "arguments": parsed(r.arguments)[1],
                     "after": r.parent_id, "result": r.content})))
            out = batch[["conv_id", "position", "call_id", "answered"]].copy()
            out["errors"] = [e for e, _ in rows]
            out["json"] = [j for _, j in rows]
            yield out

    kinds = dict(messages.dtypes)
    return placed.select(
        "conv_id", "position", F.col("call_id").cast("string"), "name", "arguments",
        F.col("parent_id").cast("string"), "content",
        F.col("result_turn").isNotNull().alias("answered"),
        F.col("depth").isNull().alias("cyclic")).mapInPandas(
        write, f"conv_id {kinds['conv_id']}, position long, call_id string, answered boolean, "
               "errors array<string>, json string")
