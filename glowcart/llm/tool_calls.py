"""Chat turns with tool calls: link calls to their results, order and check them, and write canonical JSON.

A turn may hold calls ``[{"id", "name", "arguments", "after"}]``, where
``after`` lists ids of calls whose results it needs, or be the result of one
call.  Calls and results are joined by conversation and id.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CALLS = "array<struct<id:string,name:string,arguments:string,after:array<string>>>"
_KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list, "null": type(None)}


def canonical(value: object) -> str:
    """JSON with sorted keys, no spaces, and whole numbers without a fraction."""

    def plain(x: object) -> object:
        if isinstance(x, float) and math.isfinite(x) and x == int(x) and abs(x) < 2**53:
            return int(x)
        if isinstance(x, dict):
            return {k: plain(v) for k, v in x.items()}
        return [plain(v) for v in x] if isinstance(x, list) else x

    return json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def problems(value: object, schema: dict, path: str = "$") -> Iterator[str]:
    """Where ``value`` departs from a JSON schema of types, properties, required, items and enum."""
    kind = schema.get("type")
    if kind and (not isinstance(value, _KINDS[kind]) or isinstance(value, bool) and kind in ("integer", "number")):
        yield f"{path}: not of type {kind}"
        return
    if "enum" in schema and value not in schema["enum"]:
        yield f"{path}: not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        yield from (f"{path}.{name}: missing" for name in schema.get("required", ()) if name not in value)
        for name, part in sorted(value.items()):
            if name in known:
                yield from problems(part, known[name], f"{path}.{name}")
            elif schema.get("additionalProperties") is False:
                yield f"{path}.{name}: unknown"
    if isinstance(value, list) and "items" in schema:
        for k, part in enumerate(value):
            yield from problems(part, schema["items"], f"{path}[{k}]")


def check_arguments(arguments: str | None, schema: str | None) -> tuple[str | None, list[str]]:
    """A call's arguments as canonical JSON, and what is wrong with them."""
    try:
        value = json.loads(arguments or "{}", parse_constant=lambda name: (_ for _ in ()).throw(ValueError(name)))
        text = canonical(value)
    except (ValueError, RecursionError):
        return None, ["$: not JSON"]
    return (text, ["unknown tool"]) if schema is None else (text, list(problems(value, json.loads(schema))))


def execution_order(calls: list[tuple[int, str, list[str]]]) -> dict[int, int]:
    """Place of each call ``(number, id, needed ids)`` of one turn, needed ones first, else as written.

    Calls in a circle, and those that need them, have no place.
    """
    first: dict[str, int] = {}
    for number, name, _ in calls:
        first.setdefault(name, number)
    needs = {number: {first[n] for n in after if n in first} for number, _, after in calls}
    users: dict[int, list[int]] = {}
    for number, others in needs.items():
        for other in others:
            users.setdefault(other, []).append(number)
    left = {number: len(others) for number, others in needs.items()}
    ready, placed = [number for number, n in left.items() if not n], {}
    heapify(ready)
    while ready:
        number = heappop(ready)
        placed[number] = len(placed)
        for user in users.get(number, ()):
            left[user] -= 1
            if not left[user]:
                heappush(ready, user)
    return placed


def link_calls(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """Link the calls in ``turns`` to their results and check them against ``tools(name, schema)``.

    ``turns`` has ``conv_id``, ``turn``, ``calls`` (see ``CALLS``),
    ``result_of`` and ``text``.  Returns one row for each call: ``conv_id``,
    ``turn``, ``call_id``, ``place`` in its turn, ``result_turn``, ``problems``
    and ``message``, the call with its result as canonical JSON.

    A result belongs to the latest call of its id in an earlier turn, the last
    one written if a turn repeats it; of several results the first counts.
    Calls without an id or a result stay, with a null ``result_turn``; calls in a
    circle have no place.  Of repeated rows one counts.
    """
    turns = turns.select("conv_id", "turn", "calls", "result_of", "text")
    calls = turns.where(F.size("calls") > 0).select("conv_id", "turn", "calls").distinct()

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conversation, turn, own in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "turn", "calls")), strict=True):
                own = [call or {} for call in own]
                places = execution_order([(k, call.get("id") or f"\0{k}", call.get("after") or []) for k, call in enumerate(own)])
                out += [(conversation, turn, k, call.get("id"), call.get("name"), call.get("arguments"), places.get(k)) for k, call in enumerate(own)]
            types = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.int32()]
            columns = zip(*out, strict=True) if out else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["conv_id", "turn", "number", "call_id", "name", "arguments", "place"])

    ordered = calls.mapInArrow(order, "conv_id long, turn long, number int, call_id string, name string, arguments string, place int")
    # Calls and results of one id in turn: a result looks back to the call before it.
    asked = ordered.where("call_id is not null").groupBy("conv_id", "turn", "call_id").agg(F.max("number").alias("number"))
    told = turns.where("result_of is not null").groupBy("conv_id", "turn", F.col("result_of").alias("call_id")).agg(F.min(F.coalesce("text", F.lit(""))).alias("result"))
    events = asked.select("conv_id", "call_id", "turn", "number", F.lit(None).cast("string").alias("result")).union(told.select("conv_id", "call_id", "turn", F.lit(None).cast("int"), "result"))
    # At one turn, results come before calls, so that a call can't answer itself.
    before = Window.partitionBy("conv_id", "call_id").orderBy("turn", F.col("number").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    caller = F.last(F.when(F.col("number").isNotNull(), F.struct("turn", "number")), ignorenulls=True).over(before)
    answers = events.withColumn("caller", caller).where("number is null and caller is not null")
    answers = answers.groupBy("conv_id", "call_id", "caller").agg(F.min(F.struct("turn", "result")).alias("answer"))
    answers = answers.select("conv_id", "call_id", "caller.*", F.col("answer.turn").alias("result_turn"), "answer.result")
    schemas = tools.where("name is not null").groupBy("name").agg(F.min("schema").alias("schema"))
    linked = ordered.join(answers, ["conv_id", "turn", "number", "call_id"], "left").join(schemas, "name", "left")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, messages = [], []
            for call_id, name, arguments, schema, result in zip(*(batch.column(n).to_pylist() for n in ("call_id", "name", "arguments", "schema", "result")), strict=True):
                text, wrong = check_arguments(arguments, schema)
                found.append(wrong)
                messages.append(canonical({"arguments": None if text is None else json.loads(text), "id": call_id, "name": name, "result": result}))
            columns = [batch.column(n) for n in ("conv_id", "turn", "call_id", "place", "result_turn")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.list_(pa.string())), pa.array(messages, pa.string())], ["conv_id", "turn", "call_id", "place", "result_turn", "problems", "message"])

    wanted = linked.select("conv_id", "turn", "call_id", "place", "result_turn", "name", "arguments", "schema", "result")
    return wanted.mapInArrow(check, "conv_id long, turn long, call_id string, place int, result_turn long, problems array<string>, message string")
