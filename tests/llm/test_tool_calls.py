"""Linking tool calls in made-up chat turns."""

from __future__ import annotations

import json

from glowcart.llm.tool_calls import CALLS, canonical, check_arguments, execution_order, link_calls

SCHEMA = {"type": "object", "properties": {"city": {"type": "string"}, "days": {"type": "integer"}}, "required": ["city"], "additionalProperties": False}


def test_canonical_json_round_trips():
    value = {"b": [1.0, 2.5, {"z": None, "a": "é\n"}], "a": True}
    assert canonical(value) == '{"a":true,"b":[1,2.5,{"a":"é\\n","z":null}]}' and json.loads(canonical(value)) == value


def test_arguments_are_checked():
    check = lambda text: check_arguments(text, json.dumps(SCHEMA))
    assert check('{"days": 2, "city": "Rom"}') == ('{"city":"Rom","days":2}', [])
    assert check('{"days": true, "x": 1}')[1] == ["$.city: missing", "$.days: not of type integer", "$.x: unknown"]
    assert check("{'city'") == (None, ["$: not JSON"]) and check("NaN")[0] is None
    assert check_arguments(None, None) == ("{}", ["unknown tool"])


def test_order():
    assert execution_order([(0, "a", ["c"]), (1, "b", []), (2, "c", ["gone"])]) == {1: 0, 2: 1, 0: 2}
    assert execution_order([(0, "a", ["b"]), (1, "b", ["a"]), (2, "c", [])]) == {2: 0}


def test_links_calls_and_results(spark):
    call = lambda name, tool="weather", arguments='{"city":"Rom"}', after=(): {"id": name, "name": tool, "arguments": arguments, "after": list(after)}
    rows = [
        (1, 0, [call("a", after=["b"]), call("b", arguments='{"days":1}')], None, "made-up question"),
        (1, 1, None, "a", "sunny"), (1, 1, None, "a", "sunny"), (1, 2, None, "b", None), (1, 3, [call("a")], None, ""), (1, 4, None, "a", "rain"), (1, 5, None, "a", "late"),
        (2, 0, None, "a", "no call before"), (2, 1, [call("a"), call(None, "nothing"), None], None, None), (None, 0, [call("n")], None, ""), (3, 0, [], None, "plain"),
    ]
    turns = spark.createDataFrame([(*r, 5) for r in rows], f"conv_id long, turn long, calls {CALLS}, result_of string, text string, place int")
    tools = spark.createDataFrame([("weather", json.dumps(SCHEMA)), (None, None)], "name string, schema string")
    got = {(r.conv_id, r.turn, r.call_id, r.place, r.result_turn, len(r.problems), json.loads(r.message)["result"]) for r in link_calls(turns, tools).collect()}
    assert got == {
        (1, 0, "a", 1, 1, 0, "sunny"), (1, 0, "b", 0, 2, 1, ""), (1, 3, "a", 0, 4, 0, "rain"),
        (2, 1, "a", 0, None, 0, None), (2, 1, None, 1, None, 1, None), (2, 1, None, 2, None, 1, None), (None, 0, "n", 0, None, 0, None),
    }
    assert link_calls(turns.limit(0), tools.limit(0)).count() == 0
