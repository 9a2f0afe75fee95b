"""Vector search against brute force, and tool calls worked out by hand."""

from __future__ import annotations

import json

import numpy as np

from tradelens.llm import neighbours
from tradelens.llm.chat import format_tool_chats


def test_neighbours_reach_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 400)
    x = np.random.default_rng(3).normal(size=(1200, 16))
    x[600:800] = x[600]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] + [1.0] * 15), (None, [1.0] * 16),
           (5004, []), (5050, [1.0, 2.0])]
    vectors = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(x)), *odd], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), 5).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1200, 50):
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        scores = np.round(unit @ unit[q], 12)
        best = [i for i in np.lexsort((np.arange(1200), -scores)) if i != q][:5]
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in own], unit[[r.vec_id for r in own]] @ unit[q], atol=1e-12)
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.9 * 5 * 24 and len(got) == 5 * 24
    none = vectors.where("vec_id < 0")
    assert neighbours.nearest_neighbours(none, none).count() == 0


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # A conversation made up for this test.
    schemas = {"find": {"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}}},
               "sum": {"type": "object", "properties": {"of": {"type": "array"}}}}
    calls = [("b", "sum", '{"of": [{"$result": "a"}]}'), ("a", "find", '{"q": "x"}'), ("c", "find", '{"q": 1}'),
             ("d", "gone", "{}"), ("e", "find", "{"), ("f", "sum", '{"of": {"$result": "g"}}'), ("g", "sum", '{"of": {"$result": "f"}}')]
    rows = [(1, 0, "user", "héllo", None, None), (1, 1, "assistant", None, calls, None),
            *((1, 2, "tool", f"r-{i}", None, i) for i in "abcdefg"), (1, 1, "tool", "first", None, "a"),
            (1, 3, "tool", "lost", None, "z"), (None, None, None, None, [], None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, "
                                     "tool_calls array<struct<id:string,name:string,arguments:string>>, call_id string")
    got = sorted(format_tool_chats(messages, schemas).where("conv_id = 1").collect(), key=lambda r: (r.turn, r.step))
    linked = [r for r in got if r.step]
    assert [r.call_id for r in linked] == ["a", "c", "d", "e", "b", "f", "g"]
    assert [r.error for r in linked] == [None, "arguments.q is not of type string", "the tool is not known", "arguments are not JSON",
                                         None, *["calls wait for each other"] * 2]
    assert linked[0].json == '{"arguments":{"q":"x"},"id":"a","name":"find","result":"first","role":"tool_call"}'
    assert got[0].json == '{"content":"héllo","role":"user"}'
    assert [json.loads(r.json)["content"] for r in got if r.error == "no call"] == ["lost"]
    assert format_tool_chats(messages, schemas).count() == 11
    assert format_tool_chats(messages.limit(0), schemas).count() == 0


def test_equally_near_vectors_go_by_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 150)
    vector = np.array([0.3, -1.7, 2.2, 0.1])
    rows = [(i, (vector * (1 + i * 0.37)).tolist()) for i in range(400)] + [(i, [1.0, float(i), 0.0, 1.0]) for i in range(400, 500)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(vectors, vectors.where("vec_id in (0, 350)"), 5).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in got) == [
        (q, i + 1, x) for q, ids in ((0, [1, 2, 3, 4, 5]), (350, [0, 1, 2, 3, 4])) for i, x in enumerate(ids)]
