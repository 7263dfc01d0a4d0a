"""Strict JSON validation against a strict classifier written in Python."""

from __future__ import annotations

import json
import random

import pytest

from changeflow import config as C
from changeflow.functions import strict_json as J
from changeflow.operators import rows as R
from changeflow.operators import validate as V
from changeflow.plans.process import process_messages

from helpers import messages, utc

WS = " \t\r\n"


def classify(body: bytes | None) -> tuple[bool, str | None]:
    """(valid, reason) by the rules: one RFC 8259 value, no repeated names."""
    if body is None:
        return True, None
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return False, C.INVALID_UTF8
    if text.startswith("﻿"):
        text = text[1:]
    if text.strip(WS) == "":
        return True, None

    def no_repeats(pairs):
        names = [k for k, _ in pairs]
        if len(names) != len(set(names)):
            raise ValueError("repeated name")
        return dict(pairs)

    def no_constants(name):
        raise ValueError(name)

    decoder = json.JSONDecoder(object_pairs_hook=no_repeats, parse_constant=no_constants)
    stripped = text.lstrip(WS)
    try:
        _, end = decoder.raw_decode(stripped)
    except (ValueError, RecursionError):
        return False, C.MALFORMED_JSON
    if stripped[end:].strip(WS):
        return False, C.TRAILING_TOKENS
    return True, None


def run(spark, bodies):
    rows = [(i, b, {}, utc(2025, 3, 3)) for i, b in enumerate(bodies)]
    tagged = V.tag_validity(messages(spark, rows))
    got = {r["message_id"]: (r["valid"], r["reason"])
           for r in tagged.select("message_id", "valid", "reason").collect()}
    return [got[i] for i in range(len(bodies))]


# Bodies and outcomes taken from the job's validity rules.
EDGE_CASES = [
    ('{"data":{"z":1.50,"a":1e3,"n":null,"f":2.0}}', True),
    ('{"data":[1, null]}', True), ('{"data":"x"}', True), ('{"data":null}', True),
    ('{"data":"null"}', True), ("{}", True), ('{"Data":1}', True), ('[{"data":1}]', True),
    ("42", True), ("null", True), ("", True), (" \t\r\n", True),
    ('{"data":1} x', False), ('{"data":1}{"b":2}', False), ('{"data":1}]', False),
    ('{"data":1}}', False), ("1,2", False), ('{"a":1,"a":2}', False),
    ('{"data":{"a":1,"a":2}}', False), ('{"a":1,}', False), ('{"a":NaN}', False),
    ('{"a":01}', False), ("{'data':1}", False), ('{"data":', False),
    ('{"a":1,"\\u0061":2}', False), ('"a\tb"', False), ("01", False), ("truex", False),
]


def test_edge_cases(spark):
    bodies = [b for b, _ in EDGE_CASES] + [b"\x7b\xff\x7d", None, b"\xef\xbb\xbf{}",
                                           b"\xef\xbb\xbf\xef\xbb\xbf{}"]
    expected = [v for _, v in EDGE_CASES] + [False, True, True, False]
    got = run(spark, [b.encode() if isinstance(b, str) else b for b in bodies])
    assert [g[0] for g in got] == expected
    for body, g in zip(bodies, got):
        raw = body.encode() if isinstance(body, str) else body
        assert g == classify(raw), body


def test_bodies_of_any_size_and_depth_count(spark):
    bodies = ['{"data":' + "[" * 1001 + "]" * 1001 + "}", "9" * 1001, '"' + "x" * 21_000_000 + '"']
    assert run(spark, [b.encode() for b in bodies]) == [(True, None)] * 3


def test_only_json_white_space_makes_a_body_blank(spark):
    assert run(spark, [" \t\r\n".encode()]) == [(True, None)]
    blanks = ["\u2028", "\u0085", "  \u2029", "\u00a0", "\x0b"]
    assert run(spark, [b.encode() for b in blanks]) == [(False, C.MALFORMED_JSON)] * len(blanks)


SEEDS = [
    '{"data":{"id":1,"name":"Ana","tags":["a","b"],"n":null,"ok":true,"x":-1.5e-3}}',
    '[1, 2.0, "three", {"four": [4]}, null, false]',
    '{"data": {"note": "caf\\u00e9 \\ud83d\\ude00 \\"q\\"", "deep": {"a": {"b": [[]]}}}}',
    '"just text"', "12345678901234567890123", "-0.0", '{"a":{},"b":[]}',
    '{\n  "data": {\n    "k": "v"\n  }\n}',
]
NOISE = list('{}[]",:0123456789.-+eEtruefalsn \t\n\\/') + ["é", "😀"[:1], "\x00"]


def mutations(rng: random.Random, n: int) -> list[bytes]:
    out = []
    for _ in range(n):
        s = rng.choice(SEEDS)
        for _ in range(rng.randint(1, 3)):
            op = rng.random()
            pos = rng.randint(0, len(s))
            if op < 0.35 and s:
                s = s[:pos] + s[pos + 1:]
            elif op < 0.7:
                s = s[:pos] + rng.choice(NOISE) + s[pos:]
            elif op < 0.8:
                s = s[:pos]
            elif op < 0.9:
                s = s + rng.choice([" x", "}", "]", ",1", " 1", '{"b":2}'])
            else:
                s = s.replace('"b"', '"a"', 1)
        try:
            out.append(s.encode("utf-8"))
        except UnicodeEncodeError:
            out.append(s.encode("utf-8", "surrogatepass"))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_agrees_with_python_classifier(spark, seed):
    bodies = mutations(random.Random(seed), 1500) + [s.encode() for s in SEEDS]
    got = run(spark, bodies)
    bad = [(b, g, classify(b)) for b, g in zip(bodies, got) if g != classify(b)]
    assert not bad, bad[:10]


def test_payload_text_drops_one_mark_and_rejects_keep_it(spark):
    rows = [(1, b"\xef\xbb\xbf{\"data\":1}", {}, utc(2025, 3, 3)),
            (2, b"\xef\xbb\xbf{\"data\":1} x", {}, utc(2025, 3, 3)),
            (3, b"{\xff}", None, utc(2025, 3, 3))]
    p = process_messages(messages(spark, rows))
    got = {r["message_id"]: r for r in p.collect()}
    assert got[1]["payload_text"] == '{"data":1}'
    assert got[2]["payload_text"] is None
    assert got[2]["jsonPayload"] == '﻿{"data":1} x'
    assert got[2]["errorMessage"] == C.INVALID_JSON_MESSAGE
    assert got[3]["errorStackTrace"] == C.INVALID_UTF8
    assert "�" in got[3]["jsonPayload"]


def test_no_python_evaluation_in_plan(spark):
    p = process_messages(messages(spark, [(1, b"{}", {}, utc(2025, 3, 3))]))
    plan = p._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_no_body_is_parsed_inside_a_generator(spark):
    """Spark interprets what a generator is given, and parses a body anew for each column made from it."""
    rows = V.tag_validity(messages(spark, [(1, '{"data": [1]}', {}, utc(2025, 3, 3))]))
    for table in (rows, R.json_to_rows(rows.withColumnRenamed("reason", "why"), "payload_text")):
        plan = table._jdf.queryExecution().executedPlan().toString()
        given = [line for line in plan.splitlines() if "Generate inline" in line]
        assert given and not [line for line in given if "json" in line.replace("_json_", "")]


def test_bodies_that_hold_the_mark_behind_them(spark):
    # Made up for the test: texts that pretend to end where their array goes on.
    mark = f'"{J.END}"'
    texts = [mark, f'[{mark}]', f'{{"a":{mark}}}', f'1,{mark}', f'1,{mark}]', f'1,{mark}],[2', f'{{"a":[1]}},{mark}],[3',
             '{"a":[1]}', '[1],[2]', '1],[2', '[1]]']
    bodies = [t.encode() for t in texts]
    assert [valid for valid, _ in run(spark, bodies)] == [classify(b)[0] for b in bodies]
