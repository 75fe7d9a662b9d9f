"""The Python-literal to JSON rewrite, against Python's own literal parser."""

from __future__ import annotations

import ast
import json
import sys

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import data_root
from webkpi.functions.literals import literal_to_json, python_literal_to_json


def python_value(text):
    try:
        return ast.literal_eval(text)
    except Exception:
        return None


@pytest.mark.parametrize("text, expected", [
    ("[{'hitNumber': '1', 'isEntrance': True, 'isExit': False, 'referer': None}]",
     '[{"hitNumber":"1","isEntrance":true,"isExit":false,"referer":null}]'),
    ("[{'product': [{'v2ProductName': \"Men's Tee\"}]}]", '[{"product":[{"v2ProductName":"Men\'s Tee"}]}]'),
    ("[{'page': {'pageTitle': 'True story: None, False'}}]", '[{"page":{"pageTitle":"True story: None, False"}}]'),
    ("[{'referer': 'it\\'s \"x\"'}]", '[{"referer":"it\'s \\"x\\""}]'),
    ("[{'referer': 'a\\xa0b'}]", '[{"referer":"a b"}]'),
    ("[{'referer': '\\U000e0001'}]", '[{"referer":"\U000e0001"}]'),
    ("[{'t': 'tab\\there'}]", '[{"t":"tab\\u0009here"}]'),
    ("[{'n': 1.50, 'm': -3}]", '[{"n":1.50,"m":-3}]'),
    ("[1, 2,]", "[1,2]"),
    ("[{'a': 1, 'b': [True, None, '\\n\"'], 'a': {'c': 2, 'c': 1.50}}]", '[{"a":{"c":1.50},"b":[true,null,"\\u000a\\""]}]'),
    ("'\\ł \\q'", '"\\\\ł \\\\q"'),
    ("[1e5]", "[1e5]"),
    ("[]", "[]"),
])
def test_known_cases(text, expected):
    assert literal_to_json(text) == expected


@pytest.mark.parametrize("text, expected", [
    # Colons and keywords inside strings are no pairs and no values; quotes of either kind may stand beside each other.
    ("[{'a: b': 'true: null', 'c': \"NaN's: \"}, {}]", '[{"a: b":"true: null","c":"NaN\'s: "},{}]'),
    ("[{'a': 'say \"x\"', \"b's\": '', '': None}]", '[{"a":"say \\"x\\"","b\'s":"","":null}]'),
    # Keys that are written differently, but are equal, are repeats; so are those of an inner object only.
    ("[{'\\x61': 1, 'b': ':', 'a': 2}]", '[{"a":2,"b":":"}]'),
    ("[{'a': 1}, {'a': [{'b': 1, \"b\": 2.0}]}]", '[{"a":1},{"a":[{"b":2.0}]}]'),
    ("[{'a': 'raw\ttab'}]", '[{"a":"raw\\u0009tab"}]'),
    ("[True, 'a' 'b']", None),
    ("[b'a']", None),
    ("[Truefalse]", None),
    ("[{'a': 1, 'a': nan}]", None),
    ("", None),
])
def test_strings_keys_and_words_in_odd_places(text, expected):
    assert literal_to_json(text) == expected


@pytest.mark.parametrize("text", [
    None, "junk", "print(1)", "[{'a': 'b'", "[1 2]", "[,]", "[1 + 2]", "[x]", "__import__('os')",
    "[{'a': f(1)}]", "(1, 2)", "[true]", "[null]", "[NaN]", "[Infinity]", "[{'a': -Infinity}]",
])
def test_invalid_or_foreign_text_gives_none(text):
    # Made-up hostile or broken inputs: nothing may be evaluated, all give None.
    assert literal_to_json(text) is None


def test_plain_strings_are_rewritten_in_bulk():
    def calls(text):
        seen = []
        sys.setprofile(lambda frame, event, arg: seen.append(frame.f_code.co_name) if event == "call" else None)
        try:
            literal_to_json(text)
        finally:
            sys.setprofile(None)
        return len(seen)

    hit = {"type": "PAGE", "page": {"pagePath": "/home"}, "isExit": None}
    assert calls(repr([hit] * 500)) == calls(repr([hit]))


_scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6), st.text(max_size=12))
_values = st.recursive(
    _scalars,
    lambda inner: st.one_of(st.lists(inner, max_size=4), st.dictionaries(st.text(max_size=6), inner, max_size=4)),
    max_leaves=12,
)


@settings(max_examples=300, deadline=None)
@given(_values)
def test_round_trip_of_python_repr(value):
    text = repr(value)
    out = literal_to_json(text)
    try:
        text.encode("utf-8")
    except UnicodeEncodeError:
        assert out is None
        return
    assert out is not None
    assert json.loads(out) == value


def test_matches_python_parser_on_every_exported_row():
    folder = f"{data_root()}/odd"
    for table in ["visit_batch_01", "visit_batch_02", "visit_batch_03"]:
        for text in pq.read_table(f"{folder}/{table}.parquet", columns=["hits"]).column(0).to_pylist():
            out = literal_to_json(text)
            expected = python_value(text) if text is not None else None
            if expected is None or not isinstance(expected, (list, dict)):
                assert out is None or json.loads(out) == expected
            else:
                assert out is not None and json.loads(out) == expected


@pytest.mark.parametrize("lists_only, expected", [(False, "{}"), (True, None)])
def test_column_reaches_python_few_texts_at_a_time(spark, lists_only, expected):
    texts = spark.createDataFrame([("{}",), ("[1, ]",), ("[1",), (None,)], "text string")
    found = texts.select(python_literal_to_json("text", lists_only))
    assert [r[0] for r in found.collect()] == [expected, "[1]", None, None]
    # Arrow batches hold thousands of rows, whose long texts would all be in memory together.
    assert "BatchEvalPython" in found._jdf.queryExecution().executedPlan().toString()
