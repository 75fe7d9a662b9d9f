"""Python-literal text to strict JSON, without evaluating anything.

The export writes ``hits`` with Python's ``repr``: single or double quotes,
backslash escapes (``\\'``, ``\\xNN``, ``\\uNNNN``, ``\\UNNNNNNNN``), ``True``,
``False`` and ``None``. Spark's JSON reader accepts single quotes but not the
rest, so the text is rewritten to compact JSON with the same value first.

The conversion is a small lexical rewrite: string tokens are cut out with one
regular expression, the text between them (brackets, commas, colons, numbers
and the three keywords) is rewritten in bulk, and the result is checked by a
JSON parser so that truncated or foreign input (calls, names, arithmetic)
becomes NULL. Output rules: no blanks outside strings, keys in input order,
numbers as written, ``true``/``false``/``null``; inside strings only ``"`` and
the backslash are escaped with a backslash and characters below U+0020 as
``\\u00xx``; every other character, astral ones included, is literal UTF-8. Of a
repeated key, the last value stands in the place of the first, as in Python.

It runs as a plain Python UDF, which takes few texts at a time. A session's
hits can be long, and thousands of them at once would fill a worker's memory.
"""

from __future__ import annotations

import json
import re
import sys

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A quoted string token in either quote style, with backslash escapes. Most strings are single-quoted and plain: the first
# group is their inside, which JSON has just so. The second group is any other token, quotes included.
_STRINGS = re.compile(
    r"""'([^'"\\\x00-\x1f]*)'|('[^'\\\n]*(?:\\(?:.|\n)[^'\\\n]*)*'|"[^"\\\n]*(?:\\(?:.|\n)[^"\\\n]*)*")"""
)
_TO_ESCAPE = re.compile(r'[\x00-\x1f"\\]')
# Two values separated only by blanks, such as "1 2", are not a literal.
_GLUED = re.compile(r"[\w.]\s+[\w.+\-]").search
# A trailing comma after a value (a string is marked by the NUL separator).
_TRAILING_COMMA = re.compile(r"(?<=[\]}\w.\x00]),(?=[\]}])")
# Bare words that the JSON parser takes, but Python literals do not have. It refuses all others itself.
_JSON_WORDS = ("true", "false", "null", "NaN", "Infinity")
_ESCAPE_SEQUENCE = re.compile(r"\\(?:x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}|[0-7]{1,3}|N\{[^}]*\}|[\\'\"\nabfnrtvxuUN])")
_DROP_BLANKS = str.maketrans("", "", " \t\r\n\f\v")


def _escape(m: re.Match) -> str:
    c = m.group()
    if c == '"' or c == "\\":
        return "\\" + c
    return "\\u%04x" % ord(c)


def _unescape(m: re.Match) -> str:
    return m.group().encode("ascii").decode("unicode_escape")


def _quoted(value: str) -> str:
    return '"' + _TO_ESCAPE.sub(_escape, value) + '"'


def _json_inside(token: str) -> str:
    """What stands between the double quotes in JSON for a string token."""
    body = token[1:-1]
    if "\\" in body:
        body = _ESCAPE_SEQUENCE.sub(_unescape, body)
    return _TO_ESCAPE.sub(_escape, body)


class _Number(str):
    """A number as it was written."""


def _compact(value) -> str:
    """Compact JSON for a parsed value whose numbers are kept as :class:`_Number`."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{_quoted(k)}:{_compact(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_compact, value)) + "]"
    if isinstance(value, str):
        return value if isinstance(value, _Number) else _quoted(value)
    return {True: "true", False: "false", None: "null"}[value]


def literal_to_json(text: str | None) -> str | None:
    """Compact JSON for a Python literal of lists, dicts, strings, numbers and keywords.

    Returns None for None, truncated or invalid text, and for anything outside
    that grammar. Nothing in the text is executed.
    """
    if text is None or "\x00" in text:
        return None
    parts = _STRINGS.split(text)
    between = "\x00".join(parts[0::3])
    if "'" in between or '"' in between or "\\" in between or _GLUED(between) or any(w in between for w in _JSON_WORDS):
        return None
    between = between.translate(_DROP_BLANKS)
    between = between.replace("True", "true").replace("False", "false").replace("None", "null")
    if ",]" in between or ",}" in between:
        between = _TRAILING_COMMA.sub("", between)
    try:
        strings = [plain if token is None else _json_inside(token) for plain, token in zip(parts[1::3], parts[2::3])]
        del parts[2::3]
        parts[0::2] = between.split("\x00")
        parts[1::2] = strings
        out = '"'.join(parts)
        objects: list[dict] = []
        json.loads(out, object_hook=objects.append)
        out.encode("utf-8")
        # Each pair has one colon, so a repeated key leaves fewer entries than colons.
        if sum(map(len, objects)) < between.count(":"):
            return _compact(json.loads(out, parse_int=_Number, parse_float=_Number))
    except (ValueError, UnicodeError, RecursionError):
        return None
    return out


# Ship this module's code with the UDF, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.udf(T.StringType(), useArrow=False)
def _literal_to_json_udf(text: str | None) -> str | None:
    return literal_to_json(text)


@F.udf(T.StringType(), useArrow=False)
def _list_to_json_udf(text: str | None) -> str | None:
    found = literal_to_json(text)
    return found if found and found[0] == "[" else None


def python_literal_to_json(text: Column | str, lists_only: bool = False) -> Column:
    """Column version of :func:`literal_to_json`; with ``lists_only``, anything but a list gives NULL.

    Declared non-deterministic so that Spark does not push a filter on the
    result below it and run the conversion twice. Use it in a ``select``, not
    inside an aggregate.
    """
    convert = _list_to_json_udf if lists_only else _literal_to_json_udf
    return convert.asNondeterministic()(F.col(text) if isinstance(text, str) else text)
