"""Search terms from shop search URLs.

A small per-value helper, run as an Arrow-batched pandas UDF on the search
page views only.
"""

from __future__ import annotations

import re
import sys
from urllib.parse import unquote_to_bytes

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEARCH_PREFIX = "/search?q="
_UNDECODED = re.compile("[\udc80-\udcff]")
_RUN_OF_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")


def _decode_escapes(m: re.Match) -> str:
    text = unquote_to_bytes(m.group()).decode("utf-8", "surrogateescape")
    return _UNDECODED.sub(lambda byte: f"%{ord(byte.group()) - 0xDC00:02X}", text)


def search_term(path: str | None) -> str | None:
    """The normalized search term of a ``/search?q=`` path, or None.

    The text after ``q=`` up to the next ``&``: ``+`` is a blank, ``%XX`` escapes
    are decoded as UTF-8 (bytes that are not valid UTF-8 are kept as written), blanks are trimmed and letters lower-cased by Unicode
    rules. An empty term gives None.
    """
    if path is None or not path.startswith(SEARCH_PREFIX):
        return None
    raw = path[len(SEARCH_PREFIX):].split("&", 1)[0].replace("+", " ")
    term = _RUN_OF_ESCAPES.sub(_decode_escapes, raw).strip().lower()
    return term or None


# Ship this module's code with the UDF, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.ArrayType(T.StringType()))
def _search_terms_udf(paths: pd.Series) -> pd.Series:
    return paths.map(lambda own: [term for term in map(search_term, own) if term])


def search_terms(paths: Column) -> Column:
    """The search terms in an array of paths (not NULL), see :func:`search_term`; other paths are left out."""
    return _search_terms_udf.asNondeterministic()(paths)
