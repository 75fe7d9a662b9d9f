"""Scalar column functions: measure parsing, rates, literal decoding, URL terms."""

from webkpi.functions.literals import literal_to_json, python_literal_to_json
from webkpi.functions.measures import (
    is_whole,
    rounded_ratio,
    text_as_double,
    whole_int,
    year_of,
)

__all__ = [
    "is_whole", "literal_to_json", "python_literal_to_json", "rounded_ratio",
    "text_as_double", "whole_int", "year_of",
]
