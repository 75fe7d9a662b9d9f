"""The fields inside serialized objects: their paths and kinds of value."""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import types as T

from webkpi.functions.literals import literal_to_json

_KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}
#: Fields that a task counts before it hands them on.
_FIELDS_HELD = 100_000


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def read_object(text: str | None) -> dict | None:
    """A JSON object; None for anything else."""
    try:
        value = json.loads(text or "", parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def read_literal(text: str | None) -> object:
    """A Python literal, without evaluating it; None where it is invalid."""
    rewritten = literal_to_json(text)
    return None if rewritten is None else json.loads(rewritten)


def fields_of(value: object, path: str) -> Iterator[tuple[str, str]]:
    """Path and kind of every field at any depth. ``[]`` stands for the elements of a list."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield f"{path}.{name}", _KINDS[type(inner)]
            yield from fields_of(inner, f"{path}.{name}")
    elif isinstance(value, list):
        for inner in value:
            yield from fields_of(inner, f"{path}[]")


def declared_fields(kind: T.DataType, path: str) -> Iterator[str]:
    """The paths of all fields that a schema declares."""
    if isinstance(kind, T.ArrayType):
        yield from declared_fields(kind.elementType, f"{path}[]")
    elif isinstance(kind, T.StructType):
        for field in kind.fields:
            yield f"{path}.{field.name}"
            yield from declared_fields(field.dataType, f"{path}.{field.name}")


def field_counter(readers: dict[str, Callable[[str | None], object]]):
    """A function over Arrow batches that counts the rows with each field, by ``batch`` and path."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, str], list] = {}

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([
                {"batch": batch, "path": path, "session_rows": n, "filled_rows": filled, "kinds": sorted(kinds)}
                for (batch, path), (n, filled, kinds) in found.items()],
                pa.schema([("batch", pa.int32()), ("path", pa.string()), ("session_rows", pa.int64()),
                           ("filled_rows", pa.int64()), ("kinds", pa.list_(pa.string()))]))

        for rows_in in batches:
            for row in rows_in.to_pylist():
                own: dict[str, set[str]] = {}
                for column, read in readers.items():
                    for path, kind in fields_of(read(row[column]), column):
                        own.setdefault(path, set()).add(kind)
                for path, kinds in own.items():
                    total = found.setdefault((row["batch"], path), [0, 0, set()])
                    total[0] += 1
                    total[1] += kinds != {"null"}
                    total[2] |= kinds
            if len(found) > _FIELDS_HELD:
                yield rows()
                found.clear()
        if found:
            yield rows()

    return counted


# Ship this module's code with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
