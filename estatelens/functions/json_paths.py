"""Which fields a JSON value holds, at any depth."""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Executors get these functions with the task, and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIELD_TYPES = T.ArrayType(T.StructType().add("path", "string").add("json_type", "string"))
KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", float: "number", type(None): "null"}


def field_types(text: str) -> set[tuple[str, str]]:
    """Path and type of every value. Steps are joined by dots; ``[]`` stands for
    any element of an array, and the empty path for the whole value."""
    found = set()
    todo = [(None, json.loads(text, parse_int=float))]
    while todo:
        path, value = todo.pop()
        found.add((path or "", KINDS[type(value)]))
        steps = value.items() if isinstance(value, dict) else (("[]", x) for x in value) if isinstance(value, list) else ()
        todo += [(name if path is None else f"{path}.{name}", below) for name, below in steps]
    return found


@F.pandas_udf(FIELD_TYPES)
def json_fields(texts: pd.Series) -> pd.Series:
    """``field_types`` of each text, each pair once."""
    return texts.map(lambda text: [{"path": path, "json_type": kind} for path, kind in field_types(text)])
