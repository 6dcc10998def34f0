"""Type-tagged attribute values, as written by key-value stores and their change streams.

Each value is a one-key object naming its type, for example
``{"S": "text"}``, ``{"N": "3"}``, ``{"BOOL": true}``, ``{"NULL": true}``,
``{"L": [...]}``, ``{"M": {...}}``, ``{"SS": [...]}``, ``{"NS": [...]}``,
``{"B": "<base64>"}`` and ``{"BS": [...]}``.

Typed columns are read natively: ``from_json`` with a schema derived from the
wanted attributes, then casts. Turning a whole item into plain JSON is
recursive and schema-free, which native expressions cannot do; that one step
is an Arrow-batched Pandas UDF over a small pure-Python decoder.
"""

from __future__ import annotations

import json
from decimal import Decimal, InvalidOperation

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()


def tag_struct(*tags: str, **nested: T.DataType) -> T.StructType:
    """Schema of one tagged value carrying the given tags (all read as text or text arrays)."""
    fields = []
    for tag in tags:
        kind = T.ArrayType(_S) if tag in ("SS", "NS", "BS", "L") else _S
        fields.append(T.StructField(tag, kind))
    for tag, dtype in nested.items():
        fields.append(T.StructField(tag, dtype))
    return T.StructType(fields)


def text(v: Column) -> Column:
    return v["S"]


def number(v: Column, dtype: str) -> Column:
    return v["N"].try_cast("decimal(38,10)").try_cast(dtype) if dtype != "decimal(38,10)" else v["N"].try_cast(dtype)


def boolean(v: Column) -> Column:
    return v["BOOL"].try_cast("boolean")


def binary(v: Column) -> Column:
    return F.try_to_binary(v["B"], F.lit("base64"))


def string_set(v: Column) -> Column:
    return F.sort_array(v["SS"])


def number_set(v: Column, dtype: str = "bigint") -> Column:
    return F.sort_array(F.transform(v["NS"], lambda x: x.try_cast("decimal(38,10)").try_cast(dtype)))


def list_length(v: Column) -> Column:
    return F.when(v["L"].isNotNull(), F.size(v["L"]))


# Plain-JSON form of a whole tagged item.

def _number(text: str):
    try:
        d = Decimal(text)
    except (InvalidOperation, TypeError):
        return None
    if d == d.to_integral_value():
        return int(d)
    return d


def plain_value(value):
    """One tagged value as a plain Python value (numbers as int or Decimal)."""
    if not isinstance(value, dict) or len(value) != 1:
        return None
    (tag, v), = value.items()
    if tag == "S" or tag == "B":
        return v
    if tag == "N":
        return _number(v)
    if tag == "BOOL":
        return bool(v)
    if tag == "NULL":
        return None
    if tag == "L":
        return [plain_value(x) for x in v]
    if tag == "M":
        return {k: plain_value(x) for k, x in v.items()}
    if tag == "SS" or tag == "BS":
        return sorted(v)
    if tag == "NS":
        numbers = [_number(x) for x in v]  # unreadable ones become null, at the end
        return sorted((n for n in numbers if n is not None), key=Decimal) + [None] * numbers.count(None)
    return None


def _dump(v) -> str:
    if isinstance(v, Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, dict):
        return "{" + ",".join(json.dumps(k) + ":" + _dump(x) for k, x in v.items()) + "}"
    if isinstance(v, list):
        return "[" + ",".join(_dump(x) for x in v) + "]"
    return json.dumps(v)


def plain_item_json(item_text: str | None) -> str | None:
    """A tagged item (JSON text) as plain JSON text; NULL for NULL or unreadable input."""
    if item_text is None:
        return None
    try:
        item = json.loads(item_text)
    except ValueError:
        return None
    if not isinstance(item, dict):
        return None
    return _dump({k: plain_value(v) for k, v in item.items()})


@F.pandas_udf(T.StringType())
def plain_json(items: pd.Series) -> pd.Series:
    """Vectorised wrapper of ``plain_item_json`` over an Arrow batch."""
    return items.map(plain_item_json)
