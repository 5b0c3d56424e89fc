"""Payload functions: response bodies to nested values and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow.functions.time import ColumnOrName, _col


def is_json_value(c: ColumnOrName) -> Column:
    """True when the text is one JSON value and nothing else.  The parsers stop
    after the first value; in a list with one more value, text behind it shows."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), _col(c), F.lit(",0]"))) == 2, F.lit(False))


def is_json_object(c: ColumnOrName) -> Column:
    """True when the text is one JSON object; false for null, empty or
    truncated text, arrays, scalars, HTML, and an object with text after it."""
    space = F.lit(" \r\n\t")
    braces = F.ltrim(_col(c), space).startswith("{") & F.rtrim(_col(c), space).endswith("}")
    return F.coalesce(braces, F.lit(False)) & is_json_value(c)


def canonical_json(c: ColumnOrName) -> Column:
    """JSON text in one spelling: keys in order, no spaces, numbers without
    superfluous zeros.  Equal data give equal text (numbers written with an
    exponent keep a form of their own).  Text that can't be parsed stays."""
    return F.coalesce(F.to_json(F.try_parse_json(_col(c))), _col(c))


def parse_payload(c: ColumnOrName, schema: T.DataType) -> Column:
    """Response body -> nested value of the declared schema; absent fields are null."""
    return F.from_json(_col(c), schema)


def serialize_envelope(c: ColumnOrName) -> Column:
    """Nested value -> JSON text."""
    return F.to_json(_col(c))
