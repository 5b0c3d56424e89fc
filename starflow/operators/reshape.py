"""Projections, filters and reshaping of nested observations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow.functions import ingest_timestamp


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _leaf_columns(path: list[str], dtype: T.DataType, sep: str) -> list[Column]:
    if isinstance(dtype, T.StructType):
        out: list[Column] = []
        for field in dtype.fields:
            out.extend(_leaf_columns(path + [field.name], field.dataType, sep))
        return out
    expr = F.col(_quote(path[0]))
    for part in path[1:]:
        expr = expr.getField(part)
    return [expr.alias(sep.join(path))]


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Recursively turn struct field ``a.b`` into column ``a_b``; arrays stay
    whole and absent keys are null.  One generated ``select``, no shuffle."""
    cols: list[Column] = []
    for field in df.schema.fields:
        cols.extend(_leaf_columns([field.name], field.dataType, sep))
    return df.select(*cols)


def promote_first(df: DataFrame, array_col: str, prefix: str, sep: str = "_") -> DataFrame:
    """Replace an array of structs by the fields of its element 0, named
    ``<prefix>_<field>``, in the array's place.  An empty or null array gives
    nulls; later elements are ignored."""
    dtype = df.schema[array_col].dataType
    assert isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType)
    first = F.get(F.col(_quote(array_col)), 0)
    cols: list[Column] = []
    for field in df.schema.fields:
        if field.name != array_col:
            cols.append(F.col(_quote(field.name)))
            continue
        for sub in dtype.elementType.fields:
            cols.append(first.getField(sub.name).alias(f"{prefix}{sep}{sub.name}"))
    return df.select(*cols)


def drop_if_present(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop columns, ignoring names the frame does not have."""
    return df.drop(*cols)


def select_matching(df: DataFrame, pattern: str, extra: Sequence[str] = ()) -> DataFrame:
    """Columns whose whole name matches the regex ``pattern``, then ``extra``."""
    return df.select(df.colRegex(f"`{pattern}`"), *extra)


def project(df: DataFrame, mapping: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Pick columns, renaming ``{source: target}`` where given."""
    if isinstance(mapping, Mapping):
        return df.select(*[F.col(_quote(s)).alias(t) for s, t in mapping.items()])
    return df.select(*[F.col(_quote(s)) for s in mapping])


def keys_first(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Move key columns to the front, keeping the order of the rest."""
    rest = [c for c in df.columns if c not in keys]
    return df.select(*[_quote(c) for c in [*keys, *rest]])


def drop_null_times(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose time is present."""
    return df.filter(F.col(col).isNotNull())


def stack_times(df: DataFrame, cols: Sequence[str], labels: Sequence[str] | None = None,
                keep: Sequence[str] = ()) -> DataFrame:
    """UNION ALL of several time columns into one ``time`` column, with
    ``role_rank`` (position in ``cols``) and ``role`` labels, in one pass:
    ``posexplode`` of an array, no union of scans."""
    labels = list(labels or cols)
    roles = F.array(*[
        F.struct(F.lit(i).alias("role_rank"), F.lit(lab).alias("role"), F.col(c).alias("time"))
        for i, (c, lab) in enumerate(zip(cols, labels))
    ])
    return df.select(*keep, F.inline(roles))


def union_history(existing: DataFrame | None, new: DataFrame) -> DataFrame:
    """UNION ALL by column name, null-filling columns one side lacks."""
    if existing is None:
        return new
    return existing.unionByName(new, allowMissingColumns=True)


def wrap_envelope(fetched_at: Column, data: Column) -> Column:
    """Wrap a payload as ``{timestamp, data}``, the form archives keep it in."""
    return F.struct(ingest_timestamp(fetched_at).alias("timestamp"), data.alias("data"))
