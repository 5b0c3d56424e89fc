"""Text helpers for city names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow.functions.time import ColumnOrName, _col


@F.pandas_udf(T.StringType())
def _folded(s: pd.Series) -> pd.Series:
    return s.map(lambda v: " ".join(unicodedata.normalize("NFC", v).casefold().split()) if isinstance(v, str) else v)


def fold_city_name(c: ColumnOrName) -> Column:
    """Folded form of a name: NFC normalization, trimmed, runs of white space
    made one space, case-folded ('Straße' and 'STRASSE' agree).  Spark has
    neither Unicode normalization nor full case folding built in, so this runs
    in an Arrow-batched pandas UDF."""
    return _folded(_col(c))
