"""Name keys and number formatting.

Room names are unique ignoring case and accents: two names are the same when
they are equal after Unicode case folding and removal of combining marks
(spaces count). Spark has no Unicode decomposition function, so the key is
computed by a vectorised Arrow helper; everything that uses the key (grouping,
joins, deduplication) runs in Spark.
"""

from __future__ import annotations

import unicodedata

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's helpers with the tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_name(name: str) -> str:
    """Case-folded text with every combining mark removed."""
    decomposed = unicodedata.normalize("NFD", unicodedata.normalize("NFD", name).casefold())
    return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))


@F.pandas_udf(T.StringType())
def _fold_names(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else fold_name(s), na_action="ignore")


def name_key(name: Column) -> Column:
    """Comparison key of a room name: equal keys mean the same name."""
    return _fold_names(name)


def format_count(count: Column) -> Column:
    """An integer written with a comma between each group of three digits (1234 -> '1,234')."""
    return F.format_number(count.cast("long"), 0)
