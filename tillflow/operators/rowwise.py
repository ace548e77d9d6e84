"""Row-wise transforms and stream merging."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import reduce as _fold

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow._shipping import ship_by_value

ship_by_value(sys.modules[__name__])


def map_rows(df: DataFrame, *exprs: Column | str) -> DataFrame:
    """One output row per input row, from column expressions evaluated in the JVM."""
    return df.select(*exprs)


def map_rows_pandas(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str) -> DataFrame:
    """One output row per input row, from a Python function over pandas batches.

    ``fn`` maps a batch to a batch of the same length with columns of
    ``schema``; batches travel in Arrow form. Prefer ``map_rows`` where the
    logic can be written as columns.
    """

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = fn(batch)
            if len(out) != len(batch):
                raise ValueError("map_rows functions must return one row per input row")
            yield out

    return df.mapInPandas(apply, schema)


def flat_map(df: DataFrame, array_expr: Column, name: str, keep: list[str] | None = None) -> DataFrame:
    """Zero or more rows per input row: one per element of ``array_expr``, kept columns repeated."""
    kept = df.columns if keep is None else keep
    return df.select(*kept, F.explode(array_expr).alias(name))


def flat_map_pandas(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str) -> DataFrame:
    """Zero or more rows per input row, from a Python function over pandas batches."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(apply, schema)


def union_streams(*dfs: DataFrame) -> DataFrame:
    """Merge tables or streams by column name, keeping every copy of every row."""
    if not dfs:
        raise ValueError("union_streams needs at least one input")
    return _fold(lambda a, b: a.unionByName(b), dfs)
