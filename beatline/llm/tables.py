"""Helpers that several corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.workspace import fresh_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage, so nothing upstream is computed again when a later job
    reads the rows or when an executor is lost.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def own_name(prefix: str) -> str:
    """A column name that no input column has."""
    return f"__{prefix}_{uuid.uuid4().hex[:8]}"


def ascii_lower(text: Column | str) -> Column:
    """Lower-cases A-Z only; other letters stay as they are."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.col(text) if isinstance(text, str) else text, upper, upper.lower())


def row_key(*columns: Column | str) -> Column:
    """A key for joining rows back to what was derived from them; ids may be null or repeat.

    Rows that agree in all columns share it, and are then treated alike.
    """
    return F.struct(F.xxhash64(*columns).alias("a"), F.hash(*columns).alias("b"))


def once(make: Callable[[Column], Column], value: Column) -> Column:
    """``make(value)`` with ``value`` computed once, however often ``make`` uses it and wherever the optimizer moves it."""
    return F.transform(F.array(value), make)[0]
