"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubhouse.session import fresh_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to a new folder under the cluster's shared work folder and
    reread it. This cuts the lineage, so a lost executor costs a reread only."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def boxed(docs: DataFrame, **inner: Column) -> DataFrame:
    """The input rows as one struct column ``row`` beside the operator's own
    columns, so that no column name of the input can clash with them."""
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                       *[c.alias(name) for name, c in inner.items()])


def unboxed(df: DataFrame, columns: list[str], **added: Column) -> DataFrame:
    """Input columns again, followed by the operator's results. A result takes
    the place of an input column of the same name (in any letter case)."""
    taken = {name.lower() for name in added}
    kept = [F.col("row").getField(c).alias(c) for c in columns if c.lower() not in taken]
    return df.select(*kept, *[c.alias(name) for name, c in added.items()])


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often a lambda in it
    refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII strings take the built-in fast path."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower()))
