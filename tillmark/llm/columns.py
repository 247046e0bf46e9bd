"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    md5,
    struct,
    transform,
    unhex,
)

from tillmark.sources.schemas import quoted


def named(name: str) -> Column:
    return col(quoted(name))


def text_or_empty(text: Column) -> Column:
    return coalesce(text.cast("string"), lit(""))


def fingerprint(*values: Column) -> Column:
    """Return a 16-byte hash of the values, treating null as distinct from every other value."""
    digests = [coalesce(md5(value.cast("string")), lit("")) for value in values]
    return unhex(md5(concat_ws(",", *digests)))


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Expand the ``row`` struct and append ``new_columns``, which replace any fields of the same name."""
    passthrough_fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return df.select(
        *[col("row").getField(name).alias(name) for name in passthrough_fields],
        *[value.alias(name) for name, value in new_columns.items()],
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Spark would otherwise re-evaluate it for every array element in a higher-order function.
    """
    return transform(array(value), lambda x: func(x))[0]
