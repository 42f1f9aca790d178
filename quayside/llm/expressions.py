"""Building blocks for row-level operators based on Spark's built-in array functions."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.corpus import unused_column_name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often lambdas in ``body`` reference it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing any of the same name.

    The struct is wrapped in ``explode`` so that downstream filters reuse it instead of recomputing it.
    """
    temp_col = unused_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, F.explode(F.array(struct)))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal of any size as a single expression."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def total(
    values: Column, selector: Callable[[Column], Column] = lambda value: value
) -> Column:
    return F.aggregate(
        values, F.lit(0).cast("long"), lambda acc, value: acc + selector(value)
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan (e.g. running sum or maximum) by offset doubling in O(n log n)."""

    def step(acc: Column, exponent: Column) -> Column:
        offset = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.coalesce(combine(value, F.get(acc, i - offset)), value),
        )

    return let(
        values,
        lambda array: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(array) + 1))), array, step
        ),
    )


def word_windows(words: Column, width: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine(index, word, ...)`` to each sliding window of ``width`` words.

    ``words`` should be bound with ``let`` to avoid recomputing it.
    """
    first_words = F.slice(words, 1, F.greatest(F.size(words) - (width - 1), F.lit(0)))
    return F.transform(
        first_words,
        lambda word, i: combine(i, word, *(words[i + j] for j in range(1, width))),
    )
