"""Merge strategies that reduce each key to one row, regardless of how the rows are batched or ordered.

Each strategy builds a SQL template over ``{rows}``, so it can be stored with a table and applied on catalog reads.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from quayside.functions.quoting import identifier

# Builds the SQL template from the column types and key columns.
MergeStrategy = Callable[[Mapping[str, str], Sequence[str]], str]


def keep_first_by(*order_by: str) -> MergeStrategy:
    """Return a strategy that keeps the first row per key, sorted by ``order_by``."""

    def build_sql(dtypes: Mapping[str, str], keys: Sequence[str]) -> str:
        rank_sql = f"row_number() OVER (PARTITION BY {', '.join(map(identifier, keys))} ORDER BY {', '.join(order_by)})"
        return f"SELECT * EXCEPT (_rank) FROM (SELECT *, {rank_sql} AS _rank FROM {{rows}}) WHERE _rank = 1"

    return build_sql


def sum_columns(**derived: str) -> MergeStrategy:
    """Return a strategy that sums non-key columns, preserving types, and computes ``derived`` from the sums."""

    def build_sql(dtypes: Mapping[str, str], keys: Sequence[str]) -> str:
        keys_sql = ", ".join(map(identifier, keys))
        measures = {
            identifier(name): dtype
            for name, dtype in dtypes.items()
            if name not in (*keys, *derived)
        }
        sums_sql = ", ".join(
            f"CAST(sum({name}) AS {dtype}) AS {name}"
            for name, dtype in measures.items()
        )
        select_sql = ", ".join(
            ["*", *(f"{formula} AS {name}" for name, formula in derived.items())]
        )
        return f"SELECT {select_sql} FROM (SELECT {keys_sql}, {sums_sql} FROM {{rows}} GROUP BY {keys_sql})"

    return build_sql
