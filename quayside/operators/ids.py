"""Compact binary encoding of IDs to reduce shuffle size.

IDs make up most of a fact row, and shuffle compression is ineffective on random hex digits. An ID of
32 lowercase hex digits, the format of every surrogate key, is packed into 16 bytes. Any other ID keeps
its raw bytes, plus a padding byte if it is 16 bytes or longer, so the encoding is collision-free and
lossless. Packed IDs can be used as join and grouping keys, but do not preserve string sort order.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.quoting import identifier, literal

HEX_ID_PATTERN = r"^[0-9a-f]{32}\z"


def pack_id(column: str) -> Column:
    """Encode a string ID in its packed binary form."""
    quoted = identifier(column)
    return F.expr(f"""CASE
            WHEN {quoted} RLIKE {literal(HEX_ID_PATTERN)} THEN unhex({quoted})
            WHEN octet_length({quoted}) < 16 THEN binary({quoted})
            ELSE concat(binary({quoted}), X'00')
        END""")


def unpack_id(column: str) -> Column:
    """Decode a packed ID to its original string."""
    quoted = identifier(column)
    return F.expr(f"""CASE
            WHEN length({quoted}) = 16 THEN lower(hex({quoted}))
            WHEN length({quoted}) < 16 THEN string({quoted})
            ELSE string(substring({quoted}, 1, length({quoted}) - 1))
        END""")


def text_id_columns(df: DataFrame, id_columns: Collection[str]) -> list[str]:
    """Return the ``id_columns`` that have string type in ``df``."""
    return [
        name for name, dtype in df.dtypes if name in id_columns and dtype == "string"
    ]


def packed_id_columns(df: DataFrame, id_columns: Collection[str]) -> list[str]:
    """Return the ``id_columns`` that are packed (binary) in ``df``."""
    return [
        name for name, dtype in df.dtypes if name in id_columns and dtype == "binary"
    ]


def pack_ids(df: DataFrame, id_columns: Collection[str]) -> DataFrame:
    """Pack ``id_columns``, skipping any that are missing or not strings."""
    return df.withColumns(
        {name: pack_id(name) for name in text_id_columns(df, id_columns)}
    )


def unpack_ids(df: DataFrame, id_columns: Collection[str]) -> DataFrame:
    """Unpack ``id_columns`` to strings, skipping any that are missing or not packed."""
    return df.withColumns(
        {name: unpack_id(name) for name in packed_id_columns(df, id_columns)}
    )
