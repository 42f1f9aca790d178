"""Deterministic hash keys that are stable across builds and need no sequence generator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The null placeholder and separator follow the dbt_utils convention. Changing either would
# break matching with keys already published to dashboards and other warehouses.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"
KEY_PART_SEPARATOR = "-"


def surrogate_key(*columns: str) -> Column:
    """Return the lowercase hex MD5 hash of the natural key columns."""
    parts = [
        F.coalesce(F.col(column).cast("string"), F.lit(NULL_KEY_PART))
        for column in columns
    ]
    return F.md5(F.concat_ws(KEY_PART_SEPARATOR, *parts))


def fingerprint(*columns: str) -> Column:
    """Hash the columns to 32 bytes with SHA-256, preserving field boundaries and distinguishing null from empty."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
