"""Expressions over free text: place names and review comments."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_not_blank(text: str) -> Column:
    """Return whether the text contains anything besides spaces, tabs and line breaks, or null for null input."""
    return F.col(text).rlike(r"[^ \t\r\n]")


def words(text: str) -> Column:
    """Tokenize text into case-folded words and symbols such as emoji, preserving order."""
    return F.regexp_extract_all(
        F.lower(F.upper(text)), F.lit(r"[\p{L}\p{M}\p{N}]+|\p{So}"), 0
    )


def spelling_key(name: str) -> Column:
    """Build a match key by normalizing a name's case, accents, Unicode form and whitespace.

    Spark has no Unicode normalization, so that step runs in a Python UDF. Apply this to distinct
    names rather than to every row.
    """

    @F.arrow_udf("string")
    def normalize_nfd(names: pa.Array) -> pa.Array:
        return pa.array(
            [text and unicodedata.normalize("NFD", text) for text in names.to_pylist()],
            pa.string(),
        )

    unaccented = F.regexp_replace(normalize_nfd(name), r"\p{M}+", "")
    return F.trim(F.regexp_replace(F.lower(unaccented), r"\s+", " "))
