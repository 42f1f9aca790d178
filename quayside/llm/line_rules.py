"""Line-level text cleaning: evaluate each line, remove failing lines, and reject documents that lose too much text.

The rules follow the line filters published with C4 (Raffel et al., 2020) and RefinedWeb (Penedo et
al., 2023). All logic uses row-level Spark expressions, with no shuffles or Python UDFs.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.corpus import unused_column_name, text_or_empty, with_text
from quayside.llm.expressions import (
    let,
    named_struct,
    total,
    with_struct_fields,
    word_windows,
)

# Java regexes define whitespace as the space character and ASCII codes 9 to 13.
WORD_PATTERN = r"\S+"
SENTENCE_END_PATTERN = r"[.!?…][\"'”’»)\]]*+(?:\s|$)|[。！？।؟]|:\s*+$"
SYMBOLS = tuple("#*$%&|<>")
REPEATED_PUNCTUATION = ("!!", "??", "?!")
MENU_SEPARATORS = ("|", "•", "·", "›", " > ", " / ")
REPEAT_WINDOW = 3

# Common link and button labels.
NAVIGATION_PHRASES = (
    "about us",
    "add to cart",
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "main menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Common phrases in site-wide notices.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "cookie policy",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
RULE_NAMES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class LineRules:
    """Line-level and document-level thresholds. Line-level shares are measured in occurrences per character."""

    max_separator_share: float = 0.03
    max_symbol_share: float = 0.08
    max_stacked_mark_share: float = 0.04
    max_navigation_chars: int = 40
    max_notice_chars: int = 300
    max_lost_share: float = 0.4
    min_words: int = 50
    max_repeat_percent: int = 50


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate ``key``. The items must sort primarily by that key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, i - 1))) | (
                key(item) == key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), filter_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    N-grams are first sorted as longs (hash in the high bits, position in the low bits). Only those
    with matching hashes are compared as text.
    """

    def encode_ngram(position: Column, *ngram_words: Column) -> Column:
        return F.shiftleft(F.hash(*ngram_words).cast("long"), 32) + position

    def decode_ngram(encoded: Column) -> Column:
        position = encoded.bitwiseAND(2**32 - 1).cast("int")
        return named_struct(
            words=F.concat_ws(
                " ", *(words[position + i] for i in range(REPEAT_WINDOW))
            ),
            place=position,
        )

    def count_covered_words(positions: Column) -> Column:
        gaps = F.transform(
            positions, lambda position, i: position - F.get(positions, i - 1)
        )
        return total(gaps, lambda gap: F.least(gap, F.lit(REPEAT_WINDOW)))

    candidates = _find_duplicates(
        word_windows(words, REPEAT_WINDOW, encode_ngram),
        lambda encoded: F.shiftright(encoded, 32),
    )
    return let(
        F.sort_array(
            _find_duplicates(
                F.transform(candidates, decode_ngram), lambda ngram: ngram.words
            ).place
        ),
        count_covered_words,
    )


def _count_occurrences(text: Column, substrings: tuple[str, ...]) -> Column:
    """Count occurrences of ``substrings``. Most texts have none, which ``contains`` detects much faster than a regex."""
    has_any = reduce(or_, map(text.contains, substrings))
    return F.when(
        has_any, F.regexp_count(text, F.lit("|".join(map(re.escape, substrings))))
    ).otherwise(0)


def _first_violated_rule(line: Column, rules: LineRules) -> Column:
    """Return the name of the first rule the line violates, or null if it passes."""

    def exceeds_density(substrings: tuple[str, ...], max_share: float) -> Column:
        return let(
            _count_occurrences(line, substrings),
            lambda count: (count > 1) & (count > max_share * F.length(line)),
        )

    def is_short_with_phrase(phrases: tuple[str, ...], max_chars: int) -> Column:
        has_phrase = let(
            F.lower(line), lambda lowered: reduce(or_, map(lowered.contains, phrases))
        )
        return (F.length(line) <= max_chars) & has_phrase

    is_sentence = line.rlike(SENTENCE_END_PATTERN)
    is_link = (
        is_short_with_phrase(NAVIGATION_PHRASES, rules.max_navigation_chars)
        & ~is_sentence
    )
    is_noisy = exceeds_density(SYMBOLS, rules.max_symbol_share) | exceeds_density(
        REPEATED_PUNCTUATION, rules.max_stacked_mark_share
    )
    return (
        F.when(~line.rlike(WORD_PATTERN), F.lit(None))
        .when(
            exceeds_density(MENU_SEPARATORS, rules.max_separator_share) | is_link,
            "navigation",
        )
        .when(
            is_short_with_phrase(BOILERPLATE_PHRASES, rules.max_notice_chars),
            "boilerplate",
        )
        .when(is_noisy | ~is_sentence, "punctuation")
    )


def _evaluate_lines(lines: Column, rules: LineRules) -> Column:
    """Deduplicate lines, keeping the first occurrence, and tag each with the first rule it violates."""
    # Temporarily append a newline and the index to blank lines so that deduplication preserves them.
    keyed_lines = F.transform(
        lines,
        lambda line, i: F.when(line.rlike(WORD_PATTERN), line).otherwise(
            F.concat_ws("\n", line, i)
        ),
    )
    distinct_lines = F.transform(
        F.array_distinct(keyed_lines), lambda line: F.substring_index(line, "\n", 1)
    )
    return F.transform(
        distinct_lines,
        lambda line: named_struct(text=line, rule=_first_violated_rule(line, rules)),
    )


def line_report(text: Column | str, rules: LineRules = LineRules()) -> Column:
    """Return a struct of the columns that ``apply_line_rules`` adds."""
    text = text_or_empty(text)

    def compute_stats(words: Column) -> Column:
        lines = F.split(text, "\n")
        return named_struct(
            n_words=F.size(words).cast("long"),
            word_chars=F.length(F.array_join(words, "")).cast("long"),
            n_repeat_words=_count_repeated_words(words),
            n_lines=F.size(lines).cast("long"),
            lines=_evaluate_lines(lines, rules),
        )

    def join_valid_lines(stats: Column) -> Column:
        return F.array_join(
            F.filter(stats.lines, lambda line: line.rule.isNull()).text, "\n"
        )

    def build_report(stats: Column, cleaned_text: Column) -> Column:
        n_bytes = F.octet_length(text)
        lost_share = (n_bytes - F.octet_length(cleaned_text)) / F.greatest(
            n_bytes, F.lit(1)
        )
        too_repetitive = (
            100 * stats.n_repeat_words > rules.max_repeat_percent * stats.n_words
        )
        base_failed = (stats.n_words < rules.min_words) | too_repetitive
        violation_counts = {
            rule: F.size(F.filter(stats.lines.rule, F.lit(rule).eqNullSafe)).cast(
                "long"
            )
            for rule in RULE_NAMES
        }
        return named_struct(
            n_words=stats.n_words,
            word_chars=stats.word_chars,
            n_symbols=_count_occurrences(text, SYMBOLS).cast("long"),
            n_dup_lines=stats.n_lines - F.size(stats.lines),
            n_repeat_words=stats.n_repeat_words,
            base_failed=base_failed,
            kept=~base_failed & (lost_share <= rules.max_lost_share),
            lost_share=lost_share,
            **{f"n_{rule}_lines": count for rule, count in violation_counts.items()},
            cleaned_text=cleaned_text,
        )

    return let(
        let(_extract_words(text), compute_stats),
        lambda stats: let(join_valid_lines(stats), partial(build_report, stats)),
    )


def apply_line_rules(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add quality metrics for each full ``text``, along with ``cleaned_text`` and the ``kept`` flag.

    Metrics computed on the original text:

    - ``n_words``, ``word_chars`` and ``n_symbols``: counts of words, their characters, and symbols;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in trigrams that occur more than once;
    - ``base_failed``: the text has too few words or too many repeated words.

    Cleaning removes duplicate lines and counts every other removed line under the first rule it
    violates: ``n_navigation_lines`` (menus, link labels), ``n_boilerplate_lines`` (site notices)
    and ``n_punctuation_lines`` (no sentence terminator, or a high density of symbols or repeated
    punctuation). Blank lines are preserved. ``lost_share`` is the fraction of bytes removed.
    ``kept`` is true if the text passes the base checks and loses at most ``max_lost_share``.
    Values equal to a threshold pass.

    Null text is treated as empty and rejected. Runtime is O(n log n) for text of any length. Rows are
    evaluated independently, so duplicate rows get identical results and empty input gives empty
    output. Existing columns with these names are overwritten; all others pass through.
    """
    return with_struct_fields(docs, line_report("text", rules))


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Return the documents that pass ``apply_line_rules``, with their original columns and cleaned ``text``."""
    report_col = unused_column_name(docs, "report")
    evaluated_docs = docs.withColumn(
        report_col, F.explode(F.array(line_report("text", rules)))
    )
    return with_text(
        evaluated_docs.filter(F.col(report_col).kept), F.col(report_col).cleaned_text
    ).drop(report_col)
