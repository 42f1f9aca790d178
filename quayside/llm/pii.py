"""PII detection and redaction using fixed rules and patterns bootstrapped from their matches.

Validated email addresses, IP addresses, card and phone numbers are the seeds. Every other long token
with a digit is a candidate. Each mention yields lexical patterns: the preceding words, the following
word, and its shape. Patterns and instances form a graph, which is scored iteratively as in Snowball
(Agichtein and Gravano, 2000): a pattern is trusted if nearly all its instances are accepted, and an
instance is accepted if trusted patterns match it. This detects keys, account numbers and other
identifiers from their context even when no rule covers them.

Credentials appear in different contexts than addresses, so they need their own seed entities. A candidate
is accepted from the start if it has a well-known key format, is assigned anywhere to a label such as
``password``, or is on the caller's list of known identifiers.

A value assigned, as in ``name: value``, to such a label or under a trusted pattern is flagged at that
position regardless of its length or digits. It may be a common word, so this alone does not flag other occurrences.

Everything runs as DataFrame operations. Instances are stored only as hashes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial, reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.corpus import row_key, unused_column_name, with_text
from quayside.llm.expressions import let, named_struct, prefix_scan, total
from quayside.operators.joins import lookup, union_all
from quayside.session import materialize

# Possessive quantifiers and lookbehinds do not affect matches; they avoid deep recursion and quadratic time on long runs.
EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP_PATTERN = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"
TOKEN_PATTERN = r"[\p{L}0-9]++(?:[_.@/+-]++[\p{L}0-9]++)*+"
CANDIDATE_PATTERN = r"(?<![\p{L}0-9_.@/+-])(?=[\p{L}_.@/+-]*+[0-9])" + TOKEN_PATTERN
MIN_CANDIDATE_CHARS = 8
DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Dates, dotted numbers and invalid card numbers. Learned patterns skip them; a label or the caller's list can flag them.
NON_IDENTIFIER_PATTERN = (
    rf"^(?:{DATE_PATTERN}|[0-9]++(?:[./][0-9]++)++|(?:[0-9]-?){{12,19}})$"
)
# Except for access keys, every seed, candidate and assignment contains one of these characters.
PREFILTER_PATTERN = "[0-9@:=]"

# Published access key formats as (prefix, suffix regex): AWS, GitHub, Slack, Stripe, Google, and JSON web tokens.
KEY_FORMATS = (
    ("AKIA", r"[A-Z0-9]{16}"),
    ("ASIA", r"[A-Z0-9]{16}"),
    *((f"gh{kind}_", r"[A-Za-z0-9]{36,}") for kind in "pousr"),
    ("xox", r"[abprs]-[A-Za-z0-9-]{10,}"),
    ("sk_", r"(?:live|test)_[A-Za-z0-9]{16,}"),
    ("rk_", r"(?:live|test)_[A-Za-z0-9]{16,}"),
    ("AIza", r"[\w-]{35}"),
    ("eyJ", r"[\w-]++\.eyJ[\w-]++\.[\w-]++"),
)
# Field names used for credentials and personal identifiers in forms and configuration files.
FIELD_LABELS = (
    "access key",
    "account number",
    "api key",
    "iban",
    "passphrase",
    "passport number",
    "passwd",
    "password",
    "secret",
    "secret key",
    "ssn",
    "token",
)
ASSIGNMENT_PATTERN = r"""["']?[ \t]{0,3}[:=]"""
VALUE_PREFIX_PATTERN = r"""[=>]?+[ \t]*+["']?+"""
# A quoted string, or everything up to whitespace, including further digit groups and excluding trailing punctuation.
FIELD_VALUE_PATTERN = (
    r"""(?<=")(?:[^"\\\n]|\\.)++(?=")|(?<=')(?:[^'\\\n]|\\.)++(?=')"""
    r"""|(?!["'])(?:[.,;)"']*+[^\s.,;)"']++|(?<=[0-9])\x20(?=[0-9]))++"""
)
# Tokens are machine-generated, so a date after this label is an issue or expiry date.
DATE_VALUE_LABEL_PATTERN = rf"(?i)token{ASSIGNMENT_PATTERN}{VALUE_PREFIX_PATTERN}\z"

CONTEXT_CHARS = 64
CONTEXT_SEPARATOR_PATTERN = r"[^\p{L}0-9\n]{0,5}"
WORD_BEFORE_PATTERN = rf"\p{{L}}++{CONTEXT_SEPARATOR_PATTERN}\z"
TWO_WORDS_BEFORE_PATTERN = rf"\p{{L}}++{CONTEXT_SEPARATOR_PATTERN}{WORD_BEFORE_PATTERN}"
WORD_AFTER_PATTERN = rf"\A{CONTEXT_SEPARATOR_PATTERN}\p{{L}}++"

DISCOVERED_KIND = "identifier"
SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int>>"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (1 + position % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    checksum = total(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    )
    return F.when(F.length(_extract_digits(value)).between(12, 19), checksum % 10 == 0)


SEED_RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (EMAIL_PATTERN, lambda value: F.lit(True)),
    "ip": (IP_PATTERN, _is_ip),
    "card": (CARD_PATTERN, _is_card),
    "phone": (
        PHONE_PATTERN,
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
}
KINDS = (*SEED_RULES, DISCOVERED_KIND)


@dataclass(frozen=True)
class BootstrapConfig:
    """Configuration for pattern bootstrapping.

    A pattern's confidence is ``sum(belief) / (count + doubt)`` over its distinct instances.
    ``key_formats`` pair a literal prefix with a suffix regex; such keys are candidates even without a digit.
    ``field_labels`` match case-insensitively, with words joined directly or by a space, underscore or hyphen.
    """

    passes: int = 3
    min_confidence: float = 0.75
    doubt: float = 1.0
    key_formats: tuple[tuple[str, str], ...] = KEY_FORMATS
    field_labels: tuple[str, ...] = FIELD_LABELS

    @property
    def key_pattern(self) -> str:
        formats = (re.escape(prefix) + suffix for prefix, suffix in self.key_formats)
        return rf"(?<![\p{{L}}0-9_-]){_regex_alternation(formats)}(?![\p{{L}}0-9])"

    @property
    def label_pattern(self) -> str:
        labels = (
            "[ _-]?".join(map(re.escape, label.split())) for label in self.field_labels
        )
        return rf"(?iu:(?<!\p{{L}}){_regex_alternation(labels)}{ASSIGNMENT_PATTERN})"

    @property
    def assignment_pattern(self) -> str:
        """Regex from ``:`` or ``=`` to the end of the value. These are rare, so labels are only checked by lookbehind."""
        return rf"[:=](?:(?<={self.label_pattern}){VALUE_PREFIX_PATTERN}(?:{FIELD_VALUE_PATTERN})|{VALUE_PREFIX_PATTERN}{TOKEN_PATTERN})"


def _regex_alternation(patterns: Iterable[str]) -> str:
    return f"(?:{'|'.join(patterns) or '(?!)'})"


def _may_contain_pii(config: BootstrapConfig) -> Column:
    """Build the prefilter. It runs on every text, so it searches for key prefixes instead of the much slower key regex."""
    prefix_checks = (F.col("text").contains(prefix) for prefix, _ in config.key_formats)
    return reduce(
        or_, prefix_checks, F.col("text").rlike(PREFILTER_PATTERN)
    ).eqNullSafe(True)


def _is_explicit_identifier(
    before: Column, value: Column, config: BootstrapConfig, assigned: bool
) -> Column:
    """Return whether a value has a known key format or is assigned to a sensitive field label.

    A date counts as an identifier only at the position where it is ``assigned``.
    """
    before = F.right(before, F.lit(CONTEXT_CHARS))
    is_plain_date = value.rlike(f"^{DATE_PATTERN}$") & (
        before.rlike(DATE_VALUE_LABEL_PATTERN) if assigned else F.lit(True)
    )
    return before.rlike(
        rf"{config.label_pattern}{VALUE_PREFIX_PATTERN}\z"
    ) & ~is_plain_date | value.rlike(config.key_pattern)


def _extract_context_patterns(before: Column, value: Column, after: Column) -> Column:
    before = F.lower(F.right(before, F.lit(CONTEXT_CHARS)))
    after = F.lower(F.left(after, F.lit(CONTEXT_CHARS)))
    shape_char = (
        F.when(value.rlike(r"\p{Ll}"), "x")
        .when(value.rlike(r"\p{L}"), "X")
        .otherwise("9")
    )
    patterns = F.array(
        F.concat(F.regexp_extract(before, WORD_BEFORE_PATTERN, 0), F.lit("<>")),
        F.concat(F.regexp_extract(before, TWO_WORDS_BEFORE_PATTERN, 0), F.lit("<>")),
        F.concat(F.lit("<>"), F.regexp_extract(after, WORD_AFTER_PATTERN, 0)),
        F.concat(
            F.lit("<"),
            F.regexp_replace(value, F.lit(r"[\p{L}0-9]"), shape_char),
            F.lit(">"),
        ),
    )
    return F.array_remove(patterns, "<>")


def _find_matches(
    text: Column,
    config: BootstrapConfig,
    rank: int,
    pattern: str,
    is_valid: Callable[[Column], Column],
    assigned: bool = False,
) -> Column:
    """Return the valid matches with their offsets, computed from the lengths of the matches and gaps.

    The match for an ``assigned`` value starts at the assignment operator, which is treated as context.
    """

    def build_mentions(segments: Column) -> Column:
        def build_mention(end: Column, i: Column) -> Column:
            before = segments.gaps[i]
            value = segments.values[i]
            if assigned:
                prefix = F.regexp_extract(value, f"^[:=]{VALUE_PREFIX_PATTERN}", 0)
                # The previous match may have consumed this match's label as its value.
                before = F.concat_ws("", F.get(segments.values, i - 1), before, prefix)
                value = F.substr(value, F.length(prefix) + 1)
            mention = named_struct(
                start=end - F.length(value),
                rank=F.lit(rank),
                end=end,
                instance=F.xxhash64(value),
                harmless=value.rlike(NON_IDENTIFIER_PATTERN),
                declared=(
                    _is_explicit_identifier(before, value, config, assigned)
                    if KINDS[rank] == DISCOVERED_KIND
                    else F.lit(False)
                ),
                assigned=F.lit(assigned),
                patterns=_extract_context_patterns(before, value, segments.gaps[i + 1]),
            )
            return F.when(is_valid(value), mention)

        strides = F.transform(
            segments.values,
            lambda value, i: F.length(segments.gaps[i]) + F.length(value),
        )
        return F.array_compact(F.transform(prefix_scan(strides, add), build_mention))

    return let(
        named_struct(
            values=F.regexp_extract_all(text, F.lit(pattern), 0),
            gaps=F.split(text, pattern),
        ),
        build_mentions,
    )


def _is_seed(rank: Column) -> Column:
    return rank < len(SEED_RULES)


def extract_mentions(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Extract all seeds, candidates that overlap no seed, and ``assigned`` values, each with its row ``key``."""
    candidate_pattern = f"{CANDIDATE_PATTERN}|{config.key_pattern}"
    rules = [
        *SEED_RULES.values(),
        (candidate_pattern, lambda value: F.length(value) >= MIN_CANDIDATE_CHARS),
    ]
    matches_by_rule = (
        _find_matches(F.col("text"), config, rank, *rule)
        for rank, rule in enumerate(rules)
    )
    sorted_matches = F.sort_array(F.concat(*matches_by_rule))

    def drop_overlapping_candidates(matches: Column, max_ends: Column) -> Column:
        def should_keep(mention: Column, i: Column) -> Column:
            overlaps = (F.get(max_ends, i - 1) > mention.start) | (
                F.get(matches, i + 1).start < mention.end
            )
            return _is_seed(mention.rank) | ~overlaps.eqNullSafe(True)

        return F.filter(matches, should_keep)

    mentions = let(
        sorted_matches,
        lambda matches: let(
            prefix_scan(matches.end, F.greatest),
            partial(drop_overlapping_candidates, matches),
        ),
    )
    rule = config.assignment_pattern, lambda value: F.lit(True)
    assigned = _find_matches(
        F.col("text"), config, KINDS.index(DISCOVERED_KIND), *rule, assigned=True
    )
    return docs.filter(_may_contain_pii(config)).select(
        row_key().alias("key"), F.inline(F.concat(mentions, assigned))
    )


def bootstrap(
    mentions: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    known: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return trusted patterns with their ``confidence`` and accepted instances with their ``belief``.

    ``mentions`` is the output of ``extract_mentions``.
    The graph has one edge per distinct pattern and instance, so duplicate documents add no evidence.
    ``known`` supplies any number of additional seed entities in its ``value`` column.
    """
    mentions = mentions.filter(~F.col("assigned"))
    exploded = mentions.select(
        F.explode("patterns").alias("pattern"),
        "instance",
        "harmless",
        "rank",
        "declared",
    )
    evidence = _is_seed(F.min("rank")).alias("seed"), F.bool_or("declared").alias(
        "declared"
    )
    edges = materialize(
        exploded.groupBy("pattern", "instance", "harmless").agg(*evidence),
        "pattern-graph",
    )
    candidate_edges = edges.filter(~F.col("seed") & ~F.col("harmless"))
    confirmed = edges.filter("declared").select("instance")
    if known is not None:
        confirmed = confirmed.union(
            known.dropna(subset="value").select(
                F.xxhash64(F.col("value").cast("string"))
            )
        )

    def score_instances(patterns: DataFrame) -> DataFrame:
        matched = lookup(candidate_edges, patterns, "pattern", "inner").select(
            "instance", "confidence"
        )
        votes = matched.unionByName(confirmed.withColumn("confidence", F.lit(1.0)))
        return votes.groupBy("instance").agg(
            (1 - F.product(1 - F.col("confidence"))).alias("belief")
        )

    belief = F.when(F.col("seed"), 1.0).otherwise(F.coalesce("belief", F.lit(0.0)))
    # Round so that floating-point summation order cannot move a pattern across the threshold.
    confidence = F.round(F.sum(belief) / (F.count("*") + config.doubt), 9).alias(
        "confidence"
    )
    trusted_patterns = edges.select("pattern", F.lit(0.0).alias("confidence")).limit(0)
    for _ in range(config.passes):
        scored = (
            lookup(edges, score_instances(trusted_patterns), "instance")
            .groupBy("pattern")
            .agg(confidence)
        )
        trusted_patterns = materialize(
            scored.filter(F.col("confidence") >= config.min_confidence),
            "trusted-patterns",
        )
    return trusted_patterns, score_instances(trusted_patterns)


def _resolve_span_overlaps(spans: Column) -> Column:
    """Sort the spans and trim discovered spans so they overlap neither seeds nor each other."""

    def drop_nested_spans(sorted_spans: Column) -> Column:
        def filter_by_end(max_ends: Column) -> Column:
            def should_keep(span: Column, i: Column) -> Column:
                return _is_seed(span.rank) | (
                    span.end > F.coalesce(F.get(max_ends, i - 1), F.lit(0))
                )

            return F.filter(sorted_spans, should_keep)

        return let(prefix_scan(sorted_spans.end, F.greatest), filter_by_end)

    def trim_discovered_spans(sorted_spans: Column) -> Column:
        def running_max_end(for_seeds: bool) -> Column:
            ends = F.transform(
                sorted_spans,
                lambda span: F.when(
                    _is_seed(span.rank) == for_seeds, span.end
                ).otherwise(0),
            )
            return prefix_scan(ends, F.greatest)

        def build_segments(max_ends: Column) -> Column:
            def build_segment(span: Column, i: Column) -> Column:
                start = F.greatest(span.start, max_ends.seeds[i])
                end = F.least(max_ends.others[i], F.get(sorted_spans, i + 1).start)
                return F.when(
                    start < end,
                    named_struct(
                        start=start, rank=F.lit(KINDS.index(DISCOVERED_KIND)), end=end
                    ),
                )

            return F.array_compact(F.transform(sorted_spans, build_segment))

        return let(
            named_struct(seeds=running_max_end(True), others=running_max_end(False)),
            build_segments,
        )

    sortable_spans = F.transform(
        spans,
        lambda span: named_struct(
            start=span.start, rank=span.rank, back=-span.end, end=span.end
        ),
    )
    discovered = let(
        let(F.sort_array(sortable_spans), drop_nested_spans), trim_discovered_spans
    )
    return F.sort_array(
        F.concat(F.filter(spans, lambda span: _is_seed(span.rank)), discovered)
    )


def find_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    output_col: str = "spans",
    known: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col``, an array of PII spans with ``kind``, ``start`` and ``end`` (code points, end exclusive).

    Spans are ordered by start, then as in ``KINDS``. Per kind, seeds are the leftmost non-overlapping
    matches that pass validation. Seeds of different kinds may overlap; discovered spans never do.
    Every occurrence of an accepted identifier is flagged. ``known`` supplies initial identifiers in its
    ``value`` column; nulls and values that are not a candidate in any text have no effect.

    A null or empty text has no spans, and texts are never truncated. Rows without an id and duplicate
    rows each get the spans of their own text. Empty input gives empty output. Other columns pass through,
    but an existing ``output_col`` is replaced. Only rows with a digit, @, :, = or a key prefix are shuffled.
    """
    mentions = materialize(extract_mentions(docs, config), "mentions")
    trusted_patterns, accepted_instances = bootstrap(mentions, config, known)
    is_seed = _is_seed(F.col("rank"))
    assigned = mentions.filter("assigned")
    left_context = F.explode(
        F.filter("patterns", lambda pattern: pattern.endswith("<>"))
    )
    assigned_candidates = assigned.filter(
        ~F.col("declared") & ~F.col("harmless")
    ).withColumn("pattern", left_context)
    pattern_matches = lookup(
        assigned_candidates, trusted_patterns, "pattern", "left_semi"
    ).drop("pattern")
    instance_matches = lookup(
        mentions.filter(~is_seed), accepted_instances, "instance", "left_semi"
    )
    accepted_mentions = union_all(
        [
            mentions.filter(is_seed),
            assigned.filter("declared"),
            pattern_matches,
            instance_matches,
        ]
    )

    def to_span(mention: Column) -> Column:
        return named_struct(
            kind=F.lit(list(KINDS))[mention.rank], start=mention.start, end=mention.end
        )

    key_col = unused_column_name(docs, f"{output_col}_key")
    spans = F.transform(
        _resolve_span_overlaps(F.collect_set(F.struct("start", "rank", "end"))), to_span
    ).cast(SPANS_SCHEMA)
    spans_by_row = accepted_mentions.groupBy(F.col("key").alias(key_col)).agg(
        spans.alias(output_col)
    )
    input_docs = docs.drop(output_col)
    prefilter = _may_contain_pii(config)
    annotated = lookup(
        input_docs.filter(prefilter).withColumn(key_col, row_key()),
        spans_by_row,
        key_col,
    ).drop(key_col)
    all_docs = annotated.unionByName(
        input_docs.filter(~prefilter), allowMissingColumns=True
    )
    return all_docs.withColumn(
        output_col, F.coalesce(output_col, F.array().cast(SPANS_SCHEMA))
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with ``[KIND]``. Overlapping spans are merged and use the first span's kind."""

    def redact(bindings: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a space so the decoder does not treat a leading U+FEFF as a byte order mark.
            encoded = F.concat(
                F.encode(F.lit(" "), "UTF-32"),
                F.substring(bindings.wide, 4 * start + 1, 4 * (end - start)),
            )
            return F.substr(F.decode(encoded, "UTF-32"), F.lit(2))

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(bindings.reach, i - 1), F.lit(0))
            return F.when(
                span.start >= prev_end,
                F.format_string("%s[%S]", slice_text(prev_end, span.start), span.kind),
            )

        return F.concat_ws(
            "",
            F.transform(spans, redact_segment),
            slice_text(F.array_max(bindings.reach), F.length(text)),
        )

    # UTF-32 is fixed-width, so offsets can be computed without rescanning the text for every span.
    redacted = let(
        named_struct(
            wide=F.encode(text, "UTF-32"), reach=prefix_scan(spans.end, F.greatest)
        ),
        redact,
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def redact_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    known: DataFrame | None = None,
) -> DataFrame:
    """Redact the spans found by ``find_personal_data`` from ``text``, preserving all rows, columns and nulls."""
    spans_col = unused_column_name(docs, "spans")
    annotated = find_personal_data(docs, config, spans_col, known)
    return with_text(annotated, redact_spans(F.col("text"), F.col(spans_col))).drop(
        spans_col
    )
