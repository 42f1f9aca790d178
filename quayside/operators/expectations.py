"""Named data quality rules that drop or flag rows in batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.parsing import INTEGER_PATTERN
from quayside.functions.quoting import identifier, literal

DROP = "drop"
WARN = "warn"


@dataclass(frozen=True)
class Rule:
    """A SQL predicate that rows should satisfy. A row fails if the predicate is false or null."""

    name: str
    predicate: str
    action: str = DROP

    def __post_init__(self) -> None:
        if self.action not in (DROP, WARN):
            raise ValueError(
                f"Rule {self.name} must either '{DROP}' or '{WARN}', not '{self.action}'."
            )

    def warn_only(self) -> Rule:
        """Return a copy of this rule that counts failing rows without dropping them."""
        return replace(self, action=WARN)

    @property
    def broken(self) -> str:
        return f"({self.predicate}) IS NOT TRUE"


def not_null(name: str, column: str) -> Rule:
    return Rule(name, f"{identifier(column)} IS NOT NULL")


def one_of(name: str, column: str, values: Sequence[str]) -> Rule:
    return Rule(name, f"{identifier(column)} IN ({', '.join(map(literal, values))})")


def integer_between(name: str, text_column: str, low: int, high: int) -> Rule:
    quoted = identifier(text_column)
    return Rule(
        name,
        f"{quoted} RLIKE {literal(INTEGER_PATTERN)} AND try_cast({quoted} AS BIGINT) BETWEEN {low} AND {high}",
    )


def positive(name: str, column: str) -> Rule:
    return Rule(name, f"{identifier(column)} > 0")


def positive_or_null(name: str, column: str) -> Rule:
    return Rule(name, f"({identifier(column)} > 0) IS NOT FALSE")


def _combine_predicates(rules: Sequence[Rule], action: str) -> str:
    return (
        " AND ".join(
            f"({rule.predicate}) IS TRUE" for rule in rules if rule.action == action
        )
        or "true"
    )


def passes(rules: Sequence[Rule]) -> Column:
    """Return a non-null boolean column that is true if the row passes all drop rules."""
    return F.expr(_combine_predicates(rules, DROP))


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Return the sorted, comma-separated names of the drop rules that a row fails."""
    drop_rules = sorted(
        (rule for rule in rules if rule.action == DROP), key=lambda rule: rule.name
    )
    return F.concat_ws(
        ",", *(F.when(F.expr(rule.broken), rule.name) for rule in drop_rules)
    )


def rule_counters(rules: Sequence[Rule]) -> list[Column]:
    """Build aggregates that count rows by outcome and each rule's failures across all input rows.

    Pass them to ``DataFrame.observe`` to collect the metrics in the same pass as the write.
    """
    valid_predicate = _combine_predicates(rules, DROP)
    metric_conditions = {
        "rows_read": "true",
        "rows_written": valid_predicate,
        "rows_dropped": f"NOT ({valid_predicate})",
        "rows_warned": f"{valid_predicate} AND NOT ({_combine_predicates(rules, WARN)})",
        **{f"failed_{rule.name}": rule.broken for rule in rules},
    }
    return [
        F.expr(f"count_if({condition}) AS {identifier(name)}")
        for name, condition in metric_conditions.items()
    ]
