"""Resample a corpus to target mixture weights, using soft domain assignments.

A document's membership vector ``p`` holds its domain posteriors, followed by a 1 for its source. Given
``t`` tokens and sampling rate ``r``, the expected token totals are ``M = sum(r t p)``. Projected
gradient descent with momentum (Beck and Teboulle, 2009) minimises the squared distance between ``M``
and the targets over ``0 <= r <= max_rate``. The distance is weighted by the inverse of
``sum(t p p')``, so small and large domains converge at the same speed and the step size is 1.

Each source has its own target, regardless of source cardinality. Source sizes, totals and steps stay
in a DataFrame that is joined to the documents. Sources are disjoint, so they can be eliminated from
the inverse (a Schur complement), and only per-domain aggregates are collected to the driver.

Each step makes one pass over the materialized memberships. The rates are never stored or collected:
each task recomputes them from the short history of gradient steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.corpus import row_key, unused_column_name
from quayside.llm.domains import DomainClassifier, domain_profile
from quayside.llm.expressions import nested_literal
from quayside.operators.joins import lookup
from quayside.operators.running import running_totals
from quayside.session import materialize, create_small_df

MAX_STEPS = 60
# Convergence thresholds for the largest error and the largest per-step change in the totals, relative to the budget
# or source size. Fitting stops when either is met.
TOLERANCE, STANDSTILL = 2e-4, 1e-6
# Ridge penalties, as fractions of the corpus size and of each source's size. When targets conflict, the source
# targets absorb most of the error.
RIDGE, SOURCE_RIDGE = 1e-4, 1e-2
# Scale an automatic budget to this fraction of what the targets allow, since they must all be met simultaneously.
HEADROOM = 0.9
# A scarce group can reduce an automatic budget by at most this many tokens per token it contains.
MAX_SCARCITY_FACTOR = 2.0


@dataclass(frozen=True)
class MixtureConfig:
    """Target token proportions, expressed as relative weights.

    ``sources`` maps source names to weights, with the key None covering all unlisted sources. By
    default, a source's weight is its token share raised to ``source_exponent``, and rows with a null
    source form one additional source. ``budget`` is the target size as a multiple of the corpus size.
    If None, it is set automatically to roughly the largest size allowed by ``max_rate``, the maximum
    copies per document. A group too small to meet its target contributes as much as it can, and the
    shortfall is redistributed to the other groups.
    """

    domains: Mapping[str, float]
    sources: Mapping[str | None, float] | None = None
    source_exponent: float = 0.7
    min_source_share: float = 0.005
    budget: float | None = 1.0
    max_rate: float = 4.0
    seed: int = 0


@dataclass(frozen=True)
class DescentHistory:
    """Gradient descent history: the shared initial rate and each step's gradient per unit of domain membership."""

    start: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    def rate(self) -> Column:
        """Compute a document's sampling rate from its ``posteriors`` and its source's ``steps``."""

        def replay_steps(posteriors: pa.Array, steps: pa.Array) -> pa.Array:
            memberships, source_steps = (
                array.flatten().to_numpy().reshape(len(array), -1)
                for array in (posteriors, steps)
            )
            prev_rates = rates = np.full(len(memberships), self.start)
            for iteration, domain_step in enumerate(self.steps):
                unclipped = (
                    _nesterov_lookahead(rates, prev_rates, iteration)
                    - memberships @ domain_step
                    - source_steps[:, iteration]
                )
                prev_rates = rates
                rates = np.clip(unclipped, 0, self.max_rate)
            return pa.array(rates.round(9))

        steps = F.coalesce("steps", F.array_repeat(F.lit(0.0), len(self.steps)))
        return (
            F.arrow_udf(replay_steps, "double")("posteriors", steps)
            if self.steps
            else F.lit(self.start)
        )


def _nesterov_lookahead(
    current: np.ndarray | Column, previous: np.ndarray | Column, iteration: int
) -> np.ndarray | Column:
    return current + iteration / (iteration + 3) * (current - previous)


def _sum_each(terms: Iterable[Column]) -> Column:
    return F.array(*map(F.sum, terms))


def _source_group(mixture: MixtureConfig) -> Column:
    """Return the source group whose target a row counts towards, wrapped in a struct to make a null-safe join key."""
    source = F.col("source").cast("string")
    if mixture.sources is not None:
        names = nested_literal(
            [name for name in mixture.sources if name is not None], "array<string>"
        )
        source = F.when(F.array_contains(names, source), source)
    return F.struct(source.alias("source"))


def _source_weight(mixture: MixtureConfig) -> Column:
    if mixture.sources is None:
        return F.pow("present", F.lit(mixture.source_exponent))
    weights_by_source = {
        name: float(weight)
        for name, weight in mixture.sources.items()
        if name is not None
    }
    configured_weight = nested_literal(weights_by_source, "map<string,double>")[
        F.col("group.source")
    ]
    return F.coalesce(configured_weight, F.lit(mixture.sources.get(None, 0.0)))


def _default_token_budget(groups: DataFrame) -> float:
    """Return the token budget that meets all weights without upsampling.

    ``MAX_SCARCITY_FACTOR`` limits how much scarce groups can reduce the budget.
    """
    active_groups = groups.filter("weight > 0 AND present > 0")
    tokens_per_weight = F.col("present") / F.col("weight")
    sum_columns = {"held": F.col("present"), "weights": F.col("weight")}
    ranked_groups, grand_totals = running_totals(
        active_groups, [tokens_per_weight, F.col("group")], sum_columns
    )
    budget_limit = F.greatest(
        tokens_per_weight * grand_totals["weights"],
        grand_totals["held"] - MAX_SCARCITY_FACTOR * F.col("held"),
    )
    return ranked_groups.agg(F.min(budget_limit)).first()[0] or np.inf


def _allocate_targets(
    groups: DataFrame, token_budget: float, max_rate: float
) -> DataFrame:
    """Allocate ``token_budget`` by ``weight``, capping each group's ``target`` at its capacity and redistributing the rest.

    If the budget exceeds the combined capacity, each target is the same multiple of the group's ``present`` tokens.
    """
    active_groups = groups.filter("weight > 0 AND present > 0")
    weight = F.col("weight")
    available_tokens, uncapped_weight, n_uncapped = active_groups.agg(
        F.sum("present"), F.sum(weight), F.count("*")
    ).first()
    if not n_uncapped:
        return groups.withColumn("target", F.lit(0.0))
    capacity = F.col("present") * max(max_rate, token_budget / available_tokens)
    tokens_per_weight = token_budget / uncapped_weight
    while True:
        is_uncapped = capacity >= tokens_per_weight * weight
        aggs = (
            F.sum(F.when(~is_uncapped, capacity)),
            F.sum(F.when(is_uncapped, weight)),
            F.count_if(is_uncapped),
        )
        capped_tokens, uncapped_weight, n_still_uncapped = active_groups.agg(
            *aggs
        ).first()
        if not 0 < n_still_uncapped < n_uncapped:
            return groups.withColumn(
                "target", F.least(capacity, tokens_per_weight * weight)
            )
        tokens_per_weight = (token_budget - capped_tokens) / uncapped_weight
        n_uncapped = n_still_uncapped


def _run_gradient_descent(
    docs: DataFrame, domain_weights: list[float], mixture: MixtureConfig
) -> tuple[DescentHistory, DataFrame]:
    """Fit sampling rates and return the descent history and the ``steps`` per ``group``. All documents must have tokens."""
    domain_ids = range(len(domain_weights))
    tokens = F.col("n_tokens").cast("double")
    posteriors = F.col("posteriors")
    overlap = _sum_each(tokens * posteriors[i] for i in domain_ids).alias("overlap")
    sources = docs.groupBy("group").agg(F.sum(tokens).alias("present"), overlap)
    sources = materialize(
        sources.withColumn("weight", _source_weight(mixture)), "source-sizes"
    )
    gram_aggs = (
        _sum_each(tokens * posteriors[i] * posteriors[j] for j in domain_ids)
        for i in domain_ids
    )
    gram_matrix = np.array(docs.agg(*gram_aggs).first())
    corpus_size = float(gram_matrix.sum())
    domain_rows = zip(domain_ids, map(float, domain_weights), gram_matrix.sum(axis=0))
    domains = create_small_df(
        docs.sparkSession, domain_rows, "group int, weight double, present double"
    )

    budget = mixture.budget
    if budget is None:
        budget = (
            HEADROOM
            * mixture.max_rate
            * min(
                corpus_size,
                _default_token_budget(domains),
                _default_token_budget(sources),
            )
            / corpus_size
        )
    domains, sources = (
        _allocate_targets(groups, budget * corpus_size, mixture.max_rate)
        for groups in (domains, sources)
    )
    domain_targets = np.array([row.target for row in sorted(domains.collect())])

    damped_size = F.col("present") * (1 + SOURCE_RIDGE)
    domain_shares = [F.col("overlap")[i] / damped_size for i in domain_ids]
    schur_correction = sources.agg(
        *(
            _sum_each(share * F.col("overlap")[i] for i in domain_ids)
            for share in domain_shares
        )
    ).first()
    preconditioner = np.linalg.inv(
        gram_matrix
        - np.array(schur_correction)
        + RIDGE * corpus_size * np.eye(len(domain_ids))
    )

    history = DescentHistory(float(min(budget, mixture.max_rate)), mixture.max_rate)
    initial_columns = dict.fromkeys(
        ["total", "earlier"], history.start * F.col("present")
    )
    initial_columns["drawn"] = F.array(
        *(history.start * F.col("overlap")[i] for i in domain_ids)
    )
    sources = sources.withColumns(
        {**initial_columns, "steps": F.array().cast("array<double>")}
    )
    source_total = F.col("total")
    source_target = F.col("target")
    iteration_aggs = (
        _sum_each(F.col("drawn")[i] for i in domain_ids),
        _sum_each(share * (source_total - source_target) for share in domain_shares),
        *(
            F.max(F.abs(source_total - reference) / F.col("present"))
            for reference in (source_target, F.col("earlier"))
        ),
    )
    prev_domain_totals = prev_residuals = np.zeros(len(domain_ids))
    for iteration in range(MAX_STEPS):
        domain_totals, source_correction, max_source_error, max_source_change = map(
            np.array, sources.agg(*iteration_aggs).first()
        )
        if (
            max(
                max_source_error,
                np.abs(domain_totals - domain_targets).max() / corpus_size,
            )
            <= TOLERANCE * budget
        ):
            break
        if (
            max(
                max_source_change,
                np.abs(domain_totals - prev_domain_totals).max() / corpus_size,
            )
            <= STANDSTILL * budget
        ):
            break
        residuals = domain_totals - domain_targets - source_correction
        domain_step = preconditioner @ _nesterov_lookahead(
            residuals, prev_residuals, iteration
        )
        domain_correction = sum(
            share * component
            for share, component in zip(domain_shares, domain_step.tolist())
        )
        source_step = (
            _nesterov_lookahead(source_total, F.col("earlier"), iteration)
            - source_target
        ) / damped_size - domain_correction
        history = replace(history, steps=(*history.steps, domain_step))
        sources = _update_source_totals(
            sources.withColumn("steps", F.array_append("steps", source_step)),
            docs,
            history,
        )
        prev_domain_totals = domain_totals
        prev_residuals = residuals
    return history, sources.select("group", "steps")


def _update_source_totals(
    sources: DataFrame, docs: DataFrame, history: DescentHistory
) -> DataFrame:
    """Recompute each source's expected ``total`` and per-domain ``drawn`` tokens, saving the previous total as ``earlier``."""
    weighted_docs = lookup(docs, sources.select("group", "steps"), "group")
    weighted_docs = weighted_docs.select(
        "group", "posteriors", (F.col("n_tokens") * history.rate()).alias("tokens")
    )
    domain_tokens = _sum_each(
        F.col("tokens") * F.col("posteriors")[i] for i in range(len(history.steps[-1]))
    )
    totals = weighted_docs.groupBy("group").agg(
        F.sum("tokens").alias("total"), domain_tokens.alias("drawn")
    )
    prev_sources = sources.drop("earlier", "drawn").withColumnRenamed(
        "total", "earlier"
    )
    return materialize(prev_sources.join(totals, "group"), "source-totals")


def _build_sampling_plan(
    docs: DataFrame, classifier: DomainClassifier, mixture: MixtureConfig
) -> DataFrame:
    profile = domain_profile("text", classifier).alias("profile")
    profiled_docs = docs.select("doc_id", "source", row_key().alias("key"), profile)
    profiles = materialize(
        profiled_docs.select("doc_id", "source", "key", "profile.*"), "domain-profiles"
    )
    n_tokens = profiles.agg(F.sum("n_tokens")).first()[0]
    if not n_tokens:
        return profiles.withColumns(
            {"rate": F.lit(0.0), "copies": F.lit(0).cast("long")}
        )

    docs_with_group = profiles.withColumn("group", _source_group(mixture))
    domain_weights = [mixture.domains.get(domain, 0.0) for domain in classifier.domains]
    history, sources = _run_gradient_descent(
        docs_with_group.filter(F.col("n_tokens") > 0), domain_weights, mixture
    )
    rate = F.when(F.col("n_tokens") > 0, history.rate()).otherwise(0.0)
    uniform_sample = (
        F.pmod(F.xxhash64("key", F.lit(mixture.seed)), F.lit(2**32)) / 2**32
    )
    docs_with_rate = lookup(docs_with_group, sources, "group").withColumn("rate", rate)
    return docs_with_rate.withColumn(
        "copies", F.floor(F.col("rate") + uniform_sample)
    ).drop("group", "steps")


def compute_mixing_rates(
    docs: DataFrame, classifier: DomainClassifier, mixture: MixtureConfig
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``n_tokens``, ``posteriors``, fitted ``rate`` and sampled ``copies``.

    ``copies`` is the rate rounded up or down using a row hash, so sampling is deterministic.
    Targets with no tokens in the corpus are skipped, and those infeasible under ``max_rate`` are met
    as closely as possible. Null or empty text has no tokens and rate 0; long text contributes its full
    token count. A null source is treated as unlisted. Identical texts within a source get the same rate,
    and duplicate rows also get the same number of copies. Empty input gives empty output, and other
    columns are ignored.
    """
    return _build_sampling_plan(docs, classifier, mixture).drop("key")


def resample_documents(
    docs: DataFrame, classifier: DomainClassifier, mixture: MixtureConfig
) -> DataFrame:
    """Replicate each row of ``docs`` by its ``copies`` count from ``compute_mixing_rates``, preserving all columns."""
    key_col = unused_column_name(docs, "key")
    copies_col = unused_column_name(docs, "copies")
    plan = _build_sampling_plan(docs, classifier, mixture).filter(F.col("copies") > 0)
    copy_counts = plan.groupBy(F.concat_ws("/", "key", "source").alias(key_col)).agg(
        F.max("copies").alias(copies_col)
    )
    sampled_docs = lookup(
        docs.withColumn(key_col, F.concat_ws("/", row_key(), "source")),
        copy_counts,
        key_col,
        "inner",
    )
    return sampled_docs.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(key_col, copies_col)
