"""Resample a corpus to target domain weights when domain membership is probabilistic.

A document sampled at rate ``r`` contributes ``r * n_tokens * posterior`` expected tokens to each
domain. Projected gradient descent finds the rates, between 0 and a maximum, that minimise the
squared error between the domain totals and their targets. The per-document rates are never
collected to the driver: each iteration is a single aggregation that returns one value per domain.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.llm.corpus import pack_rows_with_key, deterministic_uniform
from claimtide.llm.domains import DomainClassifier
from claimtide.workspace import materialize

# Materialize the rates at this interval. Each iteration recomputes all steps since the last one.
STEPS_PER_CHECKPOINT = 10


def compute_mixing_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Compute per-row sampling rates that split ``total_tokens`` across domains by ``weights``.

    Returns ``doc_id``, ``n_tokens``, ``posteriors`` by domain, the sampling ``rate``, the number
    of ``copies`` sampled at that rate using a hash of the row, and ``row_key``.

    Domains missing from ``weights`` have weight 0. ``total_tokens`` defaults to the largest total
    that the highest-weighted non-empty domain can support. Infeasible targets are approximated as
    closely as the rate bounds allow. Texts with no words get rate 0. Duplicate rows are all counted
    and get identical results.
    """
    domain_weights = np.array(
        [weights.get(domain, 0.0) for domain in classifier.domains], float
    )
    if (
        weights.keys() - set(classifier.domains)
        or domain_weights.min() < 0
        or not domain_weights.any()
    ):
        raise ValueError(
            "Weights must be of known domains, not negative, and not all 0."
        )
    scored_df = materialize(classifier.posteriors(docs, id_col, text_col))
    rates_df = fit_rates(
        scored_df, domain_weights / domain_weights.sum(), total_tokens, max_rate
    )
    return rates_df.select(
        "row_key.doc_id",
        "n_tokens",
        F.map_from_arrays(F.lit(list(classifier.domains)), "posteriors").alias(
            "posteriors"
        ),
        "rate",
        F.floor(F.col("rate") + deterministic_uniform("row_key", seed=seed)).alias(
            "copies"
        ),
        F.explode(F.array_repeat("row_key", F.col("rows").cast("int"))).alias(
            "row_key"
        ),
    )


def resample_documents(
    docs: DataFrame, rates: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Repeat each row of ``docs`` by its ``copies`` from `compute_mixing_rates`, with all columns."""
    copies_df = (
        rates.filter("copies > 0")
        .groupBy("row_key")
        .agg(F.max("copies").alias("copies"))
    )
    sampled_df = pack_rows_with_key(docs, id_col, text_col).join(copies_df, "row_key")
    return sampled_df.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def fit_rates(
    scored_df: DataFrame,
    shares: Sequence[float],
    total_tokens: float | None = None,
    max_rate: float = 1.0,
    tolerance: float = 1e-4,
    max_iterations: int = 100,
) -> DataFrame:
    """Add the fitted ``rate`` to a DataFrame of ``rows``, ``n_tokens`` and ``posteriors``.

    Gradient descent starts from a uniform rate, uses Nesterov momentum, and stops when no domain
    total changes by more than ``tolerance * total_tokens``. Residuals are preconditioned with the
    token-weighted Gram matrix of the posteriors, so a step size of 1 suits domains of any size.
    """
    shares, domain_ids = np.asarray(shares), range(len(shares))
    tokens = F.col("rows") * F.col("n_tokens")
    domain_tokens = [tokens * F.col("posteriors")[i] for i in domain_ids]

    def sum_columns(df: DataFrame, columns: Sequence[Column]) -> np.ndarray:
        return np.array(
            [total or 0.0 for total in df.select(*map(F.sum, columns)).first()]
        )

    gram_terms = [
        col * F.col("posteriors")[i] for col in domain_tokens for i in domain_ids
    ]
    gram = sum_columns(scored_df, gram_terms).reshape(len(shares), -1)
    available_tokens = gram.sum(axis=1)
    preconditioner = np.linalg.pinv(gram, rcond=1e-9, hermitian=True)
    if total_tokens is None:
        top_domain = max(
            np.flatnonzero(shares), key=lambda i: (available_tokens[i] > 0, shares[i])
        )
        total_tokens = max_rate * available_tokens[top_domain] / shares[top_domain]
    targets = np.minimum(shares * total_tokens, max_rate * available_tokens)
    initial_rate = min(max_rate, total_tokens / max(available_tokens.sum(), 1))

    rates_df = scored_df.withColumns(
        dict.fromkeys(("rate", "last_rate"), F.lit(float(initial_rate)))
    )
    totals = prev_totals = initial_rate * available_tokens
    for step in range(1, max_iterations + 1):
        momentum = (step - 1) / (step + 2)
        gradient = preconditioner @ (
            totals + momentum * (totals - prev_totals) - targets
        )
        rates_df = _projected_gradient_step(
            rates_df, gradient.tolist(), momentum, max_rate
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            rates_df = materialize(rates_df)
        prev_totals = totals
        totals = sum_columns(rates_df, [col * F.col("rate") for col in domain_tokens])
        if np.abs(totals - prev_totals).max() <= tolerance * total_tokens:
            break
    # Materialize to block predicate pushdown: a filter on the rate would double in size per step.
    return materialize(
        rates_df.selectExpr(*scored_df.columns, "if(n_tokens > 0, rate, 0D) AS rate")
    )


def _projected_gradient_step(
    rates_df: DataFrame, gradient: Sequence[float], momentum: float, max_rate: float
) -> DataFrame:
    """Update each rate with momentum and the per-domain ``gradient``, clipped to [0, max_rate]."""
    gradient_sql = " + ".join(
        f"posteriors[{i}] * {value!r}D" for i, value in enumerate(gradient)
    )
    new_rate = F.expr(
        f"greatest(rate + {momentum!r}D * (rate - last_rate) - ({gradient_sql}), 0D)"
    )
    return rates_df.withColumns(
        {"rate": F.least(new_rate, F.lit(max_rate)), "last_rate": F.col("rate")}
    )
