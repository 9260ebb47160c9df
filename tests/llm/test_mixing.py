import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimtide.llm import jobs
from claimtide.llm.corpus import read_corpus
from claimtide.llm.domains import fit_domain_classifier
from claimtide.llm.mixing import fit_rates, resample_documents, compute_mixing_rates
from claimtide.llm.recipe import DOMAIN_WEIGHTS, compute_rates_from_labels
from claimtide.sources.tables import create_local_table
from tests.llm.support import make_documents, prose, with_conflicting_columns
from tests.support import get_data_dir

DOMAINS = ("aa", "bb", "cc")
LABELS_SCHEMA = "doc_id bigint, domain string"


def get_domain(doc_id):
    return DOMAINS[(doc_id % 10 > 6) + (doc_id % 10 > 8)]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    texts = (
        prose(rng, rng.randint(20, 90), get_domain(doc_id)) for doc_id in range(4500)
    )
    return make_documents(spark, enumerate(texts))


@pytest.fixture(scope="module")
def classifier(spark, docs):
    labels = [(doc_id, get_domain(doc_id)) for doc_id in range(300)]
    invalid_labels = [(0, "aa"), (1, None), (None, "aa"), (2, "other"), (5000, "bb")]
    return fit_domain_classifier(
        docs, create_local_table(spark, labels + invalid_labels, LABELS_SCHEMA), DOMAINS
    )


def solve(spark, token_counts, posteriors, *args):
    rows = [
        (i, 1, int(n_tokens), list(probs))
        for i, (n_tokens, probs) in enumerate(zip(token_counts, posteriors))
    ]
    scored_df = create_local_table(
        spark, rows, "n int, rows long, n_tokens long, posteriors array<double>"
    )
    rates = fit_rates(scored_df, *args).orderBy("n").select("rate").collect()
    return np.array(rates).ravel()


def test_soft_memberships_meet_targets_with_both_rate_bounds_active(spark):
    rng = np.random.default_rng(1)
    token_counts = rng.integers(1, 500, 400)
    posteriors = rng.dirichlet([0.6, 0.3, 0.2], 400)
    feasible_targets = (
        np.clip(posteriors @ [-0.5, 1, 4], 0, 2) * token_counts
    ) @ posteriors
    rates = solve(
        spark,
        token_counts,
        posteriors,
        feasible_targets / feasible_targets.sum(),
        feasible_targets.sum(),
        2.0,
    )
    assert (rates.min(), rates.max()) == (0, 2)
    np.testing.assert_allclose(
        (rates * token_counts) @ posteriors, feasible_targets, rtol=3e-3
    )


def test_scarce_domain_is_capped_at_max_rate_without_affecting_others(spark):
    rates = solve(spark, [600, 400, 10], np.eye(3), [0.5, 0.25, 0.25], 400, 1.0)
    np.testing.assert_allclose(rates, [1 / 3, 1 / 4, 1])


def test_resampled_corpus_matches_target_weights_by_true_domain(docs, classifier):
    weights = {"aa": 2, "bb": 1, "cc": 1}
    rates_df = compute_mixing_rates(
        docs, classifier, weights, total_tokens=200_000, max_rate=4
    )
    assert "Python" not in rates_df._jdf.queryExecution().executedPlan().toString()
    for row in rates_df.where("doc_id >= 300").collect():
        assert max(row.posteriors, key=row.posteriors.get) == get_domain(row.doc_id)
    expected_tokens_df = rates_df.selectExpr(
        *(f"sum(rate * n_tokens * posteriors.{d})" for d in DOMAINS)
    )
    assert tuple(expected_tokens_df.first()) == pytest.approx(
        (100_000, 50_000, 50_000), rel=1e-3
    )
    sampled_tokens = dict.fromkeys(DOMAINS, 0)
    for row in resample_documents(docs, rates_df).collect():
        sampled_tokens[get_domain(row.doc_id)] += len(row.text.split())
    assert sampled_tokens == pytest.approx(
        {"aa": 100_000, "bb": 50_000, "cc": 50_000}, rel=0.08
    )


def test_handles_edge_case_rows(spark, classifier):
    rows = [
        (1, None),
        (2, " "),
        (None, "ta"),
        (3, "ta"),
        (3, "ta"),
        (4, "ta " * 300_000),
    ]
    edge_case_df = with_conflicting_columns(make_documents(spark, rows))
    rates_df = compute_mixing_rates(edge_case_df, classifier, {"aa": 1})
    actual = rates_df.orderBy("doc_id").collect()
    assert [row.n_tokens for row in actual] == [1, 0, 0, 1, 1, 300_000]
    assert [row.rate for row in actual[1:3]] == [0, 0]
    assert actual[3] == actual[4]
    assert actual[3].posteriors == pytest.approx(actual[0].posteriors)
    resampled_df = resample_documents(edge_case_df, rates_df)
    assert (resampled_df.dtypes, resampled_df.count()) == (
        edge_case_df.dtypes,
        sum(row.copies for row in actual),
    )


def test_keeps_all_documents_when_labels_are_empty(spark, docs):
    untrained_classifier = fit_domain_classifier(
        docs, create_local_table(spark, [], LABELS_SCHEMA), DOMAINS
    )
    for weights in ({"aa": 0.9, "bb": 0.1}, {"aa": 0.1, "bb": 0.9}):
        assert {
            row.copies
            for row in compute_mixing_rates(
                docs, untrained_classifier, weights
            ).collect()
        } == {1}


def test_predicts_holdout_labels_of_sample_corpus(spark):
    docs, labels = (
        read_corpus(spark, get_data_dir("sf0.1"), table)
        for table in ("documents", "labels")
    )
    rates_df = compute_rates_from_labels(docs, labels.where("doc_id % 4 > 0"))
    holdout_groups = rates_df.join(labels.where("doc_id % 4 = 0"), "doc_id").groupBy(
        "quality", "toxic"
    )
    mean_rows = holdout_groups.agg(
        *(F.avg(F.col("posteriors")[domain]) for domain in DOMAIN_WEIGHTS)
    ).collect()
    mean_posteriors = {row[:2]: row[2:] for row in mean_rows}
    assert (
        min(
            mean_posteriors[1, 0][0], mean_posteriors[0, 0][1], mean_posteriors[1, 1][2]
        )
        > 0.85
    )


def test_rejects_weights_for_unknown_domains(docs, classifier):
    with pytest.raises(ValueError):
        compute_mixing_rates(docs, classifier, {"zz": 1})


def test_sample_corpus_mix_matches_domain_weights(spark, sample_data):
    mix = jobs.domain_mix(spark, sample_data).toPandas()
    weighted_tokens = mix.rate * mix.n_tokens
    shares = {
        domain: weighted_tokens @ mix[f"p_{domain}"] / weighted_tokens.sum()
        for domain in DOMAIN_WEIGHTS
    }
    assert shares == pytest.approx(DOMAIN_WEIGHTS, abs=0.005)
