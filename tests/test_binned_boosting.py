"""Binned gradient boosting for large feature tables must produce the same trees as MLlib."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor

from claimtide.models import binned_boosting, trees
from claimtide.models.trees import Boosting, TreeModels, fit_trees
from claimtide.plans import boosted_forecasts
from claimtide.sources.tables import create_local_table
from claimtide.workspace import materialize
from tests.support import assert_same_rows, make_claim, month, write_tables

BOOSTING_PARAMS = Boosting(
    trees=3, learning_rate=0.3, max_depth=3, min_rows_per_leaf=40, max_bins=16
)


@pytest.fixture(autouse=True)
def every_table_is_large(monkeypatch):
    monkeypatch.setattr(trees, "MAX_CACHED_ROWS", 0)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(0)
    a, b, c = rng.integers(1, 13, (3, 1000)).astype(float)
    x, y = rng.normal([a * b, 1e6 - 50 * (c > 4) + b])
    values = [
        (n, *row) for n, row in enumerate(np.column_stack([a, b, c, x, y]).tolist())
    ]
    schema = "id long, a double, b double, c double, x double, y double"
    return materialize(create_local_table(spark, values, schema).repartition(3))


@pytest.mark.parametrize("depth", [0, 3])
def test_binned_models_match_mllib_without_subsampling(
    spark, rows, configure, tmp_path, depth
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    fit_args = (
        rows,
        replace(BOOSTING_PARAMS, max_depth=depth),
        ["a", "b", "c"],
        ["x", "y"],
        True,
    )
    expected = fit_trees(*fit_args)
    fit_trees(*fit_args, keys=["id"]).save(spark, str(tmp_path))
    binned = TreeModels.load(spark, str(tmp_path))
    assert_same_rows(binned.score(rows), expected.score(rows))
    for target, model in expected.models.items():
        assert binned.models[target].importances == pytest.approx(model.importances)


def test_fit_includes_rows_outside_bin_edge_sample(rows, monkeypatch):
    monkeypatch.setattr(binned_boosting, "EDGE_SAMPLE_ROWS", 100)
    rows = rows.selectExpr("*", "123456789.1D AS constant")
    models = fit_trees(
        rows, replace(BOOSTING_PARAMS, trees=1), ["x"], ["a", "constant"], keys=["id"]
    )
    scored = models.score(rows).toPandas()
    leaf_stats = scored.groupby("predicted_a").a.agg(["mean", "size"])
    assert len(leaf_stats) > 4
    assert leaf_stats["size"].min() >= BOOSTING_PARAMS.min_rows_per_leaf
    np.testing.assert_allclose(leaf_stats.index, leaf_stats["mean"])
    assert (scored.predicted_constant == scored.constant).all()


def test_large_policy_forecast_does_not_cache_training_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(GBTRegressor, "fit", lambda *_: pytest.fail("cached every row"))
    claims = [
        make_claim(policy_id=f"{monthly_claims}-{replica}", admit_date=month(index))
        for monthly_claims in (1, 3, 9)
        for replica in range(20)
        for index in range(-24, 19)
        for _ in range(monthly_claims)
    ]
    job = boosted_forecasts.policy_forecast_from_saved_models
    forecast = job(spark, write_tables(tmp_path, claims=claims)).toPandas()
    expected_frequency = forecast.policy_id.str[0].astype(int)
    assert len(forecast) == 60 * 5
    assert (
        forecast.groupby([expected_frequency, "step"]).total_amount.nunique() == 1
    ).all()
    np.testing.assert_allclose(forecast.frequency, expected_frequency, atol=0.2)
    np.testing.assert_allclose(forecast.total_amount, 100 * expected_frequency, atol=20)
