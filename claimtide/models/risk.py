"""Risk models for individual claim amounts and a policy's next-year cost.

Categorical columns use feature hashing with a fixed number of buckets. There is no vocabulary to
fit or distribute, model size is independent of the number of towns, and null or unseen values need
no special handling.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.operators.policies import (
    AGE_INTERACTION_COLUMNS,
    add_interaction_features,
)
from claimtide.operators.quantiles import exact_quantiles
from claimtide.workspace import run_in_parallel, materialize

L2_PENALTY = 0.001
COUNT_HEADROOM = 2.0


@dataclass(frozen=True)
class HashEncoding:
    """The number of hash buckets for each group of categorical columns.

    Colliding values share a weight, so give each group a few times as many buckets as it has
    common values. With up to 4,096 features in total, MLlib solves a linear model in one pass.
    """

    attribute_slots: int = 128
    diagnosis_slots: int = 256
    town_slots: int = 512
    town_plan_slots: int = 1024


DEFAULT_ENCODING = HashEncoding()


def add_claim_features(
    enriched_df: DataFrame, encoding: HashEncoding = DEFAULT_ENCODING
) -> DataFrame:
    """Add a claim's ``features`` vector from policyholder and treatment data, excluding amounts."""
    numeric_exprs = [
        "is_inpatient",
        "is_cashless",
        "length_of_stay IS NULL",
        "coalesce(length_of_stay < 0, false)",
        "coalesce(signum(length_of_stay) * log1p(abs(length_of_stay)), 0)",
        "age IS NULL",
        *(
            f"coalesce({age_col} / 100, 0)"
            for age_col in ("age", *AGE_INTERACTION_COLUMNS.values())
        ),
    ]
    attribute_cols = [
        "gender",
        "plan_code",
        "age_band",
        "gender_x_plan",
        "age_band_x_plan",
    ]
    categorical_groups = [
        (attribute_cols, encoding.attribute_slots),
        (["icd_category"], encoding.diagnosis_slots),
        (["domicile"], encoding.town_slots),
        (["domicile_x_plan"], encoding.town_plan_slots),
    ]
    return _vectorise(
        add_interaction_features(enriched_df), numeric_exprs, categorical_groups
    )


def add_policy_year_features(
    policy_years_df: DataFrame, encoding: HashEncoding = DEFAULT_ENCODING
) -> DataFrame:
    """Add a policy-year's ``features`` vector, using only data known at the start of the year."""
    numeric_exprs = [
        "age IS NULL",
        "coalesce(age / 100, 0)",
        "prior_claim_count > 0",
        "log1p(prior_claim_count)",
        "log1p(prior_inpatient_rows)",
        "log1p(greatest(prior_total_amount, 0)) / 10",
    ]
    categorical_groups = [
        (["gender", "plan_code"], encoding.attribute_slots),
        (["domicile"], encoding.town_slots),
    ]
    return _vectorise(policy_years_df, numeric_exprs, categorical_groups)


def predict_claim_amounts(
    training_df: DataFrame,
    scoring_df: DataFrame,
    encoding: HashEncoding = DEFAULT_ENCODING,
) -> DataFrame:
    """Add ``predicted_log`` and ``predicted_amount`` using ridge regression on ln(1 + amount)."""
    if training_df.isEmpty():
        return _empty_predictions(scoring_df, "predicted_log", "predicted_amount")
    examples_df = add_claim_features(training_df, encoding).withColumn(
        "label", F.log1p("approved_amount")
    )
    model = _build_log_ridge().fit(examples_df.select("features", "label"))
    scored_df = model.transform(add_claim_features(scoring_df, encoding))
    return scored_df.withColumn(
        "predicted_amount", F.expr("greatest(expm1(predicted_log), 0D)")
    )


def predict_yearly_cost(
    training_df: DataFrame,
    scoring_df: DataFrame,
    encoding: HashEncoding = DEFAULT_ENCODING,
    count_headroom: float = COUNT_HEADROOM,
) -> DataFrame:
    """Add ``predicted_frequency``, ``predicted_severity`` and their product ``predicted_total``.

    Frequency uses Poisson regression. Severity uses ridge regression on the log scale, calibrated
    to match the training total; unlike a gamma model, its fit cannot diverge on outliers.

    A log link extrapolates without bound, so predicted frequency is capped at ``count_headroom``
    times the greater of the highest training count (among years with a positive total) and the
    policy's own prior-year count. Pass infinity to disable the cap.
    """
    examples_df = materialize(
        add_policy_year_features(training_df, encoding).select(
            "features", "claim_count", "total_amount"
        )
    )
    counts_df = examples_df.withColumn("label", F.col("claim_count"))
    amounts_df = examples_df.filter("claim_count > 0 AND total_amount > 0").withColumn(
        "label", F.expr("ln(total_amount / claim_count)")
    )
    if amounts_df.isEmpty():
        return _empty_predictions(
            scoring_df, "predicted_frequency", "predicted_severity", "predicted_total"
        )

    poisson = GeneralizedLinearRegression(
        family="poisson",
        regParam=L2_PENALTY,
        tol=1e-3,
        predictionCol="predicted_frequency",
    )
    frequency_model, severity_model = run_in_parallel(
        training_df.sparkSession,
        lambda: poisson.fit(counts_df),
        lambda: _build_log_ridge().fit(amounts_df),
    )
    scale, max_claim_count = (
        severity_model.transform(amounts_df)
        .selectExpr(
            "sum(total_amount) / sum(claim_count * exp(predicted_log))",
            "max(claim_count)",
        )
        .first()
    )
    count_cap = count_headroom * F.greatest(F.lit(max_claim_count), "prior_claim_count")
    capped_count = F.least("predicted_frequency", count_cap)
    features_df = add_policy_year_features(scoring_df, encoding)
    scored_df = severity_model.transform(
        frequency_model.transform(features_df)
    ).withColumns(
        {
            "predicted_frequency": capped_count,
            "predicted_severity": F.exp("predicted_log") * scale,
        }
    )
    return scored_df.withColumn(
        "predicted_total", F.expr("predicted_frequency * predicted_severity")
    )


def predict_high_cost(
    training_df: DataFrame,
    scoring_df: DataFrame,
    encoding: HashEncoding = DEFAULT_ENCODING,
    quantile: float = 0.9,
) -> DataFrame:
    """Add ``is_high_cost`` and its predicted probability ``risk_score``, using logistic regression.

    A policy-year is high-cost if its total exceeds the given ``quantile`` of the training totals.
    """
    cutoffs = exact_quantiles(
        training_df, "total_amount", {"threshold": quantile, "highest": 1}
    ).first()
    if cutoffs is None:
        return _empty_predictions(scoring_df, "risk_score").withColumn(
            "is_high_cost", F.lit(False)
        )
    is_high_cost = F.col("total_amount") > cutoffs.threshold
    scoring_df = scoring_df.withColumn("is_high_cost", is_high_cost)
    if cutoffs.highest <= cutoffs.threshold:
        return scoring_df.withColumn("risk_score", F.lit(0.0))
    examples_df = add_policy_year_features(
        training_df.withColumn("label", is_high_cost.cast("int")), encoding
    )
    model = LogisticRegression(regParam=L2_PENALTY, maxIter=30, tol=1e-4).fit(
        examples_df
    )
    scored_df = model.transform(add_policy_year_features(scoring_df, encoding))
    return scored_df.withColumn("risk_score", vector_to_array("probability")[1])


def _build_log_ridge() -> LinearRegression:
    """Build a ridge estimator without standardisation, so rare categories are shrunk the most."""
    return LinearRegression(
        regParam=L2_PENALTY, standardization=False, predictionCol="predicted_log"
    )


def _vectorise(
    df: DataFrame,
    numeric_exprs: Sequence[str],
    categorical_groups: Sequence[tuple[list[str], int]],
) -> DataFrame:
    """Assemble ``features``, hashing each group separately so towns cannot collide with plans."""
    numeric_cols = {
        f"_number_{index}": F.expr(f"double({sql})")
        for index, sql in enumerate(numeric_exprs)
    }
    df = df.withColumns(numeric_cols)
    input_cols = list(numeric_cols)
    for index, (columns, n_buckets) in enumerate(categorical_groups):
        input_cols.append(f"_hashed_{index}")
        hasher = FeatureHasher(
            numFeatures=n_buckets, inputCols=columns, outputCol=input_cols[-1]
        )
        df = hasher.transform(df)
    return (
        VectorAssembler(inputCols=input_cols, outputCol="features")
        .transform(df)
        .drop(*input_cols)
    )


def _empty_predictions(scoring_df: DataFrame, *prediction_cols: str) -> DataFrame:
    """Return an empty DataFrame with the prediction columns, for when there is no training data."""
    return scoring_df.limit(0).withColumns(dict.fromkeys(prediction_cols, F.lit(0.0)))
