import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimtide.llm import jobs
from claimtide.llm.byte_network import ByteNetwork
from claimtide.llm.language_id import fit_language_id_model, filter_by_language
from tests.llm.support import make_documents, prose, with_conflicting_columns


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on an imbalanced corpus whose rarest language makes up 1% of the rows."""
    rng = random.Random(10)
    languages = ["aa"] * 1500 + ["bb"] * 480 + ["cc"] * 20
    rows = [
        (doc_id, prose(rng, 60, lang), lang) for doc_id, lang in enumerate(languages)
    ]
    invalid_rows = [(None, None, "dd"), (None, "123", "dd"), (None, "unlabelled", None)]
    docs = with_conflicting_columns(
        make_documents(spark, rows + invalid_rows, "lang string")
    )
    return fit_language_id_model(docs, max_examples=45, steps=100)


def predict_languages(spark, model, texts):
    docs = make_documents(spark, enumerate(texts))
    return [
        row[1]
        for row in sorted(docs.select("doc_id", model.identify("text")).collect())
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(11)
    *filter_banks, dense, bias = (
        w.astype(float) for w in ByteNetwork.random((1, 3), 4, 3, rng).weights
    )
    network = ByteNetwork(filter_banks, dense, bias)
    windows = rng.integers(5, size=(6, 10), dtype=np.uint8)
    classes = rng.integers(3, size=6)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), classes]).mean()

    for weights, gradient in zip(network.weights, network.gradients(windows, classes)):
        delta = 1e-7 * rng.normal(size=weights.shape)
        base_loss = compute_loss()
        weights += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_learns_rare_languages_from_small_sample(spark, model):
    rng = random.Random(12)
    languages = ["aa", "bb", "cc"] * 30
    predictions = predict_languages(
        spark, model, [prose(rng, rng.randint(3, 80), lang) for lang in languages]
    )
    assert model.languages == ["aa", "bb", "cc"]
    assert [row.lang for row in predictions] == languages


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(13)
    text = prose(rng, 1000, "aa") * 100 + prose(rng, 1000, "bb") * 200
    (prediction,) = predict_languages(spark, model, [text])
    assert (prediction.lang, prediction.score) == ("bb", pytest.approx(0.73, abs=0.05))


def test_texts_without_letters_are_undetermined(spark, model):
    assert set(
        predict_languages(spark, model, [None, "", " \n", "12 + 3 ١", "😀"])
    ) == {("und", 0)}


def test_filter_keeps_target_languages_and_preserves_schema(spark, model):
    rng = random.Random(14)
    target_text = prose(rng, 200, "aa")
    other_text = prose(rng, 100, "bb")
    rows = [
        (1, target_text),
        (1, target_text),
        (None, target_text),
        (2, other_text),
        (3, None),
        (4, target_text + other_text),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    filtered_df = filter_by_language(docs, model, ["aa"], min_score=0.9).orderBy(
        "doc_id"
    )
    assert filtered_df.dtypes == docs.dtypes
    assert [row.doc_id for row in filtered_df.collect()] == [None, 1, 1]


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, sample_data, tmp_path
):
    docs = spark.read.parquet(f"{sample_data}/documents.parquet")
    true_langs = dict(docs.select("doc_id", "lang").collect())
    holdout_ids = [
        doc_id for doc_id in true_langs if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    predictions = sorted(jobs.document_languages(spark, sample_data).collect())
    assert [row.doc_id for row in predictions if row.held_out] == sorted(holdout_ids)
    assert (
        np.mean(
            [
                row.lang_pred == true_langs[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions)

    corrupted_lang = F.when(F.col("doc_id").isin(holdout_ids), "zz").otherwise(
        F.col("lang")
    )
    docs.withColumn("lang", corrupted_lang).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rerun_predictions = sorted(jobs.document_languages(spark, str(tmp_path)).collect())
    assert [row[:3] for row in rerun_predictions] == [row[:3] for row in predictions]
    assert [row.score for row in rerun_predictions] == pytest.approx(
        [row.score for row in predictions], rel=1e-4
    )
