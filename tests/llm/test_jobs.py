"""End-to-end tests for the corpus jobs and the corpus pipeline."""

import random

import pytest

import corpus_pipeline
from claimtide.llm import jobs, jobs_sql
from claimtide.sources.tables import create_local_table
from tests.llm.support import make_documents, prose, with_conflicting_columns
from tests.support import assert_same_rows, run_sql

METADATA_SCHEMA = "lang string, source string, n_chars bigint"
REFERENCE_SQL = {
    jobs.duplicate_groups: jobs_sql.DUPLICATE_GROUPS_SQL,
    jobs.url_verdicts: jobs_sql.URL_VERDICTS_SQL,
    jobs.near_duplicate_classes: jobs_sql.NEAR_DUPLICATE_CLASSES_SQL,
    jobs.repeated_passages: jobs_sql.REPEATED_PASSAGES_SQL,
}


@pytest.fixture(scope="module")
def empty_corpus(spark, sample_data, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for table in ("documents.parquet", "pages.parquet", "labels.parquet"):
        spark.read.parquet(f"{sample_data}/{table}").limit(0).write.parquet(
            f"{corpus_dir}/{table}"
        )
    return str(corpus_dir)


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, sample_data, job):
    assert_same_rows(job(spark, sample_data), run_sql(REFERENCE_SQL[job], sample_data))


@pytest.mark.parametrize(
    "job",
    [
        *REFERENCE_SQL,
        jobs.shard_manifest,
        jobs.domain_mix,
        jobs.token_digests,
        jobs.page_texts,
        jobs.document_fingerprints,
        jobs.document_languages,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (corpus_pipeline.identify_language, [None, -6, -5, -4, -3, -3]),
        (corpus_pipeline.remove_exact_duplicates, [None, -6, -5, -3, -2]),
        (corpus_pipeline.remove_near_duplicates, [None, -6, -5, -3, -2, -1]),
        (corpus_pipeline.mix_domains, [None, -6, -5, -4, -3, -3]),
        (corpus_pipeline.tokenize, [None, -6, -5, -4, -3, -3, -2, -1]),
    ],
)
def test_stage_handles_edge_case_rows_in_isolation(spark, sample_data, stage, expected):
    rows = [
        *[
            (-1, None, "aa", "s", None),
            (-2, "", None, None, 0),
            (None, "no id", None, None, None),
        ],
        *[(-3, "twice", "aa", "s", 5)] * 2,
        *[
            (-4, "tie", "aa", "s", 3),
            (-5, "tie", "aa", "t", 3),
            (-6, "ta " * 10**6, "aa", "s", 1),
        ],
    ]
    docs = with_conflicting_columns(make_documents(spark, rows, METADATA_SCHEMA))
    result = stage(spark, docs, sample_data).orderBy("doc_id").toArrow()
    assert result["doc_id"].to_pylist() == expected


def test_pipeline_stages_drop_expected_documents(spark, tmp_path):
    rng = random.Random(15)
    clean = {doc_id: prose(rng, 120) for doc_id in range(100)}
    # Toxic documents are marked with a synthetic insult.
    toxic = {doc_id: prose(rng, 120) + " you utter dunce" for doc_id in range(100, 160)}
    no_language = {200: None, 201: "", 202: "1 2 3"}
    edge_cases = [(None, prose(rng, 120)), (1, clean[1]), (203, prose(rng, 60_000))]
    duplicates = {
        300: clean[2],
        301: clean[3].replace(" ", "", 5),
        400: clean[4] + " ta ko",
    }
    rows = [*(clean | toxic | no_language | duplicates).items(), *edge_cases]
    rows = [
        (doc_id, text, None if doc_id == 5 else "aa", None, None)
        for doc_id, text in rows
    ]
    docs = with_conflicting_columns(make_documents(spark, rows, METADATA_SCHEMA))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(doc_id, 1, int(doc_id in toxic)) for doc_id in [*clean, *toxic, 203]] + [
        (0, None, None)
    ]
    labels = create_local_table(spark, labels, "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    tokenized = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(stage_df.dtypes == docs.dtypes for stage_df in stage_dfs[:-1])
    dropped_ids = [
        {row.doc_id for row in before.exceptAll(after).collect()}
        for before, after in zip([docs, *stage_dfs], stage_dfs[:-1])
    ]
    assert dropped_ids[:3] == [{200, 201, 202}, {1, 300, 301}, {400}]
    assert len(dropped_ids[3] & toxic.keys()) > 25
    assert len(dropped_ids[3] - toxic.keys()) < 5
    assert len(tokenized) == stage_dfs[3].count()
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in tokenized
    )
