import pytest
from pyspark.errors import PySparkException

from claimtide.errors import DataQualityError
from claimtide.plans import audits, maintenance, preparation, series
from claimtide.sources.keyed_table import KeyedTable
from claimtide.sources.tables import publish_table
from tests.support import assert_same_rows, make_claim, write_lines, write_tables

CHANGES_SCHEMA = "key string, value int, _deleted boolean"


def collect_sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("compact_every", [1, 2, 16])
def test_upsert_updates_inserts_deletes_and_reinserts_keys(
    spark, tmp_path, compact_every
):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=compact_every)
    initial_rows = [("a", 1), ("a", 2), ("b", 3), ("c", 4), ("c", 4), (None, 5)]
    table.replace(spark.createDataFrame(initial_rows, "key string, value int"))
    for changes in (
        [("a", 6, False), ("b", None, True), ("x", None, True)],
        [("d", 7, False), ("a", None, True)],
        [("a", 8, False)],
    ):
        table.upsert(spark.createDataFrame(changes, CHANGES_SCHEMA))

    assert collect_sorted(table.read()) == [
        ("a", 8),
        ("c", 4),
        ("c", 4),
        ("d", 7),
        (None, 5),
    ]
    assert collect_sorted(table.read(as_of=1)) == [
        ("a", 6),
        ("c", 4),
        ("c", 4),
        (None, 5),
    ]
    active_files = " ".join(table.read().inputFiles())
    assert not any(f"{path}/" in active_files for path in table.superseded())


def test_commits_are_atomic_and_idempotent(spark, configure, tmp_path):
    configure("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(spark.createDataFrame([("a", 1, False)], CHANGES_SCHEMA), commit=0)
    table.upsert(spark.createDataFrame([("a", 2, False)], CHANGES_SCHEMA), commit=0)
    # Simulate a partial file left by an interrupted write.
    write_lines(tmp_path / "changes/commit=1/part-0.parquet", "half a file")
    assert (table.last_commit(), collect_sorted(table.read())) == (0, [("a", 1)])
    table.upsert(spark.createDataFrame([("b", 3, False)], CHANGES_SCHEMA))
    assert (table.last_commit(), collect_sorted(table.read())) == (
        1,
        [("a", 1), ("b", 3)],
    )


@pytest.mark.parametrize(
    "job",
    [
        maintenance.merge_claim_updates,
        maintenance.refresh_monthly_series,
        preparation.encode_new_policies,
        preparation.policy_profile,
        series.holdout_split,
    ],
)
def test_rerun_is_idempotent(spark, odd_data, tmp_path, job):
    first_result = job(spark, odd_data, output=str(tmp_path)).toArrow()
    assert_same_rows(job(spark, odd_data, output=str(tmp_path)), first_result)


def test_rerun_removes_stale_partitions(spark, configure, odd_data, tmp_path):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    series.holdout_split(spark, odd_data, output=str(tmp_path))
    holdout_only_df = series.holdout_split(
        spark, odd_data, output=str(tmp_path), points=1000
    )
    assert holdout_only_df.filter("split = 'train'").isEmpty()


def test_failed_publish_preserves_previous_table(spark, tmp_path):
    publish_table(spark.range(3), str(tmp_path), "numbers")
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('made-up failure')) AS id"
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        publish_table(failing_df, str(tmp_path), "numbers")
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/numbers")) == [
        (0,),
        (1,),
        (2,),
    ]


def test_superseded_folders_lists_replaced_tables_and_old_commits(spark, tmp_path):
    for size in (1, 2, 3):
        publish_table(spark.range(size), str(tmp_path), "numbers")
        KeyedTable(spark, f"{tmp_path}/keyed", ["id"]).replace(spark.range(10 * size))
    paths = maintenance.superseded_folders(spark, str(tmp_path)).collect()
    assert sorted(spark.read.parquet(path).count() for (path,) in paths) == [1, 2, 10]


def test_incremental_refresh_writes_only_affected_months(spark, tmp_path):
    claims = [
        make_claim(f"C{number}", admit_date=f"2025-0{number}-10")
        for number in (1, 2, 3)
    ]
    march_update = {
        **make_claim("C2", admit_date="2025-03-20"),
        "update_id": 1,
        "change_type": "upsert",
    }
    data_dir = write_tables(tmp_path, claims=claims, claim_updates=[march_update])
    refreshed_df = maintenance.refresh_monthly_series(
        spark, data_dir, output=str(tmp_path)
    )
    changes_df = spark.read.parquet(f"{tmp_path}/monthly_series/changes")
    assert collect_sorted(changes_df.selectExpr("month(month)", "_deleted")) == [
        (2, True),
        (3, False),
    ]
    assert collect_sorted(
        refreshed_df.selectExpr("month(month)", "frequency", "refreshed")
    ) == [
        (1, 1, False),
        (3, 2, True),
    ]

    april_update = {**march_update, "admit_date": "2025-04-01", "update_id": 2}
    write_tables(tmp_path, claims=claims, claim_updates=[march_update, april_update])
    refreshed_df = maintenance.refresh_monthly_series(
        spark, data_dir, output=str(tmp_path)
    )
    assert collect_sorted(refreshed_df.selectExpr("month(month)", "frequency")) == [
        (1, 1),
        (3, 1),
        (4, 1),
    ]


@pytest.mark.parametrize(
    "job",
    [audits.unreadable_dates, preparation.prepare_claims, preparation.policy_profile],
)
def test_strict_mode_fails_on_unparseable_dates_except_paid_date(spark, tmp_path, job):
    unpaid_dir = write_tables(
        tmp_path / "unpaid", claims=[make_claim(paid_date="pending")]
    )
    job(spark, unpaid_dir, strict=True).collect()
    invalid_dir = write_tables(
        tmp_path / "broken", claims=[make_claim(discharge_date="2023-02-30")]
    )
    with pytest.raises(DataQualityError, match="claims.discharge_date.*2023-02-30"):
        job(spark, invalid_dir, strict=True)
