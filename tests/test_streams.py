"""Streaming results must match the batch jobs regardless of micro-batching, restarts and failures."""

import inspect
import random
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from claimtide.functions.measures import clamp_non_negative
from claimtide.models.trees import PORTFOLIO_BOOSTING, Boosting
from claimtide.operators.joins import BROADCAST_LIMIT_CONF_KEY, DEFAULT_BROADCAST_LIMIT
from claimtide.operators.policies import enrich_claims, build_policy_lookup
from claimtide.operators.profiles import policy_claim_stats
from claimtide.operators.series import monthly_series
from claimtide.plans.portfolio import Portfolio
from claimtide.schema import TARGETS
from claimtide.sources.deliveries import CLAIM_HEADERS
from claimtide.sources.keyed_table import KeyedTable
from claimtide.streaming import monitors, running_series
from claimtide.streaming.month_close import stream_month_close_forecast
from claimtide.streaming.runner import StreamOptions
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    make_claim,
    month,
    write_lines,
    write_rows,
    write_tables,
)

ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1, state_partitions=2)


def fail_after_next_commit(run_stream):
    """Run a stream and inject a failure after the table write but before the checkpoint commit."""
    original_write = KeyedTable._write

    def write_and_fail(*args):
        original_write(*args)
        raise OSError("made-up failure")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KeyedTable, "_write", write_and_fail)
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            run_stream()


@pytest.fixture
def replay(spark, tmp_path):
    """Stream an edge-case table in shuffled micro-batches (one empty), with a failure and restarts."""

    def stream_table(stream, table_name, *static_args):
        def run():
            input_dir = f"{tmp_path}/in"
            output = str(tmp_path)
            return stream(
                spark, input_dir, *static_args, output=output, pace=ONE_FILE_PER_BATCH
            ).result()

        rows = generate_edge_case_tables()[table_name]
        random.Random(5).shuffle(rows)
        write_rows(tmp_path / "in/0.parquet", table_name, rows[0::3])
        run()
        write_rows(tmp_path / "in/1.parquet", table_name, rows[1::3])
        fail_after_next_commit(run)
        write_rows(tmp_path / "in/2.parquet", table_name, [])
        write_rows(tmp_path / "in/3.parquet", table_name, rows[2::3])
        return run()

    return stream_table


@pytest.fixture
def portfolio(spark, odd_data):
    return Portfolio(spark, odd_data)


@pytest.fixture(params=[DEFAULT_BROADCAST_LIMIT, 0], ids=["broadcast", "salted"])
def either_join(request, configure):
    configure(BROADCAST_LIMIT_CONF_KEY, request.param)


def test_monthly_series_matches_batch(replay, portfolio):
    last_received_df = portfolio.claims.groupBy("month").agg(
        F.max("received_at").alias("last_received_at")
    )
    expected_df = monthly_series(portfolio.claims).join(last_received_df, "month")
    assert_same_rows(
        replay(running_series.stream_monthly_series, "claims"), expected_df
    )


def test_policy_stats_match_batch(replay, portfolio):
    expected_df = policy_claim_stats(portfolio.claims)
    assert_same_rows(replay(monitors.stream_policy_stats, "claims"), expected_df)


def test_coverage_series_matches_batch(replay, portfolio, odd_data, either_join):
    claims_df = enrich_claims(
        portfolio.claims, build_policy_lookup(portfolio.current_policies)
    )
    expected_df = monthly_series(
        claims_df.fillna({"coverage": "unknown"}), ["coverage"]
    )
    assert_same_rows(
        replay(running_series.stream_coverage_series, "claims", odd_data),
        expected_df.select("coverage", "month", *TARGETS),
    )


def test_claim_updates_keep_latest_change_per_claim(replay):
    sorted_changes = sorted(
        generate_edge_case_tables()["claim_updates"],
        key=lambda change: change["update_id"],
    )
    latest_changes = {change["claim_id"]: change for change in sorted_changes}
    rows = replay(monitors.stream_claim_updates, "claim_updates").collect()
    assert sorted(row.claim_id for row in rows) == sorted(latest_changes)
    for row in rows:
        change = latest_changes[row.claim_id]
        expected = {**change, "is_deleted": change["change_type"] == "delete"}
        assert row.asDict() == {name: expected.get(name) for name in row.asDict()}


def test_forecast_overruns_match_batch(replay, portfolio, odd_data, either_join):
    join_keys = ["policy_id", "month"]
    max_forecast = F.max(clamp_non_negative("total_amount")).alias("forecast_amount")
    expected_df = (
        portfolio.policy_series.selectExpr(*join_keys, "total_amount AS actual_amount")
        .join(
            portfolio.table("outside_forecasts").groupBy(join_keys).agg(max_forecast),
            join_keys,
        )
        .selectExpr("*", "actual_amount - forecast_amount AS excess")
        .filter("excess > 0")
    )
    assert not expected_df.isEmpty()
    assert_same_rows(
        replay(monitors.stream_forecast_overruns, "claims", odd_data), expected_df
    )


def test_claim_reversal_clears_overrun(spark, tmp_path):
    forecast = {
        "forecaster": "a",
        "policy_id": "P",
        "month": date(2025, 1, 1),
        "total_amount": 80,
    }
    data_dir = write_tables(tmp_path, outside_forecasts=[forecast])
    for batch_id, (amount, expected_excesses) in enumerate(
        [(100, [20]), (-20, []), (1, [1])]
    ):
        write_rows(
            tmp_path / f"in/{batch_id}.parquet", "claims", [make_claim(amount=amount)]
        )
        stream = monitors.stream_forecast_overruns(
            spark,
            f"{tmp_path}/in",
            data_dir,
            output=str(tmp_path),
            pace=ONE_FILE_PER_BATCH,
        )
        assert [row.excess for row in stream.result().collect()] == expected_excesses


def test_claim_files_are_ingested_exactly_once(spark, tmp_path):
    def run():
        return running_series.stream_claim_files(
            spark, f"{tmp_path}/in", output=output
        ).result()

    output = str(tmp_path)
    # Synthetic records; the later files have their columns in reverse order.
    headers = list(CLAIM_HEADERS.values())
    fields = "C1,P1,2025-01-10,,,C,IP,A09,100,120".split(",")
    write_lines(
        tmp_path / "in/a.csv", ",".join(headers), ",".join(fields), "cut,short", "," * 9
    )
    run()
    for name in ("b [1].csv", "c (1).csv"):
        write_lines(
            tmp_path / "in" / name, ",".join(headers[::-1]), ",".join(fields[::-1])
        )
    fail_after_next_commit(run)

    assert run().collect() == [(date(2025, 1, 1), 3, 300, 360, 100)]
    status_counts_df = (
        spark.read.parquet(f"{output}/delivered_claims").groupBy("status").count()
    )
    assert dict(status_counts_df.collect()) == {
        "accepted": 4,
        "rejected": 1,
        "header": 3,
    }


@pytest.mark.parametrize(
    "stream",
    [
        monitors.stream_policy_stats,
        monitors.stream_claim_updates,
        monitors.stream_forecast_overruns,
        running_series.stream_monthly_series,
        running_series.stream_coverage_series,
        running_series.stream_claim_files,
        stream_month_close_forecast,
    ],
)
def test_empty_input_dir_returns_no_rows(spark, odd_data, tmp_path, stream):
    (tmp_path / "in").mkdir()
    static_args = (
        [odd_data] if "data_dir" in inspect.signature(stream).parameters else []
    )
    assert (
        stream(spark, f"{tmp_path}/in", *static_args, output=str(tmp_path))
        .result()
        .collect()
        == []
    )


def make_received_claim(admit_date, received_date, amount=100):
    return make_claim(
        admit_date=admit_date,
        amount=amount,
        received_at=datetime.fromisoformat(received_date),
    )


def close_months(spark, folder, name, *claims, go_live=month(2)):
    """Write one more input file, run the month-close stream and return all forecast versions."""
    write_rows(folder / f"in/{name}.parquet", "claims", list(claims))
    stream = stream_month_close_forecast(
        spark,
        f"{folder}/in",
        output=str(folder),
        go_live=go_live,
        settings=Boosting(trees=2),
    )
    return stream.result().orderBy("closed_month", "step").collect()


def test_forecast_versions_are_independent_of_batch_boundaries(spark, tmp_path):
    history = [make_received_claim(month(index), "2024-04-02") for index in range(4)]
    batches = [
        [*history, make_received_claim(month(4), "2024-05-20", amount=600)],
        [
            make_received_claim(month(0), "2024-06-14", 500),
            make_received_claim(month(5), "2024-06-15", amount=900),
        ],
        [make_received_claim(month(1), "2024-07-15", amount=99_999)],
    ]
    for batch_id, claims in enumerate(batches):
        multi_batch_rows = close_months(
            spark, tmp_path / "apart", batch_id, *claims, go_live=month(3)
        )
    single_batch_rows = close_months(
        spark, tmp_path / "one", 0, *sum(batches, []), go_live=month(3)
    )
    assert single_batch_rows == multi_batch_rows
    april, may, june = single_batch_rows[::5]
    assert [row[:2] for row in (april, may, june)] == [
        (month(n), n + 1) for n in (3, 4, 5)
    ]
    # Trees cannot split five months or fewer, so they predict the monthly mean as of month close.
    assert (april.total_amount, may.total_amount) == (100, 300)
    assert 100 <= june.total_amount <= 900
    parameters = inspect.signature(stream_month_close_forecast).parameters
    assert parameters["settings"].default == PORTFOLIO_BOOSTING


def test_each_closed_month_gets_one_forecast_version(spark, tmp_path):
    run_batch = partial(close_months, spark, tmp_path)
    assert (
        run_batch(
            "start",
            *(make_received_claim(month(index), "2024-04-14") for index in range(4)),
        )
        == []
    )

    march_rows = run_batch(
        "march closes", make_received_claim(month(3), "2024-04-15", amount=400)
    )
    assert [(row.closed_month, row.month) for row in march_rows] == [
        (month(2), month(index)) for index in range(3, 8)
    ]
    assert {(row.frequency, row.total_amount) for row in march_rows} == {(1, 100)}

    assert (
        run_batch("late claim", make_received_claim(month(0), "2024-04-30", amount=400))
        == march_rows
    )

    all_rows = run_batch(
        "april closes", make_received_claim(month(4), "2024-05-20", amount=99_999)
    )
    assert all_rows[:5] == march_rows
    assert [(row.closed_month, row.total_amount) for row in all_rows[5:]] == [
        (month(3), 300)
    ] * 5
