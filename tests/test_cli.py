import pytest

from claimtide.cli import build_parser, discover_jobs, main
from tests.support import make_claim, month, write_rows, write_tables


@pytest.mark.parametrize("name", discover_jobs())
def test_every_job_has_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([name, "--help"])
    assert exc_info.value.code == 0
    assert "--save" in capsys.readouterr().out


def test_passes_options_to_job_and_saves_result(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, claims=[make_claim(admit_date=month(i)) for i in range(3)]
    )
    options = ["--start", "2030-12-01", "--horizon", "2", "--save", data_dir]
    main(["recursive_linear_forecast", data_dir, *options])
    saved_df = spark.read.parquet(f"{data_dir}/recursive_linear_forecast_result")
    assert sorted(str(row.month) for row in saved_df.collect()) == [
        "2030-12-01",
        "2031-01-01",
    ]


def test_streaming_job_processes_available_input_and_prints_result(
    spark, tmp_path, capsys
):
    write_rows(tmp_path / "in/0.parquet", "claims", [make_claim()])
    options = ["--output", str(tmp_path), "--state-partitions", "1"]
    main(["stream_monthly_series", f"{tmp_path}/in", *options])
    assert "2025-01-01" in capsys.readouterr().out


def test_strict_mode_failure_prints_error_and_exits_nonzero(spark, odd_data, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["unreadable_dates", odd_data, "--strict"])
    assert exc_info.value.code == 1
    assert "holds the unreadable date" in capsys.readouterr().err
