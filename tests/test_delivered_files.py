"""Tests for CSV ingestion. All records, including the malformed ones, are synthetic."""

import csv
import gzip
import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from claimtide.errors import DataQualityError
from claimtide.models.trees import Boosting
from claimtide.plans.delivered_files import forecast_from_files, load_policy_files
from claimtide.sources.deliveries import (
    CLAIM_HEADERS,
    NULL_TOKENS,
    POLICY_HEADERS,
    claim_layout,
    classify_lines,
    read_first_lines,
    load_files,
    policy_layout,
)
from tests.support import month, write_lines

POLICY_HEADER = ",".join(POLICY_HEADERS.values())
CLAIM_HEADER = ",".join(CLAIM_HEADERS.values())
VALID_POLICY_LINE = "P1,M-001,F,ALPHA,19800101,20200101"
FAST_BOOSTING = Boosting(trees=3)


def test_parses_each_file_using_its_own_header(spark, tmp_path):
    write_lines(
        tmp_path / "in/plain.csv",
        POLICY_HEADER,
        VALID_POLICY_LINE,
        "",
        VALID_POLICY_LINE,
    )
    write_lines(
        tmp_path / "in/branch/turned [2] (1).csv",
        '\ufeff"Gender",Remarks,Tanggal Efektif Polis,Tanggal Lahir,'
        "Domisili,Plan Code,Nomor Polis\r",
        'NA,"see ""P1"", page 2",20240229,"null","ÉTA, ""Old"" Town", m-002 ,"P2\r',
    )
    (tmp_path / "in/packed.csv.gz").write_bytes(
        gzip.compress(f"{POLICY_HEADER}\n,,,,,".encode())
    )
    write_lines(tmp_path / "in/only_header.csv", POLICY_HEADER)
    write_lines(tmp_path / "in/empty.csv")

    result = load_files(
        spark, f"{tmp_path}/in", policy_layout(), str(tmp_path), strict=True
    )
    assert Counter(map(tuple, result.accepted.collect())) == {
        ("P1", "M-001", "F", "ALPHA", date(1980, 1, 1), date(2020, 1, 1)): 2,
        ("P2", " m-002 ", None, 'ÉTA, "Old" Town', None, date(2024, 2, 29)): 1,
        (None,) * 6: 1,
    }


def test_quarantines_rejected_records_with_reason(spark, tmp_path):
    reason_by_line = {
        "C1,P1,2025-02-30,,,C,IP,A09,1,1": "unreadable_admit_date",
        "C2,P1,,2025-01-01T10:00:00,,C,IP,A09,1,1": "unreadable_discharge_date",
        'C3,P1,,,,C,IP,A09,"1,000",1': "unreadable_approved_amount",
        "C4,P1,,,,C,IP,A09,1.00001,1": "unreadable_approved_amount",
        "C5,P1,,,,C,IP,A09,1,1e3": "unreadable_hospital_cost",
        "C6,P1,,,,C,IP,A09,1,123456789012345": "unreadable_hospital_cost",
        "C7,P1,,,,C,IP,A09,1": "wrong_field_count",
        "C8,P1,,,,C,IP,A09,1,1,": "wrong_field_count",
        'C9,"P1,,,,C,IP,A09,1,1': "wrong_field_count",
        " ": "wrong_field_count",
        CLAIM_HEADER: "repeated_header",
    }
    valid_line = (
        "C0,P1,2025-01-31,2025-02-01 23:59:59,pending,C,IP,A09,-0.5,99999999999999.9999"
    )
    write_lines(tmp_path / "in/a.csv", CLAIM_HEADER, valid_line, *reason_by_line)
    write_lines(tmp_path / "in/b.csv", "Claim ID,Nomor Polis", "C10,P1")

    result = load_files(spark, f"{tmp_path}/in", claim_layout(), str(tmp_path))
    assert sorted(
        (row.line, row.reason) for row in result.rejected.collect()
    ) == sorted([*reason_by_line.items(), ("C10,P1", "missing_column")])
    (row,) = result.accepted.collect()
    assert row[2:5] == (datetime(2025, 1, 31), datetime(2025, 2, 1, 23, 59, 59), None)
    assert row[8:] == (Decimal("-0.5"), Decimal("99999999999999.9999"))


def test_parses_claim_dates_with_custom_format(spark, tmp_path):
    raw_dates = (
        "30/12/2011",
        "1/2/1900 23:59",
        "31/2/2025",
        "31/12/9999",
        "2025-01-31",
    )
    write_lines(
        tmp_path / "a.csv",
        CLAIM_HEADER,
        *(f"C,P,{raw_date},,,,,,," for raw_date in raw_dates),
    )
    layout = claim_layout("d/M/yyyy[ HH:mm]")
    result = load_files(spark, f"{tmp_path}/a.csv", layout, str(tmp_path))
    admit_dates = sorted(row.admit_date for row in result.accepted.collect())
    assert admit_dates == [datetime(1900, 2, 1, 23, 59), datetime(2011, 12, 30)]
    assert result.rejected.count() == 3


def test_round_trips_file_split_across_partitions(spark, configure, tmp_path):
    rng = random.Random(3)
    records = [
        [
            *(
                "".join(rng.choices('ab ,,""\\é𝐊', k=rng.randrange(6)))
                for _ in range(4)
            ),
            "",
            "",
        ]
        for _ in range(2000)
    ]
    records.append(['long "quoted", remark ' * 5000, "a", "b", "c", "", ""])
    with open(tmp_path / "large.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([POLICY_HEADERS.values(), *records])
    configure("spark.sql.files.maxPartitionBytes", 8192)

    loaded_df = load_policy_files(spark, f"{tmp_path}/large.csv", output=str(tmp_path))
    assert Counter(map(tuple, loaded_df.collect())) == Counter(
        tuple(None if field in NULL_TOKENS else field for field in record)
        for record in records
    )


def test_header_detection_avoids_full_scan_and_sort(spark, tmp_path, capsys):
    # The gzip file is truncated, so a full scan would fail.
    csv_text = f"{POLICY_HEADER}\n" + f"{VALID_POLICY_LINE}\n" * 2_000_000
    (tmp_path / "cut.csv.gz").write_bytes(gzip.compress(csv_text.encode(), 1)[:-100])
    assert [row.line for row in read_first_lines(spark, [str(tmp_path)]).collect()] == [
        POLICY_HEADER
    ]
    classify_lines(spark, [str(tmp_path)], policy_layout()).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan"),
        plan.count("Sort"),
        plan.count("hashpartitioning"),
    ) == (1, 0, 0)


@pytest.mark.parametrize("names", [[], ["a.csv"], ["a.csv", "b.csv.gz", "c.csv.gz"]])
def test_empty_input_loads_no_rows(spark, tmp_path, names):
    (tmp_path / "in").mkdir()
    for name in names:
        (tmp_path / "in" / name).write_bytes(
            gzip.compress(b"") if name.endswith("gz") else b""
        )
    assert (
        load_policy_files(spark, f"{tmp_path}/in", output=str(tmp_path)).collect() == []
    )


def test_rerun_overwrites_table_unless_strict_validation_fails(spark, tmp_path):
    def load(strict):
        return load_policy_files(
            spark, f"{tmp_path}/in", output=str(tmp_path), strict=strict
        )

    write_lines(tmp_path / "in/a.csv", POLICY_HEADER, VALID_POLICY_LINE)
    load(strict=True)
    write_lines(
        tmp_path / "in/b.csv",
        POLICY_HEADER,
        VALID_POLICY_LINE,
        "P2,M-001,F,ALPHA,19900231,",
    )
    with pytest.raises(
        DataQualityError, match="b.csv: unreadable_birth_date.*19900231"
    ):
        load(strict=True)
    assert spark.read.parquet(f"{tmp_path}/policies/status=accepted").count() == 1
    assert load(strict=False).count() == 2


def test_does_not_overwrite_directory_not_written_by_a_job(spark, tmp_path):
    write_lines(tmp_path / "policies/a.csv", POLICY_HEADER, VALID_POLICY_LINE)
    with pytest.raises(FileExistsError):
        load_policy_files(spark, f"{tmp_path}/policies", output=str(tmp_path))
    assert (tmp_path / "policies/a.csv").exists()


def run_forecast(spark, base_dir, months):
    write_lines(base_dir / "policies.csv", POLICY_HEADER, VALID_POLICY_LINE)
    claims = [
        f"C{month_index}-{claim_index},P1,{month(month_index)},,,C,OP,A09,{20_000_000_000 + month_index},1"
        for month_index in range(months)
        for claim_index in range(10 + month_index % 3)
    ]
    write_lines(base_dir / "claims.csv", CLAIM_HEADER, *claims)
    paths = f"{base_dir}/policies.csv", f"{base_dir}/claims.csv"
    return forecast_from_files(
        spark, *paths, output=f"{base_dir}/out", settings=FAST_BOOSTING
    )


def test_forecast_from_files_writes_forecast_and_reports(spark, tmp_path):
    forecast = dict(run_forecast(spark, tmp_path, months=15).collect())
    assert len(forecast) == 15
    assert 10 <= forecast["2025_08_Claim_Frequency"] <= 12
    assert forecast["2025_12_Claim_Severity"] == pytest.approx(2e10)
    assert (tmp_path / "out/forecast.csv").read_text().splitlines() == [
        "id,value",
        *(f"{name},{value:.2f}" for name, value in sorted(forecast.items())),
    ]

    def read_report(name):
        return spark.read.parquet(f"{tmp_path}/out/{name}").collect()

    assert read_report("summary") == [(1, 165, 165, month(0), month(14), 15)]
    assert [row.total_claims for row in read_report("policy_profile")] == [165]
    assert [row.rank for row in read_report("top_features")] == [1, 2, 3, 4, 5] * 3
    assert [row.kind for row in read_report("outlook")] == ["actual"] * 6 + [
        "forecast"
    ] * 5

    assert run_forecast(spark, tmp_path, months=2).collect() == []
    assert (tmp_path / "out/forecast.csv").read_text() == "id,value\n"
