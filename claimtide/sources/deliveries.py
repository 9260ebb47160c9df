"""Ingest CSV files from branches, where the columns and their order vary by file.

Spark's CSV reader applies one header to all files and cannot distinguish missing fields from empty
ones. Files are therefore read as text lines, which splits large files across tasks, and each line
is joined to its file's header. A single pass then classifies every line as accepted or rejected.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimtide.errors import DataQualityError
from claimtide.functions.dates import parse_compact_date, parse_timestamp
from claimtide.operators.joins import Lookup
from claimtide.schema import CLAIM_DATE_COLUMNS, MONEY_TYPE, POLICY_DATE_COLUMNS
from claimtide.sources.tables import publish_table, create_local_table
from claimtide.workspace import materialize

# Mappings from column name to source CSV header.
POLICY_HEADERS = {
    "policy_id": "Nomor Polis",
    "plan_code": "Plan Code",
    "gender": "Gender",
    "domicile": "Domisili",
    "birth_date": "Tanggal Lahir",
    "effective_date": "Tanggal Efektif Polis",
}
CLAIM_HEADERS = {
    "claim_id": "Claim ID",
    "policy_id": "Nomor Polis",
    "admit_date": "Tanggal Pasien Masuk RS",
    "discharge_date": "Tanggal Pasien Keluar RS",
    "paid_date": "Tanggal Pembayaran Klaim",
    "settlement": "Reimburse/Cashless",
    "care_type": "Inpatient/Outpatient",
    "icd_code": "ICD Diagnosis",
    "approved_amount": "Nominal Klaim Yang Disetujui",
    "hospital_cost": "Nominal Biaya RS Yang Terjadi",
}

# Strings treated as null, whether or not they are quoted.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
)

DECIMAL_PATTERN = r"^-?\d{1,14}(\.\d{1,4})?\z"

# A quoted field with quotes escaped by doubling. An unterminated field ends at the end of the line.
QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'


def parse_amount(column: str) -> Column:
    """Parse a plain decimal string as `MONEY_TYPE`, returning null if invalid or out of range."""
    return F.expr(
        f"if({column} RLIKE r'{DECIMAL_PATTERN}', try_cast({column} AS {MONEY_TYPE}), NULL)"
    )


@dataclass(frozen=True)
class FileLayout:
    """Header mapping and column parsers for one file type.

    An unparseable value causes its record to be rejected unless the column is in ``lenient``.
    """

    name: str
    headers: Mapping[str, str]
    parsers: Mapping[str, Callable[[str], Column]]
    lenient: Sequence[str] = ()


def policy_layout() -> FileLayout:
    """Return the policy file layout, which rejects records if either date is unparseable."""
    return FileLayout(
        "policies",
        POLICY_HEADERS,
        dict.fromkeys(POLICY_DATE_COLUMNS, parse_compact_date),
    )


def claim_layout(date_format: str | None = None) -> FileLayout:
    """Return the claim file layout for ISO or ``date_format`` dates. Only ``paid_date`` is lenient."""
    date_parsers = dict.fromkeys(
        CLAIM_DATE_COLUMNS, partial(parse_timestamp, date_format=date_format)
    )
    amount_parsers = dict.fromkeys(("approved_amount", "hospital_cost"), parse_amount)
    return FileLayout(
        "claims", CLAIM_HEADERS, date_parsers | amount_parsers, lenient=["paid_date"]
    )


@dataclass(frozen=True)
class LoadResult:
    """The stored lines of loaded files, partitioned by ``status``: accepted, rejected or header."""

    layout: FileLayout
    lines: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The accepted records, with parsed column types."""
        return self.lines.filter("status = 'accepted'").selectExpr(*self.layout.headers)

    @property
    def rejected(self) -> DataFrame:
        """The ``file``, ``line`` and ``reason`` of rejected records, including duplicate headers."""
        columns = ("file", "line", "reason")
        headers = self.lines.filter("status = 'header'").selectExpr(*columns)
        duplicate_headers = headers.exceptAll(headers.distinct())
        return (
            self.lines.filter("status = 'rejected'")
            .selectExpr(*columns)
            .unionByName(duplicate_headers)
        )

    def require_clean(self) -> None:
        """Raise `DataQualityError` if any record was rejected."""
        example = self.rejected.first()
        if example:
            raise DataQualityError(
                f"{example.file}: {example.reason} in {example.line!r}"
            )


def load_files(
    spark: SparkSession,
    path: str,
    layout: FileLayout,
    output_dir: str,
    strict: bool = False,
) -> LoadResult:
    """Load a file, or all files under a directory, into the table ``<output_dir>/<layout.name>``.

    In ``strict`` mode, any rejected record fails the load before the existing table is overwritten.
    """
    lines = classify_lines(spark, [path], layout)
    if strict:
        lines = materialize(lines)
        LoadResult(layout, lines).require_clean()
    return LoadResult(
        layout, publish_table(lines, output_dir, layout.name, partition_by=["status"])
    )


def read_first_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the first ``line`` of each ``file``, without any byte-order mark.

    Each file is read by its own task, which a limit stops after one line to avoid a full scan. An
    `Observation` collects those lines on the driver: one row per file, like Spark's file listing.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if name.startswith("fs."):
            session.conf.set(name, value)
    for name in (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.files.openCostInBytes",
    ):
        session.conf.set(name, "64g")
    # The lower 33 bits of monotonically_increasing_id() hold the row index within the partition.
    is_first = F.expr("offset = 0 AND shiftleft(monotonically_increasing_id(), 31) = 0")
    observation = Observation()
    first_lines = F.collect_list(
        F.when(F.col("is_first"), F.struct("file", "line"))
    ).alias("firsts")
    _read_lines(session, paths).withColumn("is_first", is_first).observe(
        observation, first_lines
    ).limit(1).count()
    return create_local_table(
        spark, list(set(observation.get["firsts"])), "file string, line string"
    )


def classify_lines(
    spark: SparkSession, paths: Sequence[str], layout: FileLayout
) -> DataFrame:
    """Parse each non-empty line under ``paths`` using its file's header and assign a ``status``.

    Lines that are not accepted keep their raw text and get a ``reason``.
    """
    header_lookup = Lookup.of(
        _parse_file_headers(read_first_lines(spark, paths), layout), ["file"]
    )
    lines = _read_lines(spark, paths).filter("line != ''")
    records = header_lookup.attach(lines).withColumn("fields", _split_csv_line("line"))
    field_exprs = {
        name: f"get(fields, positions[{index}])"
        for index, name in enumerate(layout.headers)
    }
    raw_df = records.withColumns(
        {name: _null_if_missing(expr) for name, expr in field_exprs.items()}
    )
    parsed_df = raw_df.withColumns(
        {f"typed_{column}": parse(column) for column, parse in layout.parsers.items()}
    )

    reason = (
        F.when(F.expr("line = header"), "repeated_header")
        .when(F.expr("array_contains(positions, -1)"), "missing_column")
        .when(F.expr("size(fields) != width"), "wrong_field_count")
    )
    for column in layout.parsers:
        if column not in layout.lenient:
            is_unparseable = F.expr(f"{column} IS NOT NULL AND typed_{column} IS NULL")
            reason = reason.when(is_unparseable, f"unreadable_{column}")
    return parsed_df.withColumn("reason", reason).selectExpr(
        *(
            f"typed_{name} AS {name}" if name in layout.parsers else name
            for name in layout.headers
        ),
        "file",
        "if(reason IS NULL, NULL, line) AS line",
        "reason",
        "if(reason IS NULL, 'accepted', if(line = header, 'header', 'rejected')) AS status",
    )


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each ``line`` with its source ``file`` and the start ``offset`` of its file split."""
    return spark.read.text(list(paths), recursiveFileLookup=True).selectExpr(
        "value AS line",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS offset",
    )


def _parse_file_headers(first_lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Return each file's ``header``, ``width`` and required column ``positions`` (-1 if missing)."""
    required_headers = F.lit(list(layout.headers.values()))
    return first_lines.withColumn("names", _split_csv_line("line")).select(
        "file",
        F.col("line").alias("header"),
        F.size("names").alias("width"),
        F.transform(
            required_headers,
            lambda name: F.array_position("names", name).cast("int") - 1,
        ).alias("positions"),
    )


def _null_if_missing(expr: str) -> Column:
    tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    return F.expr(f"if({expr} IN ({tokens}), NULL, {expr})")


def _split_csv_line(column: str) -> Column:
    """Split a CSV line into unquoted fields. Most lines have no quotes and use a plain split."""
    fields = f"regexp_extract_all(concat(',', {column}), r',((?:{QUOTED_FIELD_PATTERN})?[^,]*)', 1)"
    unescaped = (
        f"""replace(regexp_extract(field, r'^{QUOTED_FIELD_PATTERN}', 1), '""', '"')"""
    )
    suffix = f"regexp_replace(field, r'^{QUOTED_FIELD_PATTERN}', '')"
    unquoted = f"""if(startswith(field, '"'), concat({unescaped}, {suffix}), field)"""
    quote_aware_split = f"transform({fields}, field -> {unquoted})"
    return F.expr(
        f"""if(contains({column}, '"'), {quote_aware_split}, split({column}, ','))"""
    )
