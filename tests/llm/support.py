"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.sources.tables import create_local_table

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row row_key key range rank content claim kept copies rate rows words found position serial "
    "block root node host_name odd.name"
).split()

SYLLABLES = {
    "aa": "ta ko mi ru sen shi ya no".split(),
    "bb": "sch ung ver keit lich ein auf ße".split(),
    "cc": "ние ста про ов ка ль то ры".split(),
}


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and ``extra_schema`` columns."""
    schema = ", ".join(filter(None, ["doc_id bigint, text string", extra_schema]))
    return create_local_table(spark, list(rows), schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def unique_words(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(count)]


def prose(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate random text in one of three synthetic languages."""
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
