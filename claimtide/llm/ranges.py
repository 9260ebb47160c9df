"""Range partitioning with explicit partition boundaries.

`DataFrame.orderBy` does not expose its boundaries. A sweep over sorted rows needs them to replicate
rows to every range they overlap and to detect runs of rows that may span a boundary.
"""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES_PER_RANGE = 100
MAX_SAMPLES = 500_000
MAX_SPLITTER_CHARS = 200


@dataclass(frozen=True)
class Ranges:
    """Key ranges defined by ascending string splitters.

    A key belongs to range ``n`` if exactly ``n`` splitters are less than or equal to it.
    """

    splitters: tuple[str, ...]

    @classmethod
    def sample(cls, df: DataFrame, key: Column) -> "Ranges":
        """Cut the keys into at most ``spark.sql.shuffle.partitions`` ranges of near equal size.

        The sample decides only how even the ranges are, never a result.
        """
        num_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sample_size = min(num_ranges * SAMPLES_PER_RANGE, MAX_SAMPLES)
        sample_df = df.sample(min(1.0, sample_size / max(df.count(), 1)), seed=0)
        keys = sorted(
            row[0]
            for row in sample_df.select(key.substr(1, MAX_SPLITTER_CHARS)).collect()
        )
        return cls(
            tuple(
                sorted(
                    {
                        keys[len(keys) * i // num_ranges]
                        for i in range(1, num_ranges)
                        if keys
                    }
                )
            )
        )

    def __len__(self) -> int:
        return len(self.splitters) + 1

    def start(self, range_id: Column) -> Column:
        """Return a range's lower bound, or null for the first range and for ids past the last."""
        return F.get(
            F.from_json(F.lit(json.dumps(self.splitters)), "array<string>"),
            range_id - 1,
        )

    def locate(self, key: Column) -> Column:
        """Return the id of the range containing ``key``, using binary search."""

        def advance(state: Column, step: Column) -> Column:
            candidate_id = state["number"] + step
            next_id = F.when(self.start(candidate_id) <= state["key"], candidate_id)
            return state.withField("number", next_id.otherwise(state["number"]))

        steps = F.lit([1 << bit for bit in reversed(range(len(self).bit_length()))])
        initial_state = F.struct(F.lit(0).alias("number"), key.alias("key"))
        return F.aggregate(steps, initial_state, advance)["number"]

    def partition(self, df: DataFrame, range_col: str) -> DataFrame:
        """Put each range in its own partition, so a window by ``range_col`` adds no shuffle."""
        return df.repartitionById(len(self), range_col)
