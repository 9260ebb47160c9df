"""Skew-resistant joins.

Most jobs aggregate claims per policy before joining, which removes the skew. Use `Lookup` for
row-level joins that cannot be pre-aggregated.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from claimtide.operators.sketches import approx_frequent_values
from claimtide.workspace import materialize

BROADCAST_LIMIT_CONF_KEY = "spark.claimtide.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Keys with at least this share of the rows are salted. Adaptive query execution handles milder skew.
HOT_KEY_SHARE = 0.001

# Maximum Bloom filter size in 64-bit words. The false positive rate is 0.1% with one million keys
# and 6% with ten million.
BLOOM_FILTER_WORDS = 1 << 20


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with at most one row per join key.

    Small tables use a broadcast join and large ones a salted shuffle join. Joins are null-safe, so
    filter null keys out of the lookup if they should not match.
    """

    rows: DataFrame
    keys: Sequence[str]
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Materialize ``df`` and check whether it is small enough to broadcast."""
        materialized_df = materialize(df)
        (size_bytes,) = materialized_df.select(
            estimate_size_bytes(materialized_df)
        ).first()
        return cls(
            materialized_df, keys, size_bytes <= get_broadcast_limit(df.sparkSession)
        )

    def attach(self, facts_df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``facts_df`` to the lookup; ``how`` is left, inner, semi or anti."""
        if self.is_small:
            return null_safe_join(facts_df, F.broadcast(self.rows), self.keys, how)
        if how == "left":
            return salted_join(facts_df, self.rows, self.keys, how)
        candidates_df, unmatched_df = split_by_bloom_filter(
            facts_df, self.rows, self.keys
        )
        joined_df = salted_join(candidates_df, self.rows, self.keys, how)
        return joined_df.unionByName(unmatched_df) if how == "anti" else joined_df

    def attach_to_batch(self, batch_df: DataFrame, how: str = "left") -> DataFrame:
        """Join an aggregated micro-batch with no hot keys to the lookup, computing it only once.

        A large lookup is pre-filtered by the batch's keys, so the shuffle scales with batch size.
        """
        if self.is_small:
            return self.attach(batch_df, how)
        batch_df = materialize(batch_df)
        candidates_df, _ = split_by_bloom_filter(self.rows, batch_df, self.keys)
        return null_safe_join(batch_df, candidates_df, self.keys, how)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes at which a lookup is broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_CONF_KEY, str(DEFAULT_BROADCAST_LIMIT)))


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate estimating the hash table size of ``df``, including strings and arrays."""
    row_size_exprs = [f"{32 + 8 * len(df.columns)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            row_size_exprs.append(f"coalesce(octet_length({field.name}), 0)")
        elif isinstance(field.dataType, ArrayType):
            row_size_exprs.append(
                f"coalesce(8L * octet_length(string({field.name})), 0)"
            )
    return F.expr(f"coalesce(sum({' + '.join(row_size_exprs)}), 0)")


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal, as ``groupBy`` does."""
    right_key_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        (F.expr(f"{key} <=> {alias}") for key, alias in right_key_aliases.items()),
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_key_aliases), join_condition, how
    ).drop(*right_key_aliases.values())


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``probe_df`` into rows that may match ``build_df`` and rows that definitely do not.

    Uses a broadcast Bloom filter of bounded size, so ``probe_df`` is not shuffled.
    """
    hash_sql = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"pmod({hash_sql}, {BLOOM_FILTER_WORDS})")
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_filter_df = build_df.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({mask_sql}) AS _bits")
    )
    joined_df = probe_df.withColumn("_word", word_index).join(
        F.broadcast(materialize(bloom_filter_df)), "_word", "left"
    )
    may_match = F.expr(f"(_bits & ({mask_sql})) <=> ({mask_sql})")
    return tuple(
        joined_df.filter(predicate).drop("_word", "_bits")
        for predicate in (may_match, ~may_match)
    )


def salted_join(
    facts_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Shuffle-join with salting to spread each hot key of ``facts_df`` over several tasks.

    The salt comes from the input partition ID rather than a hash or a random number, so large
    groups of identical rows are also split, and row placement is deterministic on task retry.
    """
    hot_keys_df = F.broadcast(materialize(_find_hot_keys(facts_df, keys)))

    def with_salt_count(df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("_key_hash", F.xxhash64(*keys))
        return (
            hashed_df.join(hot_keys_df, "_key_hash", "left")
            .fillna({"_salts": 1})
            .drop("_key_hash")
        )

    salted_facts_df = with_salt_count(facts_df).withColumn(
        "_salt", F.expr("spark_partition_id() % _salts")
    )
    replicated_lookup_df = with_salt_count(lookup_df).withColumn(
        "_salt", F.expr("explode(sequence(0, _salts - 1))")
    )
    joined_df = null_safe_join(
        salted_facts_df.drop("_salts"),
        replicated_lookup_df.drop("_salts"),
        [*keys, "_salt"],
        how,
    )
    return joined_df.drop("_salt")


def _find_hot_keys(facts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return up to 2,000 hot key hashes, each with one salt per quarter of an average partition."""
    num_partitions = int(facts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hashes_df = facts_df.select(F.xxhash64(*keys).alias("_key_hash"))
    salt_count_sql = (
        f"int(ceil(estimated_rows / total_rows * {4 * num_partitions})) AS _salts"
    )
    return approx_frequent_values(key_hashes_df, "_key_hash", HOT_KEY_SHARE).selectExpr(
        "_key_hash", salt_count_sql
    )
