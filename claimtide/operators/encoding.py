"""Label encoding backed by a mapping table, so distinct values do not have to fit in memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.operators.joins import Lookup, get_broadcast_limit, estimate_size_bytes
from claimtide.operators.ranking import with_global_position

POLICY_CATEGORIES = ("gender", "plan_code", "domicile")


def fit_label_encoding(
    df: DataFrame, attributes: Sequence[str] = POLICY_CATEGORIES
) -> DataFrame:
    """Build the ``(attribute, value, code)`` mapping table.

    Each attribute's non-null values are numbered from 0 in code-point order.
    """
    distinct_values_df = (
        df.unpivot([], list(attributes), "attribute", "value").dropna().distinct()
    )
    ranked_df = with_global_position(distinct_values_df, ["attribute", "value"])
    offsets_df = ranked_df.groupBy("attribute").agg(F.min("position").alias("first"))
    return ranked_df.join(F.broadcast(offsets_df), "attribute").selectExpr(
        "attribute", "value", "position - first AS code"
    )


def label_encode(
    df: DataFrame, mapping_df: DataFrame, attributes: Sequence[str] = POLICY_CATEGORIES
) -> DataFrame:
    """Add ``<attribute>_code`` for each attribute, using a fitted mapping table.

    Null and unseen values both get the next unused code. ``has_unseen`` flags rows with an unseen
    value.
    """
    stats_rows = (
        mapping_df.groupBy("attribute")
        .agg(F.count("*"), estimate_size_bytes(mapping_df))
        .collect()
    )
    stats_by_attribute = {
        attribute: (count, size_bytes) for attribute, count, size_bytes in stats_rows
    }
    default_codes = {}
    for attribute in attributes:
        default_codes[f"{attribute}_code"], size_bytes = stats_by_attribute.get(
            attribute, (0, 0)
        )
        codes_df = mapping_df.filter(F.col("attribute") == attribute).selectExpr(
            f"value AS {attribute}", f"code AS {attribute}_code"
        )
        df = Lookup(
            codes_df, [attribute], size_bytes <= get_broadcast_limit(df.sparkSession)
        ).attach(df)
    has_unseen_sql = " OR ".join(
        f"({name} IS NOT NULL AND {name}_code IS NULL)" for name in attributes
    )
    return df.withColumn("has_unseen", F.expr(has_unseen_sql)).fillna(default_codes)
