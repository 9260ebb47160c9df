"""Pipeline that turns raw documents into a deduplicated, tokenized training mix.

Each stage reads the output of the previous one. All but the last preserve their input columns,
and every stage returns an empty table for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.llm.corpus import read_corpus
from claimtide.llm.exact_dedup import drop_exact_duplicates
from claimtide.llm.jaccard_join import drop_near_duplicates
from claimtide.llm.language_id import fit_language_id_model, filter_by_language
from claimtide.llm.mixing import resample_documents
from claimtide.llm.recipe import load_default_tokenizer, compute_rates_from_labels
from claimtide.session import build_session
from claimtide.workspace import resolve_output_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or do not confidently match a corpus language.

    The model is trained on the rows that have a ``lang`` label; without any, no language can be
    identified.
    """
    return filter_by_language(docs, fit_language_id_model(docs))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that are identical ignoring whitespace, treating null as empty.

    The longest text is kept, with ties going to the first document.
    """
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, and one copy of duplicate rows."""
    return drop_near_duplicates(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample low-quality and toxic documents to their target weights; drop texts with no words.

    Sampling is without replacement, and duplicate rows are kept or dropped together. The mix is
    as large as the number of clean documents allows.
    """
    return resample_documents(
        docs, compute_rates_from_labels(docs, read_corpus(spark, sf_dir, "labels"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count, and whether decoding restores its text.

    A null text is treated as empty and produces no tokens.
    """
    tokenizer = load_default_tokenizer()
    encoded_df = docs.select(
        "doc_id", "lang", "source", "text", tokenizer.encode("text").alias("ids")
    )
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        F.col("ids").alias("token_ids"),
        F.size("ids").cast("bigint").alias("n_tokens"),
        (tokenizer.decode("ids") == F.expr("binary(coalesce(text, ''))")).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("domain_mix", mix_domains),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the last stage's output.

    Each stage is written as Parquet to ``<output>/<name>``, which must not exist yet, and read
    back. ``output`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = resolve_output_dir(spark, output)
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the stages' tables")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    options = parser.parse_args()
    tokens = run(build_session(options.local), options.data_dir, options.output)
    tokens.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
