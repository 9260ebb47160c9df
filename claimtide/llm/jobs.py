"""Corpus jobs, each applying one operator with its production settings to a full table.

The jobs return reports with digests in place of long texts. Call the operators directly to get
the texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.llm.corpus import null_to_empty, read_corpus
from claimtide.llm.exact_dedup import find_exact_duplicates
from claimtide.llm.fingerprints import fingerprint
from claimtide.llm.jaccard_join import jaccard_join
from claimtide.llm.language_id import fit_language_id_model
from claimtide.llm.main_text import fit_main_text_model
from claimtide.llm.page_layouts import generate_synthetic_pages
from claimtide.llm.recipe import (
    DOMAIN_WEIGHTS,
    URL_RULES,
    load_default_tokenizer,
    compute_rates_from_labels,
)
from claimtide.llm.sharding import ShardTree, assign_shards
from claimtide.llm.substring_dedup import remove_repeated_passages
from claimtide.llm.url_filter import apply_url_rules
from claimtide.sources.tables import create_local_table

RECORD_HEADER_BYTES = 16


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_corpus(spark, data_dir, "documents")).drop(
        "row_key"
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, *, shards: int = 40
) -> DataFrame:
    """Return each document's size, checksum, shard and slot, and its shard after adding one more.

    Forty shards fill four regions, so the next shard starts a fifth region and rows move only to
    the new shard.
    """
    text_bytes = null_to_empty("text").cast("binary")
    records = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = ShardTree.uniform(shards + 1).shard_of(F.col("doc_id"))
    return assign_shards(records, ShardTree.uniform(shards)).withColumn(
        "grown_shard", shard_after_resize
    )


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, and its rate and copy count in the training mix."""
    docs = read_corpus(spark, data_dir, "documents")
    rates = compute_rates_from_labels(docs, read_corpus(spark, data_dir, "labels"))
    posterior_cols = (
        F.col("posteriors")[domain].alias(f"p_{domain}") for domain in DOMAIN_WEIGHTS
    )
    return rates.select("doc_id", "n_tokens", *posterior_cols, "rate", "copies")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, and whether the URL rules allow or block it."""
    rules = create_local_table(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and link count at similarity 0.8 over five-word shingles."""
    return jaccard_join(read_corpus(spark, data_dir, "documents")).drop("row_key")


def token_digests(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and their decoded bytes."""
    tokenizer = load_default_tokenizer(tokenizer_dir)
    docs = read_corpus(spark, data_dir, "documents")
    return docs.select("doc_id", tokenizer.encode("text").alias("ids")).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus(spark, data_dir, "pages")
    model = fit_main_text_model(generate_synthetic_pages(pages))
    texts = pages.select("page_id", "url", model.extract("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fuzzy fingerprint."""
    docs = read_corpus(spark, data_dir, "documents")
    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth are ``held_out`` of training for evaluation."""
    is_held_out = F.expr("crc32(cast(doc_id AS string)) % 5 <=> 0").alias("held_out")
    docs = read_corpus(spark, data_dir, "documents")
    model = fit_language_id_model(
        docs.filter(F.col("doc_id").isNotNull() & ~is_held_out)
    )
    predictions = docs.select(
        "doc_id", is_held_out, model.identify("text").alias("found")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-word spans that occur in an earlier document."""
    deduplicated = remove_repeated_passages(read_corpus(spark, data_dir, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )
