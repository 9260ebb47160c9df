"""Production corpus configuration: domain weights, URL rules and tokenizer."""

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.llm.bpe import ByteBpe
from claimtide.llm.domains import fit_domain_classifier
from claimtide.llm.mixing import compute_mixing_rates

# Each domain's share of the tokens in the training mix.
DOMAIN_WEIGHTS = {"clean": 0.90, "low_quality": 0.07, "toxic": 0.03}

# URL filter rules for the crawl, as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def compute_rates_from_labels(
    docs: DataFrame, labels: DataFrame, weights: Mapping[str, float] = DOMAIN_WEIGHTS
) -> DataFrame:
    """Run `compute_mixing_rates` with domains derived from the ``quality`` and ``toxic`` labels."""
    domain = F.expr(
        "CASE WHEN toxic = 1 THEN 'toxic' WHEN quality = 0 THEN 'low_quality' "
        "WHEN quality = 1 AND toxic = 0 THEN 'clean' END AS domain"
    )
    classifier = fit_domain_classifier(
        docs, labels.select("doc_id", domain), list(DOMAIN_WEIGHTS)
    )
    return compute_mixing_rates(docs, classifier, weights)


def load_default_tokenizer(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the multilingual tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return ByteBpe.from_ranks(os.path.join(directory, RANKS_FILE))
