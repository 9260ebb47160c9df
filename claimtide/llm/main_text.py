"""Extract the main text of web pages using a conditional random field over their leaf blocks."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.llm.corpus import bounded_sample, null_to_empty
from claimtide.llm.crf import ChainCrf, ChainItem, fit_chain_crf
from claimtide.llm.html_blocks import TextBlock, Element, extract_text_blocks
from claimtide.llm.page_layouts import PAGE_SECTIONS
from claimtide.workspace import materialize

# The DOM relationship of a block to the previous one. Each kind has its own transition scores.
LINK_KINDS = ALIKE_SIBLINGS, UNLIKE_SIBLINGS, STRANGERS = range(3)

# For training, long pages are split into chains of at most this many blocks.
MAX_BLOCKS_PER_CHAIN = 80

# Keywords and symbols typical of short notices, adverts and footers.
_BOILERPLATE_PATTERN = re.compile(
    r"©|\b(?:advertisement|comment|cookie|copyright|newsletter|privacy|related|rights reserved"
    r"|sponsored|subscribe)"
)
_MAX_BOILERPLATE_CHARS = 500

# Synonymous class names share a feature, so that rare ones need few training examples.
_SECTION_FEATURE_BY_NAME = {
    name.removesuffix("s"): f"part={section}"
    for section, (_, names) in PAGE_SECTIONS.items()
    for name in names.split()
}

_TRAINING_CHAIN_SCHEMA = (
    "features array<string>, links array<long>, labels array<boolean>"
)


@dataclass(frozen=True)
class MainTextModel:
    """Classifies each block of a page as main text or boilerplate, using neighbours as context."""

    crf: ChainCrf

    def extract(self, html: Column | str) -> Column:
        """Return the main text blocks of a full page in order, joined by single spaces.

        Character references are decoded and whitespace is collapsed. The article's heading counts
        as main text. A page that is null, empty or has no main text returns an empty string.
        """

        def extract_main_texts(pages: pa.Array) -> pa.Array:
            return pa.array(
                (self.main_text(page.as_py()) for page in pages), pa.string()
            )

        return F.arrow_udf(extract_main_texts, "string")(null_to_empty(html))

    def main_text(self, html: str) -> str:
        """Extract the main text of a single page. See `extract`."""
        blocks = extract_text_blocks(html)
        labels = self.crf.viterbi(_extract_block_features(blocks))
        return " ".join(block.text for block, is_main in zip(blocks, labels) if is_main)


def fit_main_text_model(
    labelled_pages: DataFrame, html_col: str = "html", max_chains: int = 3000
) -> MainTextModel:
    """Train on pages whose main text elements are marked with the ``data-main-text`` attribute.

    Executors convert the pages into feature chains, and the model is fitted on a hash-based sample
    of at most ``max_chains``. If no labelled pages are available, create them with
    `page_layouts.generate_synthetic_pages`. A model trained on no pages extracts no text.
    """
    pages = labelled_pages.select(null_to_empty(html_col).alias("html"))
    chains = materialize(
        pages.mapInArrow(_build_training_chains, _TRAINING_CHAIN_SCHEMA)
    )
    sample = bounded_sample(chains, max_chains).collect()
    sequences = [
        [
            ChainItem(features.split(), link)
            for features, link in zip(chain.features, chain.links, strict=True)
        ]
        for chain in sample
    ]
    return MainTextModel(
        fit_chain_crf(sequences, [chain.labels for chain in sample], len(LINK_KINDS))
    )


def _build_training_chains(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for html in (html.as_py() for batch in batches for html in batch["html"]):
        blocks = extract_text_blocks(html)
        items = _extract_block_features(blocks)
        for start in range(0, len(blocks), MAX_BLOCKS_PER_CHAIN):
            chain_slice = slice(start, start + MAX_BLOCKS_PER_CHAIN)
            yield pa.record_batch(
                {
                    "features": [
                        [" ".join(sorted(item.features)) for item in items[chain_slice]]
                    ],
                    "links": [[item.link for item in items[chain_slice]]],
                    "labels": [
                        [
                            block.element.is_labelled_main
                            for block in blocks[chain_slice]
                        ]
                    ],
                }
            )


def _extract_block_features(blocks: Sequence[TextBlock]) -> list[ChainItem]:
    """Build CRF features from each block's ancestors, text statistics and position on the page."""
    non_link_chars: Counter[Element | None] = Counter()
    for block in blocks:
        non_link_chars[block.element.parent] += max(
            len(block.text) - block.link_chars, 0
        )
    total_non_link_chars = non_link_chars.total() + 1
    headlines = [block for block in blocks if block.element.tag == "h1"]
    headline = max(
        headlines, key=lambda block: non_link_chars[block.element.parent], default=None
    )
    has_article = any("<article>" in block.element.traits for block in blocks)

    items = []
    relative_position = "before" if headline else "none"
    prev_element = None
    for block in blocks:
        text, element = block.text, block.element
        relative_position = "from" if block is headline else relative_position
        features = [
            *element.traits,
            f"tag={element.tag}{'+name' if element.names else ''}",
            f"parent={element.parent and element.parent.tag}",
            f"length={len(text).bit_length() // 2}",
            f"links={min(-(-4 * block.link_chars // len(text)), 4)}",
            f"sentence={text[-1] in '.!?'}",
            f"siblings={5 * non_link_chars[element.parent] // total_non_link_chars}",
            f"headline={relative_position}:{_distance_to_ancestor(element, headline.element.parent) if headline else ''}",
            f"beside_article={has_article and '<article>' not in element.traits}",
            f"blocks={min(len(blocks), 4)}",
        ]
        features += {
            _SECTION_FEATURE_BY_NAME[name]
            for name in element.traits & _SECTION_FEATURE_BY_NAME.keys()
        }
        if len(text) <= _MAX_BOILERPLATE_CHARS and _BOILERPLATE_PATTERN.search(
            text.lower()
        ):
            features.append("cue=True")
        items.append(ChainItem(features, _get_link_kind(prev_element, element)))
        prev_element = element
    return items


def _distance_to_ancestor(
    element: Element | None, ancestor: Element | None
) -> int | None:
    """Return the number of levels from ``element`` up to ``ancestor``, or None if not within four."""
    for distance in range(1, 5):
        element = element and element.parent
        if element is ancestor:
            return distance
    return None


def _get_link_kind(prev_element: Element | None, element: Element) -> int:
    if prev_element is None or prev_element.parent is not element.parent:
        return STRANGERS
    has_same_markup = (prev_element.tag, prev_element.names) == (
        element.tag,
        element.names,
    )
    return ALIKE_SIBLINGS if has_same_markup else UNLIKE_SIBLINGS
