"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

Follows Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence
Segmentation" (2009). Words get positive scores and tags negative ones, based on how often tokens
with the same features occur in the main text of labelled pages. A single pass then finds the span
with the largest sum. Boilerplate inside that span, such as an advert, is excluded from the output.

Pages are never shuffled. The model is a table of at most a few hundred weights.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quoteyard.llm.batches import Batches, map_batches
from quoteyard.llm.page_tokens import (
    ARTICLE,
    BESIDE,
    CONTAINER,
    FURNITURE,
    HEADING,
    INLINE,
    ITEM,
    LENGTH_CLASSES,
    PARAGRAPH,
    Feature,
    Page,
    Token,
    read_page,
)

# Prior probabilities that a token is main text: by zone, or by kind when the markup indicates no
# zone. Each prior carries the weight of ``_PRIOR_TOKENS`` labelled tokens.
_ZONE_PRIORS = {ARTICLE: 0.999, BESIDE: 0.001, FURNITURE: 0.001}
_TAG_PRIORS = {PARAGRAPH: 0.98, HEADING: 0.98, ITEM: 0.95, INLINE: 0.98}
_WORD_PRIORS = {PARAGRAPH: 0.9, HEADING: 0.9, ITEM: 0.8}
_CONTAINER_PRIOR = 0.2
_PRIOR_TOKENS = 20

_FEATURE_COUNTS_SCHEMA = pa.schema(
    [
        *zip(
            Feature._fields,
            [pa.bool_(), pa.string(), pa.string(), pa.bool_(), pa.int32()],
        ),
        ("tokens", pa.int64()),
        ("inside", pa.int64()),
    ]
)
_BLANK_LINE_RE = re.compile(r"\n\s*\n")


def _get_prior(feature: Feature) -> float:
    if feature.zone in _ZONE_PRIORS:
        return _ZONE_PRIORS[feature.zone]
    if not feature.is_word:
        return _TAG_PRIORS.get(feature.kind, _CONTAINER_PRIOR)
    is_prose = feature.kind == CONTAINER and feature.length == len(LENGTH_CLASSES)
    prior = _WORD_PRIORS.get(PARAGRAPH if is_prose else feature.kind, _CONTAINER_PRIOR)
    return prior / 2 if feature.linked else prior


def find_max_subarray(scores: Iterable[float]) -> range:
    """Return the index range of the maximum-sum subarray, or an empty range if no sum is positive.

    Ties are broken by earliest end, then by shortest length.
    """
    best_span = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = range(start, position + 1)
            best_sum = running_sum
    return best_span


@dataclass(frozen=True)
class MainTextExtractor:
    """Extracts main text using token weights derived from per-feature counts.

    ``tallies`` maps each feature to ``(total tokens, main-text tokens)``. A word's score is its
    probability of being main text. A tag's penalty is ``tag_cost`` times its probability of being
    outside the main text.
    """

    tallies: Mapping[Feature, tuple[int, int]] = field(default_factory=dict)
    tag_cost: float = 12.0

    def weight(self, feature: Feature) -> float:
        n_tokens, n_inside = self.tallies.get(feature, (0, 0))
        probability = (n_inside + _PRIOR_TOKENS * _get_prior(feature)) / (
            n_tokens + _PRIOR_TOKENS
        )
        return probability if feature.is_word else self.tag_cost * (probability - 1)

    def texts_of(self, pages: Iterable[str | None]) -> list[str]:
        """Return the main text of each page in a small in-memory collection."""
        get_weight, texts = cache(self.weight), []
        for tokens, blocks in map(read_page, pages):
            best_span = find_max_subarray(
                get_weight(token.feature) * token.count for token in tokens
            )
            block_indices = sorted(
                {tokens[position].block for position in best_span} - {None}
            )
            texts.append(_join_blocks(blocks[i] for i in block_indices))
        return texts

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's ``html``.

        The text consists of the complete blocks of the highest-scoring span, in page order and
        separated by blank lines. It is empty for null, empty or boilerplate-only pages. Long pages
        are processed in full, in linear time. If two spans tie, the first is used. Ids and URLs are
        passed through, duplicate rows get identical results, other columns are ignored, and empty
        input gives empty output.
        """
        rows = pages.select(
            "page_id", "url", F.col("html").cast("string").alias("text")
        )
        return map_batches(
            rows, partial(_extract_batches, extractor=self), rows.schema.toNullable()
        )


def _join_blocks(blocks: Iterable[str]) -> str:
    return "\n\n".join(filter(None, blocks))


def _extract_batches(batches: Batches, extractor: MainTextExtractor) -> Batches:
    for batch in batches:
        texts = pa.array(
            extractor.texts_of(batch["text"].to_pylist()), batch["text"].type
        )
        yield batch.drop_columns("text").append_column("text", texts)


def _label_batches(batches: Batches) -> Batches:
    def get_article_text(page: Page) -> str:
        block_indices = {
            token.block for token in page.tokens if token.feature.zone == ARTICLE
        }
        return _join_blocks(page.blocks[i] for i in sorted(block_indices - {None}))

    for batch in batches:
        texts = [
            get_article_text(read_page(html)) for html in batch["html"].to_pylist()
        ]
        yield batch.append_column("text", pa.array(texts, batch["html"].type))


def auto_label_articles(
    pages: DataFrame, max_pages: int = 2_000, seed: int = 0
) -> DataFrame:
    """Build labelled ``(html, text)`` rows automatically from pages with an ``<article>`` tag.

    The pages are sampled down to roughly ``max_pages`` at most.
    """
    article_pages = pages.select("html").where(F.col("html").rlike("(?i)<article"))
    sample = article_pages.sample(
        fraction=min(1.0, max_pages / max(article_pages.count(), 1)), seed=seed
    )
    return map_batches(sample, _label_batches, "html string, text string").where(
        F.col("text") != ""
    )


def _generate_training_examples(
    page: Page, labelled_blocks: set[str]
) -> Iterator[tuple[Feature, bool]]:
    """Yield ``(feature, is_inside)`` relative to the span that best matches ``labelled_blocks``.

    Tags outside the span are included only if they separate it from the nearest other text.
    """

    def score_token(token: Token) -> int:
        if token.block is None or token.feature.zone == FURNITURE:
            return 0
        return (
            token.count if page.blocks[token.block] in labelled_blocks else -token.count
        )

    best_span, pending_tags, was_inside = (
        find_max_subarray(map(score_token, page.tokens)),
        [],
        None,
    )
    for position, (feature, *_) in enumerate(page.tokens):
        if not feature.is_word:
            pending_tags.append(feature)
        elif feature.zone == FURNITURE:
            yield feature, False
        else:
            yield feature, (is_inside := position in best_span)
            if is_inside and was_inside:
                yield from ((tag, True) for tag in pending_tags)
            elif was_inside == (not is_inside):
                containers = [
                    tag
                    for tag in pending_tags
                    if tag.kind == CONTAINER and tag.zone != ARTICLE
                ]
                yield from ((tag, False) for tag in containers or pending_tags)
            pending_tags, was_inside = [], is_inside


def _count_features(batches: Batches) -> Batches:
    token_counts, inside_counts = Counter(), Counter()
    for batch in batches:
        for html, text in zip(batch["html"].to_pylist(), batch["text"].to_pylist()):
            labelled_blocks = {
                " ".join(block.split()) for block in _BLANK_LINE_RE.split(text)
            } - {""}
            for page in (read_page(html), read_page(html, use_names=False)):
                for feature, is_inside in _generate_training_examples(
                    page, labelled_blocks
                ):
                    token_counts[feature] += 1
                    inside_counts[feature] += is_inside
    rows = [
        {**feat._asdict(), "tokens": token_counts[feat], "inside": inside_counts[feat]}
        for feat in token_counts
    ]
    yield pa.RecordBatch.from_pylist(rows, _FEATURE_COUNTS_SCHEMA)


def fit_extractor(
    labelled_pages: DataFrame, tag_cost: float = MainTextExtractor.tag_cost
) -> MainTextExtractor:
    """Fit the weights on ``(html, text)`` rows, where blank lines separate the blocks of ``text``.

    Each page is counted twice, the second time ignoring the names that identify its sections, so
    the weights generalise to pages without them. Rows containing a null are ignored, and duplicate
    rows are counted each time. With no rows, the weights fall back to the priors.
    """
    schema = from_arrow_schema(_FEATURE_COUNTS_SCHEMA)
    counts = map_batches(
        labelled_pages.select("html", "text").dropna(), _count_features, schema
    )
    # Safe to collect: feature cardinality is small and fixed, regardless of page content.
    totals = (
        counts.groupBy(*Feature._fields).agg(F.sum("tokens"), F.sum("inside")).collect()
    )
    return MainTextExtractor(
        {Feature(*row[:-2]): tuple(row[-2:]) for row in totals}, tag_cost
    )
