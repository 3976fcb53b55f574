"""Main-text extraction from web pages by minimum-cut labelling.

Each text block is a graph node. A logistic classifier gives the cost of labelling it content or boilerplate, and these
costs become its capacities to the two terminals. Consecutive blocks and blocks that share a parent element are
connected by edges whose capacity decreases with DOM distance. The minimum cut is the lowest-cost labelling of the
whole page, so a short line inside an article is kept while a long teaser among links is dropped.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from gridlume.llm.corpus import seeded_sample
from gridlume.llm.html_blocks import Page
from gridlume.llm.markup_hints import HEADINGS
from gridlume.llm.min_cut import min_cut_source_side
from gridlume.llm.page_layout import SENTENCE_ENDS, PageLayout
from gridlume.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

FEATURES = "bias log_chars link_share ends_sentence heading paragraph in_body in_inset in_article in_frame".split()
# Training labels come from the markup. The last features read or override it, so their weights are not fitted.
_N_FITTED = FEATURES.index("in_inset")
_MARKUP_FEATURES = [FEATURES.index("in_article"), FEATURES.index("in_frame")]

_CAPACITY_PER_NAT = 1000
_MAX_SIBLING_DISTANCE = 12


@dataclass(frozen=True)
class BlockClassifier:
    """Parameters for classifying text blocks as content or boilerplate.

    ``weights`` are the coefficients of ``FEATURES`` in the log odds that a block is content. The defaults are priors
    that work without fitting. ``smoothness`` is the penalty, in nats, for giving sibling blocks different labels.
    """

    weights: tuple[float, ...] = (
        -5.5,
        0.6,
        -5.0,
        0.5,
        1.0,
        1.2,
        4.0,
        -10.0,
        3.0,
        -14.0,
    )
    smoothness: float = 2.0


def extract_block_features(page: Page) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per block.

    ``in_article`` is 1 inside the page's marked article, -1 outside it, and 0 if there is none. The headline counts as
    part of the article even if it is inside a header.
    """
    layout, rows = PageLayout(page), []
    for index, (text, element, link_chars) in enumerate(page.blocks):
        tag = page.elements[element].tag
        text_features = (
            math.log(min(len(text), 1000)),
            link_chars / len(text),
            text.endswith(SENTENCE_ENDS),
        )
        in_article = 1 if layout.in_article[index] else -layout.has_article
        layout_features = (
            layout.in_body[index],
            layout.in_inset[index],
            in_article,
            layout.in_frame[index],
        )
        if index == layout.headline:
            layout_features = True, False, layout.has_article, False
        rows.append((1, *text_features, tag in HEADINGS, tag == "p", *layout_features))
    return np.array(rows, float).reshape(-1, len(FEATURES))


def build_smoothness_edges(
    page: Page, in_frame: Sequence[float], smoothness: float
) -> Iterator[tuple[int, int, int]]:
    """Yield weighted edges between consecutive blocks, and between siblings separated by other blocks.

    A block marked as boilerplate has no edge to an adjacent unmarked block, so dropping an advert cannot also drop a
    short line next to it.
    """
    max_capacity = smoothness * _CAPACITY_PER_NAT
    last_sibling: dict[tuple[int, str, str], int] = {}
    for index, block in enumerate(page.blocks):
        element = page.elements[block.element]
        if index and in_frame[index - 1] == in_frame[index]:
            distance = page.distance(
                page.blocks[index - 1].element, block.element, _MAX_SIBLING_DISTANCE
            )
            yield index - 1, index, round(max_capacity / max(distance - 1, 1))
        sibling_key = element.parent, element.tag, element.names
        if last_sibling.get(sibling_key, index - 1) != index - 1:
            yield last_sibling[sibling_key], index, round(max_capacity / 2)
        last_sibling[sibling_key] = index


def extract_page_text(
    html: str | None, classifier: BlockClassifier = BlockClassifier()
) -> str:
    """Return the content blocks of one page, separated by blank lines."""
    page = Page(html or "")
    features = extract_block_features(page)
    # A block's two label costs are -log p and -log (1 - p). Only their difference, the log odds, affects the cut.
    terminal_capacities = (
        np.rint(features @ classifier.weights * _CAPACITY_PER_NAT).astype(int).tolist()
    )
    in_frame = features[:, FEATURES.index("in_frame")].tolist()
    is_content = min_cut_source_side(
        terminal_capacities,
        build_smoothness_edges(page, in_frame, classifier.smoothness),
    )
    return "\n\n".join(
        block.text for block, keep in zip(page.blocks, is_content) if keep
    )


def fit_block_classifier(
    pages: DataFrame,
    sample_pages: int = 1000,
    sample_blocks: int = 20_000,
    prior_strength: float = 0.25,
    seed: int = 0,
) -> BlockClassifier:
    """Fit the classifier to a crawl by logistic regression, regularised towards the default weights.

    Training labels come from the pages' article and boilerplate markup. At most ``sample_blocks`` labelled blocks from
    at most ``sample_pages`` pages are used. The fitted weights also apply to pages without such markup.
    """

    def extract_labelled_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html in batch["html"].to_pylist():
                features = extract_block_features(Page(html or ""))
                labelled = features[(features[:, _MARKUP_FEATURES] > 0).any(axis=1)]
                yield pa.record_batch(
                    {"features": pa.array(labelled.tolist(), pa.list_(pa.float64()))}
                )

    sample = seeded_sample(
        pages.select(make_valid_utf8("html").alias("html")),
        ["html"],
        sample_pages,
        seed,
    )
    blocks = (
        sample.mapInArrow(extract_labelled_blocks, "features array<double>")
        .limit(sample_blocks)
        .toArrow()
    )
    features = np.array(blocks["features"].to_pylist()).reshape(-1, len(FEATURES))
    default = BlockClassifier()
    if not len(features):
        return default
    inputs = features[:, :_N_FITTED]
    is_content = 1 - features[:, FEATURES.index("in_frame")]
    weights = prior = np.array(default.weights[:_N_FITTED])
    # Scale each step by an upper bound on the Hessian so that it never overshoots.
    hessian_bound = inputs.T @ inputs / (4 * len(inputs)) + prior_strength * np.eye(
        _N_FITTED
    )
    while True:
        probabilities = 1 / (1 + np.exp(-inputs @ weights))
        gradient = inputs.T @ (probabilities - is_content) / len(
            inputs
        ) + prior_strength * (weights - prior)
        if np.abs(gradient).max() < 1e-6:
            return BlockClassifier(
                (*weights.round(3).tolist(), *default.weights[_N_FITTED:])
            )
        weights = weights - np.linalg.solve(hessian_bound, gradient)


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier = BlockClassifier()
) -> DataFrame:
    """Replace the ``html`` column with the extracted main ``text``, in one pass without a shuffle.

    Removes menus, headers, footers, sidebars, notices, adverts, forms, scripts, hidden elements and reader comments.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in page order with
    blank lines. Long pages are not truncated. Null, empty and contentless pages produce an empty string, and a block
    whose two labels tie on cost is dropped. Rows are processed independently, so duplicates are preserved and empty
    input gives empty output. Other columns pass through, including nulls; an existing ``text`` column is overwritten.
    """

    @arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py(), classifier) for html in html_batch],
            pa.string(),
        )

    return pages.withColumn("text", extract_text_udf(make_valid_utf8("html"))).drop(
        "html"
    )
