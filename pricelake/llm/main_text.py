"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A classifier scores each block with its log odds of being content, which sets the capacity of its
edge to the source or sink. Edges between blocks that are adjacent, or close in the DOM tree,
penalise differing labels. The minimum cut then gives the optimal labelling of the whole page.
"""

import itertools
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pricelake.llm.columns import add_text_columns
from pricelake.llm.fitting import fit_logistic
from pricelake.llm.html_blocks import Block, Element, Page, parse_page
from pricelake.llm.min_cut import solve_min_cut
from pricelake.llm.page_regions import Regions
from pricelake.llm.sampling import sample_by_key_hash
from pricelake.llm.texts import Texts

# Block features used by the classifier, with the prior weights that fitting starts from.
PRIOR_WEIGHTS = {
    "bias": -2.0,
    "length": 2.5,
    "ends_sentence": 0.5,
    "link_share": -6.0,
    "headline": 3.0,
    "in_densest_container": 2.5,
    "beside_densest_container": -1.5,
    "legal_notice": -2.0,
}
# Log-odds adjustments added to the classifier's score for explicit markup.
_IN_ARTICLE = 3.5
_OUTSIDE_ARTICLE = -3.0
_MARKED_BOILERPLATE = -9.0
# Penalties, in log odds, for giving different labels to adjacent blocks and to sibling blocks.
_ADJACENCY, _SIBLINGS = 0.8, 0.6
_UNITS_PER_LOG_ODDS = 100
_MAX_TREE_DISTANCE = 8

_LEGAL_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|cookies|privacy policy|terms of (use|service)"
)
_LONG_BLOCK_CHARS = 400


def _extract_block_features(page: Page) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's features, in PRIOR_WEIGHTS order, and its markup log-odds adjustment."""
    regions = Regions(page)

    def compute_features(block: Block) -> tuple:
        length = len(block.text)
        return (
            1.0,
            math.sqrt(min(length / _LONG_BLOCK_CHARS, 1.0)),
            block.text.endswith((".", "!", "?", "。", '."', ".”")),
            block.link_share**2,
            block.box in regions.headlines,
            block.element in regions.densest,
            block.element not in regions.densest,
            length < _LONG_BLOCK_CHARS
            and bool(_LEGAL_NOTICE_PATTERN.search(block.text.lower())),
        )

    def score_markup(block: Block) -> float:
        if block.element in regions.boilerplate:
            return _MARKED_BOILERPLATE
        if not regions.article:
            return 0.0
        return _IN_ARTICLE if block.element in regions.article else _OUTSIDE_ARTICLE

    features = np.array([compute_features(block) for block in page.blocks], float)
    return features.reshape(-1, len(PRIOR_WEIGHTS)), np.array(
        [*map(score_markup, page.blocks)]
    )


def _tree_distance(a: Element, b: Element) -> int:
    """Return the tree distance between two block elements, capped at _MAX_TREE_DISTANCE."""
    distance = 0
    while a is not b and distance < _MAX_TREE_DISTANCE:
        if a.depth < b.depth:
            a, b = b, a
        a, distance = a.parent.box, distance + 1
    return distance


def _smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    last_child = {}
    for i, block in enumerate(blocks):
        if i:
            proximity = 2 / max(_tree_distance(blocks[i - 1].box, block.box), 2)
            yield i - 1, i, round(_UNITS_PER_LOG_ODDS * _ADJACENCY * proximity)
        if block.box.parent in last_child:
            yield last_child[block.box.parent], i, round(
                _UNITS_PER_LOG_ODDS * _SIBLINGS
            )
        last_child[block.box.parent] = i


@dataclass(frozen=True)
class BlockClassifier:
    """Logistic regression over the features listed in PRIOR_WEIGHTS."""

    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())

    def main_text(self, source: str) -> str:
        """Return the blocks that the minimum cut labels as content, separated by blank lines."""
        page = parse_page(source)
        features, markup_scores = _extract_block_features(page)
        scores = np.rint(
            _UNITS_PER_LOG_ODDS * (features @ self.weights + markup_scores)
        ).astype(int)
        labels = solve_min_cut(scores.tolist(), _smoothness_edges(page.blocks))
        return "\n\n".join(
            block.text for block in itertools.compress(page.blocks, labels)
        )


def _extract_training_examples(source: str, max_blocks: int) -> np.ndarray:
    """Return the features and labels of evenly spaced blocks as a flat array.

    The array is empty if the page has no article markup.
    """
    features, markup_scores = _extract_block_features(parse_page(source))
    if not (markup_scores > 0).any():
        return np.zeros(0)
    return np.column_stack([features, markup_scores > 0])[
        :: math.ceil(len(markup_scores) / max_blocks)
    ].ravel()


def fit_block_classifier(
    pages: DataFrame,
    max_pages: int = 500,
    reg_strength: float = 0.05,
    column: str = "html",
    max_blocks: int = 500,
) -> BlockClassifier:
    """Fit the classifier on up to `max_pages` pages, sampled by `page_id`.

    Article markup provides the training labels, so the classifier can then detect content on pages
    without it. If no sampled page has article markup, the prior weights are kept. Only features
    and labels are collected, for at most `max_blocks` blocks per page, so a very large page cannot
    exhaust driver memory or dominate the fit.
    """

    def extract_examples(sources: Texts) -> list[list[np.ndarray]]:
        return [
            [
                _extract_training_examples(source, max_blocks)
                for source in sources.to_arrow().to_pylist()
            ]
        ]

    sample = sample_by_key_hash(
        pages.select("page_id", column), "page_id", max_pages, pages.count()
    )
    examples_df = add_text_columns(
        sample, column, "examples array<double>", extract_examples
    )
    values = pc.list_flatten(
        examples_df.select("examples").toArrow()["examples"]
    ).to_numpy()
    if not len(values):
        return BlockClassifier()
    examples = values.reshape(-1, len(PRIOR_WEIGHTS) + 1)
    prior = np.array(BlockClassifier().weights)
    return BlockClassifier(
        tuple(
            fit_logistic(
                examples[:, :-1], examples[:, -1], prior, reg_strength
            ).tolist()
        )
    )


def extract_main_text(
    pages: DataFrame,
    classifier: BlockClassifier = BlockClassifier(),
    column: str = "html",
) -> DataFrame:
    """Add a `text` column: the article without menus, sidebars, notices, ads, forms or comments.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined in page order by two newlines. Null, empty and all-boilerplate pages yield an
    empty string. Blocks on which equally good labellings disagree are excluded. No shuffle is
    needed. Duplicate rows get identical results, and empty input gives empty output.
    """

    def extract_batch(sources: Texts) -> list[list[str]]:
        return [
            [classifier.main_text(source) for source in sources.to_arrow().to_pylist()]
        ]

    return add_text_columns(pages, column, "text string", extract_batch)
