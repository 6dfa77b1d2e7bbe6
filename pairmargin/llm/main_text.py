"""Extract the main text of web pages with a conditional random field over their DOM trees.

Each node has a binary content label; an element is content if any descendant text is. A node's
features determine its unary potential, and a pairwise potential links it to its parent. On a tree,
an upward and a downward pass of sum-product belief propagation give exact marginals (Pearl, 1988).
Context therefore affects each label: a one-word paragraph inside an article is kept, while a long
user comment is dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from pairmargin.errors import InputError
from pairmargin.llm.batches import counts_to_offsets, text_udf
from pairmargin.llm.columns import text_or_empty
from pairmargin.llm.dom import Node, extract_node_features, parse
from pairmargin.llm.network import run_adam

_STEPS, _DECAY = 120, 0.1


class Forest:
    """A batch of DOM trees stored as arrays, so that message passing is vectorized per tree level."""

    def __init__(self, pages: list[list[Node]], get_feature_id: Callable[[tuple], int]):
        self.nodes = [node for page in pages for node in page]
        self.offsets = counts_to_offsets([len(page) for page in pages])
        feature_ids = [
            get_feature_id(f)
            for page in pages
            for features in extract_node_features(page)
            for f in features
        ]
        self.features = np.reshape(feature_ids, (len(self.nodes), -1))
        self.is_text = np.array([bool(node.text) for node in self.nodes], int)
        page_starts = np.repeat(self.offsets[:-1], np.diff(self.offsets))
        self.parent = page_starts + [node.parent for node in self.nodes]
        depth = np.array([node.depth for node in self.nodes])
        self.levels = np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        )

    def marginals(
        self, weights: np.ndarray, edges: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's label marginals and the joint marginals of each parent-child pair.

        ``edges[is_text, parent_label, child_label]`` holds the pairwise log potentials.
        """
        belief = np.zeros((len(self.nodes), 2))
        belief[:, 1] = weights[self.features].sum(axis=1)
        conditionals = np.zeros((len(self.nodes), 2, 2))
        for level in reversed(self.levels[1:]):
            scores = edges[self.is_text[level]] + belief[level, None, :]
            messages = np.logaddexp(scores[..., 0], scores[..., 1])
            conditionals[level] = np.exp(scores - messages[..., None])
            np.add.at(belief, self.parent[level], messages)

        node_marginals = np.exp(belief - np.logaddexp(belief[:, :1], belief[:, 1:]))
        edge_marginals = np.zeros_like(conditionals)
        for level in self.levels[1:]:
            edge_marginals[level] = (
                node_marginals[self.parent[level], :, None] * conditionals[level]
            )
            node_marginals[level] = edge_marginals[level].sum(axis=1)
        return node_marginals, edge_marginals


@dataclass(frozen=True)
class ContentModel:
    """A fitted CRF. Feature ``f`` has weight ``weights[numbers[f]]``; unseen features use ``weights[0] = 0``."""

    numbers: dict[tuple, int]
    weights: np.ndarray
    edges: np.ndarray

    def score_blocks(self, pages: list[str]) -> list[list[tuple[str, float]]]:
        """Return each page's text blocks in document order, with their probability of being content."""
        forest = Forest(
            [parse(page) for page in pages], lambda f: self.numbers.get(f, 0)
        )
        content_probs = forest.marginals(self.weights, self.edges)[0][:, 1].tolist()
        return [
            [
                (node.text, p)
                for node, p in zip(forest.nodes[start:end], content_probs[start:end])
                if node.text
            ]
            for start, end in zip(forest.offsets, forest.offsets[1:])
        ]

    def main_text(self, html: Column | str, threshold: float = 0.5) -> Column:
        """Return the blocks of each full page that score at least ``threshold``, joined by newlines.

        Character references are decoded, and whitespace within a block is collapsed to one space.
        A null or empty page, or one without content, yields an empty string. Malformed HTML never
        raises. The result depends on no other row or column, so identical pages yield identical text.
        """

        def extract_main_text(pages: pa.Array) -> pa.Array:
            scored_pages = self.score_blocks(pages.to_pylist())
            texts = [
                "\n".join(text for text, p in blocks if p >= threshold)
                for blocks in scored_pages
            ]
            return pa.array(texts, pa.string())

        return text_udf(extract_main_text, "string", 2**18)(text_or_empty(html))


def fit_content_model(
    labelled_df: DataFrame,
    max_pages: int = 1000,
    html: str = "html",
    text: str = "text",
) -> ContentModel:
    """Fit the model by maximum likelihood on a random sample of at most ``max_pages`` labelled pages.

    ``text`` holds each page's main text, one block per line. Rows with a null ``html`` or ``text``
    are ignored.
    """
    examples_df = labelled_df.select(html, text).dropna()
    sample = examples_df.orderBy(xxhash64(html, text)).take(max_pages)
    if not sample:
        raise InputError("there are no labelled pages")
    feature_ids = {}
    pages = [parse(page) for page, _ in sample]
    forest = Forest(
        pages, lambda feature: feature_ids.setdefault(feature, len(feature_ids) + 1)
    )
    labels = np.concatenate(
        [_label_nodes(page, main_text) for page, (_, main_text) in zip(pages, sample)]
    )
    observed_edges = np.zeros((2, 2, 2))
    for level in forest.levels[1:]:
        edge_index = forest.is_text[level], labels[forest.parent[level]], labels[level]
        np.add.at(observed_edges, edge_index, 1)
    weights = np.zeros(len(feature_ids) + 1)
    edges = np.zeros((2, 2, 2))

    def compute_gradients() -> list[np.ndarray]:
        node_marginals, edge_marginals = forest.marginals(weights, edges)
        residuals = np.repeat(node_marginals[:, 1] - labels, forest.features.shape[1])
        expected_edges = np.stack(
            [
                edge_marginals[forest.is_text == node_type].sum(axis=0)
                for node_type in (0, 1)
            ]
        )
        return [
            np.bincount(forest.features.ravel(), residuals, len(weights))
            + _DECAY * weights,
            expected_edges - observed_edges + _DECAY * edges,
        ]

    run_adam([weights, edges], compute_gradients, _STEPS, rate=0.3)
    return ContentModel(feature_ids, weights, edges)


def _label_nodes(nodes: list[Node], main_text: str) -> np.ndarray:
    content_blocks = {" ".join(line.split()) for line in main_text.split("\n")} - {""}
    labels = [node.text in content_blocks for node in nodes]
    for index in reversed(range(len(nodes))):
        labels[nodes[index].parent] |= labels[index]
    return np.array(labels, int)
