"""Extract DOM node features for a classifier and decode its scores into a consistent node selection."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from skuloom.llm.kernels.boosting import N_BINS, BoostedTrees
from skuloom.llm.kernels.dom import BLOCK_KINDS, HINTS, Forest, parse_pages
from skuloom.llm.kernels.ragged import run_start_mask, lengths_to_offsets
from skuloom.llm.kernels.texts import Batches, slice_batches

_KIND = {name: kind_id for kind_id, name in enumerate(BLOCK_KINDS)}
_HINT = {name: 1 << bit for bit, name in enumerate(HINTS)}


def _log_bin(counts: np.ndarray) -> np.ndarray:
    """Bin counts on a log scale, with two bins per power of two."""
    return np.minimum(2 * np.log2(1 + counts, dtype=np.float32), N_BINS - 1)


def _ratio_bin(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Bin ratios linearly, reserving the lowest bin for 0 and the highest for 1."""
    return (numerator > 0) + (N_BINS - 2) * np.minimum(
        numerator / np.maximum(denominator, 1), 1
    )


class PageTrees:
    """A parsed forest with aggregations over subtrees, ancestors and siblings. Nodes without text are ignored."""

    def __init__(self, forest: Forest):
        self.forest = forest
        self.is_root = forest.parent < 0
        self.page = np.cumsum(self.is_root) - 1
        self.root = np.flatnonzero(self.is_root)[self.page]
        self.parent = np.where(self.is_root, self.root, forest.parent)
        by_depth = np.argsort(forest.depth, kind="stable")
        self._levels = np.split(
            by_depth, np.flatnonzero(run_start_mask(forest.depth[by_depth]))[1:]
        )[1:]
        self.own_chars = np.fromiter(
            map(len, forest.texts), np.int64, len(forest.texts)
        )
        self.chars = self.below(self.own_chars)
        children = np.flatnonzero((self.chars > 0) & ~self.is_root)
        self._children = children[np.argsort(self.parent[children], kind="stable")]
        self._is_eldest = run_start_mask(self.parent[self._children])

    def below(self, values: np.ndarray, agg_func: np.ufunc = np.add) -> np.ndarray:
        """Aggregate values over each node and all its descendants."""
        totals = values.astype(np.int64)
        for level in reversed(self._levels):
            agg_func.at(totals, self.parent[level], totals[level])
        return totals

    def above(self, values: np.ndarray, agg_func: np.ufunc = np.add) -> np.ndarray:
        """Aggregate values over each node and all its ancestors."""
        totals = values.astype(np.int64)
        for level in self._levels:
            totals[level] = agg_func(totals[level], totals[self.parent[level]])
        return totals

    def of_children(
        self, values: np.ndarray, agg_func: np.ufunc = np.add
    ) -> np.ndarray:
        """Aggregate values over each node's direct children."""
        totals = np.zeros(len(values), np.int64)
        agg_func.at(
            totals, self.parent[self._children], values[self._children].astype(np.int64)
        )
        return totals

    def of_elders(self, values: np.ndarray) -> np.ndarray:
        """Sum values over each node's preceding siblings."""
        totals = np.zeros(len(values), np.int64)
        prefix_sums = lengths_to_offsets(values[self._children])[:-1]
        totals[self._children] = (
            prefix_sums - prefix_sums[self._is_eldest][np.cumsum(self._is_eldest) - 1]
        )
        return totals

    def of_neighbours(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values of each node's previous and next sibling, or 0 where there is none."""
        prev_values = np.zeros_like(values)
        next_values = np.zeros_like(values)
        prev_nodes = self._children[:-1][~self._is_eldest[1:]]
        next_nodes = self._children[~self._is_eldest]
        prev_values[next_nodes], next_values[prev_nodes] = (
            values[prev_nodes],
            values[next_nodes],
        )
        return prev_values, next_values

    def n_alike(self) -> np.ndarray:
        """Count the siblings that share each node's tag and class, including the node itself."""
        group_keys = (
            self.parent[self._children] * (self.forest.style.max() + 1)
            + self.forest.style[self._children]
        )
        _, group_ids, group_sizes = np.unique(
            group_keys, return_inverse=True, return_counts=True
        )
        counts = np.zeros(len(self.parent), np.int64)
        counts[self._children] = group_sizes[group_ids]
        return counts

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum values over the nodes that start earlier on the same page."""
        totals = lengths_to_offsets(values)[:-1]
        return totals - totals[self.root]

    def decode(self, log_odds: np.ndarray) -> np.ndarray:
        """Return a mask of selected nodes, given each node's log-odds of containing main text if its parent does.

        A selected node must have a selected parent and, unless it is a leaf, a selected child. The result
        minimizes the total absolute log-odds of the overridden predictions under these constraints.
        The bottom-up pass subtracts from each node's score the cost of keeping or dropping its children
        and, if they all score negative, the cost of keeping the best one. The top-down pass selects the
        best child of each selected node, plus every other child with a positive score.
        """
        scores = np.where(self.chars > 0, log_odds, -np.inf)
        drop_cost = np.maximum(scores, 0)
        best_child_score = np.where(self.own_chars > 0, 0.0, -np.inf)
        for level in reversed(self._levels):
            scores[level] += np.minimum(best_child_score[level], 0)
            np.maximum.at(best_child_score, self.parent[level], scores[level])
            np.subtract.at(
                scores,
                self.parent[level],
                drop_cost[level] - np.maximum(scores[level], 0),
            )
        is_selected = self.is_root & (scores + np.minimum(best_child_score, 0) > 0)
        for level in self._levels:
            parent = self.parent[level]
            is_selected[level] = is_selected[parent] & (
                (scores[level] > 0) | (scores[level] == best_child_score[parent])
            )
        return is_selected


def _density_features(
    trees: PageTrees, non_link_chars: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield features for each subtree's text length, link density and text density per block and tag."""
    forest = trees.forest
    chars = trees.chars
    is_leaf = trees.own_chars > 0
    n_blocks = trees.below(is_leaf)
    n_tags = trees.below(forest.n_inline + 1)
    n_sentence_blocks = trees.below(
        np.array([text.endswith((".", "!", "?", "。")) for text in forest.texts])
    )
    max_chars = trees.below(trees.own_chars, np.maximum)
    n_controls = trees.below(forest.n_controls)
    yield from map(
        _log_bin,
        (
            chars,
            non_link_chars,
            n_blocks,
            max_chars,
            chars / np.maximum(n_blocks, 1),
            chars / n_tags,
            n_controls,
        ),
    )
    yield from (
        is_leaf,
        _ratio_bin(n_sentence_blocks, n_blocks),
        _ratio_bin(trees.below(is_leaf & (chars < 30)), n_blocks),
    )
    yield _ratio_bin(
        trees.below(np.array(["©" in text for text in forest.texts])), n_blocks
    )
    link_density = _ratio_bin(chars - non_link_chars, chars)
    yield from (
        link_density,
        link_density[trees.parent],
        _ratio_bin(trees.below(forest.n_link_chars > 0), n_blocks),
    )

    direct_chars = trees.of_children(non_link_chars * is_leaf)
    max_direct = trees.below(direct_chars, np.maximum)
    for ratio in (
        _ratio_bin(non_link_chars, non_link_chars[trees.root]),
        _ratio_bin(max_direct, max_direct[trees.root]),
        _ratio_bin(direct_chars, non_link_chars),
    ):
        yield from (ratio, ratio[trees.parent])


def _markup_features(trees: PageTrees) -> Iterator[np.ndarray]:
    """Yield tag and attribute features for each node and its parent, ancestors, descendants and page."""
    kind = trees.forest.kind
    hints = trees.forest.hints
    parent = trees.parent
    yield from (kind == kind_id for kind_id in _KIND.values())
    yield from (hints & bit > 0 for bit in _HINT.values())
    is_flow = np.isin(
        kind,
        [_KIND[name] for name in ("text", "paragraph", "heading", "quotation", "item")],
    )
    yield from (
        is_flow,
        np.isin(
            kind, [_KIND[name] for name in ("list", "table", "quotation", "figure")]
        )[parent],
    )

    has_boilerplate_hint = (kind == _KIND["margin"]) | (
        hints & (_HINT["clutter"] | _HINT["comment"] | _HINT["aside"]) > 0
    )
    boilerplate_chars = trees.below(
        trees.own_chars * (trees.above(has_boilerplate_hint) > 0)
    )
    content_chars = trees.chars - boilerplate_chars
    yield from (
        has_boilerplate_hint,
        _ratio_bin(boilerplate_chars, trees.chars),
        _ratio_bin(content_chars, content_chars[trees.root]),
    )
    yield _log_bin(trees.below(has_boilerplate_hint)[trees.root])
    has_content_hint = hints & (_HINT["content"] | _HINT["body"]) > 0
    for is_candidate in (
        kind == _KIND["article"],
        (kind == _KIND["main"]) | (has_content_hint & ~has_boilerplate_hint),
    ):
        n_candidates = trees.below(is_candidate)
        yield from (
            is_candidate[parent],
            trees.above(is_candidate)[parent] > 0,
            _log_bin(n_candidates),
            n_candidates[trees.root] > 0,
        )


def _position_features(
    trees: PageTrees, non_link_chars: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield features for each node's depth, position on the page and position relative to the headline."""
    forest = trees.forest
    parent = trees.parent
    root = trees.root
    start = trees.before(trees.own_chars)
    yield from (
        np.minimum(forest.depth, N_BINS - 1),
        _log_bin(trees.below(forest.depth, np.maximum) - forest.depth),
    )
    yield from (
        _ratio_bin(start, trees.chars[root]),
        _ratio_bin(start + trees.chars, trees.chars[root]),
    )

    is_unlinked_text = (trees.own_chars > 0) & (forest.n_link_chars == 0)
    is_h1, is_heading = (
        is_unlinked_text & (forest.kind == _KIND[name])
        for name in ("headline", "heading")
    )
    matches_title = np.zeros(len(parent), bool)
    for node in np.flatnonzero(is_h1 | is_heading).tolist():
        text = forest.texts[node]
        title = forest.titles[trees.page[node]]
        matches_title[node] = bool(title) and (
            title.startswith(text) or text.startswith(title)
        )
    headline_score = 2 * matches_title + is_h1
    is_headline = (headline_score > 0) & (
        headline_score == trees.below(headline_score, np.maximum)[root]
    )
    has_headline = trees.below(is_headline) > 0
    after_headline = trees.before(is_headline) > 0
    yield from (
        matches_title,
        has_headline,
        has_headline[parent],
        has_headline[root],
        after_headline,
        trees.of_children(is_headline)[parent] > 0,
    )
    yield from (
        _log_bin(trees.above(~has_headline)),
        *trees.of_neighbours(has_headline),
    )
    own_non_link_chars = non_link_chars * (trees.own_chars > 0)
    yield from (
        _log_bin(trees.before(own_non_link_chars * after_headline)),
        _log_bin(trees.of_elders(non_link_chars * has_headline)),
    )
    yield _log_bin(trees.before(after_headline & (forest.kind == _KIND["paragraph"])))
    yield trees.of_children(forest.kind == _KIND["heading"]) > 0


def _sibling_features(
    trees: PageTrees, non_link_chars: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield features that compare each node with its siblings, and its children with each other."""
    parent = trees.parent
    chars = trees.chars
    ones = np.ones_like(trees.chars)
    n_children = trees.of_children(ones)
    n_preceding = trees.of_elders(ones)
    n_same_style = trees.n_alike()
    n_following = np.maximum(n_children[parent] - n_preceding - 1, 0)
    yield from map(
        _log_bin,
        (n_children, n_children[parent], n_preceding, n_following, n_same_style),
    )
    yield from (
        _ratio_bin(n_same_style, n_children[parent]),
        _ratio_bin(non_link_chars, non_link_chars[parent]),
    )
    yield _ratio_bin(
        non_link_chars, trees.of_children(non_link_chars, np.maximum)[parent]
    )
    yield _log_bin(trees.of_children(n_same_style * (n_children > 1), np.maximum))
    yield _ratio_bin(trees.of_children(trees.forest.n_inline > 0), n_children)
    is_paragraph = trees.forest.kind == _KIND["paragraph"]
    paragraph_ratio = _ratio_bin(trees.of_children(is_paragraph), n_children)
    yield from (paragraph_ratio, paragraph_ratio[parent])
    for values in (
        _log_bin(chars),
        _ratio_bin(chars - non_link_chars, chars),
        is_paragraph,
    ):
        yield from trees.of_neighbours(values)


def node_features(trees: PageTrees) -> np.ndarray:
    """Return an ``(n_features, n_nodes)`` matrix of bin indices below ``N_BINS``."""
    non_link_chars = trees.chars - trees.below(trees.forest.n_link_chars)
    feature_groups = (
        _density_features(trees, non_link_chars),
        _markup_features(trees),
        _position_features(trees, non_link_chars),
        _sibling_features(trees, non_link_chars),
    )
    return np.array(
        [feature.astype(np.uint8) for group in feature_groups for feature in group]
    )


def training_examples(
    batches: Batches, nodes_per_page: int
) -> Iterator[pa.RecordBatch]:
    """Serialize up to ``nodes_per_page`` examples per annotated page in ``text``, each as feature bytes then a label.

    Examples are sampled from the roots and the children of nodes that contain main text. The label
    indicates whether the node itself contains main text.
    """
    for batch in slice_batches(batches):
        trees = PageTrees(parse_pages(batch["text"].to_pylist()))
        has_main_text = trees.below(trees.own_chars * trees.forest.is_marked) > 0
        examples = np.vstack([node_features(trees), has_main_text.astype(np.uint8)]).T
        eligible_nodes = np.flatnonzero(
            (trees.chars > 0) & (trees.is_root | has_main_text[trees.parent])
        )
        by_page = np.split(
            eligible_nodes,
            np.searchsorted(trees.page[eligible_nodes], np.arange(1, len(batch))),
        )
        samples = (
            nodes[:: len(nodes) // (nodes_per_page + 1) + 1][:nodes_per_page]
            for nodes in by_page
        )
        yield pa.record_batch(
            {
                "examples": pa.array(
                    [examples[nodes].tobytes() for nodes in samples], pa.binary()
                )
            }
        )


def unpack_examples(pages: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize ``training_examples`` output into features and labels. The result is independent of input order."""
    n_features = len(node_features(PageTrees(parse_pages([""]))))
    columns = (
        np.frombuffer(b"".join(sorted(pages)), np.uint8).reshape(-1, n_features + 1).T
    )
    return np.ascontiguousarray(columns[:-1]), columns[-1].astype(float)


def extract_main_blocks(
    batches: Batches, model: BoostedTrees
) -> Iterator[pa.RecordBatch]:
    """Replace the HTML in ``text`` with each page's main text ``blocks`` and its count of dropped blocks."""
    for batch in slice_batches(batches):
        trees = PageTrees(parse_pages(batch["text"].to_pylist()))
        is_selected = trees.decode(model.log_odds(node_features(trees)))
        is_leaf = trees.own_chars > 0
        selected_leaves = np.flatnonzero(is_selected & is_leaf)
        offsets = np.searchsorted(
            trees.page[selected_leaves], np.arange(len(batch) + 1)
        ).astype(np.int32)
        texts = pa.array(
            [trees.forest.texts[node] for node in selected_leaves.tolist()], pa.string()
        )
        n_dropped = np.bincount(
            trees.page[is_leaf & ~is_selected], minlength=len(batch)
        )
        yield (
            batch.drop_columns("text")
            .append_column("blocks", pa.ListArray.from_arrays(offsets, texts))
            .append_column("n_dropped_blocks", pa.array(n_dropped))
        )
