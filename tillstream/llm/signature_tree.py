"""Set similarity join between two bounded collections of token sets, using signature trees.

Each leaf holds one set's token bitmap and its overlap requirement, derived from its size. An
internal node holds the OR of its children's bitmaps and the range of their requirements. The bits
shared by two nodes bound the overlap of any two sets below them, so a dual-tree traversal can prune
entire pairs of subtrees. Every token that can be shared has a dedicated bit, so the bound is exact
at the leaves.

Near-duplicates may be delta-encoded against a common core, which lowers their requirements. If two
subtrees require no shared bits, all their pairs match. The traversal skips those subtrees too, and
`summarize_guaranteed_matches` counts their pairs without enumerating them.
"""

from typing import NamedTuple

import numpy as np

from tillstream.llm import arrays

FAN_OUT = 4
# Number of 64-bit bitmap words compared per chunk.
_STEP_WORDS = 2**17


class TreeLevel(NamedTuple):
    """The nodes at one level of a signature tree.

    `least` and `most` are each node's minimum and maximum overlap requirement, and `longest` is
    its maximum token count.
    """

    bitmaps: np.ndarray
    least: np.ndarray
    most: np.ndarray
    longest: np.ndarray


def compute_overlap_requirements(
    sizes: np.ndarray, core_adjustments: np.ndarray | int, percent: int
) -> np.ndarray:
    """Compute each set's scaled overlap requirement.

    Two sets match if their overlap times 2 * (100 + `percent`) is at least the sum of their
    requirements. A set's core adjustment is the number of core tokens it has minus those it lacks.
    """
    return 2 * percent * sizes - (100 + percent) * core_adjustments


def find_similar_pairs(
    tokens: np.ndarray,
    counts: np.ndarray,
    sizes: np.ndarray,
    split: int,
    percent: int,
    core_adjustments: np.ndarray | int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of sets with a Jaccard similarity of at least `percent` percent.

    Sets before `split` are joined with the rest, or self-joined if there are no others. Set i has
    `sizes[i]` elements, of which the `counts[i]` that may be shared are in `tokens`. With
    `core_adjustments`, tokens are deltas from a common core, and pairs covered by
    `summarize_guaranteed_matches` are excluded.
    """
    is_self_join = split == len(sizes)
    bitmaps = _build_bitmaps(tokens, counts, split)
    requirements = compute_overlap_requirements(sizes, core_adjustments, percent)
    height = 1
    while FAN_OUT**height < max(split, len(sizes) - split):
        height += 1
    left = build_tree(bitmaps[:split], requirements[:split], counts[:split], height)
    right = (
        left
        if is_self_join
        else build_tree(bitmaps[split:], requirements[split:], counts[split:], height)
    )
    first, second = traverse(left, right, percent)
    return (
        (first[first < second], second[first < second])
        if is_self_join
        else (first, second + split)
    )


def summarize_guaranteed_matches(
    requirements: np.ndarray, weights: np.ndarray, split: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total weight of each set's guaranteed matches and the index of the first one.

    A match is guaranteed if it requires no shared tokens. Both collections must be sorted by
    requirement. A set with no guaranteed match gets its own index.
    """
    set_indices = np.arange(len(requirements))
    match_weights = np.zeros_like(weights)
    first_matches = set_indices.copy()
    left = set_indices[:split]
    right = set_indices[split:]
    for sources, targets in (
        [(left, right), (right, left)] if len(right) else [(left, left)]
    ):
        match_counts = requirements[targets].searchsorted(
            -requirements[sources], side="right"
        )
        match_weights[sources] = arrays.counts_to_offsets(weights[targets])[
            match_counts
        ]
        first_matches[sources[match_counts > 0]] = targets[0]
    return (
        match_weights if len(right) else match_weights - weights * (requirements <= 0)
    ), first_matches


def build_tree(
    bitmaps: np.ndarray, requirements: np.ndarray, counts: np.ndarray, height: int
) -> list[TreeLevel]:
    """Build a signature tree and return its levels, from the root's children to the leaves."""
    levels = [TreeLevel(bitmaps, requirements, requirements, counts)]
    while len(levels) < height:
        children = levels[0]
        group_starts = np.arange(0, len(children.least), FAN_OUT)
        parents = TreeLevel(
            np.bitwise_or.reduceat(children.bitmaps, group_starts),
            np.minimum.reduceat(children.least, group_starts),
            np.maximum.reduceat(children.most, group_starts),
            np.maximum.reduceat(children.longest, group_starts),
        )
        levels.insert(0, parents)
    return levels


def traverse(
    left: list[TreeLevel], right: list[TreeLevel], percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse both trees level by level and return the leaf pairs that are not pruned."""
    first = second = np.zeros(1, np.int64)
    left_offsets, right_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    for left_level, right_level in zip(left, right):
        first = (FAN_OUT * first[:, None] + left_offsets).ravel()
        second = (FAN_OUT * second[:, None] + right_offsets).ravel()
        is_valid = (first < len(left_level.least)) & (second < len(right_level.least))
        if left is right:
            is_valid &= first <= second
        first, second = first[is_valid], second[is_valid]
        is_candidate = may_link(left_level, first, right_level, second, percent)
        is_candidate &= left_level.most[first] + right_level.most[second] > 0
        first = first[is_candidate]
        second = second[is_candidate]
    return first, second


def may_link(
    ours: TreeLevel,
    first: np.ndarray,
    theirs: TreeLevel,
    second: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Check whether each node pair's overlap upper bound meets its minimum requirements."""
    max_overlap = np.minimum(
        ours.longest[first], theirs.longest[second], dtype=np.int64
    )
    chunk_size = max(1, _STEP_WORDS // ours.bitmaps.shape[1])
    for start in range(0, len(first), chunk_size):
        chunk = slice(start, start + chunk_size)
        shared_bits = np.bitwise_count(
            ours.bitmaps[first[chunk]] & theirs.bitmaps[second[chunk]]
        )
        max_overlap[chunk] = np.minimum(
            max_overlap[chunk], shared_bits.sum(axis=1, dtype=np.int64)
        )
    return 2 * (100 + percent) * max_overlap >= ours.least[first] + theirs.least[second]


def _build_bitmaps(tokens: np.ndarray, counts: np.ndarray, split: int) -> np.ndarray:
    set_indices = arrays.counts_to_run_ids(counts)
    _, token_ids, total_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    left_counts = np.bincount(
        token_ids[set_indices < split], minlength=len(total_counts)
    )
    is_shared = (
        total_counts > 1
        if split == len(counts)
        else (left_counts > 0) & (left_counts < total_counts)
    )
    keep_mask = is_shared[token_ids]
    bit_indices = (np.cumsum(is_shared) - 1)[token_ids[keep_mask]]
    width = np.count_nonzero(is_shared) // 64 + 1
    bitmaps = np.zeros(len(counts) * width, np.uint64)
    np.add.at(
        bitmaps,
        set_indices[keep_mask] * width + (bit_indices >> 6),
        np.uint64(1) << (bit_indices & 63).view(np.uint64),
    )
    return bitmaps.reshape(-1, width)
