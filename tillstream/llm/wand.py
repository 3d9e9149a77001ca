"""Block-max WAND over one shard of an inverted index (Ding and Suel, 2011).

Posting lists are split into blocks at the same document numbers, and queries traverse the blocks in
batches. Long lists use shallow cursor moves: they contribute their block maximum without their
postings being read. Their combined contribution is capped at the highest long-list score of any
document in the block. Short or rarely queried lists add each posting to its document's partial
score. A document whose score upper bound exceeds the query's threshold is a pivot.

Blocks without a pivot are skipped. In the others, the long lists are read and the threshold is
raised as better scores are found. Traversal uses single precision, on postings weighted once for
all queries. Only the remaining candidates are rescored exactly; the threshold includes a margin
for the worst-case rounding error of the traversal.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from tillstream.llm import arrays

BLOCK_DOCS = 64
# A list is long if it averages at least this many postings per block.
LONG_LIST_POSTINGS = 3
MAX_LONG_LISTS = 4096
# Minimum fraction of query-document pairs a long list must match to be worth reading batch-wide.
SHARED_MATCHES = 0.008
# Round scores so that identical documents tie regardless of summation order.
DECIMALS = 6

# Cap the size of matrices with one column per document, so larger shards get fewer rows.
_LONG_LIST_CELLS = 2**24
_CANDIDATE_CELLS = 2**22
_QUERY_BATCH_SIZE = 512
_POSTING_BATCH_SIZE = 2**18
_CANDIDATE_BATCH_SIZE = 2**16
# Impacts are truncated to 36 mantissa bits for scoring.
_IMPACT_MASK = ~0xFFFF


class Shard:
    """An index shard with one posting list of document numbers and impacts per term."""

    def __init__(
        self, ids: np.ndarray, counts: np.ndarray, docs: np.ndarray, impacts: np.ndarray
    ):
        self.ids = ids
        self.counts = counts
        self.docs = docs
        self.blocks = -(-len(ids) // BLOCK_DOCS)
        self.offsets = arrays.counts_to_offsets(counts)
        self.impacts = impacts.astype(np.float32)

        long_lists = np.flatnonzero(counts >= LONG_LIST_POSTINGS * self.blocks)
        max_long_lists = min(MAX_LONG_LISTS, _LONG_LIST_CELLS // len(ids))
        self.long = long_lists = long_lists[
            np.argsort(-counts[long_lists])[:max_long_lists]
        ]
        # All short lists map to a sentinel index one past the last long list.
        self.long_number = np.full(len(counts), len(long_lists), np.int16)
        self.long_number[long_lists] = np.arange(len(long_lists))
        postings = arrays.concat_ranges(self.offsets[long_lists], counts[long_lists])
        block, position = np.divmod(docs[postings], BLOCK_DOCS)
        self.long_blocks = np.zeros(
            (self.blocks, len(long_lists), BLOCK_DOCS), np.float32
        )
        self.long_blocks[
            block, arrays.counts_to_run_ids(counts[long_lists]), position
        ] = self.impacts[postings]
        self.block_maxima = self.long_blocks.max(axis=2).T.copy()
        self.opened_blocks = 0

        doc_order = np.argsort(docs, kind="stable")
        self.doc_offsets = arrays.counts_to_offsets(
            np.bincount(docs, minlength=len(ids))
        ).tolist()
        self.doc_lists = np.repeat(np.arange(len(counts), dtype=np.int32), counts)[
            doc_order
        ]
        self.doc_impacts = (impacts.view(np.int64)[doc_order] & _IMPACT_MASK).view(
            np.float64
        )
        self._by_list = np.zeros(len(counts))

    def top(
        self,
        offsets: np.ndarray,
        list_ids: np.ndarray,
        weights: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each query's top `k` hits that meet its minimum score, as (query, doc id, score).

        Consecutive `offsets` delimit each query's `list_ids`, and `weights` has one entry per
        posting list in the shard. Ties are broken by the lower document id.
        """
        searcher = _ShardSearcher(self, _RaggedArray(list_ids, offsets), weights)
        for query, doc in searcher.finalists(min_scores, k):
            ids = self.ids[doc]
            scores = searcher.exact_scores(query, doc).round(DECIMALS)
            order = np.lexsort((ids, -scores, query))
            top_k = order[arrays.concat_ranges(0, np.bincount(query)) < k]
            yield query[top_k], ids[top_k], scores[top_k]

    def impacts_on(self, doc: int, list_ids: np.ndarray) -> np.ndarray:
        """Return the document's exact impact in each given posting list, or 0 if it is absent."""
        postings = slice(self.doc_offsets[doc], self.doc_offsets[doc + 1])
        doc_list_ids = self.doc_lists[postings].astype(np.intp)
        self._by_list[doc_list_ids] = self.doc_impacts[postings]
        impacts = self._by_list.take(list_ids)
        self._by_list[doc_list_ids] = 0
        return impacts


class _RaggedArray:
    """Variable-length rows delimited by offsets, which can be gathered in bulk."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        # Pad with one byte so that a trailing empty row still has a valid offset.
        self.dtype = values.dtype
        self.data = np.append(values.view(np.uint8), np.uint8(0))
        self.sizes = np.diff(offsets)
        offsets = values.itemsize * offsets
        self.views = arrays.make_binary_views(self.data, offsets[:-1], offsets[1:])

    def take(self, indices: np.ndarray) -> np.ndarray:
        gathered = arrays.copy_views(self.data, self.views.take(indices, axis=0))
        return np.frombuffer(gathered.buffers()[2] or b"", self.dtype)


class _ShardSearcher:
    """Runs a set of queries against a shard, using precomputed weighted postings."""

    def __init__(self, shard: Shard, queries: _RaggedArray, weights: np.ndarray):
        self.shard = shard
        self.queries = queries
        self.weights = weights
        # Pack each posting into one float: its score, with the doc number in the low mantissa bits.
        self.doc_bits = 2 ** (len(shard.ids) - 1).bit_length() - 1
        packed = (
            np.repeat(weights.astype(np.float32), shard.counts) * shard.impacts
        ).view(np.int32)
        packed &= ~self.doc_bits
        packed |= shard.docs
        self.postings = _RaggedArray(packed, shard.offsets)
        self.long_weights = weights[shard.long].astype(np.float32)
        self.ceilings = (self.long_weights @ shard.long_blocks).max(axis=1)
        batch_size = min(_QUERY_BATCH_SIZE, _CANDIDATE_CELLS // len(shard.ids))
        self.offers = np.empty((batch_size, shard.blocks * BLOCK_DOCS), np.float32)

    def finalists(self, min_scores: np.ndarray, k: int) -> Iterator[np.ndarray]:
        """Yield batches of (query, document) pairs that are candidates for the top `k`."""
        candidates, num_candidates = [], 0
        for start in range(0, len(min_scores), len(self.offers)):
            batch = np.arange(start, min(start + len(self.offers), len(min_scores)))
            query, doc = self._walk(batch, min_scores[batch], k)
            candidates.append((batch[query], doc))
            num_candidates += len(doc)
            if num_candidates >= _CANDIDATE_BATCH_SIZE or batch[-1] + 1 == len(
                min_scores
            ):
                yield np.hstack(candidates)
                candidates, num_candidates = [], 0

    def exact_scores(self, query: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Score pairs exactly, grouping by document to load its postings once for many queries."""
        doc_order = np.argsort(doc)
        scores = np.empty(len(doc))
        for batch_start, batch_end in _iter_batch_ranges(
            self.queries.sizes[query[doc_order]]
        ):
            pairs = doc_order[batch_start:batch_end]
            list_ids = self.queries.take(query[pairs])
            docs = doc[pairs]
            offsets = arrays.counts_to_offsets(self.queries.sizes[query[pairs]])
            term_scores = self.weights.take(list_ids)
            for start, end in pairwise(arrays.run_offsets(arrays.changes(docs))):
                terms = slice(offsets[start], offsets[end])
                term_scores[terms] *= self.shard.impacts_on(
                    docs[start], list_ids[terms]
                )
            scores[pairs] = np.add.reduceat(term_scores, offsets[:-1])
        return scores

    def _walk(self, batch: np.ndarray, min_scores: np.ndarray, k: int):
        shard, (long_lists, weights, partial_scores) = self.shard, self._offers(batch)
        upper_bounds = np.minimum(
            weights @ shard.block_maxima[long_lists], self.ceilings
        )
        upper_bounds += partial_scores.max(axis=2)
        # Both compared scores carry error from the packed doc number and one rounding per term.
        error_ulps = 2 * self.doc_bits + MAX_LONG_LISTS + self.queries.sizes[batch]
        top_scores = np.repeat(min_scores[:, None], k, axis=1)
        thresholds = _compute_score_threshold(min_scores, error_ulps)
        hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for block in range(shard.blocks):
            active_queries = np.flatnonzero(upper_bounds[:, block] > thresholds)
            if not len(active_queries):
                continue
            shard.opened_blocks += len(active_queries)
            scores = weights.take(active_queries, axis=0) @ shard.long_blocks[
                block
            ].take(long_lists, axis=0)
            scores += partial_scores[active_queries, block]
            row, position = np.divmod(
                np.flatnonzero(scores > thresholds[active_queries, None]), BLOCK_DOCS
            )
            if len(row):
                hits.append(
                    (
                        active_queries[row],
                        block * BLOCK_DOCS + position,
                        scores[row, position],
                    )
                )
                row = row[arrays.changes(row)]
                hit_queries = active_queries[row]
                top_scores[hit_queries] = np.sort(
                    np.hstack([top_scores[hit_queries], scores[row]])
                )[:, -k:]
                thresholds[hit_queries] = _compute_score_threshold(
                    top_scores[hit_queries, 0], error_ulps[hit_queries]
                )
        query, doc, scores = map(np.concatenate, zip(*hits))
        above_threshold = scores > thresholds[query]
        return query[above_threshold], doc[above_threshold]

    def _offers(self, batch: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a batch's shared long lists, their weights and the other lists' partial scores."""
        shard = self.shard
        sizes = self.queries.sizes[batch]
        list_ids = self.queries.take(batch)
        long_idx = shard.long_number.take(list_ids)
        is_queried = np.zeros((len(batch), len(shard.long) + 1), bool)
        is_queried[arrays.counts_to_run_ids(sizes), long_idx] = True
        match_counts = is_queried.sum(axis=0) * np.append(shard.counts[shard.long], 0)
        is_shared = match_counts >= SHARED_MATCHES * len(batch) * len(shard.ids)
        long_lists = np.flatnonzero(is_shared)
        short_idx = np.flatnonzero(~is_shared.take(long_idx))
        partial_scores = self._short_offers(
            list_ids[short_idx],
            np.searchsorted(short_idx, arrays.counts_to_offsets(sizes)),
        )
        return (
            long_lists,
            is_queried.take(long_lists, axis=1) * self.long_weights[long_lists],
            partial_scores,
        )

    def _short_offers(self, list_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Sum each query's lists into partial scores, indexed by query, block and position."""
        partial_scores = self.offers[: len(offsets) - 1]
        starts = arrays.counts_to_offsets(self.shard.counts.take(list_ids))[offsets]
        for batch_start, batch_end in _iter_batch_ranges(np.diff(starts)):
            postings = self.postings.take(
                list_ids[offsets[batch_start] : offsets[batch_end]]
            )
            docs = (postings & self.doc_bits).astype(np.intp)
            term_scores = postings.view(np.float32)
            posting_offsets = (
                starts[batch_start : batch_end + 1] - starts[batch_start]
            ).tolist()
            for row, (start, end) in zip(
                partial_scores[batch_start:batch_end], pairwise(posting_offsets)
            ):
                row.fill(0)
                np.add.at(row, docs[start:end], term_scores[start:end])
        return partial_scores.reshape(len(partial_scores), -1, BLOCK_DOCS)


def _iter_batch_ranges(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split consecutive rows into (start, end) ranges small enough to copy in one batch."""
    batch_ids = np.cumsum(sizes) // _POSTING_BATCH_SIZE
    return pairwise(arrays.run_offsets(arrays.changes(batch_ids)).tolist())


def _compute_score_threshold(
    kth_scores: np.ndarray, error_ulps: np.ndarray
) -> np.ndarray:
    """Return the threshold a score must exceed to beat or tie the k-th best, given error in ULPs."""
    lower_bounds = (
        kth_scores * (1 - error_ulps * float(np.finfo(np.float32).eps))
        - 2 * 10.0**-DECIMALS
    )
    return np.maximum(lower_bounds, 0).astype(np.float32)
