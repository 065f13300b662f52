"""Top-k retrieval by weighted sum using the No Random Access (NRA) algorithm (Fagin et al., 2001).

Posting lists are scanned in descending order of impact. A document's partial score is a lower bound
on its final score. Adding the next entry of each list where it is still unseen gives an upper bound.
"""

from typing import NamedTuple

import numpy as np

from firstspin.llm.words import concat_ranges

# Scan depth grows by this factor between bound checks, so checking costs about as much as scanning.
_DEPTH_GROWTH = 4


class PostingLists(NamedTuple):
    """Posting lists sorted by descending impact. List ``i`` spans ``bounds[i]:bounds[i + 1]``.

    Document indices are less than ``document_count`` and unique within each list.
    """

    documents: np.ndarray
    impacts: np.ndarray
    bounds: np.ndarray
    document_count: int


class TopKResult(NamedTuple):
    documents: np.ndarray
    scores: np.ndarray
    entries_read: int


def top_documents(
    postings: PostingLists, list_ids: np.ndarray, weights: np.ndarray, k: int
) -> TopKResult:
    """Return up to ``k`` documents with the highest positive scores.

    A score is the sum of weight times impact over the lists in ``list_ids``. Ties go to the lower
    document index. The scan stops only when no other document can enter the top k, even on a
    tie-break, and all top-k scores are final.
    """
    starts = postings.bounds[list_ids]
    stops = postings.bounds[list_ids + 1]
    cursors, depth = starts.copy(), k
    lower_bounds = np.zeros(postings.document_count, np.int64)
    should_scan = np.ones(len(list_ids), bool)
    while True:
        steps = np.minimum(stops - cursors, depth) * should_scan
        new_entries = concat_ranges(cursors, steps)
        np.add.at(
            lower_bounds,
            postings.documents[new_entries],
            np.repeat(weights, steps) * postings.impacts[new_entries],
        )
        cursors = cursors + steps
        depth = depth * _DEPTH_GROWTH

        unfinished = np.flatnonzero(cursors < stops)
        frontier = weights[unfinished] * postings.impacts[cursors[unfinished]]
        read_counts = (cursors - starts)[unfinished]
        seen_docs = postings.documents[concat_ranges(starts[unfinished], read_counts)]
        upper_bounds = lower_bounds + frontier.sum()
        np.subtract.at(upper_bounds, seen_docs, np.repeat(frontier, read_counts))

        top_docs = _top_k_by_lower_bound(lower_bounds, k)
        if _can_top_k_change(lower_bounds, upper_bounds, top_docs, k):
            continue
        if np.array_equal(lower_bounds[top_docs], upper_bounds[top_docs]):
            return TopKResult(
                top_docs, lower_bounds[top_docs], int((cursors - starts).sum())
            )
        # The top-k set is final, so only scan lists where one of its documents may still appear.
        top_doc_list_ids = np.repeat(unfinished, read_counts)[
            np.isin(seen_docs, top_docs)
        ]
        should_scan = np.bincount(top_doc_list_ids, minlength=len(list_ids)) < len(
            top_docs
        )


def _top_k_by_lower_bound(lower_bounds: np.ndarray, k: int) -> np.ndarray:
    threshold = np.partition(lower_bounds, -k)[-k] if k < len(lower_bounds) else 0
    candidates = np.flatnonzero(lower_bounds >= max(threshold, 1))
    return candidates[np.argsort(-lower_bounds[candidates], kind="stable")[:k]]


def _can_top_k_change(
    lower_bounds: np.ndarray, upper_bounds: np.ndarray, top_docs: np.ndarray, k: int
) -> bool:
    """Check whether any other document, seen or unseen, can still enter the top k."""
    threshold, kth_doc = (
        (lower_bounds[top_docs[-1]], top_docs[-1]) if len(top_docs) == k else (0, 0)
    )
    can_enter = upper_bounds > threshold
    can_enter[:kth_doc] |= upper_bounds[:kth_doc] == threshold
    can_enter[top_docs] = False
    return bool(can_enter.any())
