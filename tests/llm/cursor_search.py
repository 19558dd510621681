"""Reference implementation of Block-Max WAND as published, with one cursor per posting list and a pivot document."""

import heapq
from bisect import bisect_left
from itertools import accumulate
from math import inf

POSTINGS_PER_BLOCK = 64


class PostingCursor:
    def __init__(self, docs, scores):
        self.docs = [*docs, inf]
        self.scores = scores
        self.at = 0
        self.doc = docs[0]
        self.most = max(scores)
        block_starts = range(0, len(docs), POSTINGS_PER_BLOCK)
        self.block_ends = [
            *(docs[start : start + POSTINGS_PER_BLOCK][-1] for start in block_starts),
            inf,
        ]
        self.block_most = [
            *(
                max(scores[start : start + POSTINGS_PER_BLOCK])
                for start in block_starts
            ),
            0,
        ]

    def advance(self, target_doc):
        self.at = bisect_left(self.docs, target_doc, self.at)
        self.doc = self.docs[self.at]


def get_top_k_scores(cursors, k, threshold=0):
    """Return the ``k`` highest document scores above ``threshold``, in descending order."""
    top_scores = []
    while True:
        cursors.sort(key=lambda cursor: cursor.doc)
        upper_bounds = zip(cursors, accumulate(cursor.most for cursor in cursors))
        if (
            pivot := next(
                (cursor.doc for cursor, bound in upper_bounds if bound > threshold), inf
            )
        ) == inf:
            return sorted(top_scores, reverse=True)
        active_cursors = cursors[
            : bisect_left(cursors, pivot + 1, key=lambda cursor: cursor.doc)
        ]
        blocks = [bisect_left(cursor.block_ends, pivot) for cursor in active_cursors]
        if (
            sum(
                cursor.block_most[block]
                for cursor, block in zip(active_cursors, blocks)
            )
            <= threshold
        ):
            skip_targets = [
                cursor.block_ends[block] + 1
                for cursor, block in zip(active_cursors, blocks)
            ]
            pivot = min(
                skip_targets
                + [cursor.doc for cursor in cursors[len(active_cursors) :][:1]]
            )
        elif active_cursors[0].doc == pivot:
            score = sum(cursor.scores[cursor.at] for cursor in active_cursors)
            if score > threshold:
                (heapq.heappush if len(top_scores) < k else heapq.heapreplace)(
                    top_scores, score
                )
            threshold, pivot = (
                top_scores[0] if len(top_scores) == k else threshold
            ), pivot + 1
        for cursor in active_cursors:
            cursor.advance(pivot)
