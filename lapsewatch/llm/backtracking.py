"""Exact byte-pair encoding (BPE) of a short text segment, using longest-match backtracking.

A token sequence is a valid encoding if and only if re-encoding the text of each adjacent pair
yields that same pair. The encoder can therefore try the longest token first, and backtrack only
when no compatible token follows it.
"""

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

import ahocorasick

PAIR_CACHE_SIZE = 1 << 17
NO_MERGE = float("-inf")


def merge(text: str, scores: Mapping[str, float]) -> list[str]:
    """Merge the highest-scoring adjacent pair, leftmost on ties, until no merges remain."""
    tokens = list(text)
    pair_scores = [
        scores.get(left + right, NO_MERGE) for left, right in pairwise(tokens)
    ]
    while pair_scores and (best_score := max(pair_scores)) > NO_MERGE:
        i = pair_scores.index(best_score)
        tokens[i] += tokens.pop(i + 1)
        del pair_scores[i]
        if i:
            pair_scores[i - 1] = scores.get(tokens[i - 1] + tokens[i], NO_MERGE)
        if i < len(pair_scores):
            pair_scores[i] = scores.get(tokens[i] + tokens[i + 1], NO_MERGE)
    return tokens


class BacktrackingTokenizer:
    """Splits text into single characters and ``reachable_tokens``, those that BPE merges can produce."""

    def __init__(self, scores: Mapping[str, float], reachable_tokens: list[str]):
        self.fit_together = lru_cache(PAIR_CACHE_SIZE)(
            lambda left, right: merge(left + right, scores) == [left, right]
        )
        self.matcher = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in reachable_tokens:
            self.matcher.add_word(token)
        self.matcher.make_automaton()
        vocab = set(reachable_tokens)
        self.next_shorter = {
            token: next(
                (
                    token[:end]
                    for end in range(len(token) - 1, 1, -1)
                    if token[:end] in vocab
                ),
                token[0],
            )
            for token in reachable_tokens
            if len(token) > 1
        }

    def split(self, text: str) -> list[str]:
        """Return the same tokens as ``merge``, in time linear in the length of the text.

        Each prefix has only one valid encoding, so a position with no valid continuation never
        needs to be retried. These positions are recorded in ``failed_bitset``.
        """
        longest_match = [1] * (len(text) + 1)
        for last_index, length in self.matcher.iter(text):
            longest_match[last_index + 1 - length] = length
        failed_bitset = bytearray(len(text) // 8 + 1)
        tokens = []
        start = 0
        token = text[: longest_match[0]]
        while token:
            end = start + len(token)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and (
                not tokens or self.fit_together(tokens[-1], token)
            ):
                tokens.append(token)
                start = end
                token = text[end : end + longest_match[end]]
            elif len(token) > 1:
                token = self.next_shorter[token]
            else:
                failed_bitset[start >> 3] |= 1 << (start & 7)
                token = tokens.pop()
                start -= len(token)
        return tokens
