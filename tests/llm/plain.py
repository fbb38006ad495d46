"""Naive reference implementations of the corpus operators."""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(text: str | None, shingle_size: int) -> frozenset:
    words = split_words((text or "").translate(ASCII_LOWER))
    return frozenset(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def find_near_duplicate_groups(
    texts: dict[int, str | None], shingle_size: int, threshold: str
) -> dict[int, tuple[int, int]]:
    """Map each ID to its shingle count and the minimum ID in its group, using all-pairs Jaccard similarity."""
    ids_by_shingles = defaultdict(list)
    for doc_id, text in texts.items():
        ids_by_shingles[build_shingles(text, shingle_size)].append(doc_id)
    min_jaccard = Fraction(threshold)
    edges = [
        (ids[0], other_id)
        for shingles, ids in ids_by_shingles.items()
        if shingles
        for other_id in ids
    ]
    for a, b in combinations(sorted(filter(None, ids_by_shingles), key=len), 2):
        if len(a) * min_jaccard.denominator >= min_jaccard.numerator * len(b) and len(
            a & b
        ) >= min_jaccard * len(a | b):
            edges.append((ids_by_shingles[a][0], ids_by_shingles[b][0]))
    groups = find_connected_components(texts, edges)
    return {
        doc_id: (len(shingles), groups[doc_id])
        for shingles, ids in ids_by_shingles.items()
        for doc_id in ids
    }


def compute_base_signals(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum((text or "").count(symbol) for symbol in "#*$%&|<>"),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for char_a in a:
        prev_row, row = row, [row[0] + 1]
        for i, char_b in enumerate(b):
            row.append(
                min(prev_row[i] + (char_a != char_b), prev_row[i + 1] + 1, row[i] + 1)
            )
    return row[-1]


def water_fill(
    sizes: dict, weights: dict, budget: Fraction, max_epochs: Fraction
) -> dict:
    targets, uncapped = dict.fromkeys(sizes, Fraction(0)), {
        source for source in sizes if weights[source]
    }
    while uncapped:
        remaining_budget = budget - sum(
            targets[source] for source in sizes if source not in uncapped
        )
        targets |= {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        over_cap = {
            source
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            break
        targets |= {source: max_epochs * sizes[source] for source in over_cap}
        uncapped -= over_cap
    return targets
