"""Brute-force reference implementations of the operators in pure Python."""

import math
import re
import string
from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby

from riskmill.llm.language_model import FALLBACK_DISCOUNTS

BEGIN, END = object(), object()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        "[^\x20\x09-\x0d]+", (text or "").translate(_LOWER if lower else {})
    )


def build_shingles(words: list[str], width: int) -> set[tuple[str, ...]]:
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {node: min(component) for node, component in components.items()}


def find_similarity_components(sets: dict) -> dict:
    """Map each key to its component's smallest key, linking all pairs with Jaccard >= 0.8."""
    pairs = ((a, b) for a, b in combinations(sets, 2) if sets[a] & sets[b])
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    return find_connected_components(sets, edges)


def find_positions_to_remove(texts: dict, min_words: int = 50) -> dict[int, set[int]]:
    """Return duplicate word positions per document, checking every window and paragraph pair."""
    to_remove = {doc_id: set() for doc_id in texts}
    first_seen = {}
    paragraphs = {}
    for doc_id, text in sorted(texts.items()):
        words, position = split_words(text, lower=True), 0
        for i in range(len(words) - min_words + 1):
            if (
                first_seen.setdefault(hash(tuple(words[i : i + min_words])), doc_id)
                < doc_id
            ):
                to_remove[doc_id].update(range(i, i + min_words))
        for line in (text or "").split("\n"):
            if len(line_words := split_words(line, lower=True)) >= min_words:
                paragraphs[doc_id, position, len(line_words)] = build_shingles(
                    line_words, 5
                )
            position += len(line_words)
    for (doc_id, i, size), root in find_similarity_components(paragraphs).items():
        if root < (doc_id, i, size):
            to_remove[doc_id].update(range(i, i + size))
    return to_remove


def get_validated_sequences(packed_df, capacity: int) -> list[list[int]]:
    """Return each sequence's item lengths, asserting it is contiguous and within ``capacity``."""
    sequences = []
    sorted_rows = sorted(packed_df.select("sequence_id", "offset", "length").collect())
    for _, rows in groupby(sorted_rows, lambda row: row.sequence_id):
        _, offsets, lengths = map(list, zip(*rows))
        assert offsets == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        sequences.append(lengths)
    return sequences


class ReferenceKneserNey:
    """Dictionary-based implementation of the textbook modified Kneser-Ney formulas."""

    def __init__(self, texts, order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        self.discounts = {}
        self.unigrams = Counter(
            ngram[-1] for text in texts for ngram in self.grams(text)
        )
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            n, lower_order_counts = Counter(counts.values()), Counter()
            y = n[1] / max(n[1] + 2 * n[2], 1)
            estimates = [
                k - (k + 1) * y * n[k + 1] / n[k] if n[k] else 0 for k in (1, 2, 3)
            ]
            self.discounts[length] = [
                0,
                *(estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += count if ngram[1:2] == (BEGIN,) else 1
            counts = lower_order_counts
        self.masses = {
            context: (
                freqs.total(),
                sum(self.discount(context, count) for count in freqs.values()),
            )
            for context, freqs in self.followers.items()
        }

    def discount(self, context: tuple, count: int) -> float:
        return self.discounts[len(context) + 1][min(count, 3)]

    def grams(self, text) -> list[tuple]:
        tokens = [BEGIN] * (self.order - 1) + split_words(text, lower=True) + [END]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.unigrams) + 1)
        context = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if context not in self.masses:
            return lower_order_prob
        (total, backoff_mass), count = (
            self.masses[context],
            self.followers[context][ngram[-1]],
        )
        return (
            count - self.discount(context, count) + backoff_mass * lower_order_prob
        ) / total

    def scores(self, text) -> tuple:
        counts = [self.unigrams[ngram[-1]] for ngram in self.grams(text)]
        denominator = self.unigrams.total() + len(self.unigrams) + 1
        unigram_score = sum(math.log10((count + 1) / denominator) for count in counts)
        score = sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))
        return len(counts), sum(count > 0 for count in counts), unigram_score, score
