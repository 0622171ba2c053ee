"""Brute-force reference implementations of the corpus-wide operators."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby

Corpus = dict[int, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items: bytes | tuple, size: int) -> list:
    return [items[start : start + size] for start in range(len(items) - size + 1)]


def covered_positions(starts: list[int], size: int) -> set[int]:
    return {start + offset for start in starts for offset in range(size)}


def find_duplicate_byte_positions(texts: Corpus, size: int) -> dict[int, set[int]]:
    ngrams_by_doc = {
        doc_id: windows((text or "").encode(), size) for doc_id, text in texts.items()
    }
    counts = Counter(ngram for ngrams in ngrams_by_doc.values() for ngram in ngrams)
    return {
        doc_id: covered_positions(
            [pos for pos, ngram in enumerate(ngrams) if counts[ngram] > 1], size
        )
        for doc_id, ngrams in ngrams_by_doc.items()
    }


def byte_dedup(texts: Corpus, size: int) -> dict[int, tuple]:
    """Return (byte count, bytes removed, spans removed, SHA-256 of the rest) per document."""
    results = {}
    for doc_id, removed in find_duplicate_byte_positions(texts, size).items():
        data = (texts[doc_id] or "").encode()
        deduplicated = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed
        )
        span_count = sum(
            is_removed
            for is_removed, _ in groupby(range(len(data)), removed.__contains__)
        )
        results[doc_id] = (
            len(data),
            len(removed),
            span_count,
            hashlib.sha256(deduplicated).hexdigest(),
        )
    return results


def word_dedup(texts: Corpus, size: int) -> dict[int, tuple]:
    """Return (word count, words removed, SHA-256 of the rest) per document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        words = tuple(split_words(texts[doc_id]))
        ngrams = windows(words, size)
        removed = covered_positions(
            [pos for pos, ngram in enumerate(ngrams) if ngram in seen], size
        )
        deduplicated = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results[doc_id] = (
            len(words),
            len(removed),
            hashlib.sha256(deduplicated.encode()).hexdigest(),
        )
        seen.update(ngrams)
    return results


def shingle_set(text: str | None, size: int) -> frozenset:
    words = tuple(split_words((text or "").encode().lower().decode()))
    return frozenset(windows(words, min(size, len(words))) if words else ())


def find_similar_pairs(
    texts: Corpus, size: int, threshold: float
) -> dict[tuple[int, int], float]:
    shingles = {doc_id: shingle_set(texts[doc_id], size) for doc_id in sorted(texts)}
    pairs = combinations((doc_id for doc_id in shingles if shingles[doc_id]), 2)
    similarities = {
        (a, b): Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in pairs
    }
    min_similarity = Fraction(str(threshold))
    return {
        pair: float(value)
        for pair, value in similarities.items()
        if value >= min_similarity
    }


def jaccard_components(texts: Corpus, size: int, threshold: float) -> dict[int, tuple]:
    """Return each document's shingle count and the smallest id in its connected component."""
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in find_similar_pairs(texts, size, threshold):
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingle_set(text, size)), min(components[doc_id]))
        for doc_id, text in texts.items()
    }


def quality_measures(text: str | None) -> tuple:
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(windows(words, 3))
    repeated_word_count = len(
        covered_positions(
            [
                pos
                for pos, trigram in enumerate(windows(words, 3))
                if counts[trigram] > 1
            ],
            3,
        )
    )
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * repeated_word_count > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


class KneserNey:
    """Byte-level interpolated modified Kneser-Ney model for a single language."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            count_of_counts = Counter(counts.values())
            self.discounts[length] = [
                0,
                *(self.discount(count_of_counts, count) for count in (1, 2, 3)),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def discount(count_of_counts: Counter, count: int) -> float:
        if not count_of_counts[count] or not count_of_counts[1]:
            return count / 2
        ratio = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
        estimate = (
            count
            - (count + 1) * ratio * count_of_counts[count + 1] / count_of_counts[count]
        )
        return estimate if 0 < estimate < count else count / 2

    def grams(self, text: str | None) -> list[bytes]:
        return windows(
            b"\xff" * (self.order - 1) + (text or "").encode() + b"\xfe", self.order
        )

    def probability(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / 255
        lower_order_prob = self.probability(ngram[1:])
        next_byte_counts = self.followers.get(ngram[:-1])
        if not next_byte_counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = next_byte_counts.get(ngram[-1], 0)
        backoff_mass = sum(
            discounts[min(frequency, 3)] for frequency in next_byte_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_byte_counts.values())

    def entropy(self, text: str | None) -> float:
        ngrams = self.grams(text)
        return -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
