"""Vectorized BPE merging for plain words, several times faster than encoding word by word.

A plain word is a short run of Latin letters, optionally preceded by one space or line feed. Its
initial symbols come from lookup tables built by probing the tokenizer once per character.
"""

import json

import numpy as np
from tokenizers import Tokenizer

from stopclock.llm.arrays import ODD_MULTIPLIER, lengths_to_bounds, row_sums
from stopclock.llm.texts import TextBatch

LETTERS = [
    chr(code) for code in (*range(128), *range(0xC0, 0x100)) if chr(code).isalpha()
]
MAX_WORD_LENGTH = 32
NOT_PLAIN, DROPPED = -1, -2
NO_MERGE = (1 << 31) - 1
SLOT_BITS, CONTESTED = 19, -1


class PlainWordEncoder:
    """Apply a tokenizer's merge rules. If it is not standard BPE, no word is treated as plain."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        model = json.loads(tokenizer.to_str())["model"]
        self._first, self._inner, self._last = np.full((3, 256), NOT_PLAIN)
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported_options))
            or any(map(str.isalpha, added_tokens))
        ):
            return

        vocab = model["vocab"]
        rules = [(vocab[a] << 32 | vocab[b], vocab[a + b]) for a, b in model["merges"]]
        pairs, self._merged = np.array([*rules, (NO_MERGE << 32, 0)]).T
        self._ranks = pairs.argsort()
        self._pairs = pairs[self._ranks]
        # Pairs without a hash collision are looked up directly, avoiding a binary search.
        slots = _hash_to_slots(self._pairs)
        self._places = np.zeros(1 << SLOT_BITS, np.int32)
        self._places[slots] = np.where(
            np.bincount(slots)[slots] > 1, CONTESTED, range(len(slots))
        )
        if tokenizer.pre_tokenizer and len(set(rules)) == len(rules):
            self._learn_symbols(tokenizer, vocab, model.get("end_of_word_suffix") or "")

    def are_plain(self, words: TextBatch) -> np.ndarray:
        """Return a mask of the words that ``encode`` supports. Words must be non-empty."""
        first_idx = words.bounds[:-1]
        is_unsupported = self._inner.take(words.data) == NOT_PLAIN
        is_unsupported[first_idx] &= (
            self._first[words.data[first_idx]] == NOT_PLAIN
        ) | (words.lengths == 1)
        return (row_sums(is_unsupported, words.bounds) == 0) & (
            words.lengths <= MAX_WORD_LENGTH
        )

    def encode(self, words: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words into a flat array of token ids with per-word offsets."""
        first_idx = words.bounds[:-1]
        last_idx = words.bounds[1:] - 1
        symbols = self._inner.take(words.data)
        symbols[first_idx] = self._first[words.data[first_idx]]
        symbols[last_idx] = self._last[words.data[last_idx]]
        bounds = lengths_to_bounds(words.lengths - (symbols[first_idx] == DROPPED))
        symbols = symbols[symbols != DROPPED]
        return self._merge(symbols, bounds) if len(words) else (symbols, bounds)

    def _merge(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Repeatedly merge each word's leftmost lowest-rank pair until no merge rule applies."""
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while True:
            ranks[bounds[1:] - 1] = NO_MERGE
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), bounds[:-1])
            has_merge = best >> 32 != NO_MERGE
            positions = best[has_merge] & 0xFFFFFFFF
            if not len(positions):
                return symbols, bounds
            symbols[positions] = self._merged[ranks[positions]]
            keep_idx = np.delete(np.arange(len(symbols)), positions + 1)
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            bounds = bounds - lengths_to_bounds(has_merge)
            positions -= np.arange(len(positions))
            changed_idx = np.concatenate([positions - 1, positions])
            ranks[changed_idx] = self._rank(
                symbols[changed_idx], symbols.take(changed_idx + 1, mode="wrap")
            )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        positions = self._places.take(_hash_to_slots(pairs)).astype(np.int64)
        collisions = np.flatnonzero(positions == CONTESTED)
        positions[collisions] = self._pairs.searchsorted(pairs[collisions])
        return np.where(
            self._pairs[positions] == pairs, self._ranks[positions], NO_MERGE
        )

    def _learn_symbols(
        self, tokenizer: Tokenizer, vocab: dict[str, int], suffix: str
    ) -> None:
        def pre_tokenize_single_piece(text: str) -> str:
            text = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            pieces = tokenizer.pre_tokenizer.pre_tokenize_str(text)
            return pieces[0][0] if len(pieces) == 1 else ""

        for letter in LETTERS:
            symbols = pre_tokenize_single_piece(f"a{letter}a")[1:-1]
            in_vocab = all(
                symbol + ending in vocab
                for symbol in symbols
                for ending in ("", suffix)
            )
            if in_vocab and len(symbols) == len(letter.encode()):
                for byte, symbol in zip(letter.encode(), symbols):
                    self._first[byte] = self._inner[byte] = vocab[symbol]
                    self._last[byte] = vocab[symbol + suffix]
        for whitespace in " \n":
            if piece := pre_tokenize_single_piece(f"{whitespace}a"):
                prefix = piece.removesuffix("a")
                self._first[ord(whitespace)] = (
                    vocab.get(prefix, NOT_PLAIN) if prefix else DROPPED
                )


def _hash_to_slots(pairs: np.ndarray) -> np.ndarray:
    return (pairs.view(np.uint64) * ODD_MULTIPLIER >> 64 - SLOT_BITS).view(np.int64)
