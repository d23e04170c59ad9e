"""Fast exact token ids for tokenizers that drop white space.

With such a tokenizer every white-space-delimited word is encoded on its own,
so a word met before need not be encoded again. A worker process keeps the ids
of the words it has seen in flat arrays; a text then costs one dictionary
lookup per word instead of a full merge. Marks that end a word count as a word
of their own, and new words made of letters are encoded many at a time.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np

#: Words kept per worker process. Beyond it the store starts anew, which costs time but changes no result.
MAX_KNOWN_WORDS = 250_000

#: Control characters that Python takes for white space and tokenizers don't.
_CONTROLS = ("\x1c", "\x1d", "\x1e", "\x1f")

#: A mark after a letter or digit starts a token of its own. None of these marks begins a contraction.
_MARK = re.compile(r"[.,;:!?*$#%&](?<=[^\W_].)")

#: Steps that leave a run of composed lower-case letters in one piece; the last one only renames bytes beyond ASCII.
LETTER_KEEPING_STEPS = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]
#: Words that are encoded as one text.
JOINED_WORDS = 2000


def split_words(text: str | None) -> list[str]:
    """Pieces of a text that encode to the same ids one by one as together.

    White space always separates. Where composed characters, special tokens
    and context-dependent letters can't interfere, case is folded so that more
    pieces have been met before.
    """
    if not text:
        return []
    if any(c in text for c in _CONTROLS):
        return re.split(r"[ \t\n\r]+", text.strip(" \t\n\r")) if text.strip(" \t\n\r") else []
    if "<|" not in text and "\u03a3" not in text and unicodedata.is_normalized("NFC", text):
        lower = text.lower()
        if lower.isascii() or unicodedata.is_normalized("NFC", lower):
            return _MARK.sub(r" \g<0>", lower).split()
    return text.split()


def steps_of(tokenizer) -> list[str]:
    """The kinds of steps that a tokenizer takes before it looks at its vocabulary."""
    settings = json.loads(tokenizer.to_str())
    steps = []
    for part, members in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers")):
        found = settings[part] or {}
        steps += [step["type"] for step in found.get(members, [found] if found else [])]
    return steps


def is_letter_run(word: str) -> bool:
    """Whether a word has only lower-case Latin letters, which no tokenizer step changes or composes."""
    return word.isalpha() and word.islower() and (word.isascii() or max(word) < "\u0250")


class WordEncoder:
    """Token ids of whole texts, looked up word by word."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary_size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.letters = None
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if suffix and steps_of(self.tokenizer) == LETTER_KEEPING_STEPS:
            # The same vocabulary without the steps that leave letters as they are. Its tokens tell where words end.
            self.letters = Tokenizer(self.tokenizer.model)
            self.letters.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
            self.ends_word = np.zeros(self.vocabulary_size, dtype=bool)
            self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.counts = np.zeros(1 << 16, dtype=np.int32)
        self.starts = np.zeros(1 << 16, dtype=np.int64)
        self.ids = np.zeros(1 << 18, dtype=np.uint32)
        self.used = 0

    def _encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words made of letters back to back, and how many each has."""
        texts = [" ".join(words[k : k + JOINED_WORDS]) for k in range(0, len(words), JOINED_WORDS)]
        encoded = self.letters.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in encoded), np.uint32)
        return ids, np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)

    def _encode_each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of any words back to back, and how many each has."""
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(map(len, encoded), np.int64, len(words))

    def _learn(self, unknown: set[str]) -> None:
        runs = list(filter(is_letter_run, unknown)) if self.letters else []
        others = list(unknown.difference(runs))
        words = runs + others
        parts = [self._encode_letters(runs)] if runs else []
        ids, counts = map(np.concatenate, zip(*parts, self._encode_each(others), strict=True))
        first, total = len(self.numbers), len(ids)
        self.numbers.update(zip(words, range(first, first + len(words)), strict=True))
        while first + len(words) > len(self.counts):
            self.counts = np.concatenate([self.counts, np.zeros_like(self.counts)])
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
        while self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.counts[first : first + len(words)] = counts
        self.starts[first : first + len(words)] = self.used + np.cumsum(counts) - counts
        self.ids[self.used : self.used + total] = ids
        self.used += total

    def word_numbers(self, words: list[str]) -> np.ndarray:
        """The store's number of each word; unknown words are encoded first."""
        if len(self.numbers) > MAX_KNOWN_WORDS:
            self._forget()
        unknown = set(words).difference(self.numbers)
        if unknown:
            self._learn(unknown)
        return np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text."""
        split = [split_words(t) for t in texts]
        numbers = self.word_numbers([w for words in split for w in words])
        total = np.cumsum(self.counts[numbers], dtype=np.int64)
        return np.diff(np.concatenate([[0], total])[np.cumsum([0, *map(len, split)])])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts back to back, and how many each text has; a null text has none."""
        split = [split_words(t) for t in texts]
        numbers = self.word_numbers([w for words in split for w in words])
        counts = self.counts[numbers].astype(np.int64)
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(self.starts[numbers] - ends + counts, counts) + np.arange(total)]
        words_before = np.cumsum([0, *map(len, split)])
        tokens_before = np.concatenate([[0], ends])[words_before]
        return ids, np.diff(tokens_before)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The process's encoder for a tokenizer file."""
    return WordEncoder(path)


def default_tokenizer() -> str:
    """The white-space-dropping vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
