"""Fast exact encoding of whole texts with a `tokenizers` vocabulary file.

Both supported kinds of tokenizer (byte-level BPE and BPE with word ends) never join text across the
start of a run of white space, so a text's ids are the ids of its blank-separated words in order. Each
task therefore encodes every distinct word once, with the library, and looks repeated words up.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import islice

import numpy as np

#: Characters with the Unicode property White_Space, as tokenizers match `\s`.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

_CHUNKS = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
_WORDS = re.compile(f"[^{WHITE_SPACE}]+")
_UNEVEN = re.compile(f" (?:[{WHITE_SPACE}]|$)")
_SEPARATORS = re.compile("[\x1c-\x1f]")

#: Stands between words that are encoded in one string; words that hold it are encoded alone.
MARK = "|"

#: Beyond either bound a task forgets its words, but for the most frequent ones that fill half of it.
MAX_WORDS = 400_000
MAX_TOKENS = 5_000_000


class _Slots(dict):
    """Gives every new word the next number."""

    def __missing__(self, word: str) -> int:
        slot = self[word] = len(self)
        return slot


def _ranges(values: np.ndarray, firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The values of all ranges, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(firsts - before, sizes) + np.arange(sizes.sum())]


class TextEncoder:
    """Encodes texts into one flat id array and the length of each text.

    Texts that hold the string of a special token are encoded as a whole. A null text is an empty one.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            described = json.load(f)
        kept = described["pre_tokenizer"]
        self._keeps_blanks = kept["type"] == "ByteLevel"
        if self._keeps_blanks and kept["add_prefix_space"]:
            raise ValueError(f"{path}: a tokenizer that adds a leading blank is not supported")
        self.vocab_size = self._tokenizer.get_vocab_size()
        self._special = re.compile("|".join(re.escape(t["content"]) for t in described["added_tokens"]) or "(?!)")
        [[self._mark_id]] = self._ids_of([" " * self._keeps_blanks + MARK])
        self._slots = _Slots()
        self._ids = np.zeros(0, np.uint32)
        self._firsts = np.zeros(0, np.int64)
        self._sizes = np.zeros(0, np.int64)
        self._uses = np.zeros(0, np.int64)

    def _forget_rare(self) -> None:
        """Keep the words met more than once, the most frequent first, up to half of each bound."""
        kept = np.argsort(-self._uses, kind="stable")[:MAX_WORDS // 2]
        kept = kept[(self._uses[kept] > 1) & (np.cumsum(self._sizes[kept]) <= MAX_TOKENS // 2)]
        words = list(self._slots)
        self._slots = _Slots((words[slot], i) for i, slot in enumerate(kept.tolist()))
        self._ids = _ranges(self._ids, self._firsts[kept], self._sizes[kept])
        self._sizes, self._uses = self._sizes[kept], self._uses[kept]
        self._firsts = np.cumsum(self._sizes) - self._sizes

    def _words(self, text: str) -> list[str]:
        """Keys of the text's parts; a key that starts with a blank stands for the rest of it as it is."""
        if not text:
            return []
        if self._special.search(text):
            return [" " + text]
        if not self._keeps_blanks:
            return _WORDS.findall(text) if _SEPARATORS.search(text) else text.split()
        if _UNEVEN.search(text):
            return [c[1:] if c[0] == " " and len(c) > 1 and not _UNEVEN.match(c) else " " + c
                    for c in _CHUNKS.findall(text)]
        words = text.split(" ")
        words[0] = " " + words[0]
        return words if len(words[0]) > 1 else words[1:]

    def _learn(self) -> None:
        """Encode the words met since the last call: most of them in one string, with a mark between them."""
        new = list(islice(self._slots, len(self._sizes), None))
        alone = np.fromiter((w[0] == " " or MARK in w for w in new), bool, len(new))
        together, rest = np.flatnonzero(~alone), np.flatnonzero(alone)
        parts, sizes, firsts = [self._ids], np.zeros(len(new), np.int64), np.zeros(len(new), np.int64)
        for lo in range(0, len(together), 4096):
            words = together[lo:lo + 4096]
            ids = np.array(self._ids_of(["".join([f" {new[i]} {MARK}" for i in words])])[0], np.uint32)
            is_mark = ids == self._mark_id
            sizes[words] = np.diff(np.flatnonzero(is_mark), prepend=-1) - 1
            parts.append(ids[~is_mark])
        if len(rest):
            each = self._ids_of([new[i][1:] if new[i][0] == " " else " " * self._keeps_blanks + new[i] for i in rest])
            sizes[rest] = [len(x) for x in each]
            parts.append(np.array([i for x in each for i in x], np.uint32))
        order = np.concatenate([together, rest])
        firsts[order] = len(self._ids) + np.cumsum(sizes[order]) - sizes[order]
        self._ids = np.concatenate(parts)
        self._firsts = np.concatenate([self._firsts, firsts])
        self._sizes = np.concatenate([self._sizes, sizes])

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: Iterable[str | None], end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order (uint32) and the number of ids of each text, `end_id` after each one included."""
        if len(self._slots) > MAX_WORDS or len(self._ids) > MAX_TOKENS:
            self._forget_rare()
        slot_of, slots, counts = self._slots.__getitem__, [], []
        for text in texts:
            words = self._words(text or "")
            slots.append(np.fromiter(map(slot_of, words), np.int64, len(words)))
            counts.append(len(words))
        self._learn()
        ids, firsts, sizes = self._ids, self._firsts, self._sizes
        if end_id is not None:  # the end id is a part of its own, after the known words
            end = np.array([len(sizes)])
            ids, firsts, sizes = np.append(ids, np.uint32(end_id)), np.append(firsts, len(ids)), np.append(sizes, 1)
            slots, counts = [x for s in slots for x in (s, end)], [c + 1 for c in counts]
        if not slots:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        flat = np.concatenate(slots)
        uses = np.bincount(flat, minlength=len(self._sizes))[:len(self._sizes)]
        uses[:len(self._uses)] += self._uses
        self._uses = uses
        size = sizes[flat]
        ends = np.concatenate([[0], np.cumsum(size)])
        return _ranges(ids, firsts[flat], size), np.diff(ends[np.concatenate([[0], np.cumsum(counts)])])


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of a vocabulary file, kept with its words for all tasks of one Python worker."""
    return TextEncoder(path)


def small_batches(texts: list[str | None], max_chars: int = 2_000_000) -> Iterable[slice]:
    """Consecutive slices of the texts with about `max_chars` characters each, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > max_chars:
            yield slice(start, i)
            start, size = i, 0
        size += len(text or "") + 1
    if start < len(texts):
        yield slice(start, len(texts))
