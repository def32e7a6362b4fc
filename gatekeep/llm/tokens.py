"""Token ids of texts, by public tokenizer files.

Tokenizers that never join letters across white space give a word the same ids
wherever it stands.  Each distinct word is then encoded once and its ids are
looked up by the word's hash, which is several times faster than encoding whole
texts and gives the same ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np

from gatekeep.llm.batches import blocks_of, stretches
from gatekeep.llm.words import Rolling, Words

#: Texts that show whether a tokenizer treats each white-space separated word on its own.
_PROBE = ("It's 12,5 km", "  It's\t12,5\n\nkm ")
_HASH = Rolling(0x9E3779B97F4A7C15)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def flat_ids(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids as one row, and how many each had."""
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum())), sizes


class Numbering:
    """Numbers 64-bit keys from 0 in the order in which they come."""

    def __init__(self):
        self._keys, self._numbers = np.zeros(0, np.uint64), np.zeros(0, np.int32)

    def __len__(self) -> int:
        return len(self._keys)

    def number(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of distinct ascending keys, and which keys are new."""
        at = np.searchsorted(self._keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self._keys)
        new[inside] = self._keys[at[inside]] != keys[inside]
        numbers = np.empty(len(keys), np.int32)
        numbers[~new] = self._numbers[at[~new]]
        numbers[new] = np.arange(len(self), len(self) + int(new.sum()))
        if new.any():
            self._keys = np.insert(self._keys, at[new], keys[new])
            self._numbers = np.insert(self._numbers, at[new], numbers[new])
        return numbers, new


def runs(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes of runs of given begins and sizes, one run after another."""
    return np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


class IdTable:
    """Ids of stretches of text by the stretches' 64-bit hashes.

    ``encode`` gets the stretches that are new and returns their ids in a row
    and how many each has.  Beyond ``most`` stretches the table starts anew,
    which bounds its memory to about 40 bytes for each.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], most: int):
        self._encode, self._most = encode, most
        self._forget()

    def _forget(self) -> None:
        self._known, self._ends, self._ids = Numbering(), np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the stretches of ``data`` in a row (uint32), and how many each stretch has."""
        if len(self._known) > self._most:
            self._forget()
        number, new = numbered(self._known, data, starts, ends)
        if new:
            ids, sizes = self._encode(new)
            self._ends = np.concatenate((self._ends, self._ends[-1] + np.cumsum(sizes)))
            self._ids = np.concatenate((self._ids, ids))
        sizes = self._ends[number + 1] - self._ends[number]
        return self._ids[runs(self._ends[number], sizes)], sizes


def numbered(known: Numbering, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The number of each stretch of ``data``, and the stretches that were new, in order of their numbers."""
    keys, first, place = np.unique(_HASH.hashes(data, starts, ends), return_index=True, return_inverse=True)
    numbers, new = known.number(keys)
    row = data.tobytes() if new.any() else b""
    return numbers[place], [row[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]


class TextEncoder:
    """Encodes texts to ids without special tokens, by a file of the ``tokenizers`` library.

    Tokenizers that drop white space and treat every word alone get each
    distinct word once (see :class:`IdTable`); others get whole texts.
    """

    def __init__(self, path: str, max_words: int = 2_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self._tokenizer.get_vocab_size()
        alone = list(chain.from_iterable(self._ids(_PROBE[0].split())))
        self._by_word = all(x == alone for x in self._ids(_PROBE))
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._last = np.zeros(self.vocabulary, bool)  # ids that end a word, if the vocabulary marks them
        if self._by_word and suffix:
            self._last[[i for token, i in self._tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self._words = IdTable(self._learn, max_words)

    def _ids(self, texts) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of UTF-8 texts in a row (uint32), and how many each text has."""
        if not self._by_word:
            return flat_ids(self._ids(x.decode() for x in texts))
        parts = [list(stretches(text)) for text in texts]
        rows, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for block in blocks_of(list(chain.from_iterable(parts))):
            words = Words(block)
            ids, each = self._words.look_up(words.bytes, words.starts, words.ends)
            rows.append(ids)
            sizes.append(np.diff(np.concatenate(([0], np.cumsum(each)))[words.first]))
        ends = np.concatenate(([0], np.cumsum(np.concatenate(sizes))))
        return np.concatenate(rows), np.diff(ends[np.concatenate(([0], np.cumsum([len(p) for p in parts], dtype=np.int64)))])

    def _learn(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of single words.  Plain ones are encoded together, which is faster, and told apart by where they end."""
        new = [w.decode() for w in words]
        # Runs of ids up to one that ends a word: letters are one, a mark after them is another.
        runs = np.fromiter((1 if w.isalpha() else 2 * (w[-1] in ",.;:!?" and w[:-1].isalpha()) for w in new), np.int64, len(new))
        plain = (runs > 0) & self._last.any()
        joined = [w for w, is_plain in zip(new, plain) if is_plain]
        flat = flat_ids(self._ids(" ".join(joined[i : i + 200]) for i in range(0, len(joined), 200)))[0]
        ends = np.flatnonzero(self._last[flat]) + 1
        sizes = np.zeros(len(new), np.int64)
        if len(ends) == runs[plain].sum():
            sizes[plain] = np.diff(ends[np.cumsum(runs[plain]) - 1], prepend=0)
        else:
            plain[:], flat = False, flat[:0]
        others, sizes[~plain] = flat_ids(self._ids(w for w, is_plain in zip(new, plain) if not is_plain))
        is_plain = np.repeat(plain, sizes)
        ids = np.empty(len(is_plain), np.uint32)
        ids[is_plain], ids[~is_plain] = flat, others
        return ids, sizes


@lru_cache(maxsize=2)
def shared_encoder(path: str) -> TextEncoder:
    """The encoder that all tasks of a Python worker share, so that each finds the words known that others met."""
    return TextEncoder(path)
