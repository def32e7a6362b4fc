"""Finds benchmark questions in documents, also with other numbers, names and units.

Texts are read as templates: numbers, the units after them and names become
typed slots, all other words stay as they are.  Windows of template words are
looked up in a hash table of the benchmark's windows.  Where windows meet, the
question is laid over the text and its slots must be filled alike, so that one
name always stands for one other name.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatekeep.llm.batches import blocks_of
from gatekeep.llm.words import Rolling, Words

WINDOW = 8
#: Items with fewer words are too short to tell from chance, except where they stand alone.
SHORTEST = 5
#: Words that a document and an item must share in a row of windows, or all of a shorter item.
SHARED = 13
#: Items that are searched for at once.
ITEMS = 20_000

NUMBERS = "zero one two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty hundred thousand million"
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles g kg gram grams kilogram kilograms pound pounds ounce ounces ton tons"
    " ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months"
    " year years cent cents dollar dollars euro euros percent degree degrees mph kmh meter meters metre metres kilometer kilometers"
)
LITERAL, NUMBER, UNIT, NAME = range(4)

_CORE = np.zeros(256, np.uint8)  # letters in lower case and digits; 0 for what a word is compared without
for _bytes in (range(48, 58), range(97, 123), range(128, 256)):
    _CORE[list(_bytes)] = list(_bytes)
_CORE[65:91] = _CORE[97:123]
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_STOP = np.isin(np.arange(256), np.frombuffer(b".!?:;", np.uint8))
_BEFORE = np.isin(np.arange(256), np.frombuffer(b".!?:;)]}\"'*|>", np.uint8))
_QUOTE = np.isin(np.arange(256), np.frombuffer(b"\"'([{*", np.uint8))
_LETTERS, _WORDS = Rolling(0xB5AD4ECEDA1CE2A9), Rolling(0x8CB92BA72F3D8DD7)


class Lookup:
    """Finds 64-bit hashes in a sorted array, most absent ones by a glance at a small table."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.sort(hashes)
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[self.hashes >> np.uint64(44)] = True

    def present(self, values: np.ndarray) -> np.ndarray:
        """The indices of the values that are in the array."""
        some = np.flatnonzero(self._maybe[values >> np.uint64(44)])
        at = np.searchsorted(self.hashes, values[some])
        return some[self.hashes[np.minimum(at, len(self.hashes) - 1)] == values[some]] if len(some) else some


def _hashes_of(words: str) -> np.ndarray:
    table = Words([words.encode()])
    return _LETTERS.hashes(table.bytes, table.starts, table.ends)


#: An item's windows that a text has in one place, each with its slots' values in the item and in the text.
Place = dict[int, frozenset[tuple[int, int]]]


class Templates(NamedTuple):
    """Template words of some texts: their hashes, kinds and values, which have capitals or begin a phrase, and each text's first."""

    hashes: np.ndarray
    kinds: np.ndarray
    values: np.ndarray
    capitals: np.ndarray
    opens: np.ndarray
    first: np.ndarray

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of the windows inside one text of which half the words at least are literal."""
        text_of = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        at = np.flatnonzero(np.arange(len(self.hashes)) + length <= self.first[1:][text_of])
        slots = np.concatenate(([0], np.cumsum(self.kinds != LITERAL)))
        at = at[2 * (slots[at + length] - slots[at]) <= length]
        return at, _WORDS.hashes(self.hashes, at, at + length)

    def literal(self) -> Templates:
        """The same words without slots."""
        none = np.zeros(len(self.hashes), np.uint8)
        return self._replace(hashes=self.values, kinds=none, capitals=none > 0)


_NUMBERS, _UNITS = Lookup(_hashes_of(NUMBERS)), Lookup(_hashes_of(UNITS))


def readings(texts: list[bytes]) -> list[Templates]:
    """Read texts as templates in three ways, which differ in what is a name.

    A word that begins with a digit, or a number word, is a number.  Names begin with a capital before a
    small letter, and names in a row are one.  The first reading has no names, so that case doesn't
    count; the second has those inside sentences; the third also takes a sentence's first word for one.
    """
    words = Words(texts)
    lower = [text.decode().lower().encode() for text in texts]
    lower = [x if len(x) == len(text) else text for x, text in zip(lower, texts)]  # rare letters change their length
    core = _CORE[np.frombuffer(b"\n".join([*lower, b""]), np.uint8)]
    place = np.concatenate(([0], np.cumsum(core > 0)))
    letters = core[core > 0]
    starts, ends = place[words.starts], place[words.ends]
    some = np.flatnonzero(ends > starts)
    starts, ends, text_of = starts[some], ends[some], words.text_of[some]
    number = _DIGIT[letters[starts]]
    begin, second = (words.bytes[words.starts[some] + i] for i in (0, 1))
    closed = np.append(True, _STOP[words.bytes[words.ends[some] - 1]][:-1])[: len(some)]
    opening = closed | (words.bytes[words.starts[some] - 1] == 10) | (np.diff(text_of, prepend=-1) > 0)
    line = np.cumsum(words.bytes == 10)[words.starts[some]]
    marked = np.append(True, _BEFORE[words.bytes[words.ends[some] - 1]][:-1])[: len(some)]
    opens = marked | _QUOTE[begin] | (np.diff(line, prepend=-1) > 0)
    capital = (begin >= 65) & (begin <= 90) & (second >= 97) & ~number

    def read(name: np.ndarray) -> Templates:
        heads = np.flatnonzero(~(name & np.append(False, name[:-1])[: len(some)] & ~opening))
        until = ends[np.append(heads[1:], len(some)) - 1] if len(heads) else ends
        owner = text_of[heads]
        values = _LETTERS.hashes(letters, starts[heads], until)
        kinds = np.where(number[heads], NUMBER, np.where(name[heads], NAME, LITERAL)).astype(np.uint8)
        kinds[_NUMBERS.present(values)] = NUMBER
        units = _UNITS.present(values)
        kinds[units[(np.diff(owner, prepend=-1)[units] == 0) & (kinds[units - 1] == NUMBER)]] = UNIT
        hashes = np.where(kinds == LITERAL, values, kinds)
        return Templates(hashes, kinds, values, capital[heads], opens[heads], np.searchsorted(owner, np.arange(len(texts) + 1)))

    return [read(name) for name in (np.zeros(len(some), bool), capital & ~opening, capital)]


class Windows:
    """The windows of some benchmark items in one reading, by window length.

    ``scarce`` are the items in which slots leave too few windows to look up, or one only.
    """

    def __init__(self, items: Templates, chosen: np.ndarray | None = None):
        self.items = items
        sizes = np.diff(self.items.first)
        self.lengths = np.where(sizes >= SHORTEST if chosen is None else chosen, np.minimum(sizes, WINDOW), 0)
        self.needed = np.minimum(sizes, SHARED) - self.lengths + 1
        n_windows = np.zeros(len(sizes), np.int64)
        self.by_length = {}
        item_of = np.repeat(np.arange(len(sizes)), sizes)
        for length in sorted(set(self.lengths.tolist()) - {0}):
            at, hashes = self.items.windows(length)
            own = self.lengths[item_of[at]] == length
            order = np.argsort(hashes[own], kind="stable")
            if len(order):
                at = at[own][order]
                self.by_length[length] = Lookup(hashes[own]), at, item_of[at]
                n_windows += np.bincount(item_of[at], minlength=len(sizes))
        self.scarce = (n_windows < self.needed) | (sizes <= WINDOW)

    def search(self, read: Templates) -> Iterator[tuple[int, int, int]]:
        """Texts, the items in them, and the number of windows they share."""
        for length, (lookup, places, item_of) in self.by_length.items():
            at, hashes = read.windows(length)
            hit = lookup.present(hashes)
            low, high = (np.searchsorted(lookup.hashes, hashes[hit], side) for side in ("left", "right"))
            here = np.repeat(at[hit], high - low)
            entry = np.repeat(low, high - low) + np.arange(len(here)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
            text_of = np.searchsorted(read.first, here, "right") - 1
            starts = defaultdict(set)
            for text, item, start in zip(text_of.tolist(), item_of[entry].tolist(), (here - places[entry]).tolist()):
                starts[text, item].add(start)
            for (text, item), shifts in starts.items():
                places = {shift: self._alike(read, text, item, shift, length) for shift in shifts}
                n = most_alike(places, int(self.items.first[item + 1] - self.items.first[item]))
                if n >= self.needed[item]:
                    yield text, item, n

    def _alike(self, read: Templates, text: int, item: int, shift: int, length: int) -> Place:
        """The windows that an item and a text share where the item's words lie ``shift`` words further in the text."""
        items = self.items
        first = max(items.first[item], read.first[text] - shift)
        last = min(items.first[item + 1], read.first[text + 1] - shift)
        own, other = slice(first, last), slice(first + shift, last + shift)
        names = items.capitals[own] & read.capitals[other]  # either may be a name or just open a sentence
        slots = names | (items.kinds[own] != LITERAL)
        new = items.values[own] != read.values[other]
        odd = new & ~names & (items.hashes[own] != read.hashes[other])
        n_odd, n_new = (np.concatenate(([0], np.cumsum(x))) for x in (odd, new))
        met = n_odd[length:] == n_odd[:-length]
        if not self.scarce[item]:
            met &= 2 * (n_new[length:] - n_new[:-length]) <= length
        if items.first[item + 1] - items.first[item] < SHORTEST:
            met &= read.opens[first + shift] and (last + shift == read.first[text + 1] or read.opens[last + shift])
        at = np.flatnonzero(met)
        slot = np.flatnonzero(slots)
        low, high = np.searchsorted(slot, at), np.searchsorted(slot, at + length)
        pairs = list(zip(items.values[own][slot].tolist(), read.values[other][slot].tolist()))
        return {int(first + i): frozenset(pairs[a:b]) for i, a, b in zip(at.tolist(), low.tolist(), high.tolist())}


def most_alike(places: dict[int, Place], reach: int) -> int:
    """The most windows whose slots are filled alike: equal slots of the item by equal words of the text.

    Each place where the item may lie is tried with its own fillings; windows
    missing there are taken from the nearest places that agree with them, no
    further than ``reach`` away.
    """
    starts, best = sorted(places), 0
    low = high = 0
    for start in starts:
        while starts[low] < start - reach:
            low += 1
        while high < len(starts) and starts[high] <= start + reach:
            high += 1
        near = starts[low:high]
        if len(set().union(*(places[x] for x in near))) <= best:
            continue
        fill: dict[int, int] = {}
        windows: set[int] = set()
        for other in sorted(near, key=lambda x: abs(x - start)):
            for window, pairs in places[other].items():
                if window not in windows and len(dict(pairs)) == len(pairs) and all(fill.get(x, y) == y for x, y in pairs):
                    fill.update(pairs)
                    windows.add(window)
        best = max(best, len(windows))
    return best


class Index:
    """Some benchmark items in every reading; those of few windows also word for word."""

    def __init__(self, item_ids: list[int], texts: list[bytes]):
        self.item_ids = item_ids
        self.readings = [Windows(items) for items in readings(texts)]
        plain = self.readings[0]
        self.readings.append(Windows(plain.items.literal(), plain.scarce))

    def search(self, texts: list[bytes]) -> list[list[tuple[int, int]]]:
        """For each text its items, with the number of windows they share in the reading that shares most."""
        found: list[dict[int, int]] = [{} for _ in texts]
        read_as = readings(texts)
        for windows, read in zip(self.readings, [*read_as, read_as[0].literal()]):
            for text, item, n in windows.search(read):
                found[text][item] = max(n, found[text].get(item, 0))
        return [[(self.item_ids[item], n) for item, n in items.items()] for items in found]


def index_benchmark(benchmark: DataFrame) -> list[Index]:
    """The benchmark (item_id, text) as search indexes of at most about :data:`ITEMS` items each."""
    items = benchmark.selectExpr("cast(item_id as long) item_id", "text").where("text is not null").distinct()
    n = -(-items.count() // ITEMS)
    blocks = (items.where(f"pmod(xxhash64(item_id, text), {n}) = {i}").collect() for i in range(n))
    return [Index([r.item_id for r in rows], [r.text.encode() for r in rows]) for rows in blocks if rows]


def leaked_items(text: Column | str, index: Index) -> Column:
    """The benchmark items in a text: an array of (item_id, n_windows), empty for a null text.

    A text has an item if windows over :data:`SHARED` words in all, or over all
    words of a shorter item, are in both with their slots filled alike.  Items
    that are mostly slots must have the same words and values.  So must items of
    fewer than :data:`SHORTEST` words, which also have to stand alone: between
    the ends of sentences, brackets, quotation marks or lines.
    """
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("n_windows", pa.int64())]))

    def search(texts: pa.Array) -> pa.Array:
        blocks = blocks_of(texts.cast(pa.binary()).fill_null(b"").to_pylist())
        return pa.array([[{"item_id": i, "n_windows": n} for i, n in x] for b in blocks for x in index.search(b)], kind)

    return F.arrow_udf(search, "array<struct<item_id: long, n_windows: long>>").asNondeterministic()(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id and n_windows (shared ones) of every benchmark item in every document."""
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, n_windows long")
    for i, index in enumerate(index_benchmark(benchmark)):
        leaks = docs.select(F.col("doc_id").cast("long").alias("doc_id"), leaked_items("text", index).alias("items"))
        leaks = leaks.selectExpr("doc_id", "inline(items)")
        found = found.unionByName(leaks) if i else leaks
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    for index in index_benchmark(benchmark):
        docs = docs.where(F.size(leaked_items("text", index)) == 0)
    return docs
