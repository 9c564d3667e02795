"""Benchmark decontamination with suffix arrays over the training texts.

Each task builds suffix arrays over blocks of whole documents and looks up every
suffix of every benchmark item by binary search, by its first ``window`` words.  What is
found in a row belongs to one match, which gives the longest verbatim match of each document
with each item and its place in both.  A document word is hit when it lies inside a match:
``window`` consecutive words of an item at least, or a shorter item as a whole.

The arrays are sparse and bounded: a suffix that begins with a word of no item can
match nothing and is left out, and the order is settled only as far as the longest
item reaches.  Items come from a table of stated size: they are sent to the tasks
in blocks of about ``BLOCK_BYTES`` of text, each block searched in its own pass of
the same job.  Documents are never shuffled.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from carepulse.llm.columns import set_aside
from carepulse.llm.text import ALPHANUMERIC, add_text_columns, find_words

BLOCK_BYTES = 4 << 20
MATCHES = 1 << 21
SHARD_BYTES = 6 << 20


class SuffixArray:
    """Suffixes of a sequence of word numbers in lexicographic order.

    Word 0 stands for a gap: nothing matches it, and what follows it doesn't count.
    Several words are packed into one 64-bit key, so that most comparisons take one
    step.
    """

    def __init__(self, words: np.ndarray, bits: int, longest: int) -> None:
        self.bits, self.each = bits, 64 // bits
        self.keys = np.append(pack(words, bits), np.uint64(0))
        found = np.flatnonzero(words)
        self.order = found[np.argsort(self.keys[found])]
        self._settle_ties(longest)

    def _settle_ties(self, longest: int) -> None:
        last = np.uint64((1 << self.bits) - 1)
        values = self.keys[self.order]
        at = np.arange(len(self.order))
        same = (values[1:] == values[:-1]) & (values[1:] & last > 0)
        depth = self.each
        group = np.cumsum(np.r_[False, ~same])[: len(at)]
        while same.any() and depth < longest:
            tied = np.r_[same, False] | np.r_[False, same]
            at, group = at[tied], group[tied]
            values = self.keys[np.minimum(self.order[at] + depth, len(self.keys) - 1)]
            new = np.lexsort((values, group))
            self.order[at], values = self.order[at][new], values[new]
            same = (group[1:] == group[:-1]) & (values[1:] == values[:-1]) & (values[1:] & last > 0)
            group = np.cumsum(np.r_[False, ~same])
            depth += self.each

    def search(self, wanted: np.ndarray, masks: np.ndarray, right: bool) -> np.ndarray:
        """Where each wanted run of words begins in the order, or ends if ``right``.

        ``wanted`` has the packed keys of each run; ``masks`` clears what lies beyond it.
        """
        low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(self.order))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            at = self.order[np.minimum(middle, len(self.order) - 1)]
            less, equal = np.zeros(len(wanted), bool), np.ones(len(wanted), bool)
            for c in range(wanted.shape[1]):
                key = self.keys[np.minimum(at + c * self.each, len(self.keys) - 1)] & masks[:, c]
                less |= equal & (key < wanted[:, c])
                equal &= key == wanted[:, c]
            up = open_ & (less | equal if right else less)
            low, high = np.where(up, middle + 1, low), np.where(open_ & ~up, middle, high)
        return low


def pack(words: np.ndarray, bits: int) -> np.ndarray:
    """For each position the next words in one key, all 0 from the first gap on."""
    each = 64 // bits
    ahead = np.r_[words, np.zeros(each, words.dtype)].astype(np.uint64)
    keys, alive = np.zeros(len(words), np.uint64), np.ones(len(words), bool)
    for j in range(each):
        word = ahead[j : j + len(words)]
        alive &= word > 0
        keys = keys << np.uint64(bits) | np.where(alive, word, np.uint64(0))
    return keys


class Windows:
    """The distinct windows of a block of benchmark items, ready to be searched."""

    def __init__(self, texts: list[str | None], size: int) -> None:
        words = find_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        self.vocabulary, number = np.unique(words.hash, return_inverse=True)
        self.bits = max(1, int(len(self.vocabulary)).bit_length())
        each = 64 // self.bits
        counts = np.bincount(words.row, minlength=len(texts))
        first = np.cumsum(counts) - counts
        length = np.minimum(counts, size)
        begins = np.concatenate([np.arange(f, f + n - k + 1) for f, n, k in zip(first, counts, length, strict=True) if n] or [np.zeros(0, int)])
        item = words.row[begins]
        padded = np.r_[number + 1, np.zeros(size, int)]
        runs = np.where(np.arange(size) < length[item][:, None], padded[begins[:, None] + np.arange(size)], 0)
        runs, which = np.unique(runs, axis=0, return_inverse=True)
        self.length = (runs > 0).sum(1)
        order = np.lexsort((begins, which))
        # the items that have a window, and where it begins in them
        self.items, self.places = item[order], (begins - first[item])[order]
        self.from_ = np.searchsorted(which[order], np.arange(len(runs) + 1))
        chunks = ceil(size / each)
        shifts = np.array([self.bits * (each - 1 - j) for j in range(each)], np.uint64)
        wide = np.pad(runs, ((0, 0), (0, chunks * each - size))).reshape(len(runs), chunks, each).astype(np.uint64)
        self.keys = np.bitwise_or.reduce(wide << shifts, axis=2) if len(runs) else np.zeros((0, chunks), np.uint64)
        full = np.uint64((1 << self.bits) - 1)
        self.masks = np.bitwise_or.reduce(np.where(wide > 0, full, np.uint64(0)) << shifts, axis=2) if len(runs) else self.keys

    def occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words per text; then, for each occurrence: text, first word within it, window."""
        words = find_words(texts, ALPHANUMERIC)
        counts = np.bincount(words.row, minlength=len(texts))
        none = np.zeros(0, np.int64)
        if not len(self.vocabulary) or not len(words.hash):
            return counts, none, none, none
        near = np.minimum(np.searchsorted(self.vocabulary, words.hash), len(self.vocabulary) - 1)
        sequence = np.zeros(len(words.hash) + len(texts), np.int32)  # a gap after each text
        place = np.arange(len(words.hash)) + words.row
        sequence[place] = np.where(self.vocabulary[near] == words.hash, near + 1, 0)
        array = SuffixArray(sequence, self.bits, int(self.length.max()))
        if not len(array.order):
            return counts, none, none, none
        low, high = (array.search(self.keys, self.masks, right) for right in (False, True))
        many = high - low
        window = np.repeat(np.arange(len(many)), many)
        at = array.order[np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)]
        begin = np.cumsum(counts + 1) - counts - 1
        text = np.searchsorted(begin, at, side="right") - 1
        return counts, text, at - begin[text], window


    def longest(self, text: np.ndarray, word: np.ndarray, window: np.ndarray) -> np.ndarray:
        """The longest match of each text with each item, from its occurrences sorted by text.

        Columns: text, item, first word in the text, first word in the item, length.  Windows
        that follow each other in both the text and the item are parts of one match.
        """
        found = [np.zeros((0, 5), np.int64)]
        many = np.diff(self.from_)[window]
        total, at = np.r_[0, np.cumsum(many)], 0
        ends = np.r_[np.flatnonzero(np.diff(text)) + 1, len(text)]
        while at < len(text):  # whole texts, about ``MATCHES`` places at a time
            stop = int(ends[max(np.searchsorted(ends, at, side="right"), np.searchsorted(total[ends], total[at] + MATCHES, side="right") - 1)])
            some = slice(at, stop)
            which = np.repeat(np.arange(at, stop), many[some])
            pair = np.arange(len(which)) - np.repeat(total[some] - total[at], many[some]) + self.from_[window[which]]
            own, item, place, first = text[which], self.items[pair], self.places[pair], word[which]
            order = np.lexsort((first, first - place, item, own))
            own, item, place, first = own[order], item[order], place[order], first[order]
            begins = np.r_[True, (np.diff(own) != 0) | (np.diff(item) != 0) | (np.diff(first) != 1) | (np.diff(place) != 1)]
            begins = np.flatnonzero(begins[: len(own)])
            length = np.diff(np.r_[begins, len(own)]) - 1 + self.length[window[which[order[begins]]]]
            runs = np.stack([own[begins], item[begins], first[begins], place[begins], length], 1)
            runs = runs[np.lexsort((runs[:, 3], runs[:, 2], -runs[:, 4], runs[:, 1], runs[:, 0]))]
            found.append(runs[np.r_[True, (np.diff(runs[:, :2], axis=0) != 0).any(1)][: len(runs)]])
            at = stop
        return np.concatenate(found)


def _lists(row: np.ndarray, values: np.ndarray, n: int, kind: pa.DataType) -> pa.Array:
    """Values sorted by row as one list for each of ``n`` rows."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(n + 1)), pa.int32()), pa.array(values, kind))


MATCH = StructType([StructField("item_id", StringType()), *[StructField(c, IntegerType()) for c in ("word", "item_word", "length")]])


def _search(docs: DataFrame, items: list[tuple[str | None, str | None]], size: int, block: int) -> DataFrame:
    """Adds the word count, the hit words and the longest match with each item, for one block of items."""
    names = np.array([i for i, _ in items], dtype=object)
    windows = Windows([text for _, text in items], size)

    def compute(texts: pa.Array) -> list:
        counts, text, first, window = windows.occurrences(texts)
        length = windows.length[window]
        word = np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())
        hits = np.unique(np.repeat(text, length) << 32 | word)
        order = np.argsort(text, kind="stable")
        own, item, word, place, size = windows.longest(text[order], first[order], window[order]).T
        columns = [pa.array(names[item], pa.string()), *(pa.array(x.astype(np.int32)) for x in (word, place, size))]
        matches = pa.StructArray.from_arrays(columns, [f.name for f in MATCH])
        begins = pa.array(np.searchsorted(own, np.arange(len(texts) + 1)), pa.int32())
        return [counts, _lists(hits >> 32, hits & 0xFFFFFFFF, len(texts), pa.int32()), pa.ListArray.from_arrays(begins, matches)]

    found = StructType([StructField("_n", LongType()), StructField(f"_hits{block}", ArrayType(IntegerType())), StructField(f"_matches{block}", ArrayType(MATCH))])
    return add_text_columns(docs, list(found), compute, max_bytes=SHARD_BYTES)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Adds to each document what it shares with the benchmark.

    ``n_words``; ``hit_words``, the places of the words inside windows, counted from
    0; ``matches``, the longest run of words shared with each item that has an occurring
    window: ``item_id``, ``word`` and ``item_word``, where it begins in the document and in the
    item, and ``length``; ``item_ids``, these items as text in ascending order;
    ``contaminated``, whether any word is hit.  Null or wordless texts share nothing.
    Items without an id hit words but aren't listed.
    """
    sized = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    total = sized.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, ceil(total / BLOCK_BYTES))
    out = docs
    for block in range(count):
        part = sized.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block)
        out = _search(out, [(r.item_id, r.text) for r in part.toLocalIterator()], window, block)
    hits, matches = (F.flatten(F.array(*[f"_{what}{b}" for b in range(count)])) for what in ("hits", "matches"))
    hits, items = F.array_sort(F.array_distinct(hits)), F.array_sort(F.array_distinct(F.array_compact(F.transform(matches, lambda m: m["item_id"]))))
    out = out.withColumns({"n_words": F.col("_n"), "hit_words": hits, "matches": matches, "item_ids": items, "contaminated": F.size(hits) > 0})
    return out.drop("_n", *[f"_{what}{b}" for what in ("hits", "matches") for b in range(count)])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Removes the documents that hold a window of the benchmark; the rest keep their columns."""
    packed, unpacked = set_aside(docs, "text")
    return unpacked(benchmark_hits(packed, benchmark, window).where("not contaminated"))
