"""A hierarchical Pitman-Yor language model over word pairs, words and their letters.

Every word has a restaurant for what follows it, whose customers are the words seen there.
A new table takes its word from one restaurant for all words, whose own new tables take
theirs from the letters' restaurants: one for every context of up to ``CONTEXT`` preceding
bytes, each with the restaurant of the next shorter context as its parent.  So usual word
orders and frequent words are known as such, and rare words are told apart by their
spelling.  Words that the corpus doesn't have count as one outcome, which gets what the
known words and the end of a text leave: after every word, together they sum to one.

Seating is sampled by Gibbs sweeps.  A sweep reseats the letters given the words' tables,
the words given the letters, then the word pairs given the words.  Customers of one dish
arrive in batches that grow with the number seated, which keeps the cost of a common word
small.  Predictions are averaged over samples.

Counts, seating and scoring are distributed and cover the whole corpus.  The driver holds
the letters' restaurants, whose number is bounded by the alphabets.  Words and word pairs
are dealt to buckets of a bounded size by their hashes, and a bucket is one row of arrays:
pairs far outnumber all else, and so are never rows of their own.  In a sweep each bucket of
pairs asks the buckets of words for what it needs of its words, seats its customers and
tells them of the new tables.  Texts are scored in slices.  A slice asks for each of its
words and word pairs once, whatever the number of its documents that have it, and gets the
answers back, so that it makes one row for each document.  Texts are scored in ``SHARES``,
one after the other, as their questions take much room.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.storage import setting, stored
from carepulse.llm.text import SPACED, blocks, find_words, mix64, utf8

CONTEXT = 3
SWEEPS, KEPT = 4, 2
SLICE_BYTES = 5 << 20
COUNTED_BYTES = 8 << 20  # slices whose words are counted
BUCKET_TOKENS = 600_000  # on average; word pairs are dealt to buckets by hash
WORD_BUCKET_BYTES = 24 * BUCKET_TOKENS  # of text for each bucket of words, which are fewer than pairs
SPELLED_WORDS = 1 << 15  # words whose letters a task handles at a time
SHARES = 5  # of the texts are scored in turn; shuffle files of one are deleted before the next
CONCENTRATION, LETTER_DISCOUNT = 1.0, 0.5
_END = np.uint64(0x9E3779B97F4A7C15)  # the border of a text, as a word without letters
_SPACE = np.uint32(32)
_ROW_BITS = 16  # a slice has no more documents

# What a packed row tells of, and its arrays.
_WORDS = 0  # words, counts, sizes, letters; customers and followers by single pairs, then by all; chances
_ONCE = 1  # pairs that occur once: contexts, words
_REPEATED = 2  # other pairs: their distinct words, places of contexts and words there, counts
_LONE, _OPENED = 3, 4  # tables of single and of repeated pairs: words, customers, followers
_ASKED, _TOLD = 5, 6  # words; their chances and followers
_SEATED = 7  # repeated pairs: contexts, words, customers beyond the discount
_KNOWN = 8  # words, counts, chances, what each leaves
_PAIRS = 9  # sorted keys of all pairs, customers beyond the discount
_SOUGHT, _FOUND = 10, 11  # keys of a slice's pairs; customers beyond the discount
_SLICE = 12  # words, tokens, documents
_PACKED = "bucket int, kind int, source long, totals array<double>, parts array<binary>"


def seat(rng: np.random.Generator, customers: np.ndarray, strength: np.ndarray, discount: float) -> np.ndarray:
    """Samples how many tables serve each dish.

    ``strength`` is the weight of a new table with the dish: concentration and tables so
    far, times the parent's probability.
    """
    tables = (customers > 0).astype(np.int64)
    seated, open_ = tables.copy(), np.flatnonzero(customers > 1)
    while len(open_):
        step = np.minimum(customers[open_] - seated[open_], np.maximum(1, seated[open_] // 4))
        new = strength[open_] / (strength[open_] + seated[open_] - discount * tables[open_])
        tables[open_] += rng.binomial(step, np.clip(new, 0, 1))
        seated[open_] += step
        open_ = open_[seated[open_] < customers[open_]]
    return tables


@dataclass
class Letters:
    """The letters' restaurants: probabilities of what follows each context.

    A key holds up to ``CONTEXT`` preceding bytes and the following one, which is a
    space at the end of a word.
    """

    keys: list[np.ndarray] = field(default_factory=list)
    chances: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    new: list[np.ndarray] = field(default_factory=list)  # what each context leaves to its parent
    tables: list[np.ndarray] = field(default_factory=list)

    def chance(self, keys: np.ndarray, level: int = CONTEXT) -> np.ndarray:
        """The probability of each key's last byte after the others."""
        if level < 0 or level >= len(self.keys):
            return np.full(len(keys), 1 / 256) if level < 0 else self.chance(keys, level - 1)
        own = keys & np.uint32((1 << 8 * (level + 1)) - 1) if level < 3 else keys
        at = np.minimum(np.searchsorted(self.keys[level], own), len(self.keys[level]) - 1)
        known = self.keys[level][at] == own
        out = self.chances[level][at]
        if not known.all():
            context = own[~known] >> np.uint32(8)
            where = np.minimum(np.searchsorted(self.contexts[level], context), len(self.contexts[level]) - 1)
            left = np.where(self.contexts[level][where] == context, self.new[level][where], 1.0)
            out[~known] = left * self.chance(keys[~known], level - 1)
        return out

    def sweep(self, rng: np.random.Generator, keys: np.ndarray, customers: np.ndarray) -> Letters:
        """Reseats all letters, from the longest contexts to the shortest."""
        levels = []
        for level in range(CONTEXT, -1, -1):
            context, at = np.unique(keys >> np.uint32(8), return_inverse=True)
            before = np.bincount(at, self.tables[level]) if self.tables and len(self.tables[level]) == len(keys) else np.bincount(at)
            tables = seat(rng, customers, (CONCENTRATION + LETTER_DISCOUNT * before[at]) * self.chance(keys, level - 1), LETTER_DISCOUNT)
            levels.append((keys, customers, tables, context, at))
            if level:
                keys, parent = np.unique(keys & np.uint32((1 << 8 * level) - 1), return_inverse=True)
                customers = np.bincount(parent, tables).astype(np.int64)
        out = Letters()
        for level, (own, n, tables, context, at) in enumerate(reversed(levels)):
            total = CONCENTRATION + np.bincount(at, n)
            left = (CONCENTRATION + LETTER_DISCOUNT * np.bincount(at, tables)) / total
            out.chances.append((n - LETTER_DISCOUNT * tables) / total[at] + left[at] * out.chance(own, level - 1))
            out.keys.append(own)
            out.contexts.append(context)
            out.new.append(left)
            out.tables.append(tables)
        return out


def spelling_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letter keys of words given as byte spans, and how many each word has."""
    size = end - start + 1
    first = np.cumsum(size) - size
    letters = np.full(int(size.sum()), 32, np.uint32)
    inside = np.ones(len(letters), bool)
    inside[first + size - 1] = False
    letters[inside] = data[np.arange(inside.sum()) - np.repeat(np.cumsum(size - 1) - size + 1 - start, size - 1)]
    place = np.arange(len(letters)) - np.repeat(first, size)
    keys = letters.copy()
    for back in range(1, CONTEXT + 1):
        before = np.full(len(letters), _SPACE)
        before[back:] = letters[:-back]
        keys |= np.where(place >= back, before, _SPACE) << np.uint32(8 * back)
    return keys, size


@dataclass
class State:
    """One sample of the seating, as far as predictions need it."""

    letters: Letters
    tables: float
    seed: int


@dataclass
class Model:
    """Totals of the corpus and the kept samples."""

    tokens: int
    words: int
    discount: float
    pair_discount: float
    buckets: int  # of word pairs
    word_buckets: int
    customers: int = 0  # of the restaurant for all words
    states: list[State] = field(default_factory=list)
    unseen: float = 1.0  # the probability of a word that the corpus doesn't have

    def spelled(self, state: State, keys: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The weight of a new table for each word."""
        logs = np.add.reduceat(np.log(state.letters.chance(keys)), np.cumsum(size) - size) if len(size) else np.zeros(0)
        return (CONCENTRATION + self.discount * state.tables) * np.exp(logs)


def _lower(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def _slices(batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of documents.  Who reads them handles each in a call of its own, whose arrays go with it."""
    for whole in batches:
        yield from blocks(whole, "text", max_bytes, 1 << 16)


class Row(NamedTuple):
    """A packed row: the bucket it is for, what it tells of, the bucket or slice it is from, and arrays as bytes."""

    bucket: int
    kind: int
    source: int
    parts: list[np.ndarray]


def _pack(kind: int, source: int, buckets: np.ndarray | list[int], cuts: np.ndarray | list[int], *arrays: np.ndarray, totals: tuple = ()) -> pa.RecordBatch:
    """A row for each bucket, with the part of each array between two cuts."""
    n = len(buckets)
    parts = [[x[a:b].tobytes() for x in arrays] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    columns = {
        "bucket": pa.array(buckets, pa.int32()),
        "kind": pa.array([kind] * n, pa.int32()),
        "source": pa.array([source] * n, pa.int64()),
        "totals": pa.array([[float(x) for x in totals]] * n, pa.list_(pa.float64())),
        "parts": pa.array(parts, pa.list_(pa.binary())),
    }
    return pa.RecordBatch.from_pydict(columns)


def _whole(kind: int, source: int, bucket: int, *arrays: np.ndarray, totals: tuple = ()) -> pa.RecordBatch:
    """One row with whole arrays, which may differ in length."""
    return _pack(kind, source, [bucket], [0, max(map(len, arrays))], *arrays, totals=totals)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
    for batch in batches:
        heads = zip(*(batch.column(c).to_pylist() for c in ("bucket", "kind", "source")), strict=True)
        for head, parts in zip(heads, batch.column("parts"), strict=True):
            yield Row(*head, [np.frombuffer(x.as_buffer(), np.uint8) if len(x.as_buffer()) else np.zeros(0, np.uint8) for x in parts.values])


def _by_kind(batches: Iterator[pa.RecordBatch]) -> dict[int, list[Row]]:
    """The rows of a bucket, in the order of their sources."""
    found: dict[int, list[Row]] = {}
    for row in _unpack(batches):
        found.setdefault(row.kind, []).append(row)
    return {kind: sorted(rows, key=lambda row: row.source) for kind, rows in found.items()}


def _joined(rows: list[Row], *types: type) -> list[np.ndarray]:
    """Each array of the rows, one row after the other."""
    return [np.concatenate([np.zeros(0, t), *[row.parts[i].view(t) for row in rows]]) for i, t in enumerate(types)]


def _sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts the keys, and where each distinct one begins and the last ends."""
    order = np.argsort(keys)
    return order, _firsts(keys[order])


def _firsts(keys: np.ndarray) -> np.ndarray:
    """Where each distinct one of sorted keys begins and the last ends."""
    return np.r_[np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)]), len(keys)]


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted key among sorted ones, or their number if it isn't there."""
    order = np.argsort(wanted)
    at = np.empty(len(wanted), np.int64)
    at[order] = np.searchsorted(keys, wanted[order])
    at[np.r_[keys, np.uint64(0)][at] != wanted] = len(keys)
    return at


def _deal(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that deals keys to buckets, the buckets, and where each one's keys begin and the last end.

    Larger keys go to later buckets, so sorted keys stay in their order.
    """
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.uint16 if buckets <= 1 << 16 else np.uint32)
    order = np.argsort(bucket, kind="stable")
    first = _firsts(bucket[order])
    return order, bucket[order[first[:-1]]], first


def _pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix64(mix64(before) + words)


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of a slice, and its sorted tokens.

    A token is a word or the end of a text.  It holds the places of the word before it and
    of its own among the distinct ones, and its document, which ``_pairs`` takes apart.
    """
    hashes, rows, *_ = find_words(batch.column("text"), SPACED)
    n, count = batch.num_rows, len(hashes)
    hashes = np.r_[hashes, np.full(n, _END)]
    order, first = _sorted(hashes)
    at = np.empty(len(hashes), np.uint64)
    at[order] = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    new, border = np.diff(rows, prepend=-1) != 0, at[-1:]
    before = np.r_[border, at[:count], np.full(n, border)][: count + n]
    before[:count][new] = border
    before[count:] = border
    ends = np.flatnonzero(np.r_[new[1:], True][:count])
    before[count + rows[ends]] = at[ends]
    places, documents = _bits(n)
    tokens = (before << places | at) << documents | np.r_[rows, np.arange(n)].astype(np.uint64)
    return hashes[order[first[:-1]]], np.sort(tokens)


def _bits(documents: int) -> tuple[np.uint64, np.uint64]:
    """The bits of a word's place and of the document in a token.  Only a slice of one document can have more words."""
    return (np.uint64(32), np.uint64(0)) if documents == 1 else (np.uint64(24), np.uint64(_ROW_BITS))


def _pairs(tokens: np.ndarray, documents: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct word pairs of sorted tokens: places of both words, and where each pair begins and the last ends."""
    places, shift = _bits(documents)
    pairs = tokens >> shift
    first = _firsts(pairs)
    pairs = pairs[first[:-1]]
    return (pairs >> places).astype(np.int64), (pairs & ((np.uint64(1) << places) - np.uint64(1))).astype(np.int64), first


def _planes(tokens: np.ndarray) -> np.ndarray:
    """The first bytes of all tokens, then the second ones and so on: those of sorted tokens shrink well when shuffled."""
    return tokens.view(np.uint8).reshape(-1, 8).T.ravel()


def _spellings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    size = end - start
    offsets = np.r_[0, np.cumsum(size)]
    letters = _lower(data[np.arange(offsets[-1]) - np.repeat(offsets[:-1] - start, size)])
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters)])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spelling and count of each word of a slice."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, _, start, end = find_words(batch.column("text"), SPACED)
        words = np.r_[hashes, np.full(batch.num_rows, _END)]
        order, first = _sorted(words)
        some = order[first[:-1]]
        # the ends of texts have no letters
        start, end = (np.r_[x, 0][np.minimum(some, len(x))] for x in (start, end))
        return pa.RecordBatch.from_arrays([pa.array(words[some].view(np.int64)), _spellings(utf8(batch.column("text"))[0], start, end), pa.array(np.diff(first))], ["word", "letters", "n"])

    yield from map(count, _slices(batches, COUNTED_BYTES))


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of binary values, and where each begins and ends."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data, offsets[:-1], offsets[1:]


def _with_parts(rows: DataFrame, first: int, n: int) -> DataFrame:
    """The rows with ``n`` of their arrays, as the others needn't be shuffled."""
    return rows.withColumn("parts", F.slice("parts", first + 1, n))


def _in_buckets(rows: DataFrame, buckets: int) -> DataFrame:
    return rows.repartitionById(buckets, F.col("bucket"))


def _word_counts(texts: DataFrame, buckets: int) -> DataFrame:
    """Buckets of all words with their counts and letters; totals are the tokens and the words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _count_words(batches):
            words, n = part.column("word").to_numpy().view(np.uint64), part.column("n").to_numpy()
            data, start, end = _bytes(part.column("letters"))
            _, some, cuts = _deal(words, buckets)
            for bucket, a, b in zip(some, cuts[:-1], cuts[1:], strict=True):
                yield _whole(_WORDS, 0, bucket, words[a:b], n[a:b], (end - start)[a:b], data[start[a] : end[b - 1]])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _by_kind(batches).values():
            words, n, size, letters = _joined(rows, np.uint64, np.int64, np.int64, np.uint8)
            order, first = _sorted(words)
            some, end = order[first[:-1]], np.cumsum(size)
            n = np.add.reduceat(n[order], first[:-1])
            letters = _bytes(_spellings(letters, (end - size)[some], end[some]))[0]
            yield _whole(_WORDS, 0, rows[0].bucket, words[some], n, size[some], letters, totals=(n.sum(), len(n)))

    return _in_buckets(texts.mapInArrow(count, _PACKED), buckets).mapInArrow(merge, _PACKED)


def _tables(kind: int, source: int, buckets: int, words: np.ndarray, customers: np.ndarray, followers: np.ndarray) -> pa.RecordBatch:
    """What tables of word pairs add to each word: customers among all words, tables in its own restaurant."""
    return _pack(kind, source, *_deal(words, buckets)[1:], words, customers.astype(np.float32), followers.astype(np.float32))


def _pair_counts(texts: DataFrame, buckets: int) -> DataFrame:
    """Buckets of all word pairs; totals are the pairs that occur once and twice."""

    def packed(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, tokens = _tokens(batch)
        before, at, first = _pairs(tokens, batch.num_rows)
        before, at = words[before], words[at]
        order, some, cuts = _deal(_pair_keys(before, at), buckets)
        return _pack(_ONCE, 0, some, cuts, before[order], at[order], np.diff(first)[order])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(packed, _slices(batches))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _by_kind(batches).values():
            bucket = rows[0].bucket
            before, word, n = _joined(rows, np.uint64, np.uint64, np.int64)
            order, first = _sorted(_pair_keys(before, word))
            some, n = order[first[:-1]], np.add.reduceat(n[order], first[:-1])
            before, word = before[some], word[some]
            once = np.flatnonzero(n == 1)
            once = once[np.argsort(before[once])]  # equal neighbours take little room in the table
            yield _whole(_ONCE, bucket, bucket, before[once], word[once], totals=(len(once), (n == 2).sum()))
            before, word, n = before[n > 1], word[n > 1], n[n > 1]
            words, at = np.unique(np.r_[before, word], return_inverse=True)
            yield _whole(_REPEATED, bucket, bucket, words, *np.split(at.astype(np.uint32), 2), n)

    return _in_buckets(texts.mapInArrow(count, _PACKED), buckets).mapInArrow(merge, _PACKED)


def _one_table_each(pairs: DataFrame, word_buckets: int) -> DataFrame:
    """What all word pairs add to their words if each has one table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _unpack(batches):
            if row.kind == _ONCE:
                kind, before, word = _LONE, *(x.view(np.uint64) for x in row.parts)
            else:
                kind, words = _OPENED, row.parts[0].view(np.uint64)
                before, word = (words[x.view(np.uint32)] for x in row.parts[1:3])
            seen, n = np.unique(word, return_counts=True)
            yield _tables(kind, row.bucket, word_buckets, seen, n, np.zeros(len(seen)))
            seen, n = np.unique(before, return_counts=True)
            yield _tables(kind, row.bucket, word_buckets, seen, np.zeros(len(seen)), n)

    return pairs.mapInArrow(count, _PACKED)


def _settle(rows: DataFrame, buckets: int) -> DataFrame:
    """Adds new tables up in the buckets of words; totals are the customers, and words with one and with two."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _by_kind(batches)
        for own in found.get(_WORDS, []):
            words, lone = own.parts[0].view(np.uint64), [x.view(float) for x in own.parts[4:6]]
            sums = []
            for kind in (_LONE, _OPENED):
                some, *tables = _joined(found.get(kind, []), np.uint64, np.float32, np.float32)
                at = np.searchsorted(words, some)
                sums.append([np.bincount(at, x, len(words)) for x in tables])
            lone = lone or sums[0]
            customers, followers = (a + b for a, b in zip(lone, sums[1], strict=True))
            totals = customers.sum(), (customers == 1).sum(), (customers == 2).sum()
            yield _whole(_WORDS, 0, own.bucket, *own.parts[:4], *lone, customers, followers, *own.parts[8:], totals=totals)

    return _in_buckets(rows, buckets).mapInArrow(add, _PACKED)


def _seated_words(model: Model, state: State, row: Row) -> Iterator[tuple[np.ndarray, ...]]:
    """Seats the customers of a bucket's words, some at a time: customers, tables, weights of a new table and letter keys."""
    customers, size, end = row.parts[6].view(float).astype(np.int64), row.parts[2].view(np.int64), np.cumsum(row.parts[2].view(np.int64))
    rng = np.random.default_rng([state.seed, row.bucket])
    for at in range(0, len(size), SPELLED_WORDS):
        some = slice(at, at + SPELLED_WORDS)
        keys, sizes = spelling_keys(row.parts[3], (end - size)[some], end[some])
        n = customers[some]
        if state.letters.keys:
            strength = model.spelled(state, keys, sizes)
            yield n, seat(rng, n, strength, model.discount), strength, keys, sizes
        else:
            yield n, np.ones(len(n), np.int64), np.zeros(len(n)), keys, sizes


def _totals(rows: DataFrame, n: int) -> list[int]:
    return [int(x or 0) for x in rows.agg(*[F.sum(F.get("totals", F.lit(i))) for i in range(n)]).first()]


def _discount(once: int, twice: int) -> float:
    return float(np.clip(once / max(1, once + 2 * twice), 0.1, 0.95))


def _word_chances(words: DataFrame, model: Model, states: list[State]) -> DataFrame:
    """Adds the probability of each word whatever precedes it, averaged over ``states``; totals are their sums."""

    def chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _unpack(batches):
            mean = np.zeros(len(row.parts[0]) // 8)
            for state in states:
                weights = [n - model.discount * tables + strength for n, tables, strength, *_ in _seated_words(model, state, row)]
                mean += np.concatenate(weights) / (CONCENTRATION + model.customers) / len(states)
            yield _whole(_WORDS, 0, row.bucket, *row.parts[:8], mean, totals=(mean.sum(),))

    return words.mapInArrow(chances, _PACKED)


def _seat_pairs(pairs: DataFrame, words: DataFrame, model: Model, seed: int, samples: int = 0) -> DataFrame:
    """Reseats repeated word pairs: the tables they open.

    With ``samples`` these are mean numbers of tables, and the seated pairs are returned too.
    """
    discount, word_buckets = model.pair_discount, model.word_buckets

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _unpack(batches):
            words = row.parts[0].view(np.uint64)
            yield _pack(_ASKED, row.bucket, *_deal(words, word_buckets)[1:], words)

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _by_kind(batches)
        for own in found.get(_WORDS, []):
            words, followers, chance = (x.view(t) for x, t in zip(own.parts, (np.uint64, float, float), strict=True))
            for row in found.get(_ASKED, []):
                at = np.searchsorted(words, row.parts[0].view(np.uint64))
                yield _whole(_TOLD, own.bucket, row.source, chance[at], followers[at])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _by_kind(batches)
        for own in found.get(_REPEATED, []):
            words, before, word, n = (x.view(t) for x, t in zip(own.parts, (np.uint64, np.uint32, np.uint32, np.int64), strict=True))
            chance, followers = _joined(found.get(_TOLD, []), float, float)
            rng, strength = np.random.default_rng([seed, own.bucket]), (CONCENTRATION + discount * followers[before]) * chance[word]
            tables = np.mean([seat(rng, n, strength, discount) for _ in range(max(1, samples))], 0)
            yield _tables(_OPENED, own.bucket, word_buckets, words, *(np.bincount(x, tables, len(words)) for x in (word, before)))
            if samples:
                yield _whole(_SEATED, own.bucket, own.bucket, words[before], words[word], (n - discount * tables).astype(np.float32))

    repeated = pairs.where(F.col("kind") == _REPEATED)
    words = words.withColumn("parts", F.array(*[F.get("parts", F.lit(i)) for i in (0, 7, 8)]))
    told = _in_buckets(words.unionByName(repeated.mapInArrow(ask, _PACKED)), word_buckets).mapInArrow(tell, _PACKED)
    return _in_buckets(told.unionByName(repeated), model.buckets).mapInArrow(run, _PACKED)


def _learn(texts: DataFrame, seed: int) -> tuple[Model, DataFrame, list[DataFrame]]:
    """The model of all ``texts``, the packed rows of its words, and the tables that hold those of its word pairs."""
    texts = texts.select("text")
    word_buckets = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // WORD_BUCKET_BYTES
    counted = stored(_word_counts(texts, word_buckets), "word-counts")
    tokens, n_words = _totals(counted, 2)
    buckets = 1 + tokens // BUCKET_TOKENS
    pairs = stored(_pair_counts(texts, buckets), "pair-counts")
    model = Model(tokens, n_words, 0.5, _discount(*_totals(pairs, 2)), buckets, word_buckets)
    opened = _one_table_each(pairs, word_buckets)

    rng, letters, tables, words = np.random.default_rng(seed), Letters(), float(n_words), counted
    for sweep in range(SWEEPS):
        words = stored(_settle(_with_parts(words, 0, 6).unionByName(opened), word_buckets), "seated-words", words)
        model.customers, *few = _totals(words, 3)
        model.discount = _discount(*few)
        state = State(letters, tables, seed + sweep)

        def letter_counts(batches: Iterator[pa.RecordBatch], state: State = state) -> Iterator[pa.RecordBatch]:
            for row in _unpack(batches):
                for _, opened, _, keys, size in _seated_words(model, state, row):
                    key, at = np.unique(keys, return_inverse=True)
                    n = np.bincount(at, np.repeat(opened, size)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.r_[key.astype(np.int64), -1]), pa.array(np.r_[n, opened.sum()])], ["key", "n"])

        found = words.mapInArrow(letter_counts, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).orderBy("key").toArrow()
        key, n = found["key"].to_numpy(), found["n"].to_numpy()
        if len(key):
            tables, letters = float(n[0]), letters.sweep(rng, key[1:].astype(np.uint32), n[1:])
        state = State(letters, tables, seed + SWEEPS + sweep)
        if sweep >= SWEEPS - KEPT:
            model.states.append(state)
        last = sweep == SWEEPS - 1
        words = stored(_word_chances(words, model, model.states if last else [state]), "word-chances", words)
        opened = _seat_pairs(pairs, words, model, seed + sweep, KEPT if last else 0)

    model.unseen = max(1e-12, 1 - (words.agg(F.sum(F.get("totals", F.lit(0)))).first()[0] or 0.0))
    seated = stored(opened, "seated-pairs")

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _unpack(batches):
            n, followers = row.parts[1].view(np.int64), row.parts[7].view(float)
            left = (CONCENTRATION + model.pair_discount * followers) / (CONCENTRATION + n)
            yield _whole(_KNOWN, 0, row.bucket, row.parts[0], row.parts[1], row.parts[8], left)

    settled = _settle(words.unionByName(seated.where(F.col("kind") == _OPENED)), word_buckets)
    words = stored(settled.mapInArrow(known, _PACKED), "known-words", words)
    return model, words, [pairs, seated]


def _all_pairs(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables).where(F.col("kind").isin(_ONCE, _SEATED))


def _own(row: Row, discount: float) -> np.ndarray:
    """The customers beyond the discount of each pair in a row."""
    return row.parts[2].view(np.float32) if row.kind == _SEATED else np.full(len(row.parts[0]) // 8, 1 - discount, np.float32)


def fit_model(texts: DataFrame, seed: int = 1) -> tuple[Model, DataFrame, DataFrame]:
    """Learns from all ``texts``: the model, its words and its word pairs.

    Words have ``word, n, chance, left``: ``left`` is what the word's restaurant leaves to
    the chances of all words.  Pairs have ``context, word, gain``: by how much, as log10,
    the word is likelier after ``context`` than ``left`` times its chance.
    """
    model, words, tables = _learn(texts, seed)
    discount = model.pair_discount

    def each_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _unpack(batches):
            yield pa.RecordBatch.from_arrays([pa.array(x.view(t)) for x, t in zip(row.parts, (np.int64, np.int64, float, float), strict=True)], ["word", "n", "chance", "left"])

    def each_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _unpack(batches):
            yield pa.RecordBatch.from_arrays([*(pa.array(x.view(np.int64)) for x in row.parts[:2]), pa.array(_own(row, discount))], ["context", "word", "own"])

    words = words.mapInArrow(each_word, "word long, n long, chance double, left double")
    every = _all_pairs(tables).mapInArrow(each_pair, "context long, word long, own float")
    every = every.join(words.select("word", "chance"), "word").join(words.select(F.col("word").alias("context"), "n", "left"), "context")
    share = F.col("own") / (CONCENTRATION + F.col("n")) / (F.col("left") * F.col("chance"))
    return model, words, every.select("context", "word", F.log10(1 + share).alias("gain"))


def score_texts(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Scores all texts by a model learnt from those that aren't ``held_out``.

    ``docs`` has ``doc_id``, ``text`` (null counts as empty) and ``held_out``.  Returns a
    row for each: ``doc_id, held_out, n_tokens`` (with the end), ``n_known`` (those that
    the training texts have), ``train_tokens``, ``base_score`` and ``score``: log10
    probabilities by smoothed word counts and by this model.  The perplexity of a text is
    ``10 ** (-score / n_tokens)``.
    """
    # packed rows are large, so few of them may wait in memory at a time
    with setting(docs.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", str(SLICE_BYTES)):
        return _score(docs, *_learn(docs.where("not held_out"), seed))


def _score(docs: DataFrame, model: Model, words: DataFrame, tables: list[DataFrame]) -> DataFrame:
    docs = docs.select("doc_id", "text", "held_out")
    id_name = docs.schema["doc_id"].dataType.simpleString()
    buckets, word_buckets = model.buckets, model.word_buckets
    discount, unseen, base = model.pair_discount, model.unseen, np.log10(model.tokens + model.words + 1)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _unpack(batches):
            keys = _pair_keys(*(x.view(np.uint64) for x in row.parts[:2]))
            own = _own(row, discount)
            if row.kind == _ONCE:  # all have the same
                keys = np.sort(keys)
            yield _whole(_PAIRS, row.bucket, row.bucket, keys, own)

    def questions(batch: pa.RecordBatch, own: int) -> Iterator[pa.RecordBatch]:
        words, tokens = _tokens(batch)
        _, some, cuts = _deal(words, word_buckets)
        yield _pack(_ASKED, own, some.astype(np.int32) + buckets, cuts, words)
        before, at, _ = _pairs(tokens, batch.num_rows)
        keys = _pair_keys(words[before], words[at])
        order, some, cuts = _deal(keys, buckets)
        yield _pack(_SOUGHT, own, some, cuts, keys[order])
        documents = pa.BufferOutputStream()
        with pa.ipc.new_stream(documents, (about := batch.select(["doc_id", "held_out"])).schema) as stream:
            stream.write_batch(about)
        yield _whole(_SLICE, own, int(mix64(np.array([own], np.uint64))[0]) % buckets, words, _planes(tokens), np.frombuffer(documents.getvalue(), np.uint8))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for i, batch in enumerate(_slices(batches)):
            yield from questions(batch, part + i)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What is known of the words and pairs that the slices ask for; unknown words leave all."""
        found = _by_kind(batches)
        for row in found.get(_SLICE, []):
            yield _whole(_SLICE, row.source, -1, *row.parts)
        for kind, reply in ((_ASKED, _TOLD), (_SOUGHT, _FOUND)):
            if not (asked := found.get(kind)):
                continue
            if kind == _ASKED:
                keys, n, chance, left = _joined(found.get(_KNOWN, []), np.uint64, np.int64, float, float)
                values = np.r_[n, 0], np.r_[chance, unseen], np.r_[left, 1.0]
            else:
                keys, own = _joined(found.get(_PAIRS, []), np.uint64, np.float32)
                order = np.argsort(keys)
                keys, values = keys[order], (np.r_[own[order], np.float32(0)],)
            at = _find(keys, _joined(asked, np.uint64)[0])
            ends = np.cumsum([len(row.parts[0]) // 8 for row in asked])
            for row, some in zip(asked, np.split(at, ends[:-1]), strict=True):
                yield _whole(reply, row.source, row.bucket, *(x[some] for x in values))

    sums = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}

    def score(rows: list[Row]) -> pa.RecordBatch:
        """The scores of a slice from all answers to it."""
        rows = sorted(rows, key=lambda row: row.bucket)
        n, chance, left = _joined([row for row in rows if row.kind == _TOLD], np.int64, float, float)
        (found,) = _joined([row for row in rows if row.kind == _FOUND], np.float32)
        words, tokens, about = next(row.parts for row in rows if row.kind == _SLICE)
        words, tokens, about = words.view(np.uint64), tokens.reshape(8, -1).T.copy().view(np.uint64).ravel(), pa.ipc.open_stream(pa.py_buffer(about)).read_all().combine_chunks()
        before, at, first = _pairs(tokens, len(about))
        own = np.empty(len(found))
        own[_deal(_pair_keys(words[before], words[at]), buckets)[0]] = found
        each = np.diff(first)
        document = (tokens & ((np.uint64(1) << _bits(len(about))[1]) - np.uint64(1))).astype(np.int64)
        add = lambda values: np.bincount(document, np.repeat(values, each), len(about))
        chances = np.log10(chance[at] * left[before] + own / (CONCENTRATION + n[before]))
        made = np.bincount(document), add((n > 0)[at]).astype(int), add((np.log10(n + 1.0) - base)[at]), add(chances)
        return pa.RecordBatch.from_arrays([*(pa.concat_arrays(about[c].chunks) for c in ("doc_id", "held_out")), *map(pa.array, made)], ["doc_id", "held_out", *sums])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_unpack(batches), lambda row: row.source):
            yield score(list(rows))

    # buckets of words come after those of pairs
    told = stored(_all_pairs(tables).mapInArrow(keyed, _PACKED), "pair-keys", *tables).unionByName(words.withColumn("bucket", F.col("bucket") + buckets))
    made = f"doc_id {id_name}, held_out boolean, " + ", ".join(f"{c} {t}" for c, t in sums.items())

    def scored(some: DataFrame) -> DataFrame:
        answers = _in_buckets(told.unionByName(some.mapInArrow(ask, _PACKED)), buckets + word_buckets).mapInArrow(answer, _PACKED)
        out = answers.repartition(buckets + word_buckets, "source").sortWithinPartitions("source").mapInArrow(add_up, made)
        return out.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")

    shares = min(SHARES, buckets)
    share = F.pmod(F.xxhash64("doc_id"), F.lit(shares))
    return reduce(DataFrame.unionByName, [stored(scored(docs.where(share == i)), "scored-texts") for i in range(shares)])
