"""Find benchmark text in training documents with an FM-index per shard of documents.

The phrases looked for are all windows of consecutive words of the benchmark items.  A shard's words are numbered by
the phrases' vocabulary; every other word, and every end of a text, is a break that no phrase spans.  The numbered words' suffix
order gives their Burrows-Wheeler transform, kept as a wavelet tree with counts.  All phrases are then searched
together, last word first; their places come from sampled suffix positions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.words import NOT_ALPHANUMERIC, Words, mixed, split_words, text_slices

#: Text bytes per shard, benchmark characters per pass, and the distance of sampled suffix positions.
SHARD_BYTES, PASS_CHARS, SAMPLE = 16 << 20, 32 << 20, 8


class BitRank:
    """Bits with the number of ones before any place."""

    def __init__(self, bits: np.ndarray):
        self.words = np.packbits(np.r_[bits, np.zeros(-len(bits) % 64 + 64, bool)], bitorder="little").view(np.uint64)
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words))].astype(np.int64)

    def __call__(self, at: np.ndarray) -> np.ndarray:
        word, rest = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << rest) - np.uint64(1)))

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)


class WaveletTree:
    """A sequence of small numbers that tells how often a number occurs before a place; one row of bits per binary digit."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for level in range(bits - 1, -1, -1):
            on = (symbols >> level & 1).astype(bool)
            self.levels.append((BitRank(on), int(len(on) - on.sum())))
            symbols = np.concatenate([symbols[~on], symbols[on]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Occurrences of each ``symbol`` before each ``at``."""
        begin = np.zeros_like(at)
        for k, (ones, zeros) in enumerate(self.levels):
            on = (symbol >> (len(self.levels) - 1 - k) & 1).astype(bool)
            a, b = ones(begin), ones(at)
            begin, at = np.where(on, zeros + a, begin - a), np.where(on, zeros + b, at - b)
        return at - begin

    def access(self, at: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(at)
        for ones, zeros in self.levels:
            on, before = ones.get(at), ones(at)
            symbol = symbol << 1 | on
            at = np.where(on == 1, zeros + before, at - before)
        return symbol


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Places of ``symbols`` sorted by what follows.  Zeros are breaks: each differs from all others and ends the comparison.

    The last symbol must be a break.  Known orders of doubling length are joined; only places still tied are sorted again.
    """
    n = len(symbols)
    breaks = symbols == 0
    start = np.where(breaks, np.cumsum(breaks) - 1, symbols + int(breaks.sum()))
    order = np.argsort(start, kind="stable")
    rank, tied, step = np.empty(n, np.int64), np.arange(n), 0
    key = start[order]
    while True:
        fresh = np.r_[True, key[1:] != key[:-1]]
        group = np.flatnonzero(fresh)
        rank[order[tied]] = tied[group][np.cumsum(fresh) - 1]
        alone = fresh & np.r_[fresh[1:], True]
        tied = tied[~alone]
        if not len(tied):
            return order
        step = max(1, 2 * step)
        places = order[tied]
        key = rank[places] * n + rank[places + step]
        resort = np.argsort(key, kind="stable")
        order[tied], key = places[resort], key[resort]


class PhraseIndex:
    """An FM-index over numbered words; 0 is a break."""

    def __init__(self, symbols: np.ndarray, top: int):
        order = suffix_order(symbols)
        self.tree = WaveletTree(symbols[order - 1], max(1, top.bit_length()))
        self.smaller = np.r_[0, np.cumsum(np.bincount(symbols, minlength=top + 1))]
        sampled = (order % SAMPLE == 0) | (symbols[order - 1] == 0)
        self.sampled, self.places = BitRank(sampled), order[sampled]

    def search(self, count: int, columns: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the suffix order that begin with each of ``count`` phrases, given by their last words, those before, and so on; 0 is none."""
        low = np.zeros(count, np.int64)
        high = np.full(count, self.smaller[-1])
        for column in columns:
            live = (column > 0) & (low < high)
            symbol = column[live]
            low[live] = self.smaller[symbol] + self.tree.rank(symbol, low[live])
            high[live] = self.smaller[symbol] + self.tree.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Places in the text of entries of the suffix order: step back through the text to a sampled one."""
        out, steps, left = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        rows = rows.copy()
        while len(left):
            known = self.sampled.get(rows) == 1
            out[left[known]] = self.places[self.sampled(rows[known])] + steps
            left, rows = left[~known], rows[~known]
            symbol = self.tree.access(rows)
            rows, steps = self.smaller[symbol] + self.tree.rank(symbol, rows), steps + 1
        return out


class Phrases:
    """All distinct windows of the items' words, as flat arrays; and which items hold each.

    ``words`` numbers the items' words by ``vocabulary``, one after the other.  Phrase ``k`` has ``widths[k]`` of them from ``starts[k]``; its items are
    those from ``first[k]`` to ``first[k + 1]`` in ``holders``, as places in ``names``.
    """

    def __init__(self, ids: list, texts: list, window: int):
        column, hashes, sizes = pa.array(texts, pa.string()), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for a, b in text_slices(column):
            words = split_words(column.slice(a, b - a), NOT_ALPHANUMERIC)
            hashes.append(words.hashes)
            sizes.append(np.diff(words.first))
        hashes, sizes, self.window = np.concatenate(hashes), np.concatenate(sizes), window
        self.vocabulary, numbers = np.unique(hashes, return_inverse=True)
        self.words = numbers.astype(np.int32) + np.int32(1)
        self.names = ["" if i is None else str(i) for i in ids]
        named = np.array([i is not None for i in ids], bool)
        widths, counts = np.minimum(sizes, window), np.where(sizes > 0, np.maximum(sizes - window, 0) + 1, 0)
        item = np.repeat(np.arange(len(sizes)), counts)
        self.widths = widths[item]
        self.starts = (np.cumsum(sizes) - sizes)[item] + np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)
        # Equal windows have equal digests; neighbours in the order of digests are compared in full.
        digest = np.zeros(len(item), np.uint64)
        for column in self.columns():
            digest = mixed(digest + column.astype(np.uint64))
        order = np.argsort(digest, kind="stable")
        differs = digest[order][1:] != digest[order][:-1]
        for column in self.columns():
            differs |= column[order][1:] != column[order][:-1]
        fresh = np.r_[np.ones(min(1, len(order)), bool), differs]
        pairs = np.unique(np.stack([np.cumsum(fresh) - 1, item[order]], axis=1)[named[item[order]]], axis=0)
        self.starts, self.widths = self.starts[order][fresh], self.widths[order][fresh]
        self.first, self.holders = np.searchsorted(pairs[:, 0], np.arange(len(self.starts) + 1)), pairs[:, 1]

    def columns(self) -> Iterator[np.ndarray]:
        """The phrases' last words, then those before, and so on; 0 where a phrase has no more."""
        for back in range(1, self.window + 1):
            yield np.where(self.widths >= back, self.words[np.maximum(self.starts + self.widths - back, 0)], 0)

    def items(self, phrases: np.ndarray) -> set[str]:
        """The items that hold any of the phrases."""
        return {self.names[k] for p in phrases for k in self.holders[self.first[p]:self.first[p + 1]]}


def found_in(shard: list[Words], phrases: Phrases, earlier: list | None = None) -> list[tuple[int, int, list, list]]:
    """For each text of a shard: its words, those inside phrases, merged byte spans of these, and the items found, sorted.

    ``earlier`` has spans and items of each text from passes with other phrases, which are merged in.
    """
    first, at = [np.zeros(1, np.int64)], 0
    for words in shard:
        first.append(words.first[1:] + at)
        at += len(words.hashes)
    first = np.concatenate(first)
    total, n = at, len(first) - 1
    items: list[set] = [set() for _ in range(n)]
    change = np.zeros(total + 1, np.int64)
    if total and len(phrases.starts):
        hashes = np.concatenate([w.hashes for w in shard])
        known = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
        numbered = np.where(phrases.vocabulary[known] == hashes, known + 1, 0)
        # A break before each text; runs of known words shorter than all phrases become breaks too.
        symbols = np.insert(numbered, first[:-1], 0)
        places = np.insert(np.arange(total), first[:-1], -1)
        ends = np.flatnonzero(np.r_[symbols == 0, True])
        runs = np.diff(np.r_[-1, ends]) - 1
        keep = np.repeat(runs >= phrases.widths.min(), runs + 1)[:len(symbols)]
        symbols, places = np.r_[0, symbols[keep], 0], np.r_[-1, places[keep], -1]
        if symbols.any():
            index = PhraseIndex(symbols, len(phrases.vocabulary))
            low, high = index.search(len(phrases.starts), phrases.columns())
            counts = high - low
            which = np.repeat(np.arange(len(counts)), counts)
            offset = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
            begin = places[index.locate(low[which] + offset)]
            np.add.at(change, begin, 1)
            np.add.at(change, begin + phrases.widths[which], -1)
            owner = np.searchsorted(first, begin, side="right") - 1
            pairs = np.unique(np.stack([owner, which], axis=1), axis=0)
            for own in np.split(pairs, np.flatnonzero(np.diff(pairs[:, 0])) + 1) if len(pairs) else []:
                items[own[0, 0]] |= phrases.items(own[:, 1])
    hit = np.cumsum(change[:-1]) > 0
    out, doc, at = [], 0, 0
    for words in shard:
        for k in range(len(words.first) - 1):
            a, b = first[doc], first[doc + 1]
            spans = []
            if earlier:
                begins = words.starts[words.first[k]:words.first[k + 1]] - words.offsets[k]
                for span in earlier[doc][0]:
                    i, j = np.searchsorted(begins, (span["start"], span["stop"]))
                    hit[a + i:a + j] = True
                items[doc].update(earlier[doc][1])
            if hit[a:b].any():
                edges = np.flatnonzero(np.diff(np.r_[False, hit[a:b], False]))
                spans = [{"start": int(words.starts[a - at + i] - words.offsets[k]),
                          "stop": int(words.stops[a - at + j - 1] - words.offsets[k])} for i, j in edges.reshape(-1, 2)]
            out.append((int(b - a), int(hit[a:b].sum()), spans, sorted(items[doc])))
            doc += 1
        at += len(words.hashes)
    return out


_FOUND = {"n_words": "long", "n_hit": "long", "spans": "array<struct<start:long,stop:long>>", "items": "array<string>"}
_TYPES = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])),
          pa.list_(pa.string())]


def _searched(benchmark, keep: list[str], again: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = benchmark.value
        rows, shard, earlier, held = [], [], [], 0

        def done():
            found = list(zip(*found_in(shard, phrases, earlier), strict=True))
            table = pa.Table.from_batches(rows)
            for name, values, kind in zip(_FOUND, found, _TYPES, strict=True):
                table = table.append_column(name, pa.array(values, kind))
            return table.combine_chunks().to_batches()

        for batch in batches:
            for a, b in text_slices(batch.column("text")):
                part = batch.slice(a, b - a)
                rows.append(part.select(keep))
                shard.append(split_words(part.column("text"), NOT_ALPHANUMERIC))
                if again:
                    earlier += zip(part.column("spans").to_pylist(), part.column("items").to_pylist(), strict=True)
                held += int(shard[-1].offsets[-1])
                if held >= SHARD_BYTES:
                    yield from done()
                    rows, shard, earlier, held = [], [], [], 0
        if rows:
            yield from done()
    return run


def find_phrases(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, window: int = 13,
                 pass_chars: int = PASS_CHARS) -> DataFrame:
    """Columns ``keep`` (all, by default) of every row of ``docs``, with what its ``text`` shares with ``benchmark``.

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z lower-cased.  A phrase is ``window`` consecutive words of an
    item's ``text``, or all words of a shorter item.  Added, in place of columns of these names: ``n_words``; ``n_hit``, the words
    inside any occurrence of a phrase; ``spans``, these words' byte ranges in the UTF-8 text, merged; ``items``, the ``item_id`` of
    items with phrases found, as strings in order.  Null and empty texts have no words.  Items without id mark words but aren't listed.

    A benchmark goes to the executors whole if it has at most ``pass_chars`` characters, else in blocks of about that size, one pass
    over the documents each.  A block's phrases are numbered once, and tasks share the arrays.
    """
    spark = docs.sparkSession
    keep = [c for c in keep or docs.columns if c not in _FOUND]
    size = benchmark.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes = 1 + size // pass_chars
    block = F.pmod(F.xxhash64("text"), F.lit(passes))
    for k in range(passes):
        rows = benchmark.filter(F.col("text").isNotNull() & (block == k)).select("item_id", "text").collect()
        phrases = spark.sparkContext.broadcast(Phrases([r[0] for r in rows], [r[1] for r in rows], window))
        carried = list(dict.fromkeys([*keep, "text", *(_FOUND if k else ())]))
        out = keep if k == passes - 1 else list(dict.fromkeys([*keep, "text"]))
        types = {f.name: f.dataType.simpleString() for f in docs.schema}
        schema = ", ".join([*(f"`{c}` {types[c]}" for c in out), *(f"{c} {t}" for c, t in _FOUND.items())])
        docs = docs.select(*carried).mapInArrow(_searched(phrases, out, k > 0), schema)
    return docs


def with_verdict(found: DataFrame) -> DataFrame:
    """Add ``contaminated``: some words of the text are benchmark text, and these are at least a twentieth of it."""
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
