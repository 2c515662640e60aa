"""Finding benchmark passages in documents by Wu-Manber multi-pattern search.

A benchmark item's windows of ``WINDOW`` consecutive words are the patterns
(an item with fewer words is one pattern).  Texts and patterns are read as
sequences of word hashes, and the search works on blocks of two words:

* the shift table says, for a block, how many words the search may move on
  because no pattern can end earlier;
* where the shift is 0 a pattern may end: the hash of the whole window
  selects a bucket of patterns;
* a pattern counts only if all its words are equal one by one.

Many positions of a slice of text advance side by side, each through its own
stretch of words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.arrays import LOWER, byte_class, joined, span_hashes, text_slices, word_spans
from costlens.llm.tables import stored

WINDOW = 10
#: Words that one search position walks through.
STRETCH = 64
TABLE_BITS = 20
#: Benchmark characters searched for in one pass over the documents; larger sets take several passes.
PASS_CHARS = 64_000_000

#: Letters, digits and every non-ASCII character.
IN_WORD = byte_class([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the texts and the number of words before each text."""
    lower = LOWER[data]
    starts, ends = word_spans(lower, offsets, IN_WORD)
    return span_hashes(lower, starts, ends), np.searchsorted(starts, offsets)


class Patterns:
    """Patterns of one length with their shift table."""

    def __init__(self, words: np.ndarray, at: np.ndarray, item: np.ndarray, length: int):
        self.words, self.length, self.block = words, length, min(2, length)
        codes = self._codes(words, at + length - 1)
        order = np.argsort(codes, kind="stable")
        self.codes, self.at, self.item = codes[order], at[order], item[order]
        self.shift = np.full(1 << TABLE_BITS, length - self.block + 1, np.int64)
        for end in range(self.block - 1, length):
            np.minimum.at(self.shift, self._blocks(words, at + end), length - 1 - end)

    def _blocks(self, words: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Shift-table entry of the block that ends at each position."""
        code = words[end] if self.block == 1 else joined(words[end - 1], words[end])
        return (code >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def _codes(self, words: np.ndarray, end: np.ndarray) -> np.ndarray:
        code = words[end - self.length + 1]
        for j in range(self.length - 2, -1, -1):
            code = joined(code, words[end - j])
        return code

    def search(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words of all occurrences within the texts, and the pattern's place in ``item``."""
        firsts, sizes = bounds[:-1] + self.length - 1, np.diff(bounds) - self.length + 1
        pieces = np.maximum(-(-sizes // STRETCH), 0)
        text = np.repeat(np.arange(len(sizes)), pieces)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at = firsts[text] + nth * STRETCH
        stop = np.minimum(at + STRETCH, bounds[text + 1])
        ends = []
        while len(at):
            move = self.shift[self._blocks(words, at)]
            ends.append(at[move == 0])
            at = at + np.maximum(move, 1)
            live = at < stop
            at, stop = at[live], stop[live]
        end = np.concatenate(ends) if ends else np.zeros(0, np.int64)
        codes = self._codes(words, end)
        lo, hi = np.searchsorted(self.codes, codes), np.searchsorted(self.codes, codes, "right")
        found, n = hi > lo, hi - lo
        end, lo, n = end[found], lo[found], n[found]
        which = np.repeat(lo, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        first = np.repeat(end, n) - self.length + 1
        same = np.ones(len(first), bool)
        for j in range(self.length):
            same &= words[first + j] == self.words[self.at[which] + j]
        return first[same], which[same]


def build_patterns(texts: pa.Array) -> list[Patterns]:
    """Patterns by length; ``item`` is the text's row in ``texts``."""
    parts, lengths = [], []
    for _, offsets, data in text_slices(texts):
        words, bounds = _words(data, offsets)
        parts.append(words)
        lengths.append(np.diff(bounds))
    words = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    sizes = np.concatenate(lengths) if lengths else np.zeros(0, np.int64)
    starts, out = np.cumsum(sizes) - sizes, []
    for length in range(1, WINDOW + 1):
        items = np.flatnonzero(sizes == length if length < WINDOW else sizes >= WINDOW)
        if len(items):
            n = sizes[items] - length + 1
            item = np.repeat(items, n)
            at = np.repeat(starts[items], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            out.append(Patterns(words, at, item, length))
    return out


def _searcher(names: list[str], texts: pa.Array, returned: list[str]):
    """mapInArrow function: adds the words hit and the items found to what earlier passes found.

    ``returned`` names the columns that come back.
    """
    def run(batches):
        patterns = build_patterns(texts)
        for batch in batches:
            n_words, hits, items = [], [], []
            before = [batch.column("_hits").to_pylist(), batch.column("_items").to_pylist()]
            for lo, offsets, data in text_slices(batch.column("text")):
                words, bounds = _words(data, offsets)
                hit = np.zeros(len(words) + 1, np.int64)
                doc, item = [], []
                for p in patterns:
                    first, which = p.search(words, bounds)
                    np.add.at(hit, first, 1)
                    np.add.at(hit, first + p.length, -1)
                    doc.append(np.searchsorted(bounds, first, "right") - 1)
                    item.append(p.item[which])
                covered = np.cumsum(hit)[:-1] > 0
                found: dict[int, set[str]] = {}
                if doc:
                    for d, i in np.unique(np.stack([np.concatenate(doc), np.concatenate(item)]), axis=1).T.tolist():
                        found.setdefault(d, set()).add(names[i])
                for d in range(len(offsets) - 1):
                    own = covered[bounds[d]:bounds[d + 1]]
                    where, old, known = (), before[0][lo + d], before[1][lo + d]
                    if old or d in found:
                        own = own.copy()
                        own[old or []] = True
                        where = np.flatnonzero(own)
                    n_words.append(len(own))
                    hits.append(where)
                    items.append(sorted(found.get(d, set()).union(known or ())))
            columns = {"_n_words": pa.array(n_words, pa.int64()), "_hits": pa.array(hits, pa.list_(pa.int32())),
                       "_items": pa.array(items, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays(
                [columns[n] if n in columns else batch.column(n) for n in returned], returned)
    return run


def find_passages(docs: DataFrame, benchmark: DataFrame, keep_text: bool = False) -> DataFrame:
    """Add ``_n_words``, ``_hits`` (places of the words hit) and ``_items`` (ids, as sorted text) to ``docs``.

    ``text`` is dropped unless ``keep_text``.

    The benchmark is read in parts of about ``PASS_CHARS`` characters, each
    held by every task of one pass; the result of a pass is stored before
    the next one, so memory stays the same for any number of items.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-size // PASS_CHARS) or 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found = docs.withColumns({"_n_words": F.lit(0).cast("bigint"), "_hits": F.lit(None).cast("array<int>"),
                              "_items": F.lit(None).cast("array<string>")})
    for p in range(passes):
        rows = (benchmark.filter(part == p).filter("item_id IS NOT NULL")
                .select(F.col("item_id").cast("string"), F.coalesce("text", F.lit(""))).toArrow())
        schema = found.schema if keep_text or p + 1 < passes else found.drop("text").schema
        search = _searcher(rows.column(0).to_pylist(), rows.column(1).combine_chunks(), schema.names)
        found = found.mapInArrow(search, schema)
        if p + 1 < passes:
            found = stored(found, "benchmark-pass")
    return found


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document stands in benchmark items; one row per input row.

    Columns: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated,
    items``.  NULL or empty text has no words; items without id or words are
    no patterns; repeated items count once per id; an empty benchmark hits
    nothing.  Other columns are ignored.
    """
    found = find_passages(docs.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id", F.col("_n_words").alias("n_words"), F.size("_hits").cast("bigint").alias("n_hit"),
        F.size("_items").cast("bigint").alias("n_items"), F.sha2(F.array_join("_items", ","), 256).alias("items_sha256"),
        (F.size("_hits") > 0).alias("contaminated"), F.col("_items").alias("items"))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, with their columns."""
    found = find_passages(docs, benchmark, keep_text=True)
    return found.filter(F.size("_hits") == 0).drop("_n_words", "_hits", "_items")
