"""Removing passages that repeat earlier documents, by sorted suffixes.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id.  All suffixes of a corpus cannot meet in one
place, so they are divided by content: the suffix at a position belongs to
the smallest hash of a ``GRAM``-byte string within its first ``length``
bytes.  Equal strings have the same smallest hash and so meet.  Neighbouring
suffixes mostly share it, which makes runs: one row stands for some 17
suffixes.

1. Runs whose hash no other document has are dropped; they are most.
2. The remaining runs travel with their text.  Runs with equal text are one.
   Where a hash has different texts, their suffixes are sorted
   (:mod:`~costlens.llm.suffixes`), and equal prefixes name the first
   document of every string.
3. The spans found return to their documents, and the rest is hashed.

What a task can settle among its own documents it settles at once, so a
passage in a third of all documents sends one row per task, not per document.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.arrays import joined, span_hashes, text_slices
from costlens.llm.packets import SCHEMA, arriving, exchange, gathered, opened, packets
from costlens.llm.suffixes import sort_suffixes

GRAM = 20
#: Suffixes of one run at most, so that a long stretch of one byte is cut into equal runs.
LONGEST_RUN = 64
#: Bytes of text for each place where runs meet.
TEXT_PER_PLACE = 4 << 20
#: Bits of a hash that are compared at first.  Two hashes that agree on them by chance only send
#: a few runs more to be compared in full.
KEY_BITS = np.uint64((1 << 48) - 1)
#: Kinds of packets: to be compared with others, and already settled.
OPEN, SETTLED = 0, 1


def smallest_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """For each position, the smallest hash of the ``GRAM``-byte strings in the ``length`` bytes from there."""
    h1 = data.astype(np.uint64)
    h2 = joined(h1[:-1], h1[1:])
    h4 = joined(h2[:-2], h2[2:])
    h8 = joined(h4[:-4], h4[4:])
    h16 = joined(h8[:-8], h8[8:])
    low = joined(h16[:-4], h4[16:])
    width, wanted = 1, length - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    return low


def runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(text, start, suffixes, key)`` of the runs of suffixes with ``length`` bytes or more."""
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64))
    key = smallest_hashes(data, length)
    change = np.ones(len(key), bool)
    change[1:] = key[1:] != key[:-1]
    change[offsets[:-1][offsets[:-1] < len(key)]] = True
    start = np.flatnonzero(change)
    text = np.searchsorted(offsets, start, "right") - 1
    end = np.minimum(np.append(start[1:], len(key)), offsets[text + 1] - length + 1)
    full = end > start
    start, end, text = start[full], end[full], text[full]
    pieces = -(-(end - start) // LONGEST_RUN)
    if pieces.max(initial=0) > 1:
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start, end, text = (np.repeat(x, pieces) for x in (start, end, text))
        start = start + nth * LONGEST_RUN
        end = np.minimum(end, start + LONGEST_RUN)
    return text, start, end - start, key[start]


def _runs_of(batch: pa.RecordBatch, length: int):
    """Runs of a batch, slice by slice, with the ids of their documents."""
    ids = batch.column("doc_id").to_numpy()
    for lo, offsets, data in text_slices(batch.column("text")):
        text, start, n, key = runs(data, offsets, length)
        yield ids[lo + text], text, start, n, key, offsets, data


def _home(doc: np.ndarray, places: int) -> np.ndarray:
    return ((doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64) % places


def _firsts(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of rows and which of them differ from the row before in the last column given."""
    order = np.lexsort(columns)
    new = np.ones(len(order), bool)
    new[1:] = columns[-1][order][1:] != columns[-1][order][:-1]
    return order, new


def _send_keys(length: int, places: int):
    """Hashes of each document's runs, to the place of the hash."""
    def run(batches):
        for batch in batches:
            found = [(doc, key & KEY_BITS) for doc, _, _, _, key, _, _ in _runs_of(batch, length)]
            if not found:
                continue
            doc, key = (np.concatenate(c) for c in zip(*found))
            if not len(doc):
                continue
            order, new = _firsts(doc, key)
            doc, key = doc[order], key[order]
            once = new | np.append(True, doc[1:] != doc[:-1])
            doc, key, new = doc[once], key[once], new[once]
            size = np.diff(np.append(np.flatnonzero(new), len(new)))
            several = np.repeat(size, size) > 1
            # several documents of this batch: settled, but one of them still tells the others
            if several.any():
                yield packets(_home(doc[several], places), SETTLED, [doc[several], key[several]])
            ask = ~several | new
            back = np.argsort(doc[ask], kind="stable")  # ids in order compress to almost nothing
            doc, key, several = doc[ask][back], key[ask][back], several[ask][back]
            yield packets((key % np.uint64(places)).astype(np.int64), OPEN,
                          [doc, key.astype(np.uint32), (key >> np.uint64(32)).astype(np.uint16), several])
    return run


def _repeated_keys(places: int):
    """Hashes that several documents have, to the place of each document."""
    def run(batches):
        for place, arrived in arriving(batches):
            asked = []
            for kind, raw in arrived:
                if kind == SETTLED:
                    (doc, key), _ = opened((kind, raw), [np.int64, np.uint64])
                    yield packets(np.full(len(doc), place), SETTLED, [doc, key])
                else:
                    asked.append(opened((kind, raw), [np.int64, np.uint32, np.uint16, np.bool_])[0])
            if not asked:
                continue
            doc, low, high, settled = (np.concatenate(c) for c in zip(*asked))
            key = (high.astype(np.uint64) << np.uint64(32)) | low
            order, new = _firsts(doc, key)
            size = np.diff(np.append(np.flatnonzero(new), len(new)))
            own = order[(np.repeat(size, size) > 1) & ~settled[order]]
            if len(own):
                yield packets(_home(doc[own], places), SETTLED, [doc[own], key[own]])
    return run


def _by_document(dtypes: list):
    """One row ``doc_id, found`` per document, from packets whose first column is the document."""
    def run(batches):
        for _, arrived in arriving(batches):
            doc, *rest = (np.concatenate(c) for c in zip(*(opened(p, dtypes)[0] for p in arrived)))
            order, new = _firsts(doc)
            rows = np.stack([c[order].view(np.int64) for c in rest], 1)
            cuts = [*np.flatnonzero(new).tolist(), len(doc)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[order][new]), pa.array([rows[a:b].tobytes() for a, b in zip(cuts, cuts[1:])])],
                ["doc_id", "found"])
    return run


def _send_runs(length: int, places: int):
    """Runs with a repeated hash and their text, to the place of the hash."""
    def run(batches):
        for batch in batches:
            rows, texts = [], []
            found = batch.column("found").to_pylist()
            at = 0
            for doc, text, start, n, key, offsets, data in _runs_of(batch, length):
                own = [np.frombuffer(f, np.uint64) for f in found[at:at + len(offsets) - 1]]
                at += len(offsets) - 1
                asked = joined(np.repeat(np.arange(len(own)), [len(k) for k in own]).astype(np.uint64),
                               np.concatenate(own))
                hit = np.isin(joined(text.astype(np.uint64), key & KEY_BITS), asked)
                doc, text, start, n, key = doc[hit], text[hit], start[hit], n[hit], key[hit]
                same = joined(span_hashes(data, start, start + n + length - 1), key)
                rows.append((doc, start - offsets[text], n, key, same))
                texts.append(gathered(data, start, start + n + length - 1))
            if not rows:
                continue
            doc, start, n, key, same = (np.concatenate(c) for c in zip(*rows))
            if not len(doc):
                continue
            first, later = _earliest(doc, same)
            if len(later):
                yield packets(_home(doc[later], places), SETTLED,
                              [doc[later], start[later], start[later] + n[later] + length - 1])
            end = np.cumsum(n + length - 1)
            yield packets((key[first] % np.uint64(places)).astype(np.int64), OPEN,
                          [doc[first], start[first], n[first], key[first]],
                          (np.concatenate(texts), (end - n - length + 1)[first], end[first]))
    return run


def _earliest(doc: np.ndarray, same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the first document that has each value of ``same``, and all other rows."""
    order, new = _firsts(doc, same)
    least = doc[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    is_first = doc[order] == least
    return np.sort(order[is_first]), order[~is_first]


def _first_documents(length: int, places: int):
    """Spans that stand in an earlier document, to the place of each document."""
    def settle(arrived: list[tuple[int, bytes]]):
        parts, texts = [], []
        for packet in arrived:
            columns, text = opened(packet, [np.int64, np.int64, np.int64, np.uint64])
            parts.append(columns)
            texts.append(text)
        doc, start, n, key = (np.concatenate(c) for c in zip(*parts))
        data = np.concatenate(texts)
        end = np.cumsum(n + length - 1)
        begin = end - n - length + 1
        same = joined(span_hashes(data, begin, end), key)
        first, later = _earliest(doc, same)
        yield doc[later], start[later], start[later] + n[later] + length - 1
        # of each text one row; hashes with several texts have their suffixes sorted
        texts_of, row = np.unique(same[first], return_index=True)
        row = first[row]
        keys, which, several = np.unique(key[row], return_inverse=True, return_counts=True)
        row = row[several[which] > 1]
        if not len(row):
            return
        count = n[row]
        suffix = np.repeat(begin[row] - np.cumsum(count) + count, count) + np.arange(count.sum())
        order, equal = sort_suffixes(data, suffix, length)
        owner = np.repeat(doc[row], count)
        least = np.full(len(order), np.iinfo(np.int64).max)
        np.minimum.at(least, equal, owner[order])
        earlier = np.zeros(len(order), bool)
        earlier[order] = least[equal] < owner[order]
        # runs of suffixes that an earlier document has, within one text
        text = np.repeat(np.arange(len(row)), count)
        opens, closes = earlier.copy(), earlier.copy()
        border = np.diff(text) != 0
        opens[1:] &= ~earlier[:-1] | border
        closes[:-1] &= ~earlier[1:] | border
        a, b = np.flatnonzero(opens), np.flatnonzero(closes)
        text, skipped = text[a], np.cumsum(count) - count
        spans = (a - skipped[text], b - skipped[text] + length)
        # every row of the first document with this text has the same spans
        by_text = np.argsort(same[first], kind="stable")
        rows = first[by_text]
        lo, hi = (np.searchsorted(same[rows], same[row[text]], s) for s in ("left", "right"))
        copies = hi - lo
        target = rows[np.repeat(lo, copies) + np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)]
        yield (doc[target], start[target] + np.repeat(spans[0], copies), start[target] + np.repeat(spans[1], copies))

    def run(batches):
        for place, arrived in arriving(batches):
            for kind, raw in arrived:
                if kind == SETTLED:
                    columns, _ = opened((kind, raw), [np.int64] * 3)
                    yield packets(np.full(len(columns[0]), place), SETTLED, columns)
            asked = [p for p in arrived if p[0] == OPEN]
            for doc, begin, end in settle(asked) if asked else ():
                if len(doc):
                    yield packets(_home(doc, places), SETTLED, [doc, begin, end])
    return run


def _without_spans(batches):
    for batch in batches:
        out = []
        for text, found in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist()):
            raw = (text or "").encode()
            kept, at, removed, n_spans = hashlib.sha256(), 0, 0, 0
            if found:
                spans = np.frombuffer(found, np.int64).reshape(-1, 2)
                spans = spans[np.argsort(spans[:, 0], kind="stable")]
                reach = np.maximum.accumulate(spans[:, 1])
                new = np.append(True, spans[1:, 0] > reach[:-1])
                last = np.append(np.flatnonzero(new)[1:] - 1, len(spans) - 1)
                for a, b in zip(spans[new, 0].tolist(), reach[last].tolist()):
                    kept.update(raw[at:a])
                    at, removed, n_spans = b, removed + b - a, n_spans + 1
            kept.update(raw[at:])
            out.append((len(raw), removed, n_spans, kept.hexdigest()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(
                list(zip(*out)) or [[]] * 4, (pa.int64(), pa.int64(), pa.int64(), pa.string())))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """What is left of each document without strings of ``length`` bytes that an earlier one has.

    Returns one row per input row: ``doc_id, n_bytes, n_removed, n_spans,
    kept_sha256``, all about the UTF-8 bytes of ``text``.  ``n_spans`` counts
    the maximal removed runs.  NULL text is empty.  Rows without an id are
    neither changed nor compared.  Ids are bigint.  An id stands for one text: repeated rows
    are treated alike and not against each other.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    known = docs.filter("doc_id IS NOT NULL")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    places = max(1, -(-size // TEXT_PER_PLACE))
    keys = (exchange(exchange(known.mapInArrow(_send_keys(length, places), SCHEMA))
                     .mapInArrow(_repeated_keys(places), SCHEMA))
            .mapInArrow(_by_document([np.int64, np.uint64]), "doc_id bigint, found binary"))
    spans = (exchange(exchange(known.join(keys, "doc_id").mapInArrow(_send_runs(length, places), SCHEMA))
                      .mapInArrow(_first_documents(length, places), SCHEMA))
             .mapInArrow(_by_document([np.int64] * 3), "doc_id bigint, found binary"))
    unknown = docs.filter("doc_id IS NULL").withColumn("found", F.lit(None).cast("binary"))
    # both joins read the texts by id, so they are shuffled once
    return (known.join(spans, "doc_id", "left").unionByName(unknown)
            .mapInArrow(_without_spans, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
                                        "kept_sha256 string"))
