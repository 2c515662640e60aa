"""Ranked search for the words of query texts, by sequential reads of impact-sorted lists.

A document's words are matched once against the words of all queries and kept
as postings.  A task then lays the postings of its documents out as one list
per word, highest impact first, and answers each query from the front of its
lists only (the NRA algorithm: no random access).  What was read of a document
is the lower end of its score; what the unread parts of the other lists could
still add is the distance to the upper end.  Reading goes on until every
document has either its final score or no chance of a place, so that members,
order and scores of the result are exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.arrays import LOWER, byte_class, span_hashes, text_slices, word_spans
from costlens.llm.tables import stored

#: Letters and digits, and every character beyond ASCII.
IN_TERM = byte_class([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
#: Characters of query texts whose words are searched in one pass over the documents.
PASS_CHARS = 4_000_000
#: Documents and postings whose lists a task holds at once.
LISTED_DOCUMENTS, LISTED_POSTINGS = 50_000, 2_000_000
#: Entries of each list that the first reads take; each later read takes twice as many.
FIRST_READ = 256
#: Share of a document's length in its length norm, in percent.
LENGTH_SHARE = 75
#: Impacts are below this power of two.
_IMPACT_BITS = 20

_POSTINGS = "doc_id bigint, n bigint, terms array<int>, counts array<int>"


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lower = LOWER[data]
    starts, ends = word_spans(lower, offsets, IN_TERM)
    return span_hashes(lower, starts, ends), np.searchsorted(starts, offsets)


def read_queries(texts: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """All terms of the texts, sorted, and per text the places of its terms among them and how often it has each."""
    found = []
    for _, offsets, data in text_slices(texts):
        terms, bounds = _terms(data, offsets)
        found += [np.unique(terms[a:b], return_counts=True) for a, b in zip(bounds, bounds[1:])]
    vocabulary = np.unique(np.concatenate([t for t, _ in found])) if found else np.zeros(0, np.uint64)
    return vocabulary, [(np.searchsorted(vocabulary, t), n) for t, n in found]


def _postings_of(vocabulary: np.ndarray):
    """mapInArrow function: length of each document and how often it has each term of ``vocabulary``."""
    def run(batches):
        for batch in batches:
            for lo, offsets, data in text_slices(batch.column("text")):
                terms, bounds = _terms(data, offsets)
                n = np.diff(bounds)
                place = np.minimum(np.searchsorted(vocabulary, terms), max(len(vocabulary) - 1, 0))
                known = vocabulary[place] == terms if len(vocabulary) else np.zeros(len(terms), bool)
                key = np.repeat(np.arange(len(n)), n)[known] * max(len(vocabulary), 1) + place[known]
                key, count = np.unique(key, return_counts=True)
                doc, term = np.divmod(key, max(len(vocabulary), 1))
                ends = pa.array(np.searchsorted(doc, np.arange(len(n) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(lo, len(n)), pa.array(n, pa.int64()),
                     pa.ListArray.from_arrays(ends, pa.array(term, pa.int32())),
                     pa.ListArray.from_arrays(ends, pa.array(count, pa.int32()))], ["doc_id", "n", "terms", "counts"])
    return run


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int,
                   floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Documents and scores of the ``k`` best by the sum of their entries in ``lists``, and of all that tie with them.

    Each list holds document numbers and gains, highest gain first.  Documents
    below the score ``floor`` may be left out.
    """
    lower = np.zeros(n_docs, np.int64)
    read, step = [0] * len(lists), FIRST_READ
    while True:
        open_ = np.zeros(n_docs, np.int64)  # what unread entries can add
        for i, (docs, gains) in enumerate(lists):
            at = read[i]
            lower[docs[at:at + step]] += gains[at:at + step]
            read[i] = at = min(at + step, len(docs))
            if at < len(docs):
                open_ += gains[at]
                open_[docs[:at]] -= gains[at]
        least = max(np.partition(lower, n_docs - k)[n_docs - k] if n_docs > k else 0, floor)
        if ((open_ == 0) | (lower + open_ < least)).all():
            found = np.flatnonzero((lower >= max(least, 1)) & (open_ == 0))
            return found, lower[found]
        step *= 2


def _search(queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, documents: int, words: int, k: int):
    """mapInArrow function over postings: the ``k`` best documents that the task has for each query."""
    def keep_best(best, query, docs, scores):
        docs, scores = np.concatenate([best[query][0], docs]), np.concatenate([best[query][1], scores])
        order = np.lexsort((docs, -scores))[:k]
        best[query] = docs[order], scores[order]

    def answer(best, rows):
        ids, n, sizes, terms, counts = (np.concatenate(c) for c in zip(*rows))
        norm = 100 - LENGTH_SHARE + LENGTH_SHARE * n * documents // words
        doc = np.repeat(np.arange(len(ids)), sizes)
        impact = 1_000_000_000 * counts // (1000 * counts + 8 * norm[doc])
        order = np.argsort((terms << _IMPACT_BITS) + (1 << _IMPACT_BITS) - 1 - impact, kind="stable")
        doc, impact = doc[order], impact[order]
        ends = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        for query, (places, repeats) in enumerate(queries):
            lists = [(doc[ends[t]:ends[t + 1]], impact[ends[t]:ends[t + 1]] * w)
                     for t, w in zip(places.tolist(), (weights[places] * repeats).tolist()) if w and ends[t] < ends[t + 1]]
            if lists:
                scores = best[query][1]
                found, score = best_documents(lists, len(ids), k, int(scores[-1]) if len(scores) == k else 0)
                keep_best(best, query, ids[found], score)

    def run(batches):
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        rows, held = [], [0, 0]
        for batch in batches:
            sizes = batch.column("terms").value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            rows.append((batch.column("doc_id").to_numpy(), batch.column("n").to_numpy(), sizes,
                         batch.column("terms").flatten().to_numpy().astype(np.int64),
                         batch.column("counts").flatten().to_numpy().astype(np.int64)))
            held = [held[0] + len(sizes), held[1] + int(sizes.sum())]
            if held[0] >= LISTED_DOCUMENTS or held[1] >= LISTED_POSTINGS:
                answer(best, rows)
                rows, held = [], [0, 0]
        if held[0]:
            answer(best, rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(d) for d, _ in best]), pa.int32()),
             pa.array(np.concatenate([d for d, _ in best]) if best else [], pa.int64()),
             pa.array(np.concatenate([s for _, s in best]) if best else [], pa.int64())], ["query", "doc_id", "score"])
    return run


def _one_pass(docs: DataFrame, ids: pa.Array, texts: pa.Array, id_type: str, k: int) -> DataFrame:
    vocabulary, queries = read_queries(texts)
    postings = stored(docs.mapInArrow(_postings_of(vocabulary), _POSTINGS), "search-postings")
    total = postings.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    documents, words = total[0], total[1] or 1
    holding = np.zeros(len(vocabulary), np.int64)
    counts = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holding[counts.column("term").to_numpy()] = counts.column("count").to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    found = (postings.filter("size(terms) > 0")
             .mapInArrow(_search(queries, weights, documents, words, k), "query int, doc_id bigint, score bigint"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    names = docs.sparkSession.createDataFrame(
        pa.table({"query": pa.array(range(len(ids)), pa.int32()), "item_id": ids})).withColumn(
            "item_id", F.col("item_id").cast(id_type))
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id, rank, doc_id, score``.

    A term weighs more the fewer documents hold it; a document gains by each of
    the item's terms it holds, less so if it is long.  Documents of equal score
    stand by ascending id.  An item gets fewer rows if fewer documents share a
    term with it, and none without terms.  Equal rows of ``items`` count once;
    different texts under one id are ranked each by itself.  Rows of either
    table without an id cannot be named in a result and are left out; repeated
    rows of ``docs`` are documents of their own.  Other columns are ignored.

    Items are read in passes of about ``PASS_CHARS`` characters, so a task's
    memory stays the same for any number of them.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").filter("doc_id IS NOT NULL")
    items = items.select("item_id", "text").filter("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    passes = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS) or 1
    result = None
    for p in range(passes):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == p).toArrow()
        part = _one_pass(docs, rows.column(0).combine_chunks(), rows.column(1).combine_chunks(),
                         items.schema["item_id"].dataType.simpleString(), k)
        result = part if result is None else result.unionByName(part)
    return result
