"""Joining documents by the Jaccard similarity of their word n-grams, with PartEnum signatures.

Two sets of sizes s and t with similarity J or more differ in at most
k = (s + t)(1 - J)/(1 + J) elements.  Sets of like size (a size band) divide
the domain of all n-grams by hash into the same groups of parts.  With enough
groups, k differences leave one group in which at most ``SPARE`` parts
differ; so, over all subsets of that many parts less, two similar sets have at
least one subset on which they agree entirely.  The hashes of these subsets
are the signatures: similar sets share one, for certain.  Of the groups a set
uses only as many as the argument needs, the fullest ones, so that signatures
always hold several n-grams.

Documents that share signatures form families, which stay small also where
common passages chain many documents together.  Within a family, short sketches
are compared first: a sketch says of each class of n-grams whether the set has
an odd number of them, and n differences between two sets change n classes at
most.  Sets whose sketches differ too much cannot be linked, which leaves small
families, and only their sets are sent and compared exactly.  Both comparisons
go in blocks of bounded size.  Documents with equal sets are one vertex
throughout.  Only links that connect something are kept, never all pairs, and
components of links are the result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.arrays import LOWER, NOT_SPACE, joined, mixed, span_hashes, text_slices, word_spans
from costlens.llm.components import components, connecting
from costlens.llm.tables import stored

#: Sizes of one band differ by this factor at most.
BAND = 1.4
#: Parts of a group and parts that may differ in it, for similarities of 0.9 and more, and below.
#: Lower similarities need more groups, whose parts are then too small to be divided.
LAYOUTS = ((0.9, 3, 1), (0.0, 1, 0))
#: Documents and n-grams of a family that one task compares with as many others.
BLOCK_DOCUMENTS, BLOCK_GRAMS = 1000, 1_000_000
#: The same for sketches, which are far shorter.
SKETCH_DOCUMENTS, SKETCH_GRAMS = 4000, 16_000_000
#: Sketch words that a comparison of sketches works on at once.
SKETCH_WORDS = 2_000_000
#: n-grams that a comparison holds as matrix columns at once.
COLUMNS = 2048
#: Sets whose signatures a task remembers having sent.
REMEMBERED = 200_000


def gram_sets(texts: pa.Array, n: int):
    """``(first row, bounds, hashes)``: each text's distinct n-grams, sorted; shorter texts are one n-gram."""
    for lo, offsets, data in text_slices(texts):
        lower = LOWER[data]
        starts, ends = word_spans(lower, offsets, NOT_SPACE)
        words = span_hashes(lower, starts, ends)
        bounds = np.searchsorted(starts, offsets)
        size = np.diff(bounds)
        count = np.where(size >= n, size - n + 1, np.minimum(size, 1))
        doc = np.repeat(np.arange(len(size)), count)
        at = bounds[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
        length = np.minimum(size, n)[doc]
        grams = words[at] + length.astype(np.uint64)
        for j in range(1, n):
            more = length > j
            grams[more] = joined(grams[more], words[at[more] + j])
        order = np.lexsort((grams, doc))
        doc, grams = doc[order], grams[order]
        first = np.ones(len(doc), bool)
        first[1:] = (doc[1:] != doc[:-1]) | (grams[1:] != grams[:-1])
        doc, grams = doc[first], grams[first]
        yield lo, np.searchsorted(doc, np.arange(len(size) + 1)), grams


def set_digests(bounds: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """One number per set; equal sets have equal ones."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mixed(grams))])
    return mixed(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _bands(largest: int) -> np.ndarray:
    tops = [0, 1]
    while tops[-1] < largest * BAND + 1:
        tops.append(max(tops[-1] + 1, int(tops[-1] * BAND)))
    return np.array(tops)


def signatures(bounds: np.ndarray, grams: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """``(set, signature)`` rows of the sets, for their own size band and the next one if a partner may be there."""
    parts, spare = next((p, s) for least, p, s in LAYOUTS if similarity >= least)
    sizes = np.diff(bounds)
    tops = _bands(int(sizes.max(initial=0)))
    own = np.searchsorted(tops, sizes)
    out_set, out_sig = [], []
    for band, docs in ((own, sizes > 0), (own + 1, (sizes > 0) & (tops[own] + 1 <= sizes / similarity + 1e-9))):
        top = tops[np.minimum(band, len(tops) - 1)]
        differ = np.floor(2 * top * (1 - similarity) / (1 + similarity) + 1e-9).astype(np.int64)
        rows = np.flatnonzero(docs & (differ > 0))  # without differences only equal sets are similar
        if not len(rows):
            continue
        need = -(-(differ[rows] + 1) // (spare + 1))
        groups = need + np.maximum(need // 4, 1)
        base = np.cumsum(groups) - groups
        n = sizes[rows]
        row = np.repeat(np.arange(len(rows)), n)
        own_grams = grams[bounds[rows][row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)]
        part = base[row] * parts + ((own_grams >> np.uint64(16)) % (groups[row] * parts).astype(np.uint64)).astype(np.int64)
        sums = np.zeros(groups.sum() * parts, np.uint64)
        np.add.at(sums, part, mixed(own_grams))
        held = np.bincount(part, minlength=len(sums)).reshape(-1, parts)
        sums = sums.reshape(-1, parts)
        group_row = np.repeat(np.arange(len(rows)), groups)
        # what a group's signatures hold at least, and the worst of the fullest groups needed
        worth = held.sum(1) - (held.max(1) if spare else 0)
        order = np.lexsort((-worth, group_row))
        least = worth[order][base + need - 1]
        number = (np.arange(len(group_row)) - base[group_row]).astype(np.uint64)
        name = mixed(number * np.uint64(64) + (band[rows][group_row].astype(np.uint64) << np.uint64(40)))
        for left_out in range(parts if spare else 1):
            chosen = [p for p in range(parts) if not spare or p != left_out]
            enough = held[:, chosen].sum(1) >= least[group_row]
            code = name + np.uint64(left_out)
            for p in chosen:
                code = joined(code, sums[:, p])
            out_set.append(rows[group_row[enough]])
            out_sig.append(code[enough])
    if not out_set:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(out_set), np.concatenate(out_sig).view(np.int64)


def sketches(bounds: np.ndarray, grams: np.ndarray) -> list[bytes]:
    """For each set and class of n-grams: whether it holds an odd number of them, two to four classes per n-gram.

    The number of classes is 64 times a power of two, so a longer sketch folds into a shorter one.
    """
    size = np.diff(bounds)
    classes = 64 << np.ceil(np.log2(np.maximum(size / 32, 1))).astype(np.int64)
    ends = np.cumsum(classes)
    place = (grams >> np.uint64(8)) & np.repeat(classes - 1, size).astype(np.uint64)
    odd = np.zeros(classes.sum(), np.uint8)
    np.bitwise_xor.at(odd, place.astype(np.int64) + np.repeat(ends - classes, size), 1)
    packed = np.packbits(odd).tobytes()
    return [packed[a:b] for a, b in zip(((ends - classes) // 8).tolist(), (ends // 8).tolist())]


def _sizes_of(n: int):
    def run(batches):
        for batch in batches:
            size, digest, sketch = [], [], []
            for _, bounds, grams in gram_sets(batch.column("text"), n):
                size.append(np.diff(bounds))
                digest.append(set_digests(bounds, grams))
                sketch += sketches(bounds, grams)
            if size:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.concatenate(size)), pa.array(np.concatenate(digest)),
                     pa.array(sketch, pa.binary())], ["doc_id", "n_shingles", "digest", "sketch"])
    return run


def _signatures_of(n: int, similarity: float):
    def run(batches):
        sent: set[int] = set()
        for batch in batches:
            for _, bounds, grams in gram_sets(batch.column("text"), n):
                digest = set_digests(bounds, grams)
                which, sig = signatures(bounds, grams, similarity)
                # equal sets of a task send their signatures once
                new = np.array([i for i, d in enumerate(digest.tolist()) if d not in sent and not sent.add(d)], int)
                fresh = np.zeros(len(digest), bool)
                fresh[new] = True
                if len(sent) > REMEMBERED:
                    sent.clear()
                keep = fresh[which]
                yield pa.RecordBatch.from_arrays([pa.array(sig[keep]), pa.array(digest[which[keep]])], ["sig", "digest"])
    return run


def _share_a_signature(batches):
    """The groups of sets that share a signature, from rows sorted by signature and digest.

    Similar sets share many signatures, so the same group comes up again and
    again: groups are named by their members, and a task sends each only once.
    """
    sent: set[int] = set()

    def groups(rows: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        sig, digest = (np.concatenate(column) for column in zip(*rows))
        new = np.ones(len(sig), bool)
        new[1:] = (sig[1:] != sig[:-1]) | (digest[1:] != digest[:-1])
        sig, digest = sig[new], digest[new]
        start = np.flatnonzero(np.append(True, sig[1:] != sig[:-1]))
        size = np.diff(np.append(start, len(sig)))
        name = mixed(np.add.reduceat(mixed(digest.view(np.uint64)), start) + size.astype(np.uint64)).view(np.int64)
        several = np.flatnonzero(size > 1)
        if len(sent) > REMEMBERED:
            sent.clear()
        fresh = np.zeros(len(size), bool)
        fresh[[i for i, g in zip(several.tolist(), name[several].tolist()) if g not in sent and not sent.add(g)]] = True
        rows_of = np.repeat(fresh, size)
        columns = [np.repeat(name, size), np.repeat(digest[start], size), digest, np.repeat(size, size)]
        return pa.RecordBatch.from_arrays([pa.array(c[rows_of]) for c in columns], ["shared", "first", "digest", "sets"])

    held: list[tuple[np.ndarray, np.ndarray]] = []  # rows of the last signature, which may go on
    for batch in batches:
        sig, digest = batch.column("sig").to_numpy(), batch.column("digest").to_numpy()
        if not len(sig):
            continue
        last = np.searchsorted(sig, sig[-1])
        if held and (last or held[0][0][0] != sig[0]):
            yield groups([*held, (sig[:last], digest[:last])])
            held = []
        elif last:
            yield groups([(sig[:last], digest[:last])])
        held.append((sig[last:], digest[last:]))
    if held:
        yield groups(held)


def _families(groups: DataFrame) -> DataFrame:
    """``digest, family``: sets that may be similar have a family in common.

    ``groups`` has the rows of :func:`_share_a_signature`.  Groups that overlap
    form one family.  In a large corpus common passages chain most documents
    together that way, so where comparing group by group takes fewer
    comparisons than all sets of a large family, each group is its own family.
    """
    chained = (components(groups.select(F.col("first").alias("a"), F.col("digest").alias("b")), "ngram-families")
               .withColumnsRenamed({"id": "digest", "component": "family"}))
    apart = groups.join(chained, "digest").groupBy("family").agg(F.sum("sets").alias("_apart"))
    # stored, so Spark knows how short this list is
    large = stored(chained.groupBy("family").agg(F.count(F.lit(1)).alias("_sets")).filter(F.col("_sets") > SKETCH_DOCUMENTS)
                   .join(apart, "family").filter("_apart < double(_sets) * _sets").select("family"), "ngram-large")
    divided = chained.join(large, "family", "left_semi").select("digest")
    return (chained.join(large, "family", "left_anti").select("digest", "family")
            .unionByName(groups.join(divided, "digest", "left_semi").select("digest", F.col("shared").alias("family"))))


def _near_sketches(sizes: np.ndarray, data: list[bytes], left: np.ndarray, right: np.ndarray,
                   percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Connecting links between the sets ``left`` and ``right`` whose sketches leave them a chance to be similar."""
    length = min(map(len, data))
    words = np.stack([np.bitwise_xor.reduce(np.frombuffer(d, np.uint64).reshape(-1, length // 8), axis=0) for d in data])
    x, y = np.zeros(0, np.int64), np.zeros(0, np.int64)
    step = max(1, SKETCH_WORDS // (len(right) * words.shape[1] + 1))
    for lo in range(0, len(left), step):
        some = left[lo:lo + step]
        differ = np.bitwise_count(words[some][:, None] ^ words[right]).sum(axis=2, dtype=np.int64)
        near = (100 + percent) * differ <= (100 - percent) * (sizes[some][:, None] + sizes[right])
        i, j = np.nonzero(near)
        x, y = connecting(np.concatenate([x, some[i]]), np.concatenate([y, right[j]]), len(data))
    return x, y


def _similar_sets(sizes: np.ndarray, data: list[bytes], left: np.ndarray, right: np.ndarray,
                  percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Connecting links between the sets ``left`` and ``right`` that are similar."""
    grams, column, seen = np.unique(np.frombuffer(b"".join(data), np.uint64), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(data)), sizes)
    shared = seen[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(left), len(right)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for lo in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        a, b = np.searchsorted(column, [lo, lo + COLUMNS])
        holds = np.zeros((len(data), COLUMNS), np.float32)
        holds[owner[a:b], column[a:b] - lo] = 1
        common += holds[left] @ holds[right].T
    x, y = np.nonzero(100 * common >= percent * (sizes[left][:, None] + sizes[right] - common))
    return connecting(left[x], right[y], len(data))


def _compare(links, percent: int):
    """mapInArrow function over rows sorted by the comparison (``task``) they take part in."""
    names = ["digest", "side", "n", "data"]

    def linked(rows: dict[str, list]) -> pa.RecordBatch:
        ids, side = np.array(rows["digest"], np.int64), np.array(rows["side"])
        x, y = links(np.array(rows["n"], np.int64), rows["data"], np.flatnonzero(side != 1), np.flatnonzero(side != 0), percent)
        return pa.RecordBatch.from_arrays([pa.array(ids[x]), pa.array(ids[y])], ["a", "b"])

    def run(batches):
        held: dict[str, list] = {k: [] for k in names}
        task = None
        for batch in batches:
            tasks = batch.column("task").to_numpy()
            cuts = [0, *(np.flatnonzero(tasks[1:] != tasks[:-1]) + 1).tolist(), len(tasks)]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    if tasks[a] != task and len(held["digest"]) > 1:
                        yield linked(held)
                    if tasks[a] != task:
                        held = {k: [] for k in names}
                    task = tasks[a]
                    for k in names:
                        held[k] += batch.column(k)[a:b].to_pylist()
        if len(held["digest"]) > 1:
            yield linked(held)
    return run


def _in_blocks(members: DataFrame, percent: int, documents: int, grams: int) -> DataFrame:
    """Divide each family of ``members`` by size, and that into ``blocks``; sets without company are left out.

    Similar sets have sizes of the same or of neighbouring classes, so a part
    holds the sets of one class and of the class before it.  Where the next
    part or the one before holds the same sets too, they are compared only once.
    """
    size_class = F.floor(F.log("n") / (math.log(100 / percent) * 1.0001))
    members = members.withColumn("_class", size_class)
    in_order = Window.partitionBy("family").orderBy("_class")
    follows = F.coalesce(F.lag("_class").over(in_order) == F.col("_class") - 1, F.lit(False))
    followed = F.coalesce(F.lead("_class").over(in_order) == F.col("_class") + 1, F.lit(False))
    with_former = lambda c: F.col(c) + F.when(follows, F.lag(c).over(in_order)).otherwise(0)
    parts = (members.groupBy("family", "_class").agg(F.count(F.lit(1)).alias("_sets"), F.sum("n").alias("_grams"))
             .select(F.xxhash64("family", "_class").alias("family"), with_former("_sets").alias("_sets"),
                     with_former("_grams").alias("_grams"), (follows | ~followed).alias("_needed"))
             .filter("_needed AND _sets > 1")
             .select("family", F.greatest(F.ceil(F.col("_sets") / documents), F.ceil(F.col("_grams") / grams))
                     .cast("int").alias("blocks")))
    return (members.withColumn("family", F.explode(F.array(
        F.xxhash64("family", "_class"), F.xxhash64("family", F.col("_class") + 1)))).drop("_class").join(parts, "family"))


def _compared(members: DataFrame, links, percent: int) -> DataFrame:
    """Links ``a, b`` from comparing all blocks of each family: ``family, blocks, digest, n, data``.

    Every set meets each block of its family once: (family, lower block, higher block) is one comparison.
    """
    own = F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int")
    return (members.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(F.xxhash64("family", F.least("_own", "_other"), F.greatest("_own", "_other")).alias("task"),
                    F.when(F.col("_own") == F.col("_other"), 2).when(F.col("_own") < F.col("_other"), 0)
                    .otherwise(1).alias("side"), "digest", "n", "data")
            .repartition("task").sortWithinPartitions("task").mapInArrow(_compare(links, percent), "a bigint, b bigint"))


def _sets_of(n: int):
    def run(batches):
        for batch in batches:
            out, digest = [], []
            for _, bounds, grams in gram_sets(batch.column("text"), n):
                digest += set_digests(bounds, grams).tolist()
                out += [grams[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            names = ["digest", "n", "family", "blocks"]
            sets = pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(out, pa.binary())], [*names, "data"])
            # another text under the same id is not the one that stands for the set
            yield sets.filter(pa.array(np.array(digest, np.int64) == batch.column("digest").to_numpy()))
    return run


def similar_documents(docs: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """Components of documents whose n-gram sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per input row: ``doc_id, n_shingles, component_id``, the
    last being the smallest ``doc_id`` reachable by links.  A text with fewer
    than ``n`` words is a single n-gram.  NULL, empty and blank texts have
    none and are linked with nothing; rows with a NULL id are only linked with
    equal sets.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("bigint"))
    sized = stored(docs.mapInArrow(_sizes_of(n), "doc_id bigint, n_shingles bigint, digest bigint, sketch binary"),
                   "ngram-sizes")
    groups = stored(docs.select("text").mapInArrow(_signatures_of(n, percent / 100), "sig bigint, digest bigint")
                    .repartition("sig").sortWithinPartitions("sig", "digest")
                    .mapInArrow(_share_a_signature, "shared bigint, first bigint, digest bigint, sets bigint")
                    .distinct(), "ngram-groups")
    sets = sized.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"),
                                       F.first("sketch").alias("data"))
    near = _compared(_in_blocks(sets.join(_families(groups), "digest"), percent, SKETCH_DOCUMENTS, SKETCH_GRAMS),
                     _near_sketches, percent)
    families = components(near, "ngram-sketches").withColumnsRenamed({"id": "digest", "component": "family"})
    members = stored(_in_blocks(sets.drop("data").join(families, "digest"), percent, BLOCK_DOCUMENTS, BLOCK_GRAMS),
                     "ngram-members")
    # members grow with the corpus, so they are never sent to every task
    links = _compared(docs.join(members.hint("merge"), "doc_id").select("digest", "n", "family", "blocks", "text").mapInArrow(
        _sets_of(n), "digest bigint, n bigint, family bigint, blocks int, data binary"), _similar_sets, percent)
    linked = components(links, "ngram-links").withColumnRenamed("id", "digest")
    classes = (sized.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("_least"))
               .join(linked, "digest", "left").withColumn("component", F.coalesce("component", "digest")))
    names = classes.groupBy("component").agg(F.min("_least").alias("component_id"))
    named = classes.join(names, "component").select("digest", "component_id")
    return (sized.join(named, "digest", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def without_near_copies(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, with their columns, less all but one of each group of near copies.

    The smallest ``doc_id`` of a group stays.  Of rows that share an id one
    stays, whatever their texts; rows without an id go if a row with one is a
    near copy, and of equal texts among them one stays.  Texts without words
    are no near copies of each other.
    """
    # rows without an id are named by their text, behind all others
    by_text = F.xxhash64("text").bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(F.col("doc_id").cast("bigint"), by_text).alias("key"))
    # both lists of ids are stored, so Spark knows their size: texts are only shuffled if a list is too long to broadcast
    repeated = stored(keyed.groupBy("key").count().filter("count > 1").select("key"), "repeated-ids")
    one_each = keyed.join(repeated, "key", "left_semi").groupBy("key").agg(F.min_by("row", F.xxhash64("row")).alias("row"))
    rows = keyed.join(repeated, "key", "left_anti").select("key", "row").unionByName(one_each)
    groups = similar_documents(rows.select(F.col("key").alias("doc_id"), "row.text"), n, percent)
    copies = stored(groups.filter("component_id != doc_id").select(F.col("doc_id").alias("key")), "near-copies")
    return rows.join(copies, "key", "left_anti").select("row.*")
