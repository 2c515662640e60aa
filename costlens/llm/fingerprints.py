"""Groups of near copies by 64-bit SimHash fingerprints, compared through tables of pivot distances.

Fingerprints that differ in few bits have nearly the same distance to any third
one.  So each fingerprint gets a row of distances to reference fingerprints, a
pair whose rows differ anywhere by more than the allowed number of bits is
discarded, and only the survivors are compared bit by bit.

Pairs meet before that by blocks of bits: of five blocks, three differing bits
leave at least two unchanged, so linked fingerprints agree on one of the ten
pairs of blocks.  No link is lost, and no task compares all with all.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.arrays import LOWER, NOT_SPACE, spaced_words, text_slices
from costlens.llm.components import components, connecting
from costlens.llm.tables import stored

#: Bits in which linked fingerprints may differ.
DISTANCE = 3
#: First bit of each block of bits, and the end.
BLOCKS = (0, 13, 26, 39, 52, 64)
#: Reference fingerprints: Walsh functions, any two of which differ in exactly half of the bits.
PIVOTS = np.array([sum(((r & j).bit_count() & 1) << j for j in range(64)) for r in range(1, 17)], np.uint64)
#: Fingerprints of a group that one task compares with as many others.
GROUP = 20_000
#: Links that a task holds before it reduces them to those that connect something.
HELD_LINKS = 1_000_000


def _fingerprints_of(n: int, seed: int):
    """mapInArrow function: the fingerprint of each text's sequences of ``n`` words."""
    digest = xxhash.xxh64_intdigest

    def run(batches):
        for batch in batches:
            out = []
            for _, offsets, data in text_slices(batch.column("text")):
                text, starts, ends, bounds = spaced_words(LOWER[data], offsets, NOT_SPACE)
                size = np.diff(bounds)
                count = np.where(size >= n, size - n + 1, np.minimum(size, 1))
                doc = np.repeat(np.arange(len(size)), count)
                first = bounds[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
                last = first + np.minimum(size, n)[doc] - 1
                raw = text.tobytes()
                hashes = np.fromiter((digest(raw[a:b], seed) for a, b in zip(starts[first].tolist(), ends[last].tolist())),
                                     np.uint64, len(first))
                bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                sums = np.zeros((len(size), 64), np.int64)
                held = np.flatnonzero(count)
                if len(held):
                    sums[held] = np.add.reduceat(bits, (np.cumsum(count) - count)[held], axis=0, dtype=np.int64)
                out.append(np.packbits(2 * sums > count[:, None], axis=1, bitorder="little").view(np.int64).ravel())
            if out:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(out))], ["doc_id", "print"])
    return run


def near_pairs(prints: np.ndarray, group: np.ndarray, distance: int = DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of one group with ``distance`` differing bits or fewer, as far as they connect something."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], group))
    table, prints, group = table[order], prints[order], group[order]
    x, y = np.zeros(0, np.int64), np.zeros(0, np.int64)
    near, shift = np.arange(len(prints) - 1), 1
    while len(near):
        # in order of the first pivot's distance, a fingerprint's partners stand right behind it
        other = near + shift
        met = (group[near] == group[other]) & (table[other, 0] - table[near, 0] <= distance)
        near, other = near[met], other[met]
        kept = np.flatnonzero(np.abs(table[near] - table[other]).max(axis=1, initial=0) <= distance)
        kept = kept[np.bitwise_count(prints[near[kept]] ^ prints[other[kept]]) <= distance]
        x, y = np.concatenate([x, near[kept]]), np.concatenate([y, other[kept]])
        if len(x) > HELD_LINKS:
            x, y = connecting(x, y, len(prints))
        shift += 1
        near = near[near + shift < len(prints)]
    x, y = connecting(x, y, len(prints))
    return order[x], order[y]


def _compare(batches):
    """mapInArrow function over rows sorted by ``task``."""
    def linked(prints, tasks):
        x, y = near_pairs(prints, tasks)
        return pa.RecordBatch.from_arrays([pa.array(prints[x].view(np.int64)), pa.array(prints[y].view(np.int64))], ["a", "b"])

    prints, tasks = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        prints = np.concatenate([prints, batch.column("print").to_numpy().view(np.uint64)])
        tasks = np.concatenate([tasks, batch.column("task").to_numpy()])
        whole = np.searchsorted(tasks, tasks[-1]) if len(tasks) else 0  # the last group may go on
        if whole >= GROUP:
            yield linked(prints[:whole], tasks[:whole])
            prints, tasks = prints[whole:], tasks[whole:]
    yield linked(prints, tasks)


def _links(prints: DataFrame) -> DataFrame:
    """Connecting links ``a, b`` between the distinct fingerprints of ``prints``."""
    def block(i: int):
        return F.shiftrightunsigned("print", BLOCKS[i]).bitwiseAND((1 << (BLOCKS[i + 1] - BLOCKS[i])) - 1)

    keys = [F.xxhash64(F.lit(i), F.lit(j), block(i), block(j)) for i, j in combinations(range(len(BLOCKS) - 1), 2)]
    keyed = prints.select("print", F.explode(F.array(*keys)).alias("key"))
    large = keyed.groupBy("key").count().filter(F.col("count") > GROUP).select(
        "key", F.ceil(F.col("count") / (GROUP / 2)).cast("int").alias("parts"))
    # a large group is divided into parts, and each two parts are one comparison
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    other = F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("own"))))
    return (keyed.join(large, "key", "left").withColumn("own", F.coalesce(own, F.lit(0))).withColumn("other", other)
            .select("print", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("task"))
            .repartition("task").sortWithinPartitions("task").mapInArrow(_compare, "a bigint, b bigint"))


def near_copies(docs: DataFrame, n: int = 3, seed: int = 42) -> DataFrame:
    """Fingerprint and group of every document: ``doc_id, fingerprint, component_id``.

    A bit of the fingerprint is 1 if it is set in over half of the hashes of
    the text's sequences of ``n`` words (lower-cased, repeats included; a
    shorter text is one sequence).  Texts without words, NULL included, have
    fingerprint zero and are grouped like any other.  ``component_id`` is the
    smallest ``doc_id`` reachable over fingerprints that differ in ``DISTANCE``
    bits or fewer.  There is one row per input row; rows without an id belong
    to a group but never name it.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    marked = stored(docs.mapInArrow(_fingerprints_of(n, seed), "doc_id bigint, print bigint"), "fingerprints")
    classes = marked.groupBy("print").agg(F.min("doc_id").alias("least"))
    linked = components(_links(classes), "fingerprint-links").withColumnRenamed("id", "print")
    classes = classes.join(linked, "print", "left").withColumn("component", F.coalesce("component", "print"))
    names = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = classes.join(names, "component").select("print", "component_id")
    return marked.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
