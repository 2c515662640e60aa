"""Token ids of a corpus in compact binary files.

**Word format (Simple-8b).**  Ids are packed into 64-bit words.  The top four
bits of a word are a selector that says how many ids it holds and how many
bits each takes; the rest holds the ids, first id lowest:

======== === === == == == == == == == == == == == ======
selector  0   1   2  3  4  5  6  7  8  9 10 11 12   13
ids      60  30  20 15 12 10  8  7  6  5  4  3  2    1
bits      1   2   3  4  5  6  7  8 10 12 15 20 30   60
======== === === == == == == == == == == == == == ======

Selector 15 is an escape: the next word is one id in full 64 bits.

**Blocks.**  Every ``BLOCK`` ids start a new word, and the offset of each
block's first word is kept.  Blocks are therefore independent: all of them
are packed and unpacked side by side, one word of each at a time, and a
reader can start at any block.

**Files.**  A token table is a folder of Parquet files whose rows are
segments of consecutive documents: ``part`` and ``segment`` (order), ``ids``
(number of ids), ``doc_ids`` (int64), ``lengths`` (int64 ids per document),
``offsets`` (uint32 per block) and ``words`` (uint64), all little-endian.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.session import run_folder

COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = 15
BLOCK = 256
#: Room for a block and for the fullest word at its end.
WIDTH = BLOCK + 60
#: Ids after which a segment is closed; a longer document stays whole.
SEGMENT_IDS = 1 << 19

TOKEN_SCHEMA = ("part int, segment int, ids bigint, doc_ids binary, lengths binary, "
                "offsets binary, words binary")

#: The byte-level split always starts a new piece at a space or line feed before a printable
#: character, so texts may be cut there.  A text with any other space or line feed is encoded as
#: a whole.
OTHER_SPACE = re.compile("[ \n](?![!-~¡-ɏ])")
#: Characters that stand for the bytes which have no printable Latin-1 character: 256, 257, ... in byte order.
BYTE_NAMES = {b: 256 + i for i, b in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}
#: Distinct words whose ids a Python worker remembers.
REMEMBERED = 1_000_000


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Simple-8b words of ``ids`` and the offset of each block's first word."""
    ids = np.asarray(ids, np.uint64)
    n = len(ids)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint32)
    # widest selector each id allows, then per position the fullest word that its followers fit in
    fits = np.searchsorted(np.array([1 << int(b) for b in BITS], np.uint64), ids, "right").astype(np.uint8)
    blocks = -(-n // BLOCK)
    worst = {1: _in_blocks(fits, blocks)}  # by number of ids: the widest one from each position on
    for width in (2, 4, 8, 16, 32):
        half = worst[width // 2]
        worst[width] = np.maximum(half[:, :-width // 2], half[:, width // 2:])
    choice = np.full((blocks, BLOCK), len(COUNTS), np.uint8)
    for s in reversed(range(len(COUNTS))):  # the fullest word comes last and stays
        c = int(COUNTS[s])
        part = worst[1 << (c.bit_length() - 1)]
        rest = c - (1 << (c.bit_length() - 1))
        np.copyto(choice, s, where=np.maximum(part[:, :BLOCK], part[:, rest:rest + BLOCK]) <= s)
    # where words start, one word of each block at a time
    length = np.full(blocks, BLOCK)
    length[-1] = n - (blocks - 1) * BLOCK
    starts, step = np.zeros((blocks, BLOCK), bool), np.append(COUNTS, 1)
    at, live = np.zeros(blocks, np.int64), np.arange(blocks)
    while len(live):
        starts[live, at] = True
        at += step[choice[live, at]]
        inside = at < length[live]
        at, live = at[inside], live[inside]
    block, place = np.nonzero(starts)
    selector = choice[block, place]
    size = 1 + (selector == len(COUNTS))
    to = np.cumsum(size) - size
    words = np.zeros(size.sum(), np.uint64)
    values, first = _in_blocks(ids, blocks).reshape(-1), block * WIDTH + place
    for s, (count, bits) in enumerate(zip(COUNTS.tolist(), BITS.tolist())):
        rows = np.flatnonzero(selector == s)
        word = np.full(len(rows), s << 60, np.uint64)
        for j in range(count if len(rows) else 0):
            word |= values[first[rows] + j] << np.uint64(j * bits)
        words[to[rows]] = word
    escaped = selector == len(COUNTS)
    words[to[escaped]] = ESCAPE << 60
    words[to[escaped] + 1] = values[first[escaped]]
    return words, to[place == 0].astype(np.uint32)


def _in_blocks(values: np.ndarray, blocks: int) -> np.ndarray:
    """One row per block, with zeros after its values for words that reach beyond its end."""
    out = np.zeros((blocks, WIDTH), values.dtype)
    full = len(values) // BLOCK
    out[:full, :BLOCK] = values[:full * BLOCK].reshape(full, BLOCK)
    out[full:, :len(values) - full * BLOCK] = values[full * BLOCK:]
    return out


def unpack(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids behind :func:`pack`'s output."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    # an escape is followed by a plain id, whose own top bits may look like an escape: they alternate
    plain = np.zeros(len(words), bool)
    marked = np.flatnonzero(selector == ESCAPE)
    if len(marked):
        new = np.diff(marked, prepend=-2) != 1
        run = np.flatnonzero(new)[np.cumsum(new) - 1]
        plain[marked[(np.arange(len(marked)) - run) % 2 == 0] + 1] = True
    selector[plain] = len(COUNTS)
    count = np.concatenate([COUNTS, [1, 0]])[selector]
    before = np.cumsum(count) - count
    start = offsets.astype(np.int64)
    block = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(words))))
    at = before - before[start][block] + block * WIDTH
    out = np.zeros(len(start) * WIDTH, np.uint64)
    out[at[plain]] = words[plain]
    for s, (ids, bits) in enumerate(zip(COUNTS.tolist(), BITS.tolist())):
        rows = np.flatnonzero(selector == s)
        for j in range(ids if len(rows) else 0):
            out[at[rows] + j] = (words[rows] >> np.uint64(j * bits)) & np.uint64((1 << bits) - 1)
    return out.reshape(-1, WIDTH)[:, :BLOCK].reshape(-1)[:n]


class PieceEncoder:
    """Ids of texts by the tokenizers library, remembering the ids of words that recur."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        self.split = self.tokenizer.model.tokenize
        self.marks = {m: self._bytes(self._encoded([m])[0]) for m in ".,"}
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _bytes(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def _letters(self, word: str) -> bytes:
        """Ids of a space and a word of letters: one piece, which the library's model takes as it is."""
        piece = "\u0120" + (word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_NAMES))
        return self._bytes([t.id for t in self.split(piece)])

    def _learn(self, words: list[str]) -> None:
        known, other = self.known, []
        for w in words:
            if w.isalpha():
                known[w] = self._letters(w)
            elif w[-1:] in self.marks and w[:-1].isalpha():
                stem = w[:-1]
                if stem not in known:
                    known[stem] = self._letters(stem)
                known[w] = known[stem] + self.marks[w[-1]]
            else:
                other.append(w)
        ids = self._encoded([w if w[0] == "\n" else " " + w for w in other])
        known.update(zip(other, map(self._bytes, ids)))

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian uint32 ids of each text."""
        words = [None if OTHER_SPACE.search(t) else t.replace("\n", " \n").split(" ") for t in texts]
        seen = set()
        for w in words:
            if w:
                seen.update(w[1:])
        if len(self.known) > REMEMBERED:
            self.known = {}
        self._learn(list(seen.difference(self.known)))
        whole = self._encoded([w[0] if w else t for t, w in zip(texts, words)])
        get = self.known.__getitem__
        return [np.array(i, "<u4").tobytes() + b"".join(map(get, w[1:] if w else ()))
                for i, w in zip(whole, words)]


_ENCODERS: list[PieceEncoder] = []


def piece_encoder(definition: str) -> PieceEncoder:
    """The worker's encoder for this tokenizer; tasks that follow each other share it."""
    if not _ENCODERS or _ENCODERS[0].definition != definition:
        _ENCODERS[:] = [PieceEncoder(definition)]
    return _ENCODERS[0]


def _segments(part: int, docs: Iterator[tuple[int | None, bytes]]) -> Iterator[pa.RecordBatch]:
    names = ["part", "segment", "ids", "doc_ids", "lengths", "offsets", "words"]
    types = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
    held: list[tuple[int, bytes]] = []
    size = segment = 0

    def closed() -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(b for _, b in held), "<u4")
        words, offsets = pack(ids)
        row = [part, segment, len(ids), np.array([i for i, _ in held], "<i8").tobytes(),
               np.array([len(b) // 4 for _, b in held], "<i8").tobytes(), offsets.tobytes(), words.tobytes()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

    for doc_id, ids in docs:
        held.append((doc_id, ids))
        size += len(ids) // 4
        if size >= SEGMENT_IDS:
            yield closed()
            held, size, segment = [], 0, segment + 1
    if held:
        yield closed()


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0) -> None:
    """Encode ``docs`` (``doc_id, text``) and write a token table at ``path``.

    Documents stand in ascending ``doc_id`` order (NULL ids are left out of
    the order's promise and written as -1 at the front; equal ids by text
    hash).  ``end_id`` follows every document; NULL text is empty.  An empty
    table gives an empty token table.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def encode(batches):
        encoder, end = piece_encoder(definition), np.array([end_id], "<u4").tobytes()

        def documents():
            for batch in batches:
                for lo in range(0, len(batch), 256):
                    texts = [t or "" for t in batch.column(1)[lo:lo + 256].to_pylist()]
                    for i, ids in zip(batch.column(0)[lo:lo + 256].to_pylist(), encoder.encode(texts)):
                        yield -1 if i is None else i, ids + end

        yield from _segments(TaskContext.get().partitionId(), documents())

    order = ["doc_id", F.xxhash64("text")]
    (docs.select(F.col("doc_id").cast("bigint"), "text")
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(encode, TOKEN_SCHEMA).write.parquet(path))


def read_documents(spark, path: str) -> DataFrame:
    """Documents of a token table: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it.  Segment sizes are
    summed within each part first, then over the parts, so no task sees all
    segments.
    """
    segments = spark.read.schema(TOKEN_SCHEMA).parquet(path)
    parts = segments.groupBy("part").agg(F.sum("ids").alias("_part_ids"))
    before_part = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = (segments.select("part", "segment", "ids").withColumn("_in_part", F.sum("ids").over(before))
              .join(parts.withColumn("_parts", F.sum("_part_ids").over(before_part)), "part")
              .select("part", "segment", (F.coalesce("_in_part", F.lit(0)) + F.coalesce("_parts", F.lit(0)))
                      .cast("bigint").alias("_start")))

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.frombuffer(row["lengths"], "<i8")
                ids = unpack(np.frombuffer(row["words"], "<u8"), np.frombuffer(row["offsets"], "<u4"), row["ids"])
                raw, ends = memoryview(ids.astype("<u4")).cast("B"), np.cumsum(lengths)
                crc = [zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(lengths), row["part"], np.int32)),
                     pa.array(np.full(len(lengths), row["segment"], np.int32)),
                     pa.array(np.frombuffer(row["doc_ids"], "<i8")), pa.array(ends - lengths), pa.array(lengths),
                     pa.array(crc, pa.int64())], ["part", "segment", "doc_id", "at", "n_tokens", "ids_crc32"])

    decoded = segments.mapInArrow(decode, "part int, segment int, doc_id bigint, at bigint, n_tokens bigint, "
                                          "ids_crc32 bigint")
    return (decoded.join(starts, ["part", "segment"])
            .select("doc_id", (F.col("_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"))


def encode_tokens(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Write ``docs`` as a token table in the shared work folder and list its documents."""
    path = run_folder(docs.sparkSession, "tokens")
    write_tokens(docs, tokenizer_file, path, end_id)
    return read_documents(docs.sparkSession, path)
