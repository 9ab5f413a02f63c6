"""Packing of token sequences by bounded-space online best fit.

Every task keeps a fixed number of sequences open. A bitset has one bit for each
amount of free space that some open sequence offers, so the tightest place for a
piece is the lowest set bit at or above its length. When too many are open, the
fullest closes. Sequences that are still open when the tasks end are packed once
more by fewer tasks, until one task is left.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StructField, StructType

from tickerlake.llm.byte_bpe import shared_file
from tickerlake.llm.columns import slices
from tickerlake.llm.staging import stage

#: Sequences that one task holds open: at most this many times the capacity of token ids in memory.
OPEN = 256
#: Tasks whose open sequences one task packs anew.
MERGED = 32
#: Chunks that one worker keeps, and the longest one kept.
CACHED, LONGEST = 400_000, 64
#: A character that is a token of its own.
MARK = "\x01"


class ChunkEncoder:
    """Token ids of whole texts under a lower-casing tokenizer that cuts at white space and around letters.

    The tokenizer library encodes each distinct chunk between spaces and line ends once; known ones are looked up.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.cache: dict[str, bytes] = {}

    def chunks(self, column: pa.Array) -> pa.ListArray:
        """The chunks of every text, in lower case and without the mark that ends a word, so that they repeat more often."""
        column = column.fill_null("")
        if not pc.any(pc.match_substring(column, "<|")).as_py():  # special tokens count only as they are written
            column = pc.replace_substring_regex(pc.ascii_lower(column), r"([a-z])([.,;:!?])([ \n])", r"\1 \2\3")
        return pc.split_pattern(pc.replace_substring(column, "\n", " "), " ")

    def learn(self, chunks: list[str]) -> None:
        """Add the ids of ``chunks`` to the cache; the library takes several at once, with a mark of one token between."""
        ids_of = lambda texts: [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        (mark,) = ids_of([MARK])[0]
        for start in range(0, len(chunks), 20_000):
            block = chunks[start : start + 20_000]
            plain = [chunk for chunk in block if MARK not in chunk]
            joined = ids_of([f" {MARK} ".join(plain[i : i + 20]) for i in range(0, len(plain), 20)])
            ids = np.fromiter(chain.from_iterable([*i, mark] for i in joined), np.int32)
            ends, data = (np.flatnonzero(ids == mark) * 4).tolist(), ids.tobytes()
            self.cache.update((chunk, data[a:b]) for chunk, a, b in zip(plain, [0, *(e + 4 for e in ends)], ends, strict=False))
            odd = [chunk for chunk in block if MARK in chunk]
            self.cache.update((chunk, array("i", i).tobytes()) for chunk, i in zip(odd, ids_of(odd), strict=True))

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        """Token ids of every text; null counts as empty."""
        cut = self.chunks(column)
        coded = cut.flatten().dictionary_encode()
        distinct, codes = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        new = [chunk for chunk in distinct if chunk not in self.cache]
        if len(self.cache) + len(new) > CACHED:  # frequent chunks occur here too, and stay
            self.cache = {chunk: self.cache[chunk] for chunk in distinct if chunk in self.cache}
        self.learn(new)
        known = [self.cache[chunk] for chunk in distinct]
        for chunk in new:
            if len(chunk) > LONGEST:
                del self.cache[chunk]
        ids, sizes = np.frombuffer(b"".join(known), np.int32), np.fromiter(map(len, known), np.int64, len(known)) // 4
        ends = np.append(0, np.cumsum(sizes[codes]))
        starts = (np.cumsum(sizes) - sizes)[codes] - ends[:-1]
        whole = ids[np.repeat(starts, sizes[codes]) + np.arange(ends[-1])]
        return np.split(whole, ends[cut.offsets.to_numpy()[1:-1] - cut.offsets[0].as_py()])


class Piece(NamedTuple):
    """A run of one document's tokens that fits a sequence."""

    doc: object
    number: int
    start: int
    ids: np.ndarray


class OpenSequences:
    """Places pieces by best fit; holds at most ``limit`` sequences, filed by their free space."""

    def __init__(self, capacity: int, limit: int = OPEN):
        self.capacity, self.limit, self.count = capacity, limit, 0
        #: Bit ``s`` is set while some open sequence has ``s`` tokens free.
        self.spaces = 0
        self.held: list[list[list[Piece]]] = [[] for _ in range(capacity + 1)]

    def _take(self, space: int) -> list[Piece]:
        sequence = self.held[space].pop()
        self.count -= 1
        if not self.held[space]:
            self.spaces ^= 1 << space
        return sequence

    def fullest(self) -> list[Piece]:
        """Close the sequence with the least free space."""
        return self._take((self.spaces & -self.spaces).bit_length() - 1)

    def add(self, piece: Piece) -> list[Piece] | None:
        """Place a piece; returns the sequence that closes for it, if any."""
        size = len(piece.ids)
        fitting = self.spaces >> size
        space = size + (fitting & -fitting).bit_length() - 1 if fitting else self.capacity
        sequence = self._take(space) if fitting else []
        sequence.append(piece)
        space -= size
        if not space:
            return sequence
        self.held[space].append(sequence)
        self.spaces |= 1 << space
        self.count += 1
        return self.fullest() if self.count > self.limit else None


def cut(doc: object, ids: np.ndarray, capacity: int) -> Iterator[Piece]:
    """The document as one piece, or as pieces of ``capacity`` tokens and a rest if it is longer."""
    for number, start in enumerate(range(0, len(ids), capacity)):
        yield Piece(doc, number, start, ids[start : start + capacity])


def _packed(pieces: Iterable[Piece], capacity: int, first: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Pack a task's pieces and return them sequence by sequence, those left open last and marked so."""
    bins, rows, tokens, number = OpenSequences(capacity), [], 0, first

    def batch() -> pa.RecordBatch:
        docs, numbers, starts, ids, sequences, offsets, opened = zip(*rows, strict=True)
        ends = np.cumsum([0, *map(len, ids)])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
        columns = [docs, numbers, starts, lists, sequences, offsets, opened]
        return pa.RecordBatch.from_arrays([c if c is lists else pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    def close(sequence: list[Piece], left_open: bool) -> None:
        nonlocal number, tokens
        offset = 0
        for p in sequence:
            rows.append((*p, number, offset, left_open))
            offset += len(p.ids)
        number, tokens = number + 1, tokens + offset

    for piece in pieces:
        if closed := bins.add(piece):
            close(closed, False)
        if tokens >= 1 << 20:
            yield batch()
            rows, tokens = [], 0
    while bins.count:
        close(bins.fullest(), True)
    if rows:
        yield batch()


def pack(docs: DataFrame, path: str, capacity: int = 4096, end: int | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack the token ids of all whole texts into few sequences of at most ``capacity`` tokens.

    ``path`` is a tokenizer file that cuts words at white space; ``end`` is an id
    added after each document. Only documents longer than a sequence are cut.
    Returns one row for each piece: the id, ``piece`` (from 0), ``start`` (tokens of
    the document before it), ``token_ids``, ``sequence_id`` and ``offset`` (place in
    the sequence, without gaps from 0). A null or empty text holds only the end id,
    and has no piece if there is none. Null and repeated ids are packed row by row;
    no rows give no pieces. Other columns are left out.
    """
    spark = docs.sparkSession
    name = shared_file(docs, path)
    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    doc_type = rows.schema["doc"].dataType
    fields = [("doc", doc_type), ("piece", IntegerType()), ("start", LongType()), ("token_ids", ArrayType(IntegerType())), ("sequence_id", LongType()), ("offset", LongType()), ("open", BooleanType())]
    schema = StructType([StructField(n, t) for n, t in fields])
    arrow = pa.schema([(n, to_arrow_type(t)) for n, t in fields])

    def numbers(level: int) -> int:
        """First sequence number of this task: levels and tasks never share one."""
        return (level << 56) + (TaskContext.get().partitionId() << 32)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder, last = ChunkEncoder(SparkFiles.get(name)), np.array([] if end is None else [end], np.int32)
        for batch in batches:
            for part in slices(batch):
                for doc, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1)), strict=True):
                    yield from cut(doc, np.concatenate([ids, last]), capacity)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for doc, number, start, ids in zip(*(batch.column(i).to_pylist() for i in range(3)), batch.column(3), strict=True):
                yield Piece(doc, number, start, ids.values.to_numpy())

    def packed(df: DataFrame, pieces, level: int) -> DataFrame:
        work = lambda batches: _packed(pieces(batches), capacity, numbers(level), arrow)
        return stage(df.mapInArrow(work, schema), "sequences")

    level, current, done = 0, packed(rows, encoded, 0), None
    while True:
        tasks = current.where("open").select(F.shiftright("sequence_id", 32).alias("task")).distinct().count()
        closed = current if tasks < 2 else current.where("not open")
        done = closed if done is None else done.union(closed)
        if tasks < 2:
            return done.select(F.col("doc").alias(doc_id), "piece", "start", "token_ids", "sequence_id", "offset")
        level += 1
        # mixed lengths: with long pieces first, their sequences would close before short ones could fill them
        left = current.where("open").coalesce(ceil(tasks / MERGED)).sortWithinPartitions(F.xxhash64("sequence_id", "offset"))
        current = packed(left, again, level)
