"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Merging pairs from scratch costs time for every change of a text. Here each
byte prefix of a pre-token keeps the one token that can end its encoding. That
token is unique: it is the suffix whose pairing with the previous prefix's last
token no merge would break. Appending bytes only adds entries to the table, and
an edit recomputes entries only until they agree with the old ones again.
"""

from __future__ import annotations

import base64
from array import array
from itertools import chain
from math import inf

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField

from tickerlake.llm.columns import add_columns, keep, texts_of

#: How the vocabulary's public tokenizer cuts a text before merging; white space is Unicode's White_Space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
#: Encoded pre-tokens that one worker keeps, and their characters in all.
CACHED, CACHED_CHARS = 150_000, 3_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 and number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixEncoder:
    """Encodes single pre-tokens; ``ranks`` holds every token's bytes and merge rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        #: The longest token with a given ending of up to three bytes: no longer one need be tried there.
        self.reach: dict[bytes, int] = {}
        for token in ranks:
            self.reach[token[-3:]] = max(len(token), self.reach.get(token[-3:], 0))
        self._edges: dict[tuple[bytes, int], list[tuple[bytes, float]]] = {}
        self._fits: dict[tuple[bytes, bytes], bool] = {}

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge makes ``token``."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            best = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], inf))
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts[0], parts[1]

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The tokens that stand at one edge of ``token`` while it is merged, each with the rank that absorbs it."""
        known = self._edges.get((token, side))
        if known is None:
            known = [(token, inf)]
            if len(token) > 1:
                inner = self._edge(self._halves(token)[side], side)
                known = [*inner[:-1], (inner[-1][0], self.ranks[token]), *known]
            self._edges[token, side] = known
        return known

    def fits(self, left: bytes, right: bytes) -> bool:
        """Whether merging ``left + right`` ends with just these two tokens."""
        known = self._fits.get((left, right))
        if known is None:
            if len(self._fits) > CACHED:
                self._fits.clear()
            known = self._fits[left, right] = self._no_merge_across(self._edge(left, 1), self._edge(right, 0))
        return known

    def _no_merge_across(self, left: list[tuple[bytes, float]], right: list[tuple[bytes, float]]) -> bool:
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            across = self.ranks.get(a + b, inf)
            if across < a_ends and across <= b_ends and across < inf:
                return False
            if a_ends == b_ends == inf:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def table(self, piece: bytes, known: list[int] | None = None) -> list[int]:
        """Length of the last token of every prefix; ``known`` is the table of a prefix to continue."""
        last = list(known or [0])
        ranks, reach, pairs = self.ranks, self.reach, self._fits
        for end in range(len(last), len(piece) + 1):
            for start in range(max(0, end - reach.get(piece[max(0, end - 3) : end], 2)), end):
                token = piece[start:end]
                if token in ranks:
                    if start:
                        before = piece[start - last[start] : start]
                        fits = pairs.get((before, token))
                        if not (self.fits(before, token) if fits is None else fits):
                            continue
                    last.append(end - start)
                    break
        return last

    def edit(self, piece: bytes, last: list[int], start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace ``piece[start:end]`` and recompute the table only near the change."""
        changed = piece[:start] + new + piece[end:]
        table, shift, reach = last[: start + 1], len(new) - (end - start), self.longest
        while len(table) <= len(changed):
            table = self.table(changed[: len(table) + reach - 1], table)
            at = len(table)
            if at - 2 * reach > start + len(new) and table[at - reach :] == last[at - reach - shift : at - shift]:
                return changed, table + last[at - shift :]
        return changed, table

    def tokens(self, piece: bytes, last: list[int] | None = None) -> list[int]:
        """Token ids of ``piece``, read backwards from its table."""
        last = last or self.table(piece)
        end, ids = len(piece), []
        while end:
            ids.append(self.ranks[piece[end - last[end] : end]])
            end -= last[end]
        return ids[::-1]


class TextEncoder:
    """Encodes whole texts: cut by the split pattern, then each piece by its prefix table."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.pieces = regex.compile(pattern).findall
        self.encoder = PrefixEncoder(ranks)
        #: Ids of known pieces as four bytes each, which join faster than lists.
        self.cache: dict[str, bytes] = {}
        self.chars = 0

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        cut = [self.pieces(t) for t in texts]
        distinct = set(chain.from_iterable(cut))
        missing = distinct.difference(self.cache)
        self.chars += sum(map(len, missing))
        if len(self.cache) + len(missing) > CACHED or self.chars > CACHED_CHARS:
            # frequent pieces occur here too, and stay
            self.cache = {piece: self.cache[piece] for piece in distinct.difference(missing)}
            self.chars = sum(map(len, distinct))
        piece, last = b"", [0]
        for key in sorted(missing):  # neighbours share prefixes, whose entries stay as they are
            new, same = key.encode(), len(piece)
            while not new.startswith(piece[:same]):
                same = same - 1 if same < 32 else same // 2
            piece, last = new, self.encoder.table(new, last[: same + 1])
            self.cache[key] = array("i", self.encoder.tokens(piece, last)).tobytes()
        return [np.frombuffer(b"".join(map(self.cache.__getitem__, pieces)), np.int32) for pieces in cut]


def _lists(rows: list[np.ndarray]) -> pa.Array:
    """An Arrow column with one list of ids for each row."""
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    values = np.concatenate([np.empty(0, np.int32), *rows])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int32()))


class TokenBytes:
    """Turns token ids back into bytes, many at once."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        shift = self.starts[ids] - (np.cumsum(sizes) - sizes)
        return self.data[np.arange(sizes.sum()) + np.repeat(shift, sizes)].tobytes()


def shared_file(df: DataFrame, path: str) -> str:
    """Send a vocabulary file to every executor; returns the name to look it up by."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def encode(docs: DataFrame, ranks_path: str, text: str = "text", output: str = "token_ids") -> DataFrame:
    """Append the token ids of every whole text; a null or empty text gives an empty list.

    Repeated rows are encoded alike, and a column already named ``output`` is replaced.
    """
    name = shared_file(docs, ranks_path)

    def prepare():
        # kept for the worker's next tasks, which then find known pieces
        encoder = keep(__name__, SparkFiles.get(name), lambda path: TextEncoder(read_ranks(path)))
        return lambda column: [_lists(encoder.encode(texts_of(column)))]

    return add_columns(docs, text, [StructField(output, ArrayType(IntegerType()))], prepare)


def decode(tokens: DataFrame, ranks_path: str, ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """Append the bytes that the token ids stand for; null or no ids give empty bytes, an unknown id fails."""
    name = shared_file(tokens, ranks_path)

    def prepare():
        tokens_of = TokenBytes(read_ranks(SparkFiles.get(name)))

        def compute(column: pa.Array) -> list[pa.Array]:
            rows = (column[i].values for i in range(len(column)))
            return [pa.array([tokens_of.decode(np.asarray(r)) if r is not None and len(r) else b"" for r in rows], pa.binary())]

        return compute

    return add_columns(tokens, ids, [StructField(output, BinaryType())], prepare)
