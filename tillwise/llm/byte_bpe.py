"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Every prefix of a byte string has one valid last token: the one that its encoding
ends with. A token is valid at the end of a prefix if it and the last token of what
comes before stay two tokens when merged together. Storing the last tokens gives
the encoding of every prefix, lets text be appended without starting over, and
limits the work after an edit to its surroundings.
"""

from __future__ import annotations

import base64
import math
import os
import weakref
from array import array
from collections.abc import Callable
from itertools import islice, pairwise

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.rows import table
from tillwise.llm.texts import add_columns

#: How text is split before encoding: contractions, words, numbers, signs, blanks.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Entries that a worker remembers of split pieces and of token pairs; memory only, no effect on results.
REMEMBERED = 100_000
#: Up to so many bytes, pieces share the last tokens of their common prefixes; longer ones keep their own.
WORD = 100


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one line per token with its bytes in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Remembered(dict):
    """Results of a function by its argument, the oldest forgotten when there are too many."""

    def __init__(self, make: Callable) -> None:
        self.make = make

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            for old in list(islice(self, REMEMBERED // 2)):
                self.pop(old, None)
        self[key] = made = self.make(key)
        return made


class ByteBpe:
    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.packed = {rank: array("I", [rank]).tobytes() for rank in self.tokens}
        self.endings = {token[i:] for token in ranks for i in range(len(token))}
        self.longest = max(map(len, ranks), default=0)
        self.split = regex.compile(split)
        own = weakref.proxy(self)  # a table that held its encoder would outlive the task, until cycles are next collected
        self.edges = Remembered(lambda rank: own._edges(rank))
        self.pairs = Remembered(lambda pair: own._stay_apart(pair))
        self.prefixes = Remembered(lambda data: own._prefix(data))
        self.pieces = Remembered(lambda piece: own._piece(piece))

    def _edges(self, rank: int) -> tuple[list[tuple[bytes, float]], list[tuple[bytes, float]]] | None:
        """The parts that begin and that end a token while merging builds it, each with the rank that uses it up.

        None for a token that merging never builds: the lowest rank goes first, the leftmost of equals.
        """
        token = self.tokens[rank]
        parts = [token[i : i + 1] for i in range(len(token))]
        starts, ends = [], []
        while len(parts) > 1:
            found = [(self.ranks[x + y], i) for i, (x, y) in enumerate(pairwise(parts)) if x + y in self.ranks]
            if not found:
                return None
            used, i = min(found)
            if i == 0:
                starts.append((parts[0], used))
            if i == len(parts) - 2:
                ends.append((parts[-1], used))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [*starts, (token, math.inf)], [*ends, (token, math.inf)]

    def _stay_apart(self, pair: tuple[int | None, int]) -> bool:
        """Whether the second token can come after the first (None: at the start).

        It can't if merging would join parts of both before each is used up by its own token.
        """
        left, right = pair
        if self.edges[right] is None:
            return False
        if left is None:
            return True
        for x, x_used in self.edges[left][1]:
            for y, y_used in self.edges[right][0]:
                joined = self.ranks.get(x + y)
                if joined is not None and joined < x_used and joined <= y_used:
                    return False
        return True

    def endings_of(self, data: bytes, end: int) -> list[int]:
        """Where tokens start that end at `end`, the longest first: most often the valid one."""
        found, start = [], end - 1
        while start >= 0 and (token := data[start:end]) in self.endings:
            if token in self.ranks:
                found.append(start)
            start -= 1
        return found[::-1]

    def _prefix(self, data: bytes) -> tuple[int | None, bytes]:
        """The last token of a short piece's encoding, and all of it: that of what comes before, and the token."""
        if not data:
            return None, b""
        for start in self.endings_of(data, len(data)):
            before, ids = self.prefixes[data[:start]]
            rank = self.ranks[data[start:]]
            if self.pairs[before, rank]:
                return rank, ids + self.packed[rank]
        raise ValueError(f"the vocabulary has no token for byte {data[-1]}")

    def _piece(self, piece: str) -> bytes:
        data = piece.encode()
        if data in self.ranks:  # a piece that is itself a token is that one
            return self.packed[self.ranks[data]]
        return self.prefixes[data][1] if len(data) <= WORD else PrefixEncoding(self, data).ids().tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids as native unsigned 32-bit integers."""
        return b"".join(map(self.pieces.__getitem__, self.split.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, array("I", ids)))


class PrefixEncoding:
    """One split piece with the last token of each of its prefixes."""

    def __init__(self, bpe: ByteBpe, data: bytes = b"") -> None:
        self.bpe, self.data, self.last = bpe, b"", [None]
        self.append(data)

    def _extend(self) -> None:
        """Adds the last token of the next longer prefix."""
        bpe, end = self.bpe, len(self.last)
        for start in bpe.endings_of(self.data, end):
            rank = bpe.ranks[self.data[start:end]]
            if bpe.pairs[self.last[start], rank]:
                self.last.append(rank)
                return
        raise ValueError(f"the vocabulary has no token for byte {self.data[end - 1]}")

    def append(self, more: bytes) -> None:
        """The encoding of the longer piece; earlier prefixes keep theirs."""
        self.data += more
        for _ in more:
            self._extend()

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Puts `new` in place of data[start:stop] and encodes anew until the old last tokens hold again."""
        old, shift = self.last, start + len(new) - stop
        self.data = self.data[:start] + new + self.data[stop:]
        self.last = old[: start + 1]
        agreed = 0
        while len(self.last) <= len(self.data):
            end = len(self.last) - shift
            self._extend()
            agreed = agreed + 1 if end > stop and old[end] == self.last[-1] else 0
            if agreed >= self.bpe.longest:  # a last token depends on no more bytes than that
                self.last += old[end + 1 :]

    def ids(self) -> array:
        if self.data in self.bpe.ranks:
            return array("I", [self.bpe.ranks[self.data]])
        found, end = array("I"), len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.bpe.tokens[found[-1]])
        return found[::-1]


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], column: str = "text", to: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """Adds the token ids of a text column, packed as little-endian unsigned 32-bit integers.

    A NULL or empty text has no tokens. Nothing is a special token.
    """

    def prepare():
        bpe = ByteBpe(ranks)
        return lambda text: (bpe.encode(text),)

    return add_columns(docs, column, f"{to} binary", prepare, keep)


def decode_ids(docs: DataFrame, ranks: dict[bytes, int], column: str = "ids", to: str = "decoded", keep: list[str] | None = None) -> DataFrame:
    """Adds the bytes that packed token ids stand for."""

    def prepare():
        bpe = ByteBpe(ranks)
        return lambda ids: (bpe.decode(ids),)

    return add_columns(docs, column, f"{to} binary", prepare, keep, binary=True)


def default_ranks() -> dict[bytes, int]:
    """The English 50k vocabulary of the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    ranks = default_ranks()
    encoded = encode_texts(table(spark, sf_dir, "documents"), ranks, keep=["doc_id"])
    return decode_ids(encoded, ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
