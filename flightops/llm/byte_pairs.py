"""Byte-level byte-pair encoding by prefixes, and decoding.

Two tokens may stand side by side in an encoding exactly if encoding their joined bytes gives the two
back. And a sequence of tokens is an encoding exactly if all its neighbours may stand side by side. So
each prefix of a byte string has one last token: the one that ends there and may follow the last token
of what is before it. A table of these last tokens holds the encodings of all prefixes at once. Appending
bytes only adds entries, and after an edit only the entries near it change.

A text is first split into pieces by a pattern, and each different piece is encoded once per worker.
"""

from __future__ import annotations

import base64
import hashlib
import math
import os
import struct
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.llm.pieces import byte_balanced
from flightops.session import table_path

# Where texts are split before encoding: English contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 1_000_000
CACHED_PAIRS = 2_000_000
ENCODING_SCHEMA = "n_tokens long, ids_sha256 string, decoded_sha256 string"


class Vocabulary:
    """Tokens by rank, and which of them may follow each other. Merges happen in the order of their ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.pairs: dict[tuple[int, int], bool] = {}
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, float]]] = {}

    def halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two parts whose merge makes the token."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, place = min((self.ranks.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[place:place + 2] = [parts[place] + parts[place + 1]]
        return parts[0], parts[1]

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """What stands at one end of the token (0 left, 1 right) while it forms, each with the rank that ends it."""
        found = self.edges.get((token, side))
        if found is None:
            found = [(token, math.inf)]
            if len(token) > 1:
                within = self.edge(self.halves(token)[side], side)
                found = [*within[:-1], (within[-1][0], self.ranks[token]), *found]
            self.edges[token, side] = found
        return found

    def may_follow(self, first: int, second: int) -> bool:
        known = self.pairs.get((first, second))
        if known is None:
            if len(self.pairs) >= CACHED_PAIRS:
                self.pairs.clear()
            known = self.pairs[first, second] = self.stays_apart(self.tokens[first], self.tokens[second])
        return known

    def stays_apart(self, first: bytes, second: bytes) -> bool:
        """Whether no merge crosses the border while both tokens form. Of equal ranks the left merge comes first."""
        lefts, rights = self.edge(first, 1), self.edge(second, 0)
        i = j = 0
        while True:
            (left, left_ends), (right, right_ends) = lefts[i], rights[j]
            across = self.ranks.get(left + right)
            if across is not None and across < left_ends and across <= right_ends:
                return False
            if left_ends == right_ends == math.inf:
                return True
            if left_ends <= right_ends:
                i += 1
            else:
                j += 1


class PrefixTable:
    """The last token of every prefix of a byte string, kept up to date while the string changes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        known = len(self.data)
        self.data += more
        self.extend(known, len(self.data))

    def extend(self, known: int, end: int) -> None:
        """Add the entries from ``known`` to ``end``. Long tokens are tried first, as exactly one fits."""
        vocabulary, data, last = self.vocabulary, self.data, self.last
        rank, pair, longest = vocabulary.ranks.get, vocabulary.pairs.get, vocabulary.longest
        for stop in range(known + 1, end + 1):
            for start in range(stop - longest if stop > longest else 0, stop):
                token = rank(data[start:stop])
                if token is not None:
                    if not start:
                        break
                    fits = pair((last[start], token))
                    if fits or (fits is None and vocabulary.may_follow(last[start], token)):
                        break
            else:
                raise ValueError(f"the vocabulary has no token for byte {data[stop - 1]}")
            last.append(token)

    def turn_into(self, data: bytes) -> None:
        """Hold ``data`` instead; what begins like the present string is kept."""
        shared = len(os.path.commonprefix([self.data, data]))
        del self.last[shared + 1:]
        self.data = data
        self.extend(shared, len(data))

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` in place of the bytes from ``start`` to ``end``; returns how many entries were found anew.

        Behind the edit an entry rests on its bytes and on as many entries before it as the longest
        token has bytes. Once so many are as they were, so are all the others.
        """
        rest = self.last[end + 1:]
        self.data = self.data[:start] + new + self.data[end:]
        del self.last[start + 1:]
        same = 0
        for place in range(start + 1, len(self.data) + 1):
            behind = place - start - len(new) - 1
            if same >= self.vocabulary.longest:
                self.last += rest[behind:]
                return place - start - 1
            self.extend(place - 1, place)
            same = same + 1 if behind >= 0 and rest[behind] == self.last[-1] else 0
        return len(self.data) - start

    def ids(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class BytePairEncoder(dict):
    """Encodes texts. As a dict it holds the ids of the pieces seen before, as unsigned 32-bit little-endian integers."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        super().__init__()
        with open(path, "rb") as lines:
            self.vocabulary = Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})
        self.pattern = regex.compile(pattern)

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces not seen before, in order, so that each starts from what it shares with the last."""
        if len(self) + len(pieces) > CACHED_PIECES:
            self.clear()
        table = PrefixTable(self.vocabulary)
        for data in sorted(map(str.encode, pieces.difference(self))):
            ids = [self.vocabulary.ranks.get(data)]
            if ids[0] is None:
                table.turn_into(data)
                ids = table.ids()
            self[data.decode()] = struct.pack(f"<{len(ids)}I", *ids)

    def encode_blocks(self, blocks: list[str]) -> list[bytes]:
        pieces = [self.pattern.findall(block) for block in blocks]
        self.learn(set().union(*pieces))
        return [b"".join(map(self.__getitem__, own)) for own in pieces]

    def encode(self, texts: list[str | None]) -> Iterator[tuple[int, bytes]]:
        """The ids of each text, maybe in several parts: place of the text, ids. Memory is set by blocks, not by texts."""
        for owners, blocks in byte_balanced(texts):
            yield from zip(owners, self.encode_blocks(blocks))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, memoryview(ids).cast("I")))


_ENCODERS: dict[str, BytePairEncoder] = {}


def encoder(path: str) -> BytePairEncoder:
    """The worker's own encoder for the rank file at ``path``."""
    if path not in _ENCODERS:
        _ENCODERS[path] = BytePairEncoder(path)
    return _ENCODERS[path]


def encode(text: Column | str, ranks_path: str) -> Column:
    """The token ids of a text as unsigned 32-bit little-endian integers. Null and empty texts have none."""
    @F.arrow_udf("binary")
    def encoded(batch: pa.Array) -> pa.Array:
        parts = [[] for _ in batch]
        for place, ids in encoder(ranks_path).encode(batch.to_pylist()):
            parts[place].append(ids)
        return pa.array(map(b"".join, parts), pa.binary())

    return encoded(text)


def decode(ids: Column | str, ranks_path: str) -> Column:
    """The bytes that token ids (as ``encode`` gives them) stand for. Null ids give none."""
    @F.arrow_udf("binary")
    def decoded(batch: pa.Array) -> pa.Array:
        own = encoder(ranks_path)
        return pa.array((own.decode(ids.as_py() or b"") for ids in batch), pa.binary())

    return decoded(ids)


def round_trip(text: Column | str, ranks_path: str) -> Column:
    """Token count and the hashes of the ids and of the bytes decoded from them, without moving either."""
    @F.arrow_udf(ENCODING_SCHEMA)
    def hashed(batch: pa.Array) -> pa.Array:
        own = encoder(ranks_path)
        counts, hashes = [0] * len(batch), [(hashlib.sha256(), hashlib.sha256()) for _ in batch]
        for place, ids in own.encode(batch.to_pylist()):
            counts[place] += len(ids) // 4
            hashes[place][0].update(ids)
            hashes[place][1].update(own.decode(ids))
        columns = [counts, [ids.hexdigest() for ids, _ in hashes], [decoded.hexdigest() for _, decoded in hashes]]
        return pa.StructArray.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
                                           pa.array(columns[2], pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return hashed(text)


def document_encodings(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Every document's number of tokens, and hashes of its token ids and of the bytes that they decode to."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(table_path(folder, "documents"))
    return docs.select("doc_id", round_trip("text", path).alias("found")).select("doc_id", "found.*")
