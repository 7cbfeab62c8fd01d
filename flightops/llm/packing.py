"""Pack tokenized documents, in order, into sequences of at most a fixed length.

The documents of a partition form one stream of tokens. A dynamic program chooses where to cut it:
the cost of a sequence is its padding, plus a penalty when it ends inside a document (small at the
end of a sentence, larger elsewhere). For the cut at ``j`` the best earlier cut ``i`` minimises
``best[i] + i`` over the last ``length`` tokens, which a monotone queue gives in constant time.
A sequence may also end, without padding, at half the length, a power of two; that is tried as well.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.llm.texts import portions
from flightops.session import table_path

SEQUENCE_TOKENS = 1024
STREAM_TOKENS = 1 << 18
SENTENCE_CUT = 2
WORD_CUT = 12
WORD_GAP = 24
FAR = 1 << 60

PIECE_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
SPARK_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def choose_cuts(places: list[int], penalties: list[int], length: int) -> list[int]:
    """Cuts, the last place included, of least padding plus penalties.

    ``places`` are ascending token positions where the stream may be cut, at most ``length`` apart,
    starting above 0; ``penalties`` belong to them.
    """
    half = 1 << (length - 1).bit_length() - 1
    at = {0: 0}
    where, best, before = [0], [0], [0]
    queue: deque[int] = deque([0])
    for n, (place, penalty) in enumerate(zip(places, penalties), 1):
        while where[queue[0]] < place - length:
            queue.popleft()
        chosen = queue[0]
        cost = best[chosen] + where[chosen] + length - place
        full = at.get(place - half)
        if full is not None and best[full] < cost:
            cost, chosen = best[full], full
        cost += penalty
        where.append(place)
        best.append(cost)
        before.append(chosen)
        at[place] = n
        while queue and best[queue[-1]] + where[queue[-1]] >= cost + place:
            queue.pop()
        queue.append(n)
    cuts, n = [], len(places)
    while n:
        cuts.append(where[n])
        n = before[n]
    return cuts[::-1]


class ByteTokenizer:
    """A byte-level BPE tokenizer file (JSON), run by tiktoken, which gives the same ids several times faster."""

    SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str):
        import tiktoken

        self.path = path
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        # The file writes the 188 printable bytes as themselves and the others as the characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [byte for byte in range(256) if byte not in printable]
        byte_of = {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=self.SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.ends_sentence = np.zeros(max([*ranks.values(), *special.values()]) + 1, bool)
        self.starts_word = self.ends_sentence.copy()
        for token, i in ranks.items():
            self.ends_sentence[i] = token[-1:] in (b".", b"!", b"?", b"\n")
            self.starts_word[i] = token[:1].isspace()

    def ids(self, text: str) -> list[int]:
        try:
            return self.encoding.encode(text, allowed_special="all")
        except ValueError:  # its pattern engine gives up on runs of about a million white-space characters
            return self.whole_file.encode(text, add_special_tokens=False).ids

    @cached_property
    def whole_file(self):
        """The file as its own library runs it, without truncation or padding."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def cut_places(self, ids: np.ndarray, gap: int = WORD_GAP) -> tuple[np.ndarray, np.ndarray]:
        """Where a document may be cut, as token positions with penalties; its end, at no penalty, comes last.

        Allowed are sentence ends and, in every stretch of ``gap`` tokens, the first start of a word
        (the stretch's own start if it has none).
        """
        sentence = np.flatnonzero(self.ends_sentence[ids[:-1]]) + 1
        inner = ids[gap:len(ids) - 1]
        inner = inner[:len(inner) // gap * gap].reshape(-1, gap)
        word = self.starts_word[inner].argmax(axis=1) + gap * np.arange(1, len(inner) + 1)
        penalty = np.full(len(ids) + 1, -1)
        penalty[word], penalty[sentence], penalty[len(ids)] = WORD_CUT, SENTENCE_CUT, 0
        places = np.flatnonzero(penalty >= 0)
        return places, penalty[places]


class TokenStream:
    """Collects tokenized documents and cuts them into sequences, holding a bounded number of tokens."""

    def __init__(self, length: int, first_sequence: int):
        self.length, self.sequence = length, first_sequence
        self.parts: list[tuple[int, int, int, np.ndarray, np.ndarray, np.ndarray]] = []
        self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray, places: np.ndarray, penalties: np.ndarray) -> Iterator[tuple]:
        """Append a document; yield finished pieces once enough tokens are held."""
        total, start = len(ids), 0
        while start < total:
            room = max(self.length, STREAM_TOKENS - self.tokens)
            stop = total if total - start <= room else int(places[np.searchsorted(places, start + room, "right") - 1])
            inside = (places > start) & (places <= stop)
            self.parts.append((doc_id, start, total, ids[start:stop], places[inside] - start, penalties[inside]))
            self.tokens += stop - start
            start = stop
            if self.tokens >= STREAM_TOKENS:
                yield from self.flush(last=False)

    def flush(self, last: bool = True) -> Iterator[tuple]:
        """Cut what is held; without ``last`` the final sequences stay, to be joined with what follows."""
        if not self.parts:
            return
        starts = np.cumsum([0] + [len(part[3]) for part in self.parts])
        places = np.concatenate([part[4] + at for part, at in zip(self.parts, starts)]).tolist()
        penalties = np.concatenate([part[5] for part in self.parts]).tolist()
        cuts = choose_cuts(places, penalties, self.length)
        if not last:
            kept = max(1, len(cuts) - 16)
            cuts = cuts[:kept]
        part, done = 0, 0
        for cut in cuts:
            at = done
            while at < cut:
                doc_id, start, total, ids, *_ = self.parts[part]
                own = at - int(starts[part])
                size = min(cut - at, len(ids) - own)
                yield (doc_id, start + own, size, ids[own:own + size].tobytes(), total, self.sequence, at - done)
                at += size
                if own + size == len(ids):
                    part += 1
            done = cut
            self.sequence += 1
        rest = []
        for n in range(part, len(self.parts)):
            doc_id, start, total, ids, own_places, own_penalties = self.parts[n]
            skip = max(0, done - int(starts[n]))
            later = own_places > skip
            rest.append((doc_id, start + skip, total, ids[skip:], own_places[later] - skip, own_penalties[later]))
        self.parts, self.tokens = rest, int(starts[-1]) - done


_TOKENIZERS: dict[str, ByteTokenizer] = {}


def tokenized(ids: list, texts: list[str | None], tokenizer_path: str, end_id: int) -> Iterator[tuple]:
    """(doc id, token ids with the end id, cut places, penalties) for each document, in order."""
    if tokenizer_path not in _TOKENIZERS:
        _TOKENIZERS[tokenizer_path] = ByteTokenizer(tokenizer_path)
    tokenizer = _TOKENIZERS[tokenizer_path]
    for doc_id, text in zip(ids, texts):
        tokens = np.array(tokenizer.ids(text or "") + [end_id], "<u4")
        yield (doc_id, tokens, *tokenizer.cut_places(tokens))


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS, end_id: int = 0,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document: where its tokens lie in which sequence.

    A document is its token ids followed by ``end_id``; null and empty texts are just that id. The
    documents of an input partition keep their order and are packed together, with no shuffle.
    Columns: ``doc_id``, ``start`` and ``length`` in the document, ``ids`` (little-endian 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Repeated rows are packed as often as they occur. An empty table gives no rows.
    """
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = TokenStream(length, TaskContext.get().partitionId() << 32)
        for batch in portions(batches):
            rows = []
            for document in tokenized(batch.column(0).to_pylist(), batch.column(1).to_pylist(), tokenizer_path, end_id):
                rows += stream.add(*document)
            yield record(rows)
        yield record(list(stream.flush()))

    def record(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(PIECE_SCHEMA)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECE_SCHEMA)], schema=PIECE_SCHEMA)

    return docs.select(docs[doc_id].cast("long"), docs[text]).mapInArrow(pack, SPARK_SCHEMA)


def packed_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack the whole corpus into sequences of at most 1,024 tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(spark.read.parquet(table_path(folder, "documents")), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
