"""Tokenize texts piece by piece, so that a piece that repeats is tokenized once per Python worker.

A piece is a run of non-white characters with at most one space before it, or a run of white
space. No token of a word-based tokenizer reaches over the end of a piece, so the tokens of a text
are the tokens of its pieces, one after the other. Special strings (such as an end-of-text mark) in
a text are pieces of their own and get the tokenizer's default treatment.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from typing import Any

WHITE = "\t-\r \x85\xa0  -     　"
PIECE = re.compile(rf" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
# A long text may be cut before a single space between two words.
SAFE_CUT = re.compile(rf"(?<=[^{WHITE}])(?= [^{WHITE}])")

BLOCK_CHARS = 1 << 20
BATCH_BYTES = 1 << 20
MAX_CACHED_PIECES = 1_000_000


def text_blocks(text: str, size: int = BLOCK_CHARS) -> Iterator[str]:
    """Cut a long text at safe places into blocks of about ``size`` characters."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


class PieceTokenizer:
    """Maps texts to one value per piece, e.g. its token count or its token ids."""

    def __init__(self, path: str, value: Callable[[Any], Any]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.value = value
        self.cache: dict[str, Any] = {}
        special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def split(self, text: str) -> list[str]:
        if self.special is None or not self.special.search(text):
            return PIECE.findall(text)
        parts = self.special.split(text)
        return [piece for i, part in enumerate(parts) for piece in ([part] if i % 2 else PIECE.findall(part))]

    def learn(self, pieces: set[str]) -> None:
        """Tokenize the pieces not seen yet, in batches of about equal bytes."""
        if len(self.cache) + len(pieces) > MAX_CACHED_PIECES:
            self.cache.clear()
        batch, held = [], 0
        for piece in pieces.difference(self.cache):
            batch.append(piece)
            held += len(piece) + 16
            if held >= BATCH_BYTES:
                self._encode(batch)
                batch, held = [], 0
        self._encode(batch)

    def _encode(self, batch: list[str]) -> None:
        encoded = self.tokenizer.encode_batch(batch, add_special_tokens=False)
        self.cache.update(zip(batch, map(self.value, encoded)))

    def block_values(self, blocks: list[str]) -> list[tuple[list[str], list[Any]]]:
        """The pieces of each block with their values; learns the new pieces of all blocks together."""
        pieces = [self.split(block) for block in blocks]
        self.learn(set().union(*pieces))
        return [(own, [self.cache[piece] for piece in own]) for own in pieces]


_TOKENIZERS: dict[tuple[str, str], PieceTokenizer] = {}


def piece_tokenizer(path: str, kind: str, value: Callable[[Any], Any]) -> PieceTokenizer:
    """The worker's own tokenizer for ``path``; ``kind`` names what ``value`` gives."""
    key = (path, kind)
    if key not in _TOKENIZERS:
        _TOKENIZERS[key] = PieceTokenizer(path, value)
    return _TOKENIZERS[key]


def byte_balanced(texts: list[str | None], limit: int = BATCH_BYTES) -> Iterator[tuple[list[int], list[str]]]:
    """Group the blocks of all texts into batches of about ``limit`` characters: (index of the text, block) lists."""
    owners, blocks, held = [], [], 0
    for i, text in enumerate(texts):
        for block in text_blocks(text or "", limit):
            owners.append(i)
            blocks.append(block)
            held += len(block)
            if held >= limit:
                yield owners, blocks
                owners, blocks, held = [], [], 0
    if blocks:
        yield owners, blocks
