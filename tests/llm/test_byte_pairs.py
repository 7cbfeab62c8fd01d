"""Byte-pair encoding against the tiktoken library, and tables that follow edits."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from flightops.llm.byte_pairs import SPLIT_PATTERN, BytePairEncoder, PrefixTable, decode, encode, round_trip


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def own(ranks_path):
    return BytePairEncoder(ranks_path)


@pytest.fixture(scope="module")
def library(own):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=own.vocabulary.ranks, special_tokens={})


# Made-up texts: empty and missing ones, white space, signs, several scripts, a special string, a long run.
TEXTS = ["", None, " ", "\n\n \t x", "it's  the end<|endoftext|>", "Größe 12345 naïve 漢字かな 🙂🙂", "a" * 3000,
         "one two　three\r\n", "x" + " " * 50_000 + "y", "the same text", "the same text"]


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks_path, library):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = docs.select("doc_id", encode("text", ranks_path).alias("ids"), round_trip("text", ranks_path).alias("r"))
    rows = {r.doc_id: r for r in rows.withColumn("back", decode("ids", ranks_path)).collect()}
    for i, text in enumerate(TEXTS):
        ids = np.array(library.encode_ordinary(text or ""), "<u4")
        assert bytes(rows[i].ids) == ids.tobytes()
        assert bytes(rows[i].back) == (text or "").encode()
        assert rows[i].r.n_tokens == len(ids)
        assert rows[i].r.ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
        assert rows[i].r.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_empty_table(spark, ranks_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert docs.select(round_trip("text", ranks_path)).count() == 0


def test_tables_follow_appends_and_edits(own, library):
    chance = random.Random(5)
    for _ in range(200):
        data = bytes(chance.choice(b"abcdefghe tion\xc3\xa9") for _ in range(chance.randint(1, 600)))
        table = PrefixTable(own.vocabulary, data[:10])
        table.append(data[10:])
        assert table.ids() == library._core_bpe.encode_single_piece(data)
        start = chance.randint(0, len(data))
        end = chance.randint(start, min(len(data), start + 20))
        new = bytes(chance.choice(b"ation e") for _ in range(chance.randint(0, 9)))
        table.replace(start, end, new)
        data = data[:start] + new + data[end:]
        assert table.last == PrefixTable(own.vocabulary, data).last
