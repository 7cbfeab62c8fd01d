"""Count the tokens of every text without keeping the tokens."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.llm.pieces import byte_balanced, piece_tokenizer
from flightops.session import table_path

CONTEXT_TOKENS = 2048


def count_tokens(texts: list[str | None], tokenizer_path: str) -> list[int]:
    """Token counts of ``texts``, worked through in batches of about equal bytes."""
    tokenizer = piece_tokenizer(tokenizer_path, "count", len)
    counts = [0] * len(texts)
    for owners, blocks in byte_balanced(texts):
        for owner, (_, values) in zip(owners, tokenizer.block_values(blocks)):
            counts[owner] += sum(values)
    return counts


def token_count(text: Column | str, tokenizer_path: str) -> Column:
    """Number of tokens of ``text``, as the tokenizer file gives them without added special tokens.

    Null and empty texts have 0 tokens. Only the counts leave the Python worker. Very long texts
    are cut between two words, where no token can reach over, and their counts added up.
    """
    @F.arrow_udf("long")
    def counted(batch: pa.Array) -> pa.Array:
        return pa.array(count_tokens(batch.to_pylist(), tokenizer_path), pa.int64())

    return counted(text)


def with_token_counts(docs: DataFrame, tokenizer_path: str, limit: int = CONTEXT_TOKENS,
                      text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every row."""
    return (docs.withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
            .withColumn("n_tokens", token_count(text, tokenizer_path))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Bytes, tokens and whether the context length is exceeded, for every document of the corpus."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return with_token_counts(docs, path).select("doc_id", "n_bytes", "n_tokens", "over_limit")
