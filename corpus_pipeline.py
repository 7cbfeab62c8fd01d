"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before it kept: toxic documents go, near duplicates are cut to one per
group, passages that repeat are removed, sources are mixed to their weights, and the rest is packed.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.llm.mixing import mix_sources
from flightops.llm.near_duplicates import near_duplicate_groups
from flightops.llm.packing import pack_documents
from flightops.llm.passages import without_repeats
from flightops.llm.toxicity import FLAGGED, fit_toxicity, toxicity
from flightops.operators.joins import join_null_safe, small
from flightops.session import shared_folder, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model, fitted on the labelled ones, finds toxic."""
    labels = spark.read.parquet(table_path(folder, "labels")).select("doc_id", "toxic")
    model = fit_toxicity(docs.select("doc_id", "text"), labels)
    return docs.where(toxicity("text", model) < FLAGGED)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; repeated rows go too."""
    groups = near_duplicate_groups(docs.select("doc_id", "text")).groupBy("doc_id").agg(
        F.min("component_id").alias("component_id"), F.count("*").alias("rows")).where("component_id <> doc_id or rows > 1").checkpoint()
    repeated = small(groups.where("component_id = doc_id").select("doc_id"))
    return (docs.join(small(groups.select("doc_id")), "doc_id", "left_anti").select(docs.columns)
            .unionByName(docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates()))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that repeat; a text without any stays as it is, one that held nothing else goes."""
    done = without_repeats(docs, keep_text=True).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    columns = {c: F.col("row").getField(c) for c in docs.columns if c != "text"} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n_removed") > 0, F.char_length("kept")).otherwise(columns["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return done.select(*[columns[c].alias(c) for c in docs.columns])


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources weigh 3, 1 and 2 in turn.

    Documents without an id are told apart by their content; equal ones are taken once, with the copies of all.
    """
    content = F.when(F.col("doc_id").isNull(), F.xxhash64(*docs.columns))
    keyed = docs.withColumn("content", content)
    mix = (mix_sources(keyed.select(F.struct("doc_id", "content").alias("doc_id"), "source", "text"), [3, 1, 2], 1.5)
           .select("doc_id.*", "copies").groupBy("doc_id", "content")
           .agg(F.when(F.col("doc_id").isNull(), F.sum("copies")).otherwise(F.max("copies")).cast("int").alias("copies")))
    each = keyed.where("doc_id is not null").unionByName(keyed.where("doc_id is null").dropDuplicates())
    return (join_null_safe(each, mix.where("copies > 0"), ["doc_id", "content"])
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of at most 1,024."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    target = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(folder, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
