"""The corpus pipeline: from raw documents to a mixed and tokenised training set.

Each stage is a function of (spark, docs, data folder). Its result is written as Parquet, and the
next stage reads it, so a lost executor costs at most the stage it was working on.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laminar.llm.byte_bpe import encode_texts, read_ranks
from laminar.llm.jaccard_join import near_duplicates
from laminar.llm.language_id import fit_language_model, keep_identified
from laminar.llm.line_dedup import delete_repeated_lines
from laminar.llm.mixing import mix_documents
from laminar.llm.queries import MIX_WEIGHTS, RANKS_FILE
from laminar.session import work_root
from laminar.sources import read_table

# A document is dropped if no language reaches this probability. It is low, so that short texts and
# texts in two languages pass.
LEAST_LANGUAGE_SCORE = 0.3


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in a language that the labelled documents know."""
    return keep_identified(docs, fit_language_model(docs, F.lit(True)), LEAST_LANGUAGE_SCORE)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents that consist of them go entirely."""
    cut = delete_repeated_lines(docs)
    rest = cut.toDF(*[f"c{i}" for i in range(len(docs.columns))], "removed")  # names that cannot clash
    text = F.col(f"c{docs.columns.index('text')}")
    rest = rest.filter((F.col("removed") == 0) | text.rlike(r"\S"))
    if "n_chars" in docs.columns:
        count = f"c{docs.columns.index('n_chars')}"
        rest = rest.withColumn(count, F.when(F.col("removed") == 0, F.col(count)).otherwise(F.length(text)))
    return rest.drop("removed").toDF(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that of the least doc_id, of each group with similar word shingles."""
    copies = near_duplicates(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source reaches its share of the words."""
    return mix_documents(docs, MIX_WEIGHTS)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with the text that decoding them gives back."""
    encoded = encode_texts(docs, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)))
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids", F.decode("decoded", "UTF-8").alias("text")
    )


STAGES = [
    ("language", identify_language),
    ("lines", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; results lie below the shared checkpoint folder."""
    docs = read_table(spark, data_dir, "documents")
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
