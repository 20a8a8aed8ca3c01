"""Each corpus operator applied to its whole table, as functions of (spark, data folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laminar.llm.byte_bpe import encode_texts, read_ranks
from laminar.llm.embedding_dedup import link_embeddings
from laminar.llm.host_rules import judge_by_host
from laminar.llm.jaccard_join import near_duplicates
from laminar.llm.language_id import fit_language_model, identify_languages
from laminar.llm.lexical_search import rank_documents
from laminar.llm.line_dedup import delete_repeated_lines
from laminar.llm.mixing import mix_copies
from laminar.llm.quality_classifier import fit_quality_model, score_quality
from laminar.llm.similarity_digest import fingerprint_edits, fit_improbability
from laminar.llm.token_alignment import Vocabularies, align_tokens
from laminar.llm.toxicity import fit_span_tagger, tag_toxicity
from laminar.llm.url_filter import ALLOW, BLOCK, judge_urls
from laminar.sources import read_table

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}

# Weights of the sources in turn.
MIX_WEIGHTS = (1, 2, 3)

# A document is predicted to be toxic, or of good quality, from this probability on.
DECISION = 0.7

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# The two vocabularies whose tokens are aligned.
ALIGNED_RANKS_FILE, ALIGNED_PIECES_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"


def fold(folds: int) -> Column:
    """Which of some equal parts a document falls into, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by URL rules and by the decisions on its aliases."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    mixed = mix_copies(read_table(spark, data_dir, "documents"), MIX_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs, fit_language_model(docs, fold(4) != 2))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and spans of every document, learned from two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_span_tagger(docs, read_table(spark, data_dir, "labels"), fold(3) != 1)
    return tag_toxicity(docs, model).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= DECISION).cast("int").alias("predicted"), "spans"
    )


def host_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it and its source pass the rules."""
    return judge_by_host(read_table(spark, data_dir, "documents"), "source")


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"), fold(4) != 2)
    return score_quality(docs, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= DECISION).cast("int").alias("predicted")
    )


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all embeddings of a label."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the decoded bytes."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    encoded = encode_texts(read_table(spark, data_dir, "documents"), ranks)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by similar word shingles, one row per document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and how many words they had."""
    return delete_repeated_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text", "removed_words")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return rank_documents(read_table(spark, data_dir, "benchmark"), read_table(spark, data_dir, "documents"))


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its text with the second half exchanged, and how alike they are."""
    docs = read_table(spark, data_dir, "documents")
    found = fingerprint_edits(docs, fit_improbability(docs))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, with a digest of the aligned groups."""
    folder = os.environ["TOKENIZER_DIR"]
    vocabularies = Vocabularies.read(read_ranks(os.path.join(folder, ALIGNED_RANKS_FILE)), os.path.join(folder, ALIGNED_PIECES_FILE))
    found = align_tokens(read_table(spark, data_dir, "documents"), vocabularies)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
