"""The corpus operators applied to the tables of a data folder.

Every function takes (spark, data_dir) and reads whole tables.
"""
from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caratflow.llm import (chat, decontaminate, exact_dedup, language_id, near_dedup, pieces, quality, repeated_text,
                           token_alignment, toxicity, warc)
from caratflow.session import new_run_dir
from caratflow.sources.tables import read_table


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.mark_copies(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and which items those are."""
    found = decontaminate.find_benchmark(read_table(spark, data_dir, "documents"),
                                         read_table(spark, data_dir, "benchmark"), keep=("doc_id",))
    n_hit = F.size("hit_words").cast("long")
    return found.select("row.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them and told for all.

    Documents whose crc32 of the id leaves 2 when divided by 4 are held out.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    languages = language_id.learn_languages(docs.filter(~held_out))
    told = language_id.identify_languages(docs, languages, keep=("doc_id",)).withColumn("doc_id", F.col("row.doc_id"))
    return told.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group that near copies link together."""
    return near_dedup.mark_near_copies(read_table(spark, data_dir, "documents"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of each document, and whether it is good enough to keep."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.learn_grades(docs, graded(read_table(spark, data_dir, "labels")))
    return quality.grade_documents(docs, model, keep=("doc_id",)).select(
        "row.doc_id", "expected_grade", "tail_probability", (F.col("tail_probability") >= 0.5).alias("kept"))


def graded(labels: DataFrame) -> DataFrame:
    """Grades from the labels: 0 for poor text, 1 for good but toxic text, 2 for good clean text."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).otherwise(2 * F.col("quality") - F.col("toxic"))
                         .alias("grade"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are toxic.  The chain first tells poor text, whose form hides words, then toxic text.

    Few documents are toxic, so a probability of a quarter is enough; of held-out
    clean documents, fewer than one in a thousand reach it.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")
    chain = toxicity.learn_chain(docs, labels, ["poor", "toxic"])
    poor, toxic = (F.col("probabilities")[i] for i in range(2))
    return toxicity.rate_toxicity(docs, chain, keep=("doc_id",)).select(
        "row.doc_id", poor.alias("poor_probability"), toxic.alias("toxic_probability"), (toxic >= 0.25).alias("toxic"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of each document, and whether decoding them gives back the text."""
    model = pieces.load_model(model_path())
    tokens = pieces.encode_texts(read_table(spark, data_dir, "documents"), model, keep=("doc_id", "text"))
    back = pieces.decode_tokens(tokens, model)
    return back.select("row.row.doc_id", F.size("row.token_ids").alias("n_tokens"), "row.token_ids",
                       F.col("text").eqNullSafe(F.col("row.row.text")).alias("lossless"))


def model_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and tell repeated payloads from first ones."""
    folder = new_run_dir(spark, "archives")
    pages = read_table(spark, data_dir, "pages").select(
        F.col("page_id").alias("key"), F.col("url").alias("uri"), F.col("html").cast("binary").alias("payload"))
    warc.write_archives(pages, f"{folder}/warc", segment_bytes=16_384)
    warc.read_archives(spark, f"{folder}/warc").select(
        F.col("key").cast("long").alias("page_id"), F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest")).write.parquet(f"{folder}/records")
    return warc.mark_revisits(spark.read.parquet(f"{folder}/records"))


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as each of its speakers sees it, ready for training."""
    return chat.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages that stand earlier in the corpus."""
    return repeated_text.remove_repeats(read_table(spark, data_dir, "documents")).drop("kept")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece model align in each document."""
    pair = token_alignment.TokenizerPair(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), model_path())
    found = token_alignment.align_tokens(read_table(spark, data_dir, "documents"), pair, keep=("doc_id",), hashed=True)
    return found.select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.col("groups").alias("groups_sha256"))
