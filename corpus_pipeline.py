"""Preparing a document corpus for training, stage by stage.

``STAGES`` lists the stages in order.  Each takes (spark, docs, data_dir) and
returns the documents it keeps; ``run`` writes every stage's result as Parquet
into the shared folder and hands it to the next, so a lost executor or a later
failure repeats one stage at most.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caratflow.llm import decontaminate, exact_dedup, near_dedup, pieces, quality
from caratflow.llm.queries import graded, model_path
from caratflow.session import new_run_dir
from caratflow.sources.tables import read_table


def drop_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are more likely good text than poor text."""
    model = quality.learn_grades(docs, graded(read_table(spark, data_dir, "labels")))
    return quality.grade_documents(docs, model).filter("tail_probability >= 0.5").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that near copies link together, from four fifths of common shingles on."""
    return near_dedup.drop_near_copies(docs, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    found = decontaminate.find_benchmark(docs, read_table(spark, data_dir, "benchmark"))
    return found.filter("size(hit_words) = 0").select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn the texts into token ids for training: (doc_id, lang, source, n_tokens, token_ids)."""
    tokens = pieces.encode_texts(docs, pieces.load_model(model_path()), keep=("doc_id", "lang", "source"))
    return tokens.select("row.*", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("exact dedup", drop_exact_copies),
    ("MinHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        kept = stage(spark, docs, data_dir)
        kept.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(kept.schema).parquet(f"{folder}/{number}")
    return docs
