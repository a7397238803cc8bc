"""Exact duplicates by an extendible-hash index kept in shared files.

Every distinct text has one entry, found by its 64-bit hash.  The leading
bits of a hash pick a slot of a directory, and the slot names a bucket, which
is one folder of the index.  While a bucket holds too many entries, the
directory doubles and that bucket splits in two.  Texts that share a hash are
told apart by their bytes and chained in one index row.

Grouping compares whole texts and combines copies before the shuffle, so a
text with very many copies arrives as one row per task; the documents are then
joined to the index by hash, without their texts.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caratflow.session import new_run_dir

MOST_SLOTS = 4096


def mark_copies(docs: DataFrame, bucket_entries: int = 50_000, hash_bits: int = 64) -> DataFrame:
    """Say for every document which row of its group of equal texts stays.

    Returns (doc_id, keep_id, group_size, kept, text_sha256), one row per row of
    ``docs``.  The largest ``doc_id`` stays; rows that repeat it all stay, and a
    group without any id stays whole.  A null text counts as empty.
    ``hash_bits`` shortens the hash, which lengthens the chains but changes no
    result.
    """
    index = _read_index(docs, bucket_entries, hash_bits)
    text = F.coalesce(F.col("text"), F.lit(""))
    keys = docs.select("doc_id", _hash(text, hash_bits).alias("hash"), F.sha2(text, 256).alias("text_sha256"))
    entry = F.filter("chain", lambda e: e["text_sha256"] == F.col("text_sha256"))[0]
    return (keys.join(index, "hash").withColumn("entry", entry)
            .select("doc_id", F.col("entry.keep_id").alias("keep_id"), F.col("entry.group_size").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("entry.keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """One document for each distinct text, with all its columns; null texts count as empty.

    Of rows that repeat the id that stays, or of equal texts without any id, a hash of
    their other columns picks one.  They are combined before the shuffle.
    """
    sha = F.sha2(F.coalesce("text", F.lit("")), 256)
    others = F.xxhash64(F.to_json(F.struct(*(docs[c] for c in docs.columns if c != "text"))))
    once = docs.groupBy("doc_id", sha.alias("sha")).agg(F.max_by(F.struct(*(docs[c] for c in docs.columns)), others).alias("row"))
    stays = (mark_copies(docs).filter("kept").select(F.col("doc_id").alias("keep_id"), F.col("text_sha256").alias("keep_sha"))
             .distinct())
    same = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("sha") == F.col("keep_sha"))
    return once.join(stays, same, "left_semi").select("row.*")


def _hash(text: Column, bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(text), 64 - bits)


def _read_index(docs: DataFrame, bucket_entries: int, hash_bits: int) -> DataFrame:
    """Write the index into the shared folder and read it: (bucket, hash, chain)."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "text-index")
    text = F.coalesce(F.col("text"), F.lit(""))
    (docs.select("doc_id", text.alias("text"), _hash(text, hash_bits).alias("hash"))
     .groupBy("hash", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
     .groupBy("hash").agg(F.collect_list(F.struct(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
                          .alias("chain"))
     .write.parquet(f"{folder}/entries"))
    entries = spark.read.parquet(f"{folder}/entries")
    slot_bits = min(hash_bits, MOST_SLOTS.bit_length() - 1)
    slot = F.shiftrightunsigned("hash", hash_bits - slot_bits).cast("int")
    fill = dict(entries.groupBy(slot.alias("slot")).agg(F.sum(F.size("chain"))).collect())  # MOST_SLOTS rows at most
    directory = grow_directory([fill.get(i, 0) for i in range(1 << slot_bits)], bucket_entries)
    depth = len(directory).bit_length() - 1
    bucket = F.lit(directory)[F.shiftrightunsigned("hash", hash_bits - depth).cast("int")] if depth else F.lit(0)
    (entries.withColumn("bucket", bucket).repartition("bucket").sortWithinPartitions("bucket", "hash")
     .write.partitionBy("bucket").parquet(f"{folder}/buckets"))
    return spark.read.schema(entries.schema).parquet(f"{folder}/buckets")  # without rows there is no file to tell it


def grow_directory(fill: list[int], bucket_entries: int) -> list[int]:
    """The bucket of each directory slot, given the entries under each finest slot.

    The directory starts with one slot and doubles while a bucket is overfull;
    buckets that fit stay whole and are shared by several slots.
    """
    directory, buckets = [0], 1
    held = {0: sum(fill)}
    while len(directory) < len(fill) and max(held.values()) > bucket_entries:
        directory = [bucket for bucket in directory for _ in range(2)]
        width = len(fill) // len(directory)
        for slot in range(0, len(directory), 2):
            if held[directory[slot]] > bucket_entries:
                directory[slot + 1] = buckets
                buckets += 1
        held = dict.fromkeys(directory, 0)
        for slot, bucket in enumerate(directory):
            held[bucket] += sum(fill[slot * width:(slot + 1) * width])
    return directory
