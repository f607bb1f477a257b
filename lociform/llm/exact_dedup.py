"""Exact deduplication through an extendible-hash index on shared files.

Texts are equal when they are identical after every run of white space is made one space. Each
distinct text is one entry of an index that is keyed by a 64-bit hash and stored in buckets. The
bucket directory starts with one bucket and doubles as long as a bucket is overfull: each such
bucket splits by the next bit of the hash. Tasks own whole buckets, that is, ranges of hash
values. Where several documents share a hash, their texts are fetched and compared byte by byte;
different texts with the same hash form a chain in their bucket.

Texts without a partner are never shuffled: only hashes, digests and ids are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lociform.llm.common import read_table, saved
from lociform.session import new_output_dir

#: Entries that a bucket may hold before it splits.
BUCKET_ENTRIES = 50_000
#: The directory has at most 2**16 places; deeper buckets just grow.
MAX_DEPTH = 16
#: Up to this many ids (8 MB) of documents with a shared hash are broadcast to fetch their texts.
BROADCAST_IDS = 1_000_000


def normalized(text: Column) -> Column:
    """``text`` with every run of white space made one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[ \\t-\\r]{2,}|[\\t-\\r]", " ")


def bucket_directory(places: dict[int, int], capacity: int = BUCKET_ENTRIES,
                     max_depth: int = MAX_DEPTH) -> list[tuple[int, int, int]]:
    """Split buckets until none is overfull: (depth, first place, last place) for each.

    ``places`` counts the entries for each value of the hash's first ``max_depth`` bits, so it has
    at most ``2**max_depth`` items. A bucket of depth d holds the entries whose first d bits agree.
    """
    done, depth = [], 0
    counts = {0: sum(places.values())}
    while True:
        full = {b for b, n in counts.items() if n > capacity and depth < max_depth}
        width = max_depth - depth
        done += [(depth, b << width, ((b + 1) << width) - 1) for b in counts if b not in full]
        if not full:
            break
        depth += 1  # the directory doubles
        counts = {b * 2 + bit: 0 for b in full for bit in (0, 1)}
        for place, n in places.items():
            if (b := place >> (max_depth - depth)) in counts:
                counts[b] += n
    return sorted(done, key=lambda x: x[1])


def _place(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH).cast("int")


def build_index(prints: DataFrame, texts: DataFrame) -> DataFrame:
    """Build the index of distinct texts on shared files and return it.

    ``prints`` has ``id, key, digest`` (hash and SHA-256 of the normalised text) per document, and
    ``texts`` has ``id, text``. The index has one row per distinct text: ``bucket, key, digest,
    keep_id`` (the smallest id) and ``group_size``, stored by bucket.
    """
    spark = prints.sparkSession
    keys = prints.groupBy("key").agg(F.count("*").alias("group_size"), F.min("id").alias("keep_id"),
                                     F.min("digest").alias("digest"))
    keys = saved(keys, "dedup-keys")
    shared = keys.where("group_size > 1").select("key")
    members = saved(prints.join(shared, "key", "left_semi").select(F.col("id").alias("member")),
                    "dedup-members")
    small = members.count() <= BROADCAST_IDS
    fetched = texts.join(F.broadcast(members) if small else members,
                         F.col("id").eqNullSafe(F.col("member")), "left_semi")
    # Equal bytes meet in one group. Copies are counted before the shuffle, so a text that a
    # third of all documents share costs one row per task.
    chains = fetched.withColumn("text", normalized(F.col("text"))).groupBy(
        F.xxhash64("text").alias("key"), "text").agg(
        F.count("*").alias("group_size"), F.min("id").alias("keep_id"))
    chains = chains.select("key", "group_size", "keep_id", F.unhex(F.sha2("text", 256)).alias(
        "digest")).join(shared, "key", "left_semi")
    entries = keys.where("group_size = 1").unionByName(chains)
    places = {r["place"]: r["count"] for r in
              keys.groupBy(_place(F.col("key")).alias("place")).count().collect()}
    buckets = spark.createDataFrame(
        [(n, place) for n, (_, first, last) in enumerate(bucket_directory(places))
         for place in range(first, last + 1) if place in places], "bucket int, place int")
    path = new_output_dir(spark, "dedup-index")
    placed = entries.join(F.broadcast(buckets), _place(F.col("key")) == F.col("place")).drop("place")
    placed.repartition("bucket").sortWithinPartitions("bucket", "key", "digest").write.partitionBy(
        "bucket").parquet(path)
    return spark.read.schema(placed.schema).parquet(path)


def group_copies(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The group of equal texts of every row: ``id_column, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the smallest id stays. A null text counts as empty. Ids are
    expected to be unique; rows that repeat an id count as copies, and each of them has the same
    result. A row without an id has copies like others but is never the one that stays while one of
    them has an id. Other columns are not read.
    """
    text = normalized(F.col(text_column))
    prints = saved(docs.select(F.col(id_column).alias("id"), text.alias("text")).select(
        "id", F.xxhash64("text").alias("key"), F.unhex(F.sha2("text", 256)).alias("digest")),
        "dedup-prints")
    index = build_index(prints, docs.select(F.col(id_column).alias("id"),
                                            F.col(text_column).alias("text")))
    groups = index.where("group_size > 1").select("key", "digest", "keep_id", "group_size")
    found = prints.join(groups, ["key", "digest"], "left")
    keep = F.coalesce("keep_id", "id")
    return found.select(
        F.col("id").alias(id_column), keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts for every row of ``documents``."""
    return group_copies(read_table(spark, tables_dir, "documents"), "doc_id", "text")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, the one with the smallest ``doc_id``.

    Rows that repeat both the text and the id all stay, as do rows without an id.
    """
    copies = saved(group_copies(docs, "doc_id", "text").where("not kept").select(
        F.col("doc_id").alias("_copy")), "dedup-copies")
    return docs.join(copies, docs["doc_id"] == F.col("_copy"), "left_anti")
