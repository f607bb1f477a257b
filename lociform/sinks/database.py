"""Annotation databases: zstd Parquet partitioned by ``_seq`` plus a manifest.

A database is a folder ``<root>/_seq=<contig>/part-*.parquet`` whose rows are
unique on the key and sorted by it inside every file, files of one contig
holding separate ranges of positions, with ``_manifest.json``
at the root (name, version, genome, kind, column types and the checksum of
every data file).  Files starting with ``_`` are ignored by Parquet readers.

Several databases of one job (for example one per cohort) are written in a
single pass with ``partitionBy(<group>, '_seq')``: each ``<root>/<group>=<v>``
folder is then a complete database with its own manifest.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lociform.functions.keys import KEY_COLUMNS, POSITION_KEY_COLUMNS
from lociform.sinks import files

MANIFEST = "_manifest.json"

KIND_KEYS = {
    "VARIANT": KEY_COLUMNS,
    "POSITION": POSITION_KEY_COLUMNS,
    "REGION": ["_seq", "_start", "_end"],
    "GENE_HGNC": ["_hgnc_id"],
    "GENE_ENSEMBL": ["_ensembl_id"],
}

# How manifests spell Spark's types.
MANIFEST_TYPES = {"smallint": "int16", "int": "int32", "bigint": "int64", "float": "float32",
                  "double": "float64"}

KEY_DESCRIPTIONS = {
    "_seq": "Chromosome symbol, without 'chr' prefix. M for Mitochondrial DNA.",
    "_pos": "Zero based position on the chromosome.",
    "_del": "Number of deleted bases.",
    "_ins": "Inserted sequence. Upper cased.",
}

# Assembly aliases accepted in manifests and requests.
GENOME_ALIASES = {"hg19": "GRCh37", "grch37": "GRCh37", "GRCh37": "GRCh37",
                  "hg38": "GRCh38", "grch38": "GRCh38", "GRCh38": "GRCh38"}


def canonical_genome(genome: str | None) -> str | None:
    if genome is None:
        return None
    return GENOME_ALIASES.get(genome, genome)


@dataclass
class DatabaseInfo:
    """What goes into a manifest besides the file list."""
    name: str
    version: str = "0.0.1"
    genome: str | None = None
    kind: str = "VARIANT"
    owner: str = "lociform"
    description: str = ""
    title: str = ""
    licence: str = "unknown"
    labels: tuple[str, ...] = ()
    column_descriptions: dict[str, str] = field(default_factory=dict)


class DatabaseExistsError(FileExistsError):
    """Raised when a database folder exists and overwriting was not asked for."""


def write_database(df: DataFrame, path: str, info: DatabaseInfo | dict[str, DatabaseInfo],
                   group: Sequence[str] = (), overwrite: bool = False,
                   clustered: bool = False) -> list[str]:
    """Write ``df`` as one database, or one per value of the ``group`` columns; return the roots.

    With ``group``, ``info`` may map the group folder (such as
    ``cohort=exomes``) to that database's manifest fields.

    Rows are dealt out by ranges of positions and sorted by key before the
    write, so a lookup opens few files.  ``clustered`` says that ``df`` is dealt
    out so already.  An existing ``path`` is an error unless ``overwrite``.
    """
    kind = info.kind if isinstance(info, DatabaseInfo) else next(iter(info.values())).kind
    keys = KIND_KEYS[kind]
    if files.exists(path) and not overwrite:
        raise DatabaseExistsError(f"database already exists: {path}")
    lead = list(group)
    folders = [*lead, *(["_seq"] if "_seq" in keys else [])]
    ranged = df if clustered else df.repartitionByRange(*lead, *keys[:2])
    ordered = ranged.sortWithinPartitions(*lead, *keys)
    (ordered.write.mode("overwrite" if overwrite else "errorifexists")
     .option("compression", "zstd")
     .partitionBy(*folders)
     .parquet(path))
    columns = [(f.name, f.dataType.simpleString()) for f in df.schema.fields if f.name not in lead]
    spark = df.sparkSession
    roots = []
    if not lead:
        assert isinstance(info, DatabaseInfo)
        write_manifest(spark, path, info, columns)
        roots.append(path)
    else:
        pattern = "/(" + "/".join(f"{g}=[^/]*" for g in lead) + ")/_seq="
        found = [r[0] for r in spark.read.format("binaryFile")
                 .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
                 .load(path).select(F.regexp_extract("path", pattern, 1)).distinct().collect()]
        for folder in sorted(found):
            meta = info[folder] if isinstance(info, dict) else info
            root = f"{path}/{folder}"
            write_manifest(spark, root, meta, columns)
            roots.append(root)
    return roots


def file_inventory(spark: SparkSession, root: str, known: Sequence[dict] = ()) -> DataFrame:
    """One row per data file below ``root``: ``path`` (relative), ``_seq``, size, rows, xxh32.

    Files are listed by Spark and hashed by executor tasks, each streaming its
    files in 4 MiB chunks.  Files in ``known`` (entries of a manifest) are not read again.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .option("pathGlobFilter", "*.parquet").load(root).select("path"))

    def hash_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.parquet as pq
        import xxhash

        for b in batches:
            out = []
            for path in b["path"]:
                fs, p = files.arrow_path(path)
                h = xxhash.xxh32(seed=0)
                size = 0
                with fs.open_input_stream(p) as f:
                    while True:
                        chunk = f.read(1 << 22)
                        if not chunk:
                            break
                        size += len(chunk)
                        h.update(chunk)
                try:
                    with fs.open_input_file(p) as f:
                        rows = pq.ParquetFile(f).metadata.num_rows
                except Exception:  # a damaged file has no readable footer
                    rows = None
                out.append((path, size, rows, h.hexdigest()))
            yield pd.DataFrame(out, columns=["path", "n_bytes", "n_rows", "xxh32"])

    measures = "path string, n_bytes long, n_rows long, xxh32 string"
    rel = F.regexp_extract(F.col("path"), r"((?:[^/]+=[^/]+/)*[^/]+)$", 1)
    # The root of one of several databases ends with folders such as cohort=exomes/.
    own = re.search(r"((?:[^/]+=[^/]+/)*)$", root.rstrip("/") + "/")[1]
    rel = F.substring(rel, len(own) + 1, 1 << 30)
    old = spark.createDataFrame([(f["path"], f["n_bytes"], f["n_rows"], f["xxh32"]) for f in known], measures)
    if known:
        names = listing.select(rel.alias("path"))
        listing = listing.join(old.select(F.col("path").alias("_known")), rel == F.col("_known"), "left_anti")
        old = old.join(names, "path", "left_semi")
    found = listing.mapInPandas(hash_files, measures).withColumn("path", rel).unionByName(old)
    return found.select(
        "path", F.regexp_extract("path", r"(?:^|/)_seq=([^/]*)/", 1).alias("_seq"),
        "n_bytes", "n_rows", "xxh32")


def write_manifest(spark: SparkSession, root: str, info: DatabaseInfo,
                   columns: Sequence[tuple[str, str]], keep_known: bool = False) -> dict:
    """Write ``_manifest.json`` with the current file list and checksums.

    With ``keep_known`` only files that the present manifest doesn't list are read. Spark never
    writes a file under a used name, so this holds for databases that only Spark changes.
    """
    known = read_manifest(root)["files"] if keep_known and files.exists(f"{root}/{MANIFEST}") else ()
    inv = file_inventory(spark, root, known).orderBy("path").collect()
    manifest = {
        "name": info.name, "owner": info.owner, "version": info.version,
        "genome": canonical_genome(info.genome), "kind": info.kind,
        "key": KIND_KEYS[info.kind], "description": info.description,
        "title": info.title or info.name, "licence": info.licence, "labels": list(info.labels),
        "species": "homo_sapiens",
        "columns": [{"name": n, "type": MANIFEST_TYPES.get(t, t), "is_key": n in KIND_KEYS[info.kind],
                     "description": (KEY_DESCRIPTIONS | info.column_descriptions).get(n)}
                    for n, t in columns],
        "files": [{"path": r["path"], "n_bytes": r["n_bytes"], "n_rows": r["n_rows"],
                   "xxh32": r["xxh32"]} for r in inv],
    }
    files.write_text(f"{root}/{MANIFEST}", json.dumps(manifest, indent=1))
    return manifest


def read_manifest(root: str) -> dict:
    return json.loads(files.read_text(f"{root}/{MANIFEST}"))


def manifest_schema(manifest: dict) -> T.StructType:
    spark_types = {v: k for k, v in MANIFEST_TYPES.items()}
    return T.StructType([T.StructField(c["name"], T._parse_datatype_string(
        spark_types.get(c["type"], c["type"])))
                         for c in manifest["columns"]])


class GenomeMismatchError(ValueError):
    """Raised when a database's assembly is not the one a join needs."""


def open_database(spark: SparkSession, root: str, genome: str | None = None) -> DataFrame:
    """Read a database with its manifest's types; ``_seq`` stays text.

    With ``genome`` given, a database of another assembly is an error.  A
    filter on ``_seq`` prunes to that contig's folder.
    """
    manifest = read_manifest(root)
    if genome is not None and canonical_genome(genome) != manifest.get("genome"):
        raise GenomeMismatchError(
            f"{manifest['name']} is {manifest.get('genome')}, not {canonical_genome(genome)}")
    schema = manifest_schema(manifest)
    names = [f.name for f in schema.fields]
    return spark.read.schema(schema).parquet(root).select(*names)


def verify_manifest(spark: SparkSession, root: str, update: bool = False) -> DataFrame:
    """Compare the files on disk with the manifest's list.

    One row per file found or listed: ``path, _seq, n_bytes, n_rows, xxh32,
    verified``; a listed file that is missing has null measurements.  With
    ``update`` the manifest's file list is rewritten from the files found.
    """
    manifest = read_manifest(root)
    listed = spark.createDataFrame(
        [(f["path"], f["xxh32"]) for f in manifest["files"]],
        "path string, listed_xxh32 string")
    found = file_inventory(spark, root)
    out = (found.join(listed, "path", "full_outer")
           .select("path",
                   F.coalesce(F.col("_seq"),
                              F.regexp_extract("path", r"(?:^|/)_seq=([^/]*)/", 1)).alias("_seq"),
                   "n_bytes", "n_rows", "xxh32",
                   F.coalesce(F.col("xxh32") == F.col("listed_xxh32"), F.lit(False)).alias("verified")))
    if update:
        info = DatabaseInfo(name=manifest["name"], version=manifest["version"],
                            genome=manifest.get("genome"), kind=manifest["kind"],
                            owner=manifest.get("owner", "lociform"),
                            description=manifest.get("description", ""),
                            title=manifest.get("title", ""), licence=manifest.get("licence", "unknown"),
                            labels=tuple(manifest.get("labels", ())),
                            column_descriptions={c["name"]: c.get("description")
                                                 for c in manifest["columns"]})
        write_manifest(spark, root, info, [(f.name, f.dataType.simpleString())
                                           for f in manifest_schema(manifest).fields])
    return out
