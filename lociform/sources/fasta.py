"""Reference genome FASTA as a joinable table of fixed-size tiles.

Line offsets are computed without ordering a whole file in one task: lines are
grouped in blocks of ``BLOCK_LINES`` numbers, per-block base and header counts
(one small row per block) give running offsets, and a window inside each block
finishes the job.  Base lines then find their contig by the number of header
lines before them and are cut into tile pieces, which are put back together
per ``(_seq, tile)``; a tile holds at most ``tile`` bases, so no group grows
with the genome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lociform.functions.contig import normalize_contig
from lociform.session import stored

BLOCK_LINES = 20_000
DEFAULT_TILE = 10_000


def genome_lines(lines: DataFrame) -> DataFrame:
    """Base lines with their contig and 0-based offset: ``_seq, offset, bases``."""
    is_hdr = F.col("line").startswith(">")
    base_text = F.upper(F.regexp_replace(F.col("line"), r"\s", ""))
    l = lines.select(
        "file", "line_no",
        is_hdr.alias("_is_hdr"),
        F.when(is_hdr, normalize_contig(
            F.regexp_replace(F.get(F.split(F.trim(F.substring(F.col("line"), 2, 1 << 30)), r"\s+"), 0),
                             r"^>", ""))).alias("_name"),
        F.when(~is_hdr, base_text).alias("bases"),
        F.when(is_hdr, F.lit(0)).otherwise(F.length(base_text)).cast("long").alias("_n"),
        F.floor((F.col("line_no") - 1) / BLOCK_LINES).cast("long").alias("_block"),
    )
    blocks = (l.groupBy("file", "_block")
              .agg(F.sum("_n").alias("_bn"), F.sum(F.col("_is_hdr").cast("long")).alias("_hn")))
    before = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "file", "_block",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_b0"),
        F.coalesce(F.sum("_hn").over(before), F.lit(0)).alias("_h0"))
    upto = Window.partitionBy("file", "_block").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    l = (l.join(blocks, ["file", "_block"])
         .withColumn("_cum", F.col("_b0") + F.sum("_n").over(upto))
         .withColumn("_ord", F.col("_h0") + F.sum(F.col("_is_hdr").cast("long")).over(upto)))
    headers = l.filter("_is_hdr").select("file", "_ord", F.col("_name").alias("_seq"),
                                        F.col("_cum").alias("_start"))
    base = l.filter(~F.col("_is_hdr") & (F.col("_n") > 0) & (F.col("_ord") > 0))
    return (base.join(headers, ["file", "_ord"])
            .select("_seq", (F.col("_cum") - F.col("_n") - F.col("_start")).alias("offset"),
                    "bases"))


def genome_window_tiles(lines: DataFrame, tile: int = DEFAULT_TILE, flank: int = 0) -> DataFrame:
    """``_seq, tile, start, bases, contig_length``: bases ``[tile*T - flank, (tile+1)*T + flank)``.

    Every base line is cut into the pieces that fall in each tile's range,
    flanks included, so tiles with flanks come out of a single aggregation
    instead of joins between neighbouring tiles.  A tile holds at most
    ``tile + 2 * flank`` bases, so no group grows with the genome.
    """
    # Stored, as the tiles and the contig lengths both need the offsets.
    g = stored(genome_lines(lines), "genome-lines").withColumn("_len", F.length("bases").cast("long"))
    lo = F.greatest(F.floor((F.col("offset") - flank) / tile), F.lit(0))
    hi = F.floor((F.col("offset") + F.col("_len") - 1 + flank) / tile)
    pieces = (g.withColumn("tile", F.explode(F.sequence(lo, hi)))
              .withColumn("_s", F.greatest(F.col("offset"), F.col("tile") * tile - flank))
              .withColumn("_e", F.least(F.col("offset") + F.col("_len"),
                                        (F.col("tile") + 1) * tile + flank))
              .filter(F.col("_e") > F.col("_s"))
              .select("_seq", F.col("tile").cast("int").alias("tile"), "_s",
                      F.substring(F.col("bases"), (F.col("_s") - F.col("offset") + 1).cast("int"),
                                  (F.col("_e") - F.col("_s")).cast("int")).alias("_piece")))
    tiles = (pieces.groupBy("_seq", "tile")
             .agg(F.min("_s").alias("start"),
                  F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_s", "_piece"))),
                                           lambda x: x["_piece"]), "").alias("bases")))
    lengths = g.groupBy("_seq").agg(F.sum("_len").alias("contig_length"))
    return (tiles.join(lengths, "_seq")
            .filter(F.col("tile").cast("long") * tile < F.col("contig_length"))
            .select("_seq", "tile", "start", "bases", "contig_length"))


def genome_tiles(lines: DataFrame, tile: int = DEFAULT_TILE) -> DataFrame:
    """``_seq, tile, bases, contig_length``: bases ``[tile*T, (tile+1)*T)`` of each contig."""
    return genome_window_tiles(lines, tile, 0).drop("start")
