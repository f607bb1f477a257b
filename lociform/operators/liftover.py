"""Coordinate liftover through alignment chain blocks (a binned range join)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lociform.functions.text import reverse_complement
from lociform.operators.intervals import bins_of
from lociform.operators.joins import maybe_broadcast

LIFT_BIN = 1 << 20


def lift(df: DataFrame, blocks: DataFrame, contig: Column, pos: Column, ref: Column,
         alt: Column, bin_size: int = LIFT_BIN) -> DataFrame:
    """Add ``lift_status, lifted_chr, lifted_pos, lifted_ref, lifted_alt``.

    ``contig`` is the normalised contig (no ``chr``, MT as M) and ``pos`` is
    1-based.  A record at ``a = pos - 1`` with ``r = len(ref)`` bases lies in
    the block with ``src_seq = 'chr' + contig`` and ``src_start <= a <
    src_end``.  On ``+`` it maps to ``dst_start + (a - src_start)``; on ``-``
    to ``dst_start + (src_end - a - r)`` with both alleles reverse-complemented.
    Status: ``lifted``; ``unmapped`` (no block); ``spanning`` (a + r > src_end).

    Blocks are cut into ``bin_size`` bins and joined on ``(src_seq, bin)``;
    the block table is broadcast when its binned size is within the checked
    limit, else the join shuffles.
    """
    b = (blocks.select("src_seq", "src_start", "src_end", "dst_seq", "dst_start", "strand")
         .withColumn("_bin", F.explode(bins_of(F.col("src_start"), F.col("src_end"), bin_size))))
    b = maybe_broadcast(b)
    rec = df.withColumns({"_la": pos.cast("long") - 1,
                          "_lr": F.length(F.coalesce(ref, F.lit(""))),
                          "_lseq": F.concat(F.lit("chr"), contig),
                          "_lref": ref, "_lalt": alt})
    rec = rec.withColumn("_lbin", F.floor(F.col("_la") / bin_size))
    cond = ((F.col("_lseq") == F.col("src_seq")) & (F.col("_lbin") == F.col("_bin"))
            & (F.col("src_start") <= F.col("_la")) & (F.col("_la") < F.col("src_end")))
    j = rec.join(b, cond, "left")
    a, r = F.col("_la"), F.col("_lr")
    status = (F.when(F.col("src_seq").isNull(), F.lit("unmapped"))
              .when(a + r > F.col("src_end"), F.lit("spanning"))
              .otherwise(F.lit("lifted")))
    minus = F.col("strand") == "-"
    lifted = status == "lifted"
    new_a = F.when(minus, F.col("dst_start") + (F.col("src_end") - a - r)).otherwise(
        F.col("dst_start") + (a - F.col("src_start")))
    out = j.withColumns({
        "lift_status": status,
        "lifted_chr": F.when(lifted, F.col("dst_seq")),
        "lifted_pos": F.when(lifted, new_a + 1).cast("int"),
        "lifted_ref": F.when(lifted, F.when(minus, reverse_complement(F.col("_lref")))
                             .otherwise(F.col("_lref"))),
        "lifted_alt": F.when(lifted, F.when(minus, reverse_complement(F.col("_lalt")))
                             .otherwise(F.col("_lalt"))),
    })
    return out.drop("_la", "_lr", "_lseq", "_lref", "_lalt", "_lbin", "_bin", "src_seq",
                    "src_start", "src_end", "dst_seq", "dst_start", "strand")
