"""Export tables as tab-separated text and as VCF."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lociform.sinks.text_files import write_text_files


class UnexportableValueError(ValueError):
    """A value holds a tab or a line break, which plain TSV cannot carry."""


def export_tsv(df: DataFrame, folder: str, compression: str | None = None, name: str = "table.tsv") -> None:
    """Write ``df`` to the file ``name`` in ``folder``: a header line, then one line per row.

    Null is an empty field. There is no quoting, so a tab or newline inside a value is an error, which is
    checked before writing. Tasks format and compress the rows; the header is first by its line number.
    """
    bad = F.lit(False)
    for c in df.columns:
        bad = bad | F.coalesce(F.col(c).cast("string").rlike("[\t\r\n]"), F.lit(False))
    if not df.filter(bad).isEmpty():
        raise UnexportableValueError("a value holds a tab or a line break")
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    body = df.select((F.monotonically_increasing_id() + 1).alias("line_no"), F.concat_ws("\t", *fields).alias("line"))
    header = df.sparkSession.createDataFrame([(0, "\t".join(df.columns))], "line_no long, line string")
    write_text_files(header.union(body).withColumn("file", F.lit(name)), folder, compression)


def export_vcf(records: DataFrame, contigs: Sequence[tuple[str, int]], definitions: Sequence[str], folder: str,
               compression: str | None = None, name: str = "records.vcf") -> None:
    """Write ``chr, pos, ref, alt, info`` as one VCF file, sorted by contig and position.

    ``contigs`` are (name, length) in the order they shall have; ``definitions`` are the ``##INFO`` lines.
    A null ``info`` and an ``alt`` that equals ``ref`` are written as ``.``.
    """
    head = ["##fileformat=VCFv4.2", *[f"##contig=<ID={c},length={n}>" for c, n in contigs], *definitions,
            "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO"]
    spark = records.sparkSession
    places = spark.createDataFrame([(c, k << 32) for k, (c, _) in enumerate(contigs)], "chr string, place long")
    dot = F.lit(".")
    body = records.join(F.broadcast(places), "chr").select(
        (F.col("place") + F.col("pos")).alias("line_no"),
        F.concat_ws("\t", "chr", F.col("pos").cast("string"), dot, "ref",
                    F.when(F.col("alt") == F.col("ref"), dot).otherwise(F.col("alt")), dot, dot,
                    F.coalesce("info", dot)).alias("line"))
    header = spark.createDataFrame([(k - len(head), line) for k, line in enumerate(head)], "line_no long, line string")
    write_text_files(header.union(body).withColumn("file", F.lit(name)), folder, compression)
