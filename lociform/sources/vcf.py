"""VCF site records and headers from line tables.

Records are the non-``#`` lines: tab-separated ``CHROM POS ID REF ALT QUAL
FILTER INFO`` (sample columns, if any, are ignored).  ``.`` is null.  INFO
values are read per key with anchored regular expressions, which is safe for
repeated keys and flags and keeps the work inside the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lociform.functions.keys import MAX_POSITION

VCF_FIELDS = ["CHROM", "POS", "ID", "REF", "ALT", "QUAL", "FILTER", "INFO"]

# Spark SQL type for each VCF header Type.
VCF_TYPES = {"Integer": "int", "Float": "float", "Flag": "boolean", "String": "string",
             "Character": "string"}


def dot_null(c: Column) -> Column:
    """VCF missing value: ``.`` or empty becomes null."""
    return F.when((c != ".") & (c != ""), c)


def vcf_records(lines: DataFrame) -> DataFrame:
    """Parse record lines.

    Returns ``file, line_no, line`` plus the eight fields as strings (``.`` as
    null) and ``reject``: null for a usable record, else the reason.  ``POS`` is
    a long.  Header lines are dropped.
    """
    body = lines.filter(~F.col("line").startswith("#"))
    f = F.split(F.col("line"), "\t")
    cols = {name: F.get(f, i) for i, name in enumerate(VCF_FIELDS)}
    pos = cols["POS"].try_cast("bigint")
    reject = (F.when(F.size(f) < 8, F.lit("fewer than 8 fields"))
              .when(pos.isNull(), F.lit("POS is not an integer"))
              .when(cols["CHROM"].isNull() | (cols["CHROM"] == "") | (cols["CHROM"] == "."),
                    F.lit("no contig"))
              .when(pos < 0, F.lit("negative position"))
              .when(pos > MAX_POSITION, F.lit("position too large")))
    return body.select(
        "file", "line_no", "line",
        cols["CHROM"].alias("CHROM"),
        pos.alias("POS"),
        dot_null(cols["ID"]).alias("ID"),
        F.when(cols["REF"] == ".", F.lit("")).otherwise(cols["REF"]).alias("REF"),
        cols["ALT"].alias("ALT"),
        dot_null(cols["QUAL"]).alias("QUAL"),
        dot_null(cols["FILTER"]).alias("FILTER"),
        dot_null(cols["INFO"]).alias("INFO"),
        reject.alias("reject"),
    )


def genotypes(line: Column) -> Column:
    """The GT entry of every sample column of a record line, null where FORMAT has none."""
    from lociform.functions.keys import let

    def entries(f: Column) -> Column:
        place = F.array_position(F.split(F.get(f, 8), ":"), "GT")
        return F.transform(F.slice(f, 10, 1 << 30),
                           lambda s: F.when(place > 0, F.get(F.split(s, ":"), (place - 1).cast("int"))))

    return let(F.split(line, "\t"), entries)


def sample_names(lines: DataFrame) -> DataFrame:
    """``file, _samples``: the names of each file's sample columns, from its ``#CHROM`` line."""
    head = lines.filter(F.col("line").startswith("#CHROM"))
    return (head.groupBy("file").agg(F.min_by("line", "line_no").alias("_head"))
            .select("file", F.slice(F.split("_head", "\t"), 10, 1 << 30).alias("_samples")))


def _quoted(key: str) -> str:
    return "\\Q" + key + "\\E"


def info_value(info: Column, key: str) -> Column:
    """Raw text of INFO ``key`` (first occurrence); null when absent, empty or ``.``."""
    v = F.regexp_extract(info, "(?:^|;)" + _quoted(key) + "=([^;]*)", 1)
    return F.when(info.isNotNull(), dot_null(v))


def info_flag(info: Column, key: str) -> Column:
    """True when INFO holds ``key`` (as a flag or with a value)."""
    return F.coalesce(info.rlike("(?:^|;)" + _quoted(key) + "(?:=[^;]*)?(?:;|$)"), F.lit(False))


def allele_slice(value: Column, allele_index: Column, number: str) -> Column:
    """The entry of a per-allele list for one ALT allele (1-based index).

    ``Number=A`` takes entry ``index - 1``, ``Number=R`` entry ``index`` (REF
    comes first); any other Number keeps the whole text.  A missing entry or
    ``.`` is null.
    """
    if number == "A":
        return dot_null(F.get(F.split(value, ","), allele_index - 1))
    if number == "R":
        return dot_null(F.get(F.split(value, ","), allele_index))
    return value


def cast_value(value: Column, spark_type: str) -> Column:
    """Cast text to ``spark_type``; text that does not parse becomes null."""
    if spark_type == "string":
        return value
    return value.try_cast(spark_type)


def split_alleles(records: DataFrame, alt: str = "ALT") -> DataFrame:
    """One row per ALT allele with ``allele_index`` from 1; ALT ``.`` is the empty allele."""
    alts = F.split(F.when(F.col(alt) == ".", F.lit("")).otherwise(F.col(alt)), ",")
    return (records.select("*", F.posexplode_outer(alts).alias("_i", "_alt"))
            .withColumn("allele_index", (F.col("_i") + 1).cast("int"))
            .withColumn(alt, F.col("_alt"))
            .drop("_i", "_alt"))


@dataclass(frozen=True)
class InfoField:
    """One INFO key to extract: its VCF Number and the Spark type to store."""
    key: str
    number: str = "1"
    spark_type: str = "string"
    name: str | None = None

    @property
    def column(self) -> str:
        return self.name or self.key


def info_map(info: Column) -> Column:
    """INFO as ``map<string, string>`` (flags map to null), first occurrence of a key wins.

    Entries are split once; repeated keys are removed before ``str_to_map`` so
    it never meets a duplicate.  Looking keys up in the map is much cheaper
    than scanning the INFO text once per key.
    """
    from lociform.functions.keys import let

    def dedupe(v: Column) -> Column:
        first = F.filter(v["e"], lambda e, i: F.array_position(v["k"], F.get(v["k"], i)) == i + 1)
        return F.str_to_map(F.array_join(first, ";"), F.lit(";"), F.lit("="))

    def with_keys(entries: Column) -> Column:
        return let(F.struct(entries.alias("e"),
                            F.transform(entries, lambda e: F.substring_index(e, "=", 1)).alias("k")),
                   dedupe)

    return with_keys(F.split(info, ";"))


def extract_info(records: DataFrame, fields: list[InfoField], info: str = "INFO",
                 allele_index: str = "allele_index") -> DataFrame:
    """Add one typed column per INFO field, sliced to the row's allele."""
    out = records.withColumn("_info", F.when(F.col(info).isNotNull(), info_map(F.col(info))))
    m = F.col("_info")
    cols = {}
    for fld in fields:
        if fld.spark_type == "boolean" or fld.number == "0":
            cols[fld.column] = F.coalesce(F.map_contains_key(m, F.lit(fld.key)), F.lit(False))
            continue
        raw = dot_null(F.try_element_at(m, F.lit(fld.key)))
        raw = allele_slice(raw, F.col(allele_index), fld.number)
        cols[fld.column] = cast_value(raw, fld.spark_type)
    return out.withColumns(cols).drop("_info")


def vcf_header_lines(lines: DataFrame) -> DataFrame:
    """The ``##`` meta lines of each file."""
    return lines.filter(F.col("line").startswith("##"))


def info_definitions(lines: DataFrame) -> DataFrame:
    """One row per ``##INFO`` line: ``file, line_no, info_id, number, type, description``."""
    meta = lines.filter(F.col("line").startswith("##INFO=<"))
    body = F.regexp_extract(F.col("line"), r"^##INFO=<(.*)>\s*$", 1)

    def attr(name: str) -> Column:
        v = F.regexp_extract(body, r"(?:^|,)" + name + r"=([^,\"]*)", 1)
        return F.when(v != "", v)

    desc = F.regexp_extract(body, r'Description="((?:[^"\\]|\\.)*)"', 1)
    return meta.select(
        "file", "line_no",
        attr("ID").alias("info_id"),
        attr("Number").alias("number"),
        attr("Type").alias("type"),
        F.when(body.rlike(r'Description="'), desc).alias("description"),
    )


def file_dates(lines: DataFrame) -> DataFrame:
    """``file, file_date``: the first ``##fileDate=`` of each file, dashes removed."""
    d = lines.filter(F.col("line").startswith("##fileDate="))
    return (d.groupBy("file")
            .agg(F.min_by(F.col("line"), F.col("line_no")).alias("_l"))
            .select("file", F.translate(F.regexp_replace(F.col("_l"), r"^##fileDate=", ""),
                                        "-", "").alias("file_date")))
