"""Both streams: stopped, started again, with lines delivered twice and a batch replayed."""

import os

from lociform.plans import vcf_sources
from lociform.plans.annotate import Source, annotate_many
from lociform.plans.samples import keyed_sample_alleles
from lociform.sinks.database import DatabaseInfo, verify_manifest, write_database
from lociform.streaming import annotate_stream, popv4_stream


def lines_of(spark, file, rows, first=1):
    return spark.createDataFrame([(file, k, x) for k, x in enumerate(rows, first)],
                                 "file string, line_no long, line string")


def forget_last_commit(checkpoint):
    """What a stop leaves that comes after a batch's writes but before its commit."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    os.remove(os.path.join(commits, f".{last}.crc"))


def same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.select(*a.columns).collect()))


def test_annotation_stream_survives_restarts(spark, tmp_path):
    db = spark.createDataFrame([("1", 9, 1, "C", "x"), ("2", 4, 0, "T", "y")],
                               "_seq string, _pos int, _del int, _ins string, note string")
    write_database(db, str(tmp_path / "db"), DatabaseInfo("notes", genome="hg38"))
    sources = [Source("own", str(tmp_path / "db"), "VARIANT", ("note",), "hg38")]
    landing, out, checkpoint = (str(tmp_path / x) for x in ("landing", "out", "checkpoint"))
    records = ["#CHROM", "1\t10\t.\tA\tC,G\t.\t.\t.", "1\t10\t.\tA\tC\t.\t.\t.", "2\t5\t.\t\tT\t.\t.\t.", "broken"]
    deliveries = [(records[:3], 1), (records[1:4], 2), (records[4:], 5)]

    def run():
        annotate_stream.start_annotation_stream(
            spark, f"{landing}/*", sources, out, checkpoint).awaitTermination()
    for k, (rows, first) in enumerate(deliveries):
        lines_of(spark, "a.vcf", rows, first).write.parquet(f"{landing}/{k}")
        run()
    forget_last_commit(checkpoint)
    run()
    whole = annotate_many(spark, keyed_sample_alleles(lines_of(spark, "a.vcf", records)), sources)
    assert same(whole, annotate_stream.read_annotations(spark, out))


def test_frequency_stream_survives_restarts(spark, tmp_path):
    def record(pos, af):
        return f"chr1\t{pos}\t.\tA\tC\t.\tPASS\tAF={af}"
    # Far apart, so that they are in different parts; one key repeats, and one line is broken.
    records = [record(10, 0.5), record(20_000_000, 0.25), "chr1\tbroken", record(10, 0.125), record(30, 1)]
    file, out, landing = "popv4_exomes_chr1_1.vcf", str(tmp_path / "out"), str(tmp_path / "landing")

    def run():
        popv4_stream.start_popv4_stream(spark, f"{landing}/*", out).awaitTermination()
    for k, first in enumerate((4, 1, 3)):  # later lines first, then some of them again
        lines_of(spark, file, records[first - 1:first + 2], first).write.parquet(f"{landing}/{k}")
        run()
    forget_last_commit(f"{out}/checkpoint")
    run()
    whole, rejects = vcf_sources.popv4_database(lines_of(spark, file, records))
    assert same(whole, popv4_stream.read_popv4_database(spark, out))
    assert same(rejects, spark.read.parquet(f"{out}/rejects"))
    files = verify_manifest(spark, f"{out}/database/cohort=exomes").collect()
    assert len(files) == 2 and all(f["verified"] for f in files)


def test_frequency_stream_spreads_lines_and_stages_one_file_for_each_part(spark, tmp_path):
    records = [f"chr1\t{pos}\t.\tA\tC\t.\tPASS\tAF=0.5" for pos in range(1, 401)]
    out, landing = str(tmp_path / "out"), str(tmp_path / "landing")
    lines_of(spark, "popv4_exomes_chr1_1.vcf", records).coalesce(1).write.parquet(f"{landing}/0")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # as with much data, where all tasks have rows
    try:
        spread = annotate_stream.spread_lines(spark.read.parquet(f"{landing}/0"))
        assert spread.selectExpr("spark_partition_id() AS task").distinct().count() > 4
        popv4_stream.start_popv4_stream(spark, f"{landing}/*", out).awaitTermination()
    finally:
        spark.conf.set(setting, before)
    staged = spark.read.parquet(f"{out}/staging")
    assert staged.count() == 400 and len(staged.inputFiles()) == 1
