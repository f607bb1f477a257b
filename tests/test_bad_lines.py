"""Lines that can't be used go to the rejects with a reason and never stop or distort a build."""

import json
import os

from pyspark.sql import functions as F

from lociform.plans import text_sources, vcf_sources
from lociform.sinks.database import DatabaseInfo, write_database
from lociform.sources.bedgraph import bedgraph_records
from lociform.sources.delimited import split_fields


def line_table(spark, file, lines):
    return spark.createDataFrame([(file, k, x) for k, x in enumerate(lines, 1)],
                                 "file string, line_no long, line string")


def rows_of(df):
    return [r.asDict() for r in df.collect()]


def test_vcf_lines_with_bad_positions_are_rejected(spark):
    # Deliberately broken records, made up for the test.
    good = "1\t100\t7\t.\tA\t.\t.\tCLNSIG=Benign"
    bad = ["1\t99999999999\t8\tA\tC\t.\t.\tX=1", "1\tx\t9\tA\tC\t.\t.\tX=1", "1\t5"]
    db, rejects = vcf_sources.clinical_database(line_table(spark, "clinical_a.vcf", ["#h", good, *bad]))
    (row,) = rows_of(db)
    assert (row["_pos"], row["_del"], row["_ins"]) == (99, 0, "A")
    assert sorted(r["line"] for r in rejects.collect()) == sorted(bad)


def test_broken_somatic_line_does_not_replace_a_usable_one(spark):
    lines = ["1\tbroken", "1\t50\t.\tA\tC\t.\t.\tTIER=1"]
    db, rejects = vcf_sources.somatic_database(line_table(spark, "somatic_screens_grch38_1.vcf", lines))
    assert db.count() == 1 and [r["line"] for r in rejects.collect()] == [lines[0]]


def test_track_lines_are_rejected_by_reason(spark):
    lines = ["track x", "chr1 0 2 0.5", "chr1 0 9999999999 0.5"]
    found = rows_of(bedgraph_records(line_table(spark, "a", lines)).orderBy("line_no"))
    assert [r["reject"] for r in found] == ["no data line", None, "position too large"]


def test_empty_csv_fields_keep_their_place(spark):
    lines = ['a,,"b,c",', '"x ""y""",1,,2']
    found = [r[0] for r in line_table(spark, "a", lines).orderBy("line_no").select(
        split_fields(F.col("line"), ",", quoted=True)).collect()]
    assert found == [["a", "", "b,c", ""], ['x "y"', "1", "", "2"]]


def test_mito_rows_need_no_id(spark):
    head = "id\tpos\tref\talt\tlocus_type\tgbcnt\tgbfreq\tcurated_refs"
    db, rejects = text_sources.mito_polymorphisms_database(line_table(
        spark, "mito_polymorphisms_1.tsv", [head, "\t73\tA\tG\tx\t5\t1.5\t2"]))
    assert db.count() == 1 and rejects.count() == 0


def test_import_rejects_a_position_that_is_no_number(spark):
    lines = ["chr\tpos\tref\talt", "1\tten\tA\tC", "1\t10\tA\tC"]
    db, rejects = text_sources.import_delimited(line_table(spark, "a", lines))
    assert [r["_pos"] for r in db.collect()] == [9] and rejects.count() == 1


def popv4_lines(spark, positions):
    return line_table(spark, "popv4_exomes_chr1_1.vcf", [f"chr1\t{p}\t.\tA\tC\t.\tPASS\tAF=0.5" for p in positions])


def test_popv4_rebuild_uses_the_new_input_and_replaces_a_stopped_write(spark, tmp_path):
    out = str(tmp_path / "out")
    for positions, overwrite in (([10, 20], False), ([30, 40], True)):
        tables = str(tmp_path / f"in-{positions[0]}")
        popv4_lines(spark, positions).write.parquet(f"{tables}/freq_vcf.parquet")
        db = vcf_sources.build_popv4_db(spark, tables, out, overwrite=overwrite)
        assert sorted(r["_pos"] for r in db.collect()) == [p - 1 for p in positions]
    with open(os.path.join(out, "state"), "w") as state:  # what a stop during the last write leaves
        state.write("writing")
    assert vcf_sources.build_popv4_db(spark, tables, out, lines_per_step=1).count() == 2


def test_files_of_grouped_databases_exist_below_their_root(spark, tmp_path):
    rows = spark.createDataFrame([("x", "1", 1, 1, "A")], "cohort string, _seq string, _pos int, _del int, _ins string")
    (root,) = write_database(rows, str(tmp_path / "db"), DatabaseInfo("a", genome="hg38"), group=["cohort"])
    with open(os.path.join(root, "_manifest.json")) as manifest:
        listed = json.load(manifest)["files"]
    assert listed and all(os.path.exists(os.path.join(root, f["path"])) for f in listed)


def test_csv_lines_of_any_width(spark):
    line = ",".join(["x"] * 199 + ['"a,b"', '"open'])
    (found,) = line_table(spark, "a", [line]).select(split_fields(F.col("line"), ",", quoted=True)).first()
    assert found == ["x"] * 199 + ["a,b", '"open']
