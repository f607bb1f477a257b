import os

import pytest
from pyspark.sql import functions as F

from lociform.plans.common import BuildResult
from lociform.sinks.database import (DatabaseExistsError, DatabaseInfo, GenomeMismatchError,
                                     open_database, read_manifest, verify_manifest, write_database)
from lociform.sinks.export import UnexportableValueError, export_tsv


def _db(spark):
    rows = [("1", 5, 1, "G", 0.5), ("1", 2, 0, "", 0.25), ("10", 7, 2, "", None), ("X", 1, 1, "T", 1.0)]
    return spark.createDataFrame(rows, "_seq string, _pos int, _del int, _ins string, score double")


def test_write_open_prune_and_verify(spark, tmp_path):
    path = str(tmp_path / "db")
    write_database(_db(spark), path, DatabaseInfo("demo", genome="hg38"))
    m = read_manifest(path)
    assert m["genome"] == "GRCh38" and m["key"] == ["_seq", "_pos", "_del", "_ins"]
    assert sum(f["n_rows"] for f in m["files"]) == 4
    db = open_database(spark, path, genome="hg38")
    assert dict(db.dtypes)["_seq"] == "string"
    got = sorted(tuple(r) for r in db.filter(F.col("_seq") == "1").collect())
    assert got == [("1", 2, 0, "", 0.25), ("1", 5, 1, "G", 0.5)]
    plan = db.filter(F.col("_seq") == "1")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_seq" in plan
    checks = {r.path: r.verified for r in verify_manifest(spark, path).collect()}
    assert checks and all(checks.values())
    with pytest.raises(GenomeMismatchError):
        open_database(spark, path, genome="hg19")


def test_refuses_to_overwrite_unless_asked(spark, tmp_path):
    path = str(tmp_path / "db")
    write_database(_db(spark), path, DatabaseInfo("demo", genome="hg38"))
    with pytest.raises(DatabaseExistsError):
        write_database(_db(spark), path, DatabaseInfo("demo", genome="hg38"))
    write_database(_db(spark).limit(2), path, DatabaseInfo("demo", genome="hg38"), overwrite=True)
    assert open_database(spark, path).count() == 2


def test_files_are_sorted_and_tampering_is_detected(spark, tmp_path):
    import pyarrow.parquet as pq
    path = str(tmp_path / "db")
    write_database(_db(spark).repartition(3), path, DatabaseInfo("demo", genome="hg38"))
    for f in read_manifest(path)["files"]:
        t = pq.ParquetFile(os.path.join(path, f["path"])).read().to_pylist()
        keys = [(r["_pos"], r["_del"], r["_ins"]) for r in t]
        assert keys == sorted(keys)
    victim = read_manifest(path)["files"][0]["path"]
    with open(os.path.join(path, victim), "ab") as fh:
        fh.write(b"x")
    checks = {r.path: r.verified for r in verify_manifest(spark, path).collect()}
    assert checks[victim] is False


def test_export_tsv_round_trip_and_rejects_tabs(spark, tmp_path):
    path = str(tmp_path / "tsv")
    export_tsv(_db(spark).repartition(5), path)
    assert os.listdir(path) == ["table.tsv"]
    text = open(os.path.join(path, "table.tsv")).read().splitlines()
    assert text[0] == "_seq\t_pos\t_del\t_ins\tscore"
    assert sorted(text[1:]) == sorted(["1\t5\t1\tG\t0.5", "1\t2\t0\t\t0.25", "10\t7\t2\t\t", "X\t1\t1\tT\t1.0"])
    bad = spark.createDataFrame([("a\tb",)], "v string")
    with pytest.raises(UnexportableValueError):
        export_tsv(bad, str(tmp_path / "bad"))


def test_build_result_type_is_exposed():
    assert BuildResult.__dataclass_fields__.keys() >= {"path", "roots", "rejects_path"}
