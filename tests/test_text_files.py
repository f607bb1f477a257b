"""Text files: blocked gzip read by many tasks, and single files written by many tasks."""

import bz2
import gzip
import random

import pytest
from pyspark.sql import functions as F

from lociform.sinks.text_files import gzip_blocks, write_text_files
from lociform.sources import gzip_lines
from lociform.sources.lines import read_text_lines


def texts(rng):
    """Made-up files whose lines end in, at and far beyond the ends of blocks."""
    noise = "\n".join(f"{rng.random()}" * rng.randrange(8) for _ in range(40_000)) + "\n"
    return {"noise": noise, "no-end": "a\n\nb", "empty-lines": "\n" * 200_000, "one-long": "x" * 300_000 + "\ny\n",
            "full-blocks": ("z" * 0xFEFF + "\n") * 5, "empty": "", "feed": "\n", "é": "é\r\n世\n"}


@pytest.mark.parametrize("split", [1000, 70_000, 1 << 25])
def test_blocked_gzip_is_split_and_keeps_its_lines(spark, tmp_path, monkeypatch, split):
    made = texts(random.Random(1))
    for name, text in made.items():
        (tmp_path / f"{name}.vcf.bgz").write_bytes(gzip_blocks(text.encode()) + gzip_blocks(b""))
        (tmp_path / f"{name}.vcf.gz").write_bytes(gzip.compress(text.encode()))
        (tmp_path / f"{name}.vcf").write_text(text, newline="")
        assert gzip.decompress((tmp_path / f"{name}.vcf.bgz").read_bytes()) == text.encode()
    monkeypatch.setattr(gzip_lines.read_gzip_lines, "__defaults__", (split,))
    lines = {}
    for row in read_text_lines(spark, str(tmp_path)).collect():
        lines.setdefault(row["file"], {})[row["line_no"]] = row["line"]
    for name, text in made.items():
        want = text.split("\n")[:-1] if text.endswith("\n") or not text else text.split("\n")
        for ending in ("vcf", "vcf.gz", "vcf.bgz"):
            found = lines.get(f"{name}.{ending}", {})
            assert [found[k] for k in sorted(found)] == want and sorted(found) == [*range(1, len(want) + 1)]
    parts = gzip_lines.read_gzip_lines(spark, str(tmp_path), 1000).filter("file = 'noise.vcf.bgz'")
    assert parts.select(F.spark_partition_id()).distinct().count() > 5


def test_lines_are_numbered_where_they_are_read(spark, tmp_path):
    (tmp_path / "a.bgz").write_bytes(gzip_blocks(b"x\ny\n"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if Spark knew no table to be small
    try:
        plan = read_text_lines(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BuildRight" in plan and "SortMergeJoin" not in plan


def test_a_damaged_file_is_an_error(tmp_path):
    (tmp_path / "cut.bgz").write_bytes(gzip_blocks(b"some text\n" * 50_000)[:-40])
    with open(tmp_path / "cut.bgz", "rb") as file, pytest.raises(ValueError, match="cut off"):
        list(gzip_lines.split_lines(file, 0, 1 << 20))


@pytest.mark.parametrize("compression, read", [(None, bytes), ("bzip2", bz2.decompress), ("gzip", gzip.decompress),
                                               ("bgzip", gzip.decompress)])
def test_each_file_is_written_once_with_its_lines_in_order(spark, tmp_path, compression, read):
    rows = [("a.txt", k, f" line {k}\t") for k in range(1, 5001)] + [("b", 7, ""), ("b", 3, "é"), ("b", 9, None)]
    random.Random(2).shuffle(rows)
    lines = spark.createDataFrame(rows, "file string, line_no long, line string").repartition(7)
    made = write_text_files(lines, str(tmp_path / "out"), compression, part_bytes=9000)
    found = {r["file"]: read(open(r["path"], "rb").read()).decode() for r in made.collect()}
    assert found == {"a.txt": "".join(f" line {k}\t\n" for k in range(1, 5001)), "b": "é\n\n\n"}
    assert len(list((tmp_path / "out").iterdir())) == 2
