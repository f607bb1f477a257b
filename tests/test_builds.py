import os

import pytest

from lociform.plans import vcf_sources
from lociform.sinks.database import DatabaseExistsError


def test_popv4_build_resumes_without_redoing_steps(spark, small_tables, tmp_path):
    out = str(tmp_path / "popv4")
    first = vcf_sources.build_popv4_db(spark, small_tables, out, lines_per_step=400)
    n = first.count()
    staged = sorted(os.listdir(os.path.join(out, "staging")))
    stamps = {s: os.path.getmtime(os.path.join(out, "staging", s, "_SUCCESS")) for s in staged
              if s.startswith("step=")}
    # A stop after the steps: the database is gone, the staged steps remain.
    import shutil
    shutil.rmtree(os.path.join(out, "database"))
    again = vcf_sources.build_popv4_db(spark, small_tables, out, lines_per_step=400)
    assert again.count() == n
    assert {s: os.path.getmtime(os.path.join(out, "staging", s, "_SUCCESS")) for s in stamps} == stamps
    with pytest.raises(DatabaseExistsError):
        vcf_sources.build_popv4_db(spark, small_tables, out, lines_per_step=400)
    rows = [r.asDict() for r in again.collect()]
    keys = [(r["cohort"], r["_seq"], r["_pos"], r["_del"], r["_ins"]) for r in rows]
    assert len(keys) == len(set(keys))
