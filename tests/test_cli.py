import os

import pytest

from beatline.cli import available_jobs, main


def test_every_job_is_listed():
    jobs = available_jobs()
    assert "top_months" in jobs and "nearest_station" in jobs and "incremental_ingest_exports" in jobs


def test_runs_a_job_and_refuses_to_overwrite(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "top_months")
    base = os.path.join(data_root, "sf0.001")
    assert main(["top_months", base, out]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["top_months", base, out])
