"""The command-line runner writes a job's result where it is told."""

from __future__ import annotations

from goldleaf.__main__ import main
from tests.conftest import table_dir


def test_runner_writes_the_job_result(spark, tmp_path):
    out = str(tmp_path / "top_customers")
    main(["analytics.top_customers", "--source", table_dir("sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["customer_key", "first_name", "last_name", "total_revenue"]
    assert written.count() == 10


def test_runner_passes_the_reference_date(spark, tmp_path):
    out = str(tmp_path / "ages")
    main(["analytics.customer_age_range", "--source", table_dir("sf0.001"), "--as-of", "2030-01-01", "--out", out])
    row = spark.read.parquet(out).first()
    assert row.youngest_age >= 5
