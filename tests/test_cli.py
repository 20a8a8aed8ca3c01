"""The command-line runner shows a job's result or writes it as Parquet."""

from __future__ import annotations

from laminar.__main__ import main
from tests.conftest import data_dir


def test_show_and_write(spark, capsys, tmp_path):
    main(["check_jobs.claims_check_suite", data_dir("sf0.001"), "--show", "5"])
    out = capsys.readouterr().out
    assert "claim_id_not_null" in out and "policy_id_foreign_key" in out
    target = tmp_path / "suite"
    main(["audit_jobs.audit_trail_report", data_dir("sf0.001"), "--out", str(target)])
    assert spark.read.parquet(str(target)).count() > 0
