"""The command line lists every job and runs one."""

from fretewise.__main__ import jobs, main


def test_lists_jobs_but_not_helpers():
    names = set(jobs())
    assert {"star_schema_etl", "headline_kpis", "customer_dimension", "stream_daily_breach_rate"} <= names
    assert not names & {"pipeline", "read_table", "delay_model", "input_fingerprint", "maintain_latest_reports"}


def test_runs_a_job_and_writes_it(spark, sf001, scratch_dir, capsys):
    main(["delivery_status_counts", sf001, "--show", "5"])
    assert "No prazo" in capsys.readouterr().out
    main(["headline_kpis", sf001, "--out", scratch_dir + "/kpis"])
    assert spark.read.parquet(scratch_dir + "/kpis").count() == 1
