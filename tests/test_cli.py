"""The command line lists every job and runs one."""

from __future__ import annotations

from ridelake.__main__ import job_names, main


def test_lists_jobs(capsys):
    names = job_names()
    assert {"gold_market_hourly_kpis", "fare_deciles", "bronze_stream_ingest"} <= set(names)
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "gold_market_hourly_kpis:" in out


def test_runs_a_job_to_an_output_folder(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    assert main(["run", "market_trip_counts", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["market", "trips"]
