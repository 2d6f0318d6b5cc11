"""The command line runs a job with the active session."""

from starmart.__main__ import _jobs, main


def test_job_command(spark, data_dir, capsys):
    main(["job", "dim_item", f"{data_dir}/sf0.001", "--rows", "3"])
    out = capsys.readouterr().out
    assert "item_id" in out and "price_in_usd" in out


def test_every_job_is_listed():
    jobs = _jobs()
    assert {"star_schema_build", "customer_purchase_summary", "funnel_conversion"} <= set(jobs)
    assert "run_pipeline" not in jobs and "open_build" not in jobs
