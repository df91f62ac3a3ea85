"""The command-line entry runs a job over a data root and writes parquet."""

import os

import pytest

from stockroom.__main__ import main


def test_cli_writes_job_output(spark, data_dir, tmp_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = os.path.join(tmp_dir, "wss")
    main(["weekly_store_sales", "--root", root, "--out", out])
    assert spark.read.parquet(out).count() > 0
    out2 = os.path.join(tmp_dir, "exp")
    main(["nightly_snapshot_export", "--root", root, "--out", out2, "--as-of", "2024-06-30"])
    assert sorted(r["table_name"] for r in spark.read.parquet(out2).collect()) == [
        "calendar", "inventory", "product", "sales", "store"]


def test_cli_rejects_unknown_option(data_dir, tmp_dir):
    with pytest.raises(SystemExit):
        main(["weekly_sales", "--root", os.path.join(data_dir, "sf0.001"), "--out", tmp_dir, "--as-of", "x"])
