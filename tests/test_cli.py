"""The command line finds every job and runs one."""

import os

from cinelake import cli


def test_cli_writes_output(spark, data_root, tmp_path):
    out = str(tmp_path / "out")
    assert cli.main(["csv_validation_report", os.path.join(data_root, "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 4
