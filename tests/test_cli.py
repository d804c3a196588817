import pyarrow.parquet as pq
import pytest

from cohortcast import cli


@pytest.mark.parametrize("name", cli.JOBS)
def test_every_job_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert "--result" in capsys.readouterr().out


def test_job_runs_and_writes_result(spark, small_dir, tmp_path):
    options = [
        "--input-dir",
        small_dir,
        "--quantile-percents",
        "5",
        "50",
        "--result",
        f"{tmp_path}/r",
    ]
    cli.main(["estimate_bandwidth", *options])
    assert sorted(pq.read_table(tmp_path / "r")["quantile_percent"].to_pylist()) == [
        5,
        50,
    ]
