"""Test the CLI end to end, from populating a landing directory to querying the dashboard."""

import pytest

from emberline.cli import main
from emberline.plans.catalog import JOBS


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


def test_run_saves_result_as_parquet(spark, small_dir, tmp_path):
    main(
        ["run", "latest_files", "--data", small_dir, "--save", str(tmp_path / "result")]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 5


def test_run_rejects_out_option_for_job_without_output_tables(small_dir, tmp_path):
    with pytest.raises(SystemExit, match="takes no --out"):
        main(["run", "latest_files", "--data", small_dir, "--out", str(tmp_path)])


def test_ingested_readings_appear_in_dashboard_and_monitor(
    spark, small_dir, tmp_path, capsys
):
    base_dir = str(tmp_path)
    main(
        [
            "feed",
            base_dir,
            "--data",
            small_dir,
            "--readings",
            "1234",
            "--per-file",
            "100",
        ]
    )
    main(["pipeline", base_dir])
    capsys.readouterr()

    main(["dashboard", base_dir, "--sql", "SELECT count(*) FROM iot_bronze_view"])
    assert "1234" in capsys.readouterr().out
    main(["dashboard", base_dir])
    output = capsys.readouterr().out
    assert "CRITICAL" in output
    assert "1234" in output.partition("ingested_last_hour")[2]
    main(["monitor", base_dir, "--data", small_dir])
    assert "1234" in capsys.readouterr().out.partition("cards")[0]
