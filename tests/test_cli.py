import pytest

from flocklens.cli import jobs, main
from tests.support import rows, write_tables


def test_lists_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == jobs().keys()


def test_run_applies_settings_and_writes_output(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", group_members=[(1, 5), (7, 6)])
    output = str(tmp_path / "out")
    main(
        [
            "run",
            "seed_members",
            "--input",
            data_dir,
            "--set",
            "home_group=7",
            "--output",
            output,
        ]
    )
    assert rows(spark.read.parquet(output)) == [(6,)]


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["run", "nothing", "--input", "anywhere"])


def test_rejects_unknown_setting_and_lists_valid_settings(spark):
    with pytest.raises(SystemExit, match="no setting size; it has n"):
        main(["run", "top_fans", "--input", "anywhere", "--set", "size=3"])
