import pandas as pd
import pytest

from foldsmith.catalog import discover_jobs
from foldsmith.cli import main
from tests.support import read_json_report


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(discover_jobs())
    assert all(description.endswith(".") for _, description in lines)


def test_run_forwards_settings_and_writes_to_job_directory(spark, tiny, tmp_path):
    main(
        [
            "run",
            "age_histogram",
            "--data",
            tiny,
            "--output",
            str(tmp_path),
            "--set",
            "bins=3",
        ]
    )
    assert sorted(
        pd.read_parquet(tmp_path / "age_histogram" / "result.parquet").bin
    ) == [0, 0, 1, 1, 2, 2]
    main(
        ["run", "applicant_feature_vectors", "--data", tiny, "--output", str(tmp_path)]
    )
    assert (
        read_json_report(tmp_path / "applicant_feature_vectors" / "positions.json")["0"]
        == "cnt_children"
    )


@pytest.mark.parametrize(
    "setting, complaint",
    [("bims=3", "has no parameters"), ("bins=three", "is not NAME=JSON")],
)
def test_invalid_setting_is_rejected_before_spark_starts(capsys, setting, complaint):
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "age_histogram",
                "--data",
                "in",
                "--output",
                "out",
                "--set",
                setting,
            ]
        )
    assert complaint in capsys.readouterr().err
