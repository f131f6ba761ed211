"""Settings, the startup run, refreshes and the CLI."""

from dataclasses import replace
from pathlib import Path

import pytest

from tallyhall import FloodCheck, Settings, cli
from tallyhall.settings import SettingsError, load_settings
from tests.awkward import NOW
from tests.support import assert_matches_spec, stop

EXAMPLE_SETTINGS_PATH = Path(__file__).parents[1] / "settings.example.toml"


def write_settings_file(directory: Path, data_dir: object, extra: str = "") -> str:
    path = directory / "settings.toml"
    lines = [
        f"data_dir = '{data_dir}'",
        f"warehouse = '{directory}/warehouse'",
        "as_of = 2024-01-31T01:00:00+01:00",
    ]
    path.write_text("\n".join([*lines, extra]))
    return str(path)


def test_example_settings_match_defaults():
    _, settings = load_settings(str(EXAMPLE_SETTINGS_PATH))
    assert replace(settings, warehouse=None) == Settings()


def test_load_settings_converts_to_utc_and_parses_flood_checks(tmp_path):
    _, settings = load_settings(
        write_settings_file(tmp_path, "in", "flood_checks = [{limit = 3, seconds = 7}]")
    )
    assert (settings.as_of, settings.flood_checks) == (NOW, (FloodCheck(3, 7),))


@pytest.mark.parametrize(
    ("data_dir", "extra", "complaint"),
    [
        ("", "", "missing settings: data_dir"),
        ("in", "retention = 2", "unknown settings: retention"),
        ("in", "flood_checks = [{limit = 0, seconds = 7}]", "positive"),
        ("in", "flood_checks = [{limit = 2}]", "limit and seconds"),
        ("in", "not toml", "cannot read"),
    ],
)
def test_invalid_settings_are_rejected(tmp_path, data_dir, extra, complaint):
    with pytest.raises(SettingsError, match=complaint):
        load_settings(write_settings_file(tmp_path, data_dir, extra))


def test_cli_lists_and_runs_jobs(spark, awkward_dir, tmp_path, capsys, monkeypatch):
    cli.main(["list"])
    assert "votes_leaderboard " in capsys.readouterr().out

    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "run",
            "groups_per_lang",
            write_settings_file(tmp_path, awkward_dir),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_matches_spec(
        spark.read.parquet(str(tmp_path / "out")), awkward_dir, "groups_per_lang"
    )
    with pytest.raises(SystemExit):
        cli.main(["run", "groups_per_lang", str(tmp_path / "absent.toml")])
