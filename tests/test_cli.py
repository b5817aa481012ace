"""End-to-end CLI tests, from CSV ingestion to SQL queries."""

import pyarrow.parquet as pq
import pytest

from pulsemart.cli import JOBS, main
from pulsemart.model.schema import RAW_SESSIONS_SCHEMA
from tests.support import make_raw_record


def test_csv_to_sql_end_to_end(spark, tmp_path, capsys):
    records = [make_raw_record(i, age=20 + i % 10) for i in range(1, 31)]
    header = RAW_SESSIONS_SCHEMA.names
    lines = [header, *([str(row[name]) for name in header] for row in records)]
    (tmp_path / "extract.csv").write_text("\n".join(map(",".join, lines)))
    landing = str(tmp_path / "landing")
    warehouse = str(tmp_path / "warehouse")

    main(["seed_catalogs", "--target", landing])
    main(["receive_extract_files", str(tmp_path / "*.csv"), "--target", landing])
    main(["extract_to_reports", landing, "--target", warehouse])
    main(
        [
            "sql",
            warehouse,
            "SELECT sum(sessions) || ' by ' || count(*) FROM view_member_kpis",
        ]
    )
    assert "30 by 10" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="dim_gym breaks gym_name:unique in 10 rows"):
        main(
            [
                "insert",
                warehouse,
                "dim_gym",
                "SELECT gym_name, offered_types FROM dim_gym",
            ]
        )


def test_job_parameters_are_exposed_as_cli_options(spark, small, tmp_path):
    main(
        [
            "rolling_active_members",
            small,
            "--spans",
            "2,3",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert pq.read_table(tmp_path / "out").column_names[2:] == [
        "active_2d",
        "active_3d",
    ]


def test_optional_parameter_is_parsed_using_type_annotation(spark, empty):
    main(["resume_interrupted_append", empty, "--stop-after", "1"])


@pytest.mark.parametrize("command", [[], *([name] for name in JOBS)], ids=str)
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        main([*command, "--help"])
    assert "usage: pulsemart" in capsys.readouterr().out
