"""Tests that invoke the CLI as a scheduler would."""

import pytest

from clickmill.cli import main
from clickmill.plans import reporting_sql
from clickmill.plans.catalog import PLANS
from clickmill.sources.tables import Table
from tests.compare import assert_same_rows, run_sql
from tests.datasets import (
    DAY,
    cleaned,
    drop,
    make_hit,
    make_session,
    make_visit,
    write_files,
)


def as_csv(*rows):
    lines = [rows[0], *(row.values() for row in rows)]
    return "".join(
        ",".join("" if value is None else str(value) for value in line) + "\n"
        for line in lines
    )


def test_history_load_exits_without_writing_when_feeds_are_missing(warehouse, tmp_path):
    with pytest.raises(SystemExit, match="ga_hits"):
        main(
            [
                "history",
                "--warehouse",
                warehouse.path,
                "--csv",
                write_files(tmp_path / "other", {"notes.txt": "x"}),
            ]
        )
    assert not warehouse.store.is_loaded()


def test_plans_are_listed_and_run_by_name(spark, sample_data, tmp_path, capsys):
    main(["plans"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        PLANS
    )
    main(
        ["plan", "daily_traffic", "--data", sample_data, "--out", str(tmp_path / "out")]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        run_sql(sample_data, reporting_sql.DAILY_TRAFFIC),
    )
