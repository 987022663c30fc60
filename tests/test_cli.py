"""Test the command-line interface."""

import json

import pytest

from tallyhouse.catalog import JOBS, RANKING_COLUMNS
from tallyhouse.cli import main
from tests.rows import UNKNOWN_KEY, make_fact_row, make_sale_row
from tests.support import values


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_report_applies_settings_and_writes_output(landing, store, tmp_path):
    source = landing.put(fact_sales=[make_sale_row("2023-04-01")])
    targets_path = tmp_path / "targets.json"
    targets_path.write_text(json.dumps({"monthly_budget": 50}))
    options = [
        "--as-of",
        "2024-01-31",
        "--targets",
        str(targets_path),
        "--target",
        store.folder,
    ]

    assert main(["kpi_sales_vs_budget", "--source", source, *options]) == 0
    assert store.read("reports/kpi_sales_vs_budget").collect() == [
        (2023, 4, 100, 50, 200.0, "MET")
    ]


def test_measure_accepts_grains_and_filters(landing, store):
    source = landing.put(
        fact_sales=[
            make_sale_row(),
            make_sale_row(channel_id=2),
            make_sale_row(channel_id=3),
        ]
    )
    options = [
        "--grains",
        '{"type": ["channel_type"]}',
        "--where",
        '{"channel_id": [2, 3]}',
    ]

    main(
        ["measure_sales_margin", "--source", source, "--target", store.folder, *options]
    )
    report_df = store.read("reports/measure_sales_margin")
    assert values(report_df, "channel_type", "net_sales") == [("Digital", 200)]


def test_show_prints_top_ranked_rows_first(spark, landing, capsys):
    source = landing.put(
        fact_sales=[
            make_sale_row(branch_id=3),
            make_sale_row(branch_id=3),
            make_sale_row(),
        ]
    )
    main(["report_branch_activity", "--source", source, "--show", "1"])
    assert "Punto 3" in capsys.readouterr().out
    for job_name, columns in RANKING_COLUMNS.items():
        assert set(columns) <= set(JOBS[job_name](spark, source).columns)


def test_failed_quality_gate_returns_nonzero_exit_code(spark, landing):
    command = ["quality_gate", "--source", landing.put(fact_survey=[make_fact_row()])]
    assert main(command) == 0
    landing.put(fact_sales=[make_sale_row(branch_id=UNKNOWN_KEY)])
    assert main(command) == 1
