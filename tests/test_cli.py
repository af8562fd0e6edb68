import pytest

from ledgerloom import catalog
from ledgerloom.cli import main
from ledgerloom.sources.csv_files import HEADER
from tests.builders import crm_event, csv_line, enrollment, payment


def parse_printed_tables(capsys) -> list[list[str]]:
    """Parse the tables in captured stdout into rows of cell values."""
    return [
        [cell.strip() for cell in line.split("|")[1:-1]]
        for line in capsys.readouterr().out.splitlines()
    ]


def test_end_to_end_from_csv_to_report(spark, tmp_path, capsys):
    delivery_dir = tmp_path / "delivery"
    delivery_dir.mkdir()
    rows = [enrollment(), payment(), payment(event_date="2019-07-01"), crm_event()]
    (delivery_dir / "activity.csv").write_text(
        "\n".join([HEADER, *map(csv_line, rows)])
    )
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--calendar",
        "2019-01-01",
        "2024-12-31",
    ]

    assert (
        main(
            [
                "land",
                *warehouse_args,
                "--delivery",
                str(delivery_dir),
                "--load-id",
                "first",
            ]
        )
        == 0
    )
    assert (
        main(["profile", *warehouse_args, "--report", str(tmp_path / "profile")]) == 0
    )
    assert ["total_rows", "4"] in parse_printed_tables(capsys)
    assert len(list((tmp_path / "profile").iterdir())) == 13

    assert (
        main(
            [
                "load",
                *warehouse_args,
                "--delivery",
                str(delivery_dir),
                "--load-id",
                "first",
            ]
        )
        == 0
    )
    assert ["gold", "fact_transaction", "2", "-10.00"] in parse_printed_tables(capsys)
    assert main(["verify", *warehouse_args]) == 0

    assert main(["report", *warehouse_args, "--report", str(tmp_path / "report")]) == 0
    assert ["savings_without_credit_card", "1"] in parse_printed_tables(capsys)


def test_verify_fails_on_dangling_references(spark, awkward_data, tmp_path):
    assert main(["verify", "--warehouse", str(tmp_path), "--base", awkward_data]) == 1


def test_verify_fails_on_missing_warehouse(spark, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        main(["verify", "--warehouse", str(tmp_path / "mistyped")])


def test_runs_job_by_name(spark, small_data, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            ["run", "credit_utilisation", "--data", small_data, "--output", output_path]
        )
        == 0
    )
    assert spark.read.parquet(output_path).columns == [
        "cards",
        "near_limit",
        "near_limit_pct",
    ]
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--data", small_data])


def test_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    listing = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _ in listing] == list(catalog.get_all_jobs())
