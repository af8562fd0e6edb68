"""Tests for CSV ingestion. All files are synthetic, and most are deliberately malformed."""

import csv
import io
import random
from collections import Counter

import pytest

from ledgerloom import model
from ledgerloom.sources.archive import restore_files
from ledgerloom.sources.csv_files import HEADER, read_delivery
from tests.builders import csv_line, make_dataframe, payment
from tests.comparison import to_multiset, to_tuples

VALID_LINE = csv_line(payment())


def deliver(delivery_dir, files: dict[str, str]) -> str:
    for name, content in files.items():
        (delivery_dir / name).write_bytes(content.encode())
    return str(delivery_dir)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(11)
    characters = [
        '"',
        '"',
        ",",
        " ",
        "\t",
        "\\",
        "#",
        "a",
        "é",
        "😀",
        "\x00",
        "\x85",
        " ",
        "'",
    ]
    records = [
        tuple(
            "".join(rng.choices(characters, k=rng.randrange(5))) or None
            for _ in model.EXTRACT_COLUMNS
        )
        for _ in range(600)
    ]
    content = io.StringIO()
    csv.writer(content).writerows(records[:300])
    csv.writer(content, quoting=csv.QUOTE_ALL).writerows(records[300:])
    delivery = read_delivery(
        spark, deliver(tmp_path, {"odd.csv": f"{HEADER}\n{content.getvalue()}"})
    )
    assert to_multiset(delivery.records, *model.EXTRACT_COLUMNS) == Counter(records)
    assert to_tuples(delivery.rejections) == []


def test_rejects_entire_file_unless_it_starts_with_valid_header(spark, tmp_path):
    files = {
        "with mark + 100%.csv": f"\ufeff{HEADER}\r\n{VALID_LINE}\r\n",
        "blank_first.csv": f"\n{HEADER}\r{VALID_LINE}",
        "header_only.csv": HEADER,
        "swapped.csv": f"{HEADER.replace('first_name,last_name', 'last_name,first_name')}\n{VALID_LINE}",
        "header_second.csv": f"{VALID_LINE}\n{HEADER}\n{VALID_LINE}",
    }
    delivery = read_delivery(spark, deliver(tmp_path, files))
    assert sorted(to_tuples(delivery.records, "file_name")) == [
        ("blank_first.csv",),
        ("with mark + 100%.csv",),
    ]
    assert sorted(to_tuples(delivery.rejections)) == [
        ("header_second.csv", None, "bad_header"),
        ("swapped.csv", None, "bad_header"),
    ]


def test_rejects_invalid_lines_with_reason(spark, tmp_path):
    max_length_values = ["😀" * 5, '"' + '""' * 5 + '"']
    valid_lines = [
        VALID_LINE,
        VALID_LINE,
        *(csv_line(payment(resolved_flag=flag)) for flag in max_length_values),
    ]
    expected_rejections = {
        VALID_LINE + ",extra": "malformed_record",
        VALID_LINE.rpartition(",")[0]: "malformed_record",
        csv_line(payment(last_name='O"Neil')): "malformed_record",
        csv_line(payment(last_name='"open')): "malformed_record",
        " ": "malformed_record",
        csv_line(payment(resolved_flag="Y" * 6)): "value_too_long",
        csv_line(payment(city='"' + 'x""' * 50_000 + '"')): "value_too_long",
        HEADER: "repeated_header",
    }
    delivery = read_delivery(
        spark,
        deliver(
            tmp_path,
            {"a.csv": "\n".join([HEADER, *valid_lines, "", *expected_rejections])},
        ),
    )
    assert delivery.records.count() == len(valid_lines)
    assert dict(to_tuples(delivery.rejections, "line", "reason")) == expected_rejections


def test_header_validation_applies_to_every_file_split(spark, settings, tmp_path):
    settings("spark.sql.files.maxPartitionBytes", "4096")
    files = {
        "good.csv": "\n".join([HEADER] + [VALID_LINE] * 300),
        "bad.csv": "\n".join([VALID_LINE] + [HEADER, VALID_LINE] * 50),
    }
    assert to_multiset(
        read_delivery(spark, deliver(tmp_path, files)).records, "file_name"
    ) == {("good.csv",): 300}


def test_archived_file_restored_in_parts_is_read_as_one_file(spark, tmp_path):
    files = {
        "a/b=1.csv": [
            None,
            "",
            None,
            HEADER,
            *[VALID_LINE] * 7,
            f"{VALID_LINE}\r\n{VALID_LINE}",
        ],
        "bad.csv": [VALID_LINE, VALID_LINE, HEADER, VALID_LINE],
    }
    lines = [
        (name, line_no, line)
        for name, content in files.items()
        for line_no, line in enumerate(content, 1)
    ]
    delivery_dir = tmp_path / "delivery"
    restore_files(
        make_dataframe(spark, model.FILE_LINES.schema, reversed(lines)),
        str(delivery_dir),
        lines_per_part=3,
    )
    assert len(list(delivery_dir.glob("*/part=*"))) == 6
    delivery = read_delivery(spark, str(delivery_dir))
    assert to_multiset(delivery.records, "file_name") == {("a/b=1.csv",): 9}
    assert to_tuples(delivery.rejections) == [("bad.csv", None, "bad_header")]


@pytest.mark.parametrize("lines_per_part", [2, 1_000])
def test_every_line_is_loaded_or_rejected_for_any_part_size_and_file_name(
    spark, tmp_path, lines_per_part
):
    files = {
        "": [HEADER, HEADER, VALID_LINE, HEADER, "\ufeff", HEADER],
        "x.csv._COPYING_": [HEADER, VALID_LINE],
        "mark_first.csv": ["\ufeff", HEADER, VALID_LINE, HEADER, VALID_LINE],
    }
    lines = [
        (name, line_no, line)
        for name, content in files.items()
        for line_no, line in enumerate(content, 1)
    ]
    restore_files(
        make_dataframe(spark, model.FILE_LINES.schema, lines),
        str(tmp_path / "delivery"),
        lines_per_part,
    )
    delivery = read_delivery(
        spark, deliver(tmp_path / "delivery", {"_b.csv": f"{HEADER}\n{VALID_LINE}"})
    )
    assert to_multiset(delivery.records, "file_name") == {
        ("",): 1,
        ("x.csv._COPYING_",): 1,
    }
    assert to_multiset(delivery.rejections) == {
        ("", HEADER, "repeated_header"): 3,
        ("", "\ufeff", "malformed_record"): 1,
        ("mark_first.csv", None, "bad_header"): 1,
        ("_b.csv", None, "hidden_name"): 1,
    }
