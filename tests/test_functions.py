import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import col, lit

from ledgerloom.functions import dates, labels, money, text
from ledgerloom.functions.events import event_kind
from ledgerloom.model import MONEY_TOTAL
from tests.builders import day, make_dataframe
from tests.comparison import to_tuples


def assert_maps(spark, transform, cases: dict, name: str = "raw"):
    df = make_dataframe(spark, f"{name} string", [(raw,) for raw in cases])
    assert dict(to_tuples(df.select(name, transform(name)))) == cases


def test_tidy_trims_only_spaces(spark):
    assert_maps(
        spark,
        text.tidy,
        {" a b ": "a b", "  ": None, "": None, None: None, "\ta\xa0": "\ta\xa0"},
    )


def test_shape_masks_only_ascii_letters_and_digits(spark):
    assert_maps(
        spark, text.shape_of, {"2025-03-01": "9999-99-99", " Zoë 7": " Aaë 9", "": ""}
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    valid = {
        " 2024-02-29 ": day("2024-02-29"),
        "0001-01-01": day("0001-01-01"),
        "9999-12-31": day("9999-12-31"),
    }
    invalid = [
        "2023-02-29",
        "2024-3-5",
        "2024-03",
        "2024-03-05 x",
        "2024/03/05",
        "0000-01-01",
        "2024-03-05\n",
        "",
    ]
    assert_maps(spark, dates.parse_date, valid | dict.fromkeys(invalid))


def test_parse_money_accepts_only_plain_decimals_within_precision(spark):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        " +.5 ": "0.5",
        "7.": "7",
        "9" * 16 + ".994": "9" * 16 + ".99",
    }
    invalid = [
        "1,000",
        "1e3",
        "NaN",
        "R5",
        ".",
        "-",
        "5\n",
        "\t5",
        "9999999999999999.995",
        "",
    ]
    parsed = {raw: Decimal(value) for raw, value in valid.items()}
    assert_maps(spark, money.parse_money, parsed | dict.fromkeys(invalid))


def test_event_types_ignore_case_and_spaces(spark):
    cases = {
        " transaction ": "Transaction",
        "CRM INTERACTION": "CRM Interaction",
        "Txn": "Other",
        None: "Other",
    }
    assert_maps(spark, lambda _: event_kind(), cases, name="event_type")


def test_ratio_avoids_double_rounding(spark):
    rng = random.Random(1)
    # The first quotient is 0.0049999995, which becomes 0.01 if it is rounded to six places first.
    pairs = [
        (Decimal("99999.99"), 20_000_000),
        (Decimal("-0.01"), 2),
        (Decimal("0.01"), 2),
        (Decimal(10**25), 3),
    ]
    pairs += [(Decimal("-99999999999.99"), 2 * 10**13)]
    pairs += [
        (Decimal(rng.randint(-(10**12), 10**12)) / 100, rng.randint(1, 400))
        for _ in range(300)
    ]
    df = make_dataframe(
        spark, "a decimal(28,2), b long", [*pairs, (Decimal(1), 0), (None, 1)]
    )
    with localcontext(prec=60):
        expected = [
            ((a / b).quantize(Decimal("0.01"), ROUND_HALF_UP),) for a, b in pairs
        ]
    assert to_tuples(df.select(money.ratio(col("a"), col("b"), MONEY_TOTAL))) == [
        *expected,
        (None,),
        (None,),
    ]


@pytest.mark.parametrize(
    ("birth", "as_of", "age"),
    [
        ("2000-02-29", "2025-02-28", 25),
        ("2000-02-29", "2024-02-28", 23),
        ("2026-01-01", "2025-06-01", -1),
    ],
)
def test_completed_years(spark, birth, as_of, age):
    assert to_tuples(
        spark.range(1).select(dates.completed_years(lit(day(birth)), lit(day(as_of))))
    ) == [(age,)]


def test_month_index_round_trips_across_year_boundary(spark):
    index = dates.month_index(lit(day("2024-12-31")))
    assert to_tuples(
        spark.range(1).select(dates.month_start(index), dates.month_start(index + 1))
    ) == [(day("2024-12-01"), day("2025-01-01"))]


def test_labels_follow_rule_order(spark):
    rules = {"large": col("n") > 5, "odd": col("n") % 2 == 1}
    df = make_dataframe(spark, "n int", [(7,), (3,), (2,), (None,)])
    assert to_tuples(
        df.select(
            labels.first_matching_label(rules, "neither"),
            labels.all_matching_labels(rules),
        )
    ) == [
        ("large", "large,odd"),
        ("odd", "odd"),
        ("neither", ""),
        ("neither", ""),
    ]
