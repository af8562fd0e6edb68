"""Identity resolution tests. All names and contact details are synthetic."""

from pyspark.sql.functions import col, floor, format_string, lit, md5, when

from ledgerloom.identity import duplicates, groups
from ledgerloom.runtime.scratch import materialize
from tests.builders import (
    UNKNOWN_KEY,
    account,
    client,
    day,
    make_star_schema,
    transaction,
)
from tests.comparison import to_tuples
from tests.measuring import count_broadcast_rows

DATE_OF_BIRTH = day("1980-05-05")


def named_client(key: int, first_name: str | None, last_name: str, **overrides) -> dict:
    return (
        client(
            key, first_name=first_name, last_name=last_name, date_of_birth=DATE_OF_BIRTH
        )
        | overrides
    )


def test_identities_resolve_transitively_across_match_rules(spark):
    clients = [
        client(4, email="a@x.test"),
        client(3, email="a@x.test", mobile_number="099"),
        named_client(2, "Ann", "Lee", mobile_number="099"),
        named_client(1, "Ann", "Lee"),
        named_client(5, "An", "nLee"),
        named_client(6, None, "Lee", email="099"),
        named_client(7, None, "Lee"),
    ]
    assert sorted(
        to_tuples(groups.resolve_identities(make_star_schema(spark, clients).clients))
    ) == [
        *((f"C00{key}", "C001", 4) for key in (1, 2, 3, 4)),
        *((f"C00{key}", f"C00{key}", 1) for key in (5, 6, 7)),
    ]


def test_near_duplicates_ignore_case_and_count_transposition_as_two_edits(spark):
    clients = [
        named_client(3, "Zoë", "Lee"),
        named_client(2, "ZOË", "LEE"),
        named_client(1, "Zëo", "Lee"),
        named_client(4, "Zoë", "Leeson"),
        named_client(5, "Zoë", "Lee", date_of_birth=day("1980-05-06")),
    ]
    assert sorted(
        to_tuples(
            duplicates.find_near_duplicate_clients(
                make_star_schema(spark, clients).clients
            )
        )
    ) == [
        ("C001", "C002", DATE_OF_BIRTH, 2),
        ("C001", "C003", DATE_OF_BIRTH, 2),
        ("C002", "C003", DATE_OF_BIRTH, 0),
    ]


def test_near_duplicates_do_not_broadcast_signatures_clients_or_matches(spark):
    paired_clients_df = spark.range(2_000).select(
        format_string("C%04d", "id").alias("client_number"),
        md5(floor(col("id") / 2).cast("string")).alias("first_name"),
        when(col("id") % 2 == 0, "Lee").otherwise("Lea").alias("last_name"),
        lit(DATE_OF_BIRTH).alias("date_of_birth"),
    )
    clients_df = materialize(paired_clients_df, "clients")
    matches = []
    assert (
        count_broadcast_rows(
            spark,
            lambda: matches.extend(
                to_tuples(duplicates.find_near_duplicate_clients(clients_df))
            ),
        )
        < 200
    )
    assert sorted(matches) == [
        (f"C{key:04}", f"C{key + 1:04}", DATE_OF_BIRTH, 1) for key in range(0, 2_000, 2)
    ]


def test_shared_account_groups_ignore_unknown_accounts_and_missing_clients(spark):
    edges = [
        (1, 1),
        (2, 1),
        (2, 2),
        (3, 2),
        (3, 3),
        (3, UNKNOWN_KEY),
        (4, UNKNOWN_KEY),
        (4, 4),
        (77, 4),
        (77, 1),
    ]
    star = make_star_schema(
        spark,
        map(client, range(1, 5)),
        map(account, range(1, 5)),
        [transaction(*keys) for keys in edges],
    )
    assert sorted(to_tuples(groups.shared_account_groups(star))) == [
        (f"C00{key}", "C001", 3, 3) for key in (1, 2, 3)
    ]
