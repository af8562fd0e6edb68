"""Check how many times expensive jobs scan their largest input, using the plans they would run at scale."""

import pytest

from ledgerloom import catalog, model
from ledgerloom.sources.datasets import read_table
from tests.measuring import count_scanned_rows


@pytest.mark.parametrize(
    ("job", "table", "scan", "passes"),
    [
        ("land_activity_csv", model.FILE_LINES, "Format: Text", 2),
        ("load_staging_layer", model.EXTRACT, "activity_extract.parquet", 2),
        ("profile_extract", model.EXTRACT, "activity_extract.parquet", 5),
        (
            "transaction_anomaly_scores",
            model.FACT_TRANSACTION,
            "fact_transaction.parquet",
            3,
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_input_scan_count_is_within_limit(
    spark, settings, no_broadcast, small_data, job, table, scan, passes
):
    settings("spark.sql.maxMetadataStringLength", "1000")
    row_count = read_table(spark, small_data, table).count()
    assert (
        row_count
        <= count_scanned_rows(
            spark, scan, lambda: catalog.get_all_jobs()[job](spark, small_data)
        )
        <= passes * row_count
    )
