"""Builders for small test inputs. All people, contact details and accounts here are fictional."""

import datetime
from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom import model
from ledgerloom.model import TableSpec
from ledgerloom.warehouse.calendar import DEFAULT_CALENDAR
from ledgerloom.warehouse.star import Star

day = datetime.date.fromisoformat

UNKNOWN_KEY = 999


def key_of(date: str | datetime.date) -> int:
    return int(str(date).replace("-", ""))


def make_arrow_table(schema: StructType, rows: Iterable[Mapping | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema=to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame from tuples or dictionaries. Columns missing from a dictionary are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_data_folder(
    data_dir: Path, tables: Mapping[TableSpec, Iterable[Mapping]]
) -> str:
    """Write every table to `data_dir` as Parquet and return the path. Tables not provided are written empty."""
    auxiliary_specs = (model.UNMATCHED_ACCOUNTS, model.FRAUD_REVIEWS)
    for spec in (
        model.EXTRACT,
        model.BATCHES,
        model.FILE_LINES,
        *model.GOLD_TABLES,
        *auxiliary_specs,
    ):
        pq.write_table(
            make_arrow_table(spec.schema, tables.get(spec, [])),
            data_dir / f"{spec.name}.parquet",
        )
    return str(data_dir)


def make_extract(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_dataframe(spark, model.EXTRACT.schema, rows)


def batches(
    spark: SparkSession, rows_by_date: Mapping[str, Iterable[Mapping]]
) -> DataFrame:
    rows = [
        {"batch_date": day(date), **row}
        for date, batch in rows_by_date.items()
        for row in batch
    ]
    return make_dataframe(spark, model.BATCHES.schema, rows)


def enrollment(client: str | None = "C1", account: str | None = "A1", **values) -> dict:
    defaults = {
        "event_date": "2024-01-02",
        "product_type": "Savings",
        "account_status": "Active",
    }
    return (
        {
            "event_type": "Product Enrollment",
            "client_number": client,
            "account_number": account,
        }
        | defaults
        | values
    )


def payment(client: str | None = "C1", account: str | None = "A1", **values) -> dict:
    defaults = {
        "event_date": "2024-03-05",
        "transaction_type": "Fee",
        "channel": "POS",
        "amount": "-5.00",
    }
    return (
        {
            "event_type": "Transaction",
            "client_number": client,
            "account_number": account,
        }
        | defaults
        | values
    )


def crm_event(client: str | None = "C1", **values) -> dict:
    defaults = {
        "event_date": "2024-03-05",
        "channel": "Call",
        "interaction_type": "Query",
        "resolved_flag": "Y",
    }
    return (
        {"event_type": "CRM Interaction", "client_number": client} | defaults | values
    )


def csv_line(row: Mapping) -> str:
    return ",".join(row.get(name) or "" for name in model.EXTRACT_COLUMNS)


def client(key: int, signup: str | datetime.date | None = None, **values) -> dict:
    return {
        "client_key": key,
        "client_number": f"C{key:03}",
        "signup_date_key": signup and key_of(signup),
    } | values


def account(key: int, product_type: str | None = "Savings", **values) -> dict:
    return {
        "product_key": key,
        "account_number": f"A{key}",
        "product_type": product_type,
    } | values


def transaction(
    client_key: int = 1,
    product_key: int = 1,
    date: str | datetime.date = "2024-03-05",
    amount: str | int | None = 10,
    **values,
) -> dict:
    keys = {
        "client_key": client_key,
        "product_key": product_key,
        "date_key": key_of(date),
    }
    return keys | {"amount": None if amount is None else Decimal(amount)} | values


def interaction_fact(
    client_key: int = 1, date: str | datetime.date = "2024-03-05", **values
) -> dict:
    return {"client_key": client_key, "date_key": key_of(date)} | values


def make_star_schema(
    spark: SparkSession,
    clients=(),
    accounts=(),
    transactions=(),
    interactions=(),
    as_of=None,
) -> Star:
    """Build a star schema from the given rows, the default calendar and the Unknown member. Fact keys start at 1."""
    rows_by_table = {
        model.DIM_CLIENT: clients,
        model.DIM_PRODUCT: [
            *accounts,
            account(UNKNOWN_KEY, "Unknown", account_number="UNKNOWN"),
        ],
        model.FACT_TRANSACTION: [
            {"transaction_key": key} | row for key, row in enumerate(transactions, 1)
        ],
        model.FACT_INTERACTION: [
            {"interaction_key": key} | row for key, row in enumerate(interactions, 1)
        ],
    }

    def read_table(spec: TableSpec) -> DataFrame:
        return (
            make_dataframe(spark, spec.schema, rows_by_table[spec])
            if spec in rows_by_table
            else DEFAULT_CALENDAR.days(spark)
        )

    return Star(spark, read_table, as_of)
