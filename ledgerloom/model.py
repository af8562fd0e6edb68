"""Data model: the extract's columns and domain values, and the schema and constraints of each table."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
DATE = DateType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)

# Event types in the extract.
ENROLLMENT = "Product Enrollment"
TRANSACTION = "Transaction"
CRM_INTERACTION = "CRM Interaction"
EVENT_TYPES = (ENROLLMENT, TRANSACTION, CRM_INTERACTION)

# Domain values referenced by the analyses.
SAVINGS = "Savings"
CREDIT_CARD = "Credit Card"
COMPLAINT = "Complaint"
FRAUD_REPORT = "Fraud Report"
TRANSACTION_TYPES = (
    "Deposit",
    "Withdrawal",
    "POS Purchase",
    "EFT Payment",
    "Debit Order",
    "Fee",
    "Refund",
)

# The Unknown member: the placeholder account for transactions without an enrolled account.
UNKNOWN_ACCOUNT = "UNKNOWN"
UNKNOWN_LABEL = "Unknown"

# Extract columns in file order, mapped to their maximum length in characters.
EXTRACT_WIDTHS = {
    "client_number": 20,
    "first_name": 100,
    "last_name": 100,
    "email": 200,
    "mobile_number": 50,
    "date_of_birth": 20,
    "gender": 10,
    "province": 100,
    "city": 100,
    "signup_date": 20,
    "event_type": 30,
    "event_date": 20,
    "account_number": 20,
    "product_type": 50,
    "account_status": 20,
    "credit_limit": 20,
    "loan_amount": 20,
    "account_balance": 20,
    "channel": 50,
    "interaction_type": 50,
    "resolved_flag": 5,
    "transaction_type": 50,
    "amount": 20,
}
EXTRACT_COLUMNS = tuple(EXTRACT_WIDTHS)
CLIENT_ATTRIBUTES = EXTRACT_COLUMNS[1:10]
ACCOUNT_MONEY = ("credit_limit", "loan_amount", "account_balance")
ACCOUNT_ATTRIBUTES = ("product_type", "account_status", *ACCOUNT_MONEY)
DATE_COLUMNS = ("date_of_birth", "signup_date", "event_date")
MONEY_COLUMNS = ("amount", *ACCOUNT_MONEY)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def text_schema(columns: Iterable[str]) -> StructType:
    return schema_of(**dict.fromkeys(columns, TEXT))


def with_columns(schema: StructType, **columns: DataType) -> StructType:
    """Return a new schema with the given columns appended."""
    return StructType([*schema, *schema_of(**columns)])


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema and constraints. Parquet does not enforce them, so loads validate before publishing.

    `references` maps each foreign key column to the table whose `key` it references.
    """

    name: str
    schema: StructType
    key: str | None = None
    business_key: str | None = None
    required: tuple[str, ...] = ()
    references: Mapping[str, "TableSpec"] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def attributes(self) -> list[str]:
        """All columns except the primary key."""
        return [name for name in self.columns if name != self.key]

    @property
    def unique(self) -> list[str]:
        """Columns with a uniqueness constraint."""
        return [column for column in (self.key, self.business_key) if column]


# Sources: a single landed extract, dated batches of extract rows, and CSV files archived line by line.
EXTRACT = TableSpec("activity_extract", text_schema(EXTRACT_COLUMNS))
BATCHES = TableSpec(
    "activity_batches", StructType([*schema_of(batch_date=DATE), *EXTRACT.schema])
)
FILE_LINES = TableSpec(
    "extract_file_lines", schema_of(file_name=TEXT, line_no=LONG, line_text=TEXT)
)

# Bronze: raw source values, untyped and untrimmed.
LANDING = TableSpec(
    "stg_activity_extract", text_schema(["file_name", *EXTRACT_COLUMNS])
)

# Silver: the extract split by entity, still as raw text.
STG_CLIENT = TableSpec(
    "stg_dim_client",
    text_schema(["client_number", *CLIENT_ATTRIBUTES]),
    key="client_number",
    required=("client_number",),
)
STG_PRODUCT = TableSpec(
    "stg_dim_product",
    text_schema(["account_number", "client_number", *ACCOUNT_ATTRIBUTES]),
    key="account_number",
    required=("account_number",),
)
STG_TRANSACTION = TableSpec(
    "stg_fact_transaction",
    text_schema(
        [
            "client_number",
            "account_number",
            "event_date",
            "product_type",
            "channel",
            "transaction_type",
            "amount",
        ]
    ),
)
STG_INTERACTION = TableSpec(
    "stg_fact_crm_interaction",
    text_schema(
        ["client_number", "event_date", "channel", "interaction_type", "resolved_flag"]
    ),
)
SILVER_TABLES = (STG_CLIENT, STG_PRODUCT, STG_TRANSACTION, STG_INTERACTION)

# Gold: three dimension tables and two fact tables.
_CALENDAR_SCHEMA = schema_of(
    date_key=LONG,
    full_date=DATE,
    day_number=INT,
    month_number=INT,
    month_name=TEXT,
    quarter_number=INT,
    year_number=INT,
    day_of_week=INT,
    day_name=TEXT,
)
DIM_DATE = TableSpec(
    "dim_date", _CALENDAR_SCHEMA, key="date_key", required=tuple(_CALENDAR_SCHEMA.names)
)
DIM_CLIENT = TableSpec(
    "dim_client",
    schema_of(
        client_key=LONG,
        client_number=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        mobile_number=TEXT,
        date_of_birth=DATE,
        gender=TEXT,
        province=TEXT,
        city=TEXT,
        signup_date_key=LONG,
    ),
    key="client_key",
    business_key="client_number",
    required=("client_key", "client_number"),
    references={"signup_date_key": DIM_DATE},
)
DIM_PRODUCT = TableSpec(
    "dim_product",
    schema_of(
        product_key=LONG,
        account_number=TEXT,
        product_type=TEXT,
        account_status=TEXT,
        credit_limit=MONEY,
        loan_amount=MONEY,
        account_balance=MONEY,
    ),
    key="product_key",
    business_key="account_number",
    required=("product_key", "account_number"),
)
FACT_TRANSACTION = TableSpec(
    "fact_transaction",
    schema_of(
        transaction_key=LONG,
        client_key=LONG,
        product_key=LONG,
        date_key=LONG,
        transaction_type=TEXT,
        channel=TEXT,
        amount=MONEY,
    ),
    key="transaction_key",
    required=("transaction_key", "client_key", "product_key", "date_key"),
    references={
        "client_key": DIM_CLIENT,
        "product_key": DIM_PRODUCT,
        "date_key": DIM_DATE,
    },
)
FACT_INTERACTION = TableSpec(
    "fact_crm_interaction",
    schema_of(
        interaction_key=LONG,
        client_key=LONG,
        date_key=LONG,
        channel=TEXT,
        interaction_type=TEXT,
        resolved_flag=TEXT,
    ),
    key="interaction_key",
    required=("interaction_key", "client_key", "date_key"),
    references={"client_key": DIM_CLIENT, "date_key": DIM_DATE},
)
DIMENSIONS = (DIM_DATE, DIM_CLIENT, DIM_PRODUCT)
FACTS = (FACT_TRANSACTION, FACT_INTERACTION)
GOLD_TABLES = (*DIMENSIONS, *FACTS)

# Transaction annotations: source account numbers for rows mapped to the Unknown member, and fraud review outcomes.
UNMATCHED_ACCOUNTS = TableSpec(
    "unmatched_accounts", schema_of(transaction_key=LONG, account_number=TEXT)
)
FRAUD_REVIEWS = TableSpec(
    "fraud_reviews",
    schema_of(transaction_key=LONG, review_date=DATE, confirmed_fraud=FLAG),
)
