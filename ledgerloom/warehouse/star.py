"""Read access to the star schema for analytics."""

import copy
import datetime
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from ledgerloom import model
from ledgerloom.functions.dates import date_key, month_key
from ledgerloom.functions.money import gross_value
from ledgerloom.model import TableSpec
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.runtime.scratch import materialize
from ledgerloom.runtime.session import run_concurrently
from ledgerloom.sources.datasets import read_table


class Star:
    """Lazy access to the five warehouse tables and the aggregates shared across analyses.

    The reference date defaults to the latest transaction date and never depends on the system clock.
    Pass `as_of` to use a different date and exclude later facts.
    """

    def __init__(
        self,
        spark: SparkSession,
        read: Callable[[TableSpec], DataFrame],
        as_of: datetime.date | None = None,
    ):
        self.spark = spark
        self.read = read
        self._fixed_day = as_of

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, as_of: datetime.date | None = None
    ) -> "Star":
        """Open the star schema in a data directory."""
        return cls(spark, lambda spec: read_table(spark, data_dir, spec), as_of)

    @cached_property
    def dates(self) -> DataFrame:
        return self.read(model.DIM_DATE)

    @cached_property
    def clients(self) -> DataFrame:
        return self.read(model.DIM_CLIENT)

    @cached_property
    def accounts(self) -> DataFrame:
        return self.read(model.DIM_PRODUCT)

    @cached_property
    def transactions(self) -> DataFrame:
        return self._facts(model.FACT_TRANSACTION)

    @cached_property
    def interactions(self) -> DataFrame:
        return self._facts(model.FACT_INTERACTION)

    @cached_property
    def known_accounts(self) -> DataFrame:
        """All accounts except the Unknown member, which is shared by orphan transactions from many clients."""
        return self.accounts.filter(col("account_number") != model.UNKNOWN_ACCOUNT)

    @cached_property
    def unknown_key(self) -> Column:
        """The product_key of the Unknown member; null if there is none."""
        return (
            self.accounts.filter(col("account_number") == model.UNKNOWN_ACCOUNT)
            .agg(F.min("product_key"))
            .scalar()
        )

    @cached_property
    def clients_with_signup(self) -> DataFrame:
        """All clients with their signup_date, which is null if unknown."""
        return self.clients.join(
            self._days("signup_date_key", "signup_date"), "signup_date_key", "left"
        )

    @cached_property
    def account_usage(self) -> DataFrame:
        """One row per client and known account it has transacted on, with the account's product_type.

        The product dimension has no owner column, so product holdings are inferred from transactions.
        """
        client_accounts = self.transactions.select(
            "client_key", "product_key"
        ).distinct()
        product_types = self.known_accounts.select("product_key", "product_type")
        return skew_safe_join(
            client_accounts, product_types, ["product_key"], keys_like=self.transactions
        )

    @cached_property
    def gross_values(self) -> DataFrame:
        """The gross_value of each client_key that has transactions."""
        return self.transactions.groupBy("client_key").agg(gross_value())

    @cached_property
    def last_transactions(self) -> DataFrame:
        """The last_transaction_date of each client_key that has one."""
        latest_date = F.max("full_date").alias("last_transaction_date")
        return self.dated(self.transactions).groupBy("client_key").agg(latest_date)

    @cached_property
    def as_of(self) -> Column:
        """The reference date; null if none was given and there are no transactions."""
        if self._fixed_day:
            return lit(self._fixed_day)
        return self.dated(self.transactions).agg(F.max("full_date")).scalar()

    def reference_day(self) -> datetime.date:
        """Collect `as_of`, triggering a Spark job. If it is null, return the arbitrary default 1970-01-01."""
        return self.spark.range(1).select(self.as_of).first()[0] or datetime.date(
            1970, 1, 1
        )

    def precomputed(self) -> "Star":
        """Return a copy with the fact aggregates materialized for reuse across queries."""
        star = copy.copy(self)

        def materialize_aggregate(name: str) -> None:
            setattr(star, name, materialize(getattr(self, name), name))

        run_concurrently(
            self.spark,
            materialize_aggregate,
            ["account_usage", "gross_values", "last_transactions"],
        )
        if not self._fixed_day:
            star.as_of = star.last_transactions.agg(
                F.max("last_transaction_date")
            ).scalar()
        return star

    def transactions_after(self, cutoff_date: Column) -> DataFrame:
        """Return transactions after `cutoff_date`. Predicate pushdown skips older partitions and row groups."""
        return self._facts(
            model.FACT_TRANSACTION,
            after=self.spark.range(1).select(date_key(cutoff_date)).scalar(),
        )

    def dated(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Add full_date by joining on date_key. The default inner join drops rows outside the calendar range."""
        return facts.join(self._days("date_key", "full_date"), "date_key", how)

    def _days(self, key_alias: str, date_alias: str) -> DataFrame:
        # The date dimension has one row per day regardless of fact volume, so it is always safe to broadcast.
        return broadcast(
            self.dates.select(
                col("date_key").alias(key_alias), col("full_date").alias(date_alias)
            )
        )

    def _facts(self, spec: TableSpec, after: Column | None = None) -> DataFrame:
        facts = self.read(spec)
        # month_key is missing or null for facts that are not partitioned by month.
        month = (
            col("month_key")
            if "month_key" in facts.columns
            else lit(None).cast(model.LONG)
        )
        if after is not None:
            facts = facts.filter(
                (col("date_key") > after)
                & (month.isNull() | (month >= month_key(after)))
            )
        if self._fixed_day:
            as_of_key = date_key(lit(self._fixed_day))
            facts = facts.filter(
                (col("date_key") <= as_of_key)
                & (month.isNull() | (month <= month_key(as_of_key)))
            )
        return facts.select(spec.columns)
