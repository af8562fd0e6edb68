"""Late-arriving clients: reprocess quarantined facts once their client exists in the dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom import model
from ledgerloom.functions.text import tidy
from ledgerloom.model import TableSpec
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.plans.gold_load import GoldLoad
from ledgerloom.runtime.scratch import materialize, scratch_scope
from ledgerloom.warehouse.facts import CLIENT_NOT_STORED
from ledgerloom.warehouse.store import Warehouse

_STAGING_TABLE_BY_FACT = {
    model.FACT_TRANSACTION: model.STG_TRANSACTION,
    model.FACT_INTERACTION: model.STG_INTERACTION,
}


def release_quarantined_facts(warehouse: Warehouse) -> GoldLoad:
    """Load the quarantined facts whose client now exists, then remove them from quarantine.

    They go through the standard Gold load, so facts redelivered in the meantime are not duplicated and an
    interrupted release is safe to rerun.
    """
    with scratch_scope():
        entries = {
            spec: materialize(_flag_releasable_entries(warehouse, spec), "quarantined")
            for spec in model.FACTS
        }
        load = GoldLoad(
            warehouse,
            {
                _STAGING_TABLE_BY_FACT[spec]: df.filter("is_due")
                for spec, df in entries.items()
            },
        )
        load.run(model.FACTS)
        for spec, df in entries.items():
            warehouse.quarantine(spec).table.replace(df.filter(~col("is_due")))
    return load


def _flag_releasable_entries(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    entries = (
        warehouse.quarantine(spec)
        .records(_STAGING_TABLE_BY_FACT[spec].schema)
        .withColumn("client", tidy("client_number"))
    )
    clients = warehouse.read(model.DIM_CLIENT).select(
        col("client_number").alias("client"), "client_key"
    )
    is_releasable = (col("reason") == CLIENT_NOT_STORED) & col("client_key").isNotNull()
    return skew_safe_join(entries, clients, ["client"], "left").withColumn(
        "is_due", is_releasable
    )
