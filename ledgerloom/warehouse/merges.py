"""SCD Type 1 upserts: incoming values overwrite stored values, and surrogate keys never change.

Each function returns the full dimension after the merge, with `previous_key` and `merge_action`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, struct, when

from ledgerloom import model
from ledgerloom.functions.labels import first_matching_label
from ledgerloom.model import TableSpec
from ledgerloom.operators.frames import first_per_key
from ledgerloom.runtime.scratch import materialize
from ledgerloom.warehouse.dimensions import with_member_keys


def merge_clients(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Upsert clients, overwriting all stored attributes even when the incoming value is null."""
    spec = model.DIM_CLIENT
    attributes = [name for name in spec.columns if name not in spec.unique]
    return _merge(incoming, stored, spec, attributes, is_current=lit(True))


def merge_accounts(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Upsert each account from the latest batch that contains it, recording that batch in `source_batch`.

    A stored row from a later batch is not overwritten, so batches can be merged in any order.
    """
    latest = first_per_key(incoming, ["account_number"], [desc("batch_date")])
    is_current = coalesce(col("new.source_batch") >= col("old.source_batch"), lit(True))
    attributes = [*model.ACCOUNT_ATTRIBUTES, "source_batch"]
    updates = latest.withColumnRenamed("batch_date", "source_batch")
    return _merge(updates, stored, model.DIM_PRODUCT, attributes, is_current)


def _merge(
    incoming: DataFrame,
    stored: DataFrame,
    spec: TableSpec,
    attributes: Sequence[str],
    is_current: Column,
) -> DataFrame:
    """Upsert incoming rows. `is_current` is the update condition, evaluated on the `new` and `old` structs."""
    preserved_columns = [name for name in stored.columns if name not in attributes]
    joined = stored.select(*preserved_columns, struct(*attributes).alias("old")).join(
        incoming.select(spec.business_key, struct(*attributes).alias("new")),
        spec.business_key,
        "full",
    )
    is_new = col(spec.key).isNull()
    action = first_matching_label(
        {"inserted": is_new, "updated": is_current & (col("new") != col("old"))},
        "unchanged",
    )
    values = when(col("merge_action") == "unchanged", col("old")).otherwise(col("new"))
    merged = materialize(
        joined.withColumn("merge_action", action)
        .withColumn("values", values)
        .select(
            *preserved_columns,
            "values.*",
            col(spec.key).alias("previous_key"),
            "merge_action",
        ),
        f"merged-{spec.name}",
    )
    return merged.filter(~is_new).unionByName(
        with_member_keys(merged.filter(is_new).drop(spec.key), stored, spec)
    )
