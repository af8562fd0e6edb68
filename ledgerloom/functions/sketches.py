"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg

# 2^14 registers: at most 16 kB per sketch, and a standard error of about 0.8%.
_LOG_REGISTERS = 14


def distinct_sketch(col_name: str) -> Column:
    """Aggregate the non-null values of an integer column into a HyperLogLog sketch."""
    return hll_sketch_agg(col_name, _LOG_REGISTERS)
