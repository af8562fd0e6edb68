"""PySpark jobs for a retail banking data warehouse and customer analytics.

A raw, denormalized activity extract is landed, profiled, staged and loaded into a star schema, which
supports analytics on customers, products, transactions and service.
"""

__version__ = "0.1.0"
