"""Column expressions for text, dates, money and event types. All are built-in Spark expressions."""
