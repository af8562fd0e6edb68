"""Analytical queries on the star schema. Strings are compared exactly, and nulls form their own group."""
