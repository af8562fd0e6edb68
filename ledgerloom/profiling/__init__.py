"""Data profiling for a landed extract before it is loaded.

Profiles count rows, not clients, and report raw values to expose spelling variants and missing data.
"""
