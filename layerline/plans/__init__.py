"""Whole loads: initial, incremental, backfill, layered; and check results."""
