"""Registry lake: a Spark pipeline for registries published as monthly snapshots.

Landing (choose and unpack the newest archive), bronze (all-string tables loaded from the
archive's CSV files), silver (cleaned and enriched tables) and gold (how establishments and
services are distributed over the territory), all expressed as Spark DataFrame jobs.
"""
