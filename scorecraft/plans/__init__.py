"""Named jobs over a folder of input tables.

Each job is a function of (spark, base_dir) returning a DataFrame; base_dir
holds the tables as `<name>.parquet`. Shared intermediates (the development
sample and the scored frame) are written once per input fingerprint under the
session's shared checkpoint folder and read back, so later jobs prune
partitions instead of re-parsing the raw export.
"""
