"""End-to-end jobs over a folder of input tables.

Every public job takes ``(spark, tables_dir)`` plus keyword parameters and
returns a DataFrame. Jobs that persist results write them under the warehouse
folder (see ``lmkit.sources.warehouse``).
"""
