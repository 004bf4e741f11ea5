"""Named queries: functions that take `(spark, data_dir)` and read a directory of landed Parquet sources.

Queries use the default reporting date and return computed monetary values as doubles. Those that write
output accept an optional `output_dir`, defaulting to the shared checkpoint directory. For other
dates, other inputs or exact decimals, use `Warehouse` and the jobs in `tallyard.plans`.

Most queries have a matching `.sql` file with an independent reference implementation used in tests.
"""
