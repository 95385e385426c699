"""holdwise: asset-allocation analytics for brokerage holdings exports, on Spark.

Every operator is a lazy function from DataFrames to a DataFrame. Operators take
a ``keys`` list: ``["export_id"]`` analyses each export as its own portfolio,
``[]`` pools the whole table into one portfolio, and any other key list (an
account key, a household) works the same way.

Subpackages:

- ``holdwise.functions``: Column expressions (account keys, line totals,
  percentage rounding, display text).
- ``holdwise.sources``: table readers, the ``.xlsx`` workbook scan,
  spreadsheet grids to typed lines and the sheet store, settings documents,
  and the report/history sinks.
- ``holdwise.operators``: the allocation, cash, account, history, quality,
  estimate and model operators.
- ``holdwise.plans``: whole jobs that read a folder of tables and return one
  result, including the seven-section report.
- ``holdwise.streaming``: Structured Streaming versions of the ingest and
  running-total jobs.
"""

__version__ = "0.1.0"
