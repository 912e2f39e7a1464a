"""ledgerspark: monthly spend-ledger analytics on Apache Spark.

The library cleans raw actuals and plan extracts, keeps a current ledger that
absorbs restatements, summarises spend across the profile -> site -> lineup
hierarchy, builds time-series features, fits one random forest per series,
compares history, plan and forecast, and produces risk bands and what-if
tables. Every operator is a plain ``DataFrame -> DataFrame`` function that
handles all series in one distributed plan.
"""

__version__ = "0.1.0"
