"""ledgerline: a Spark-native medallion pipeline for retail event streams.

Raw message-log records (orders, payments, customers, inventory) land in an
append-only Bronze table, are decoded and reduced to the current state of
every entity in Silver, and are summarised into Gold revenue tables.
Declarative data-quality checks gate each step.

Every operator takes and returns lazy DataFrames; only the modules under
``ledgerline.plans`` and ``ledgerline.streaming`` run actions or write data.
"""

__version__ = "0.1.0"
