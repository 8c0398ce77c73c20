"""eventide: keyed event processing on Spark.

The library turns topic-shaped tables (key, value, record time, partition,
offset) into the results of a small payments stream system:

* a splitter that breaks comma-separated values into one record per token,
* a transaction alert job that flags users who pay from two or more
  countries inside one 15-minute window,
* the table and format jobs around them (users changelog, Avro and JSON-line
  codecs, landing and quarantine), and
* reconciliation jobs that check an output against expected records.

Every job is a plain function from DataFrames to a DataFrame, so the same
operators serve stored tables and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
