"""tallyflow: ledgers, logs and change streams as Spark DataFrame jobs.

Subpackages:
  sources    -- readers for landed topic records, wide tables, JDBC, generated data, calendars
  functions  -- column expressions (strict number parsing, JSON key extraction, date helpers)
  operators  -- DataFrame-to-DataFrame building blocks (ingest, running sums, ledgers, ranking)
  sinks      -- keyed upserts, document export, JDBC and upsert-log writers
  streaming  -- Structured Streaming jobs built on the same operators
  plans      -- the named jobs of the platform, each reading its tables from one folder
"""

__version__ = "0.1.0"
