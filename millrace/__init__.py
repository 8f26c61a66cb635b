"""millrace: batch and streaming data jobs written as composable Spark DataFrame operators.

Sub-packages:

* ``functions``  - column expressions (JSON checks, string hashes, value rendering, binary keys).
* ``sources``    - declared schemas, table readers, keyed tables, document indexes, record files.
* ``operators``  - DataFrame-to-DataFrame transforms (monitoring, time series, features, sorting, ...).
* ``plans``      - whole jobs that read a warehouse of tables, run operators and write sinks.
* ``streaming``  - Structured Streaming jobs built from the same operators.

Every operator takes and returns DataFrames and triggers no action; jobs in ``plans`` and
``streaming`` are the only places that write.
"""

__version__ = "0.1.0"
