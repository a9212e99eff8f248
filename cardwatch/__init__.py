"""cardwatch: a Spark-native card-transaction monitor.

The monitor reads two record logs (customer change events and card
transactions), keeps the customer table current, enriches every
transaction with the customer record in force at its event time, totals
spending over two-hour tumbling windows and raises alerts when a total
exceeds the customer's stored threshold.  Everything is expressed with the
DataFrame API so Catalyst plans it and the same operators serve batch
replays and Structured Streaming jobs.

Sub-packages:

* ``functions`` - column-level helpers (strict JSON decoding, time parsing,
  JSON encoding, names).
* ``sources`` - reading record logs and tables, landing queue payloads,
  validating and loading the customer load file.
* ``operators`` - DataFrame -> DataFrame building blocks (decoders, change-log
  folds, the point-in-time join, window totals, audits, analytics).
* ``sinks`` - idempotent writers for tables, changelogs and documents.
* ``plans`` - the end-to-end batch jobs, one function per named query.
* ``streaming`` - the continuous forms of the jobs.
"""

__version__ = "0.1.0"
