"""dockflow: bike-share station availability on Spark.

The package turns a log of JSON station snapshots into typed readings and
derives everything else from them with DataFrame operators that work the
same way in batch and in Structured Streaming:

* ``functions``  column expressions (payload decoding, JSON splitting, time parts)
* ``operators``  DataFrame -> DataFrame steps (parse, newest reading, rollups, checks)
* ``sources``    readers and writers at the edges (log, catalogs, snapshot, sinks)
* ``plans``      end-to-end batch jobs and reports over a folder of tables
* ``streaming``  the live snapshot and stateful streaming jobs

Callers own the SparkSession, the paths and any credentials.
"""

__version__ = "0.1.0"
