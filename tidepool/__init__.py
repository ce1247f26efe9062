"""tidepool: table ingestion, incremental loads, relational reports and trip analytics on Spark.

Every operator takes and returns DataFrames and is built from Spark's own
DataFrame, SQL and Structured Streaming operators, so Catalyst plans, prunes
and pushes filters, and the work spreads across the cluster.

Sub-packages:

- ``functions``  column expressions (parsing, revenue, fingerprints, calendar flags, ...)
- ``operators``  relational, sequence, text and trip operators over DataFrames
- ``sources``    scans, exports, catalog copies and JDBC connectors
- ``plans``      load pipelines: validated file loads, dated drops, incremental copies
- ``streaming``  Structured Streaming jobs: trip streams and marker-driven exports
- ``jobs``       ready-made reports over a folder of Parquet tables, one function per report
"""

__version__ = "0.1.0"
