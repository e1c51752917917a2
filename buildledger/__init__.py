"""buildledger: release-manifest reconciliation and signed, exactly-once publishing on Spark.

The package is a set of plain ``DataFrame -> DataFrame`` operators (``operators``), column
expressions (``functions``), table readers and writers (``sources``), composed batch jobs
(``plans``) and Structured Streaming jobs (``streaming``).
"""

__version__ = "0.1.0"
