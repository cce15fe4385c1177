"""firewx: fire-danger scoring of weather observations on Spark.

The package turns raw topic records, JSON-lines file drops or stored
observation tables into fire-weather sub-indices, a fire weather index,
one of five danger levels and alert feeds.  Every step is a
``DataFrame -> DataFrame`` function built from Spark's own expressions, so
the same code runs in batch jobs and in Structured Streaming queries.

The index follows a simplified, non-standard formula (humidity is ignored
and rain raises the dryness codes).  It is not the published Canadian Fire
Weather Index and must not be used for real fire warnings.
"""

__version__ = "0.1.0"
