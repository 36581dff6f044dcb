"""tidemark: mirror, load, clean and analyse published statistical time
series with Apache Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (readers,
sinks, downloads), ``operators`` (reusable DataFrame operators), ``plans``
(the jobs) and ``streaming`` (incremental and stateful stream jobs)."""

__version__ = "0.1.0"
