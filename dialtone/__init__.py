"""dialtone: telemarketing sales analytics on Apache Spark.

Every report is a lazy function from DataFrames to a DataFrame, composed from a
small set of operators (agent joins, pre-aggregated line facts, exact money sums,
guarded rates and deterministic rankings) that use only built-in Spark
expressions and work with ANSI mode on.

Subpackages:

- ``sources``   table loading, conforming by column name, CSV scan and sink
- ``functions`` column expressions: rates, money, address splitting, text parsing
- ``operators`` joins, grouped metrics, rankings, distinct counts, ordered windows, graphs
- ``plans``     the reports and jobs built from them
- ``streaming`` Structured Streaming versions of the incremental jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
