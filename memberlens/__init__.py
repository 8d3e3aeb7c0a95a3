"""memberlens: a Spark engine that turns core-banking member, account, transaction
and login tables into a model-ready member feature store.

The library is a set of DataFrame -> DataFrame functions (``operators``,
``plans``), readers and writers (``sources``), column expressions
(``functions``) and Structured Streaming jobs (``streaming``).  ``jobs`` wires
them to table folders so each job runs as ``job(spark, data_dir)``.
"""

__version__ = "0.1.0"
