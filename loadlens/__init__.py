"""Load-test analytics on Spark.

A load test runs scripted user flows (scripts) many times (transactions); each
transaction runs named steps and each step issues HTTP requests. This package
turns the four tables of such a run, or the SQL dump the run was exported as,
into latency statistics, exact tail percentiles, API endpoint breakdowns, error
summaries and request drill-downs, all as lazy Spark DataFrames.

Layout:

* ``loadlens.model``      table schemas, the ``Run`` holder, column checks
* ``loadlens.functions``  column expressions (unit conversion, exact rounding)
* ``loadlens.operators``  building blocks: filters, joins, aggregates, the
                          percentile rank rule, ordering
* ``loadlens.plans``      reports and analyses composed from the operators
* ``loadlens.sources``    SQL dump parsing, load-once stores, sinks, JDBC
* ``loadlens.streaming``  the same results maintained over streamed tables
* ``loadlens.jobs``       one function per job, taking ``(spark, folder)``
"""

__all__ = ["model", "functions", "operators", "plans", "sources", "streaming", "jobs"]
