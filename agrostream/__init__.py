"""agrostream: farm telemetry and sales jobs written as Spark DataFrame plans.

Two families of jobs share one package:

* sensors: telemetry messages -> threshold alerts -> alert topic -> alert collection,
  plus validation, deduplication and per-sensor analytics on the telemetry topic;
* sales: raw sales topic -> stored sales table -> incremental extract -> sales topic
  -> per-category, per-minute quantity and revenue with a grace period for late data.

Operators are functions from DataFrame to DataFrame (``agrostream.operators``),
column builders live in ``agrostream.functions``, readers and writers in
``agrostream.sources``, whole jobs over a folder of tables in ``agrostream.plans`` and
the continuous versions in ``agrostream.streaming``.
"""

__version__ = "0.1.0"
