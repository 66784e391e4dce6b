"""demandkit: daily product demand analytics and forecasting on Spark.

The library is a set of DataFrame-to-DataFrame operators (``demandkit.operators``),
column expressions (``demandkit.functions``), table readers and writers
(``demandkit.sources``), whole jobs (``demandkit.plans``) and streaming jobs
(``demandkit.streaming``). Everything runs as Spark plans; nothing is collected
to the driver except one-row metrics.
"""

__version__ = "0.1.0"
