"""Weekly retail demand and inventory planning on Spark.

The package turns weekly sales lines into forecasts, supply-adjusted plans,
inventory projections and planner-facing reports, for every product series at
once. Each step is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, windows, joins and aggregations; model fitting uses MLlib or a
grouped pandas function where one model per series is needed.

Layout:

* ``sources``    reading tables, CSV uploads, and exporting results
* ``functions``  column expressions shared by the operators
* ``operators``  the planning steps themselves
* ``plans``      end-to-end jobs over a folder of tables
* ``streaming``  incremental and streaming jobs with restartable state
"""

__all__ = ["session"]
