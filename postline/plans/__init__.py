"""Ready-made jobs over a folder of tables, and the SQL that states their results.

* ``postline.plans.batch``   - jobs over the static tables.
* ``postline.plans.streams`` - streaming jobs run over the tables to completion.
* ``postline.plans.result_sql`` - DuckDB SQL for the jobs whose result SQL can state.

Every job is a function of ``(spark, folder)`` returning a DataFrame.
"""

from postline.plans import batch, streams

__all__ = ["batch", "streams"]
