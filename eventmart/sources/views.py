"""SQL over named frames: query them by name with Spark SQL.

Catalyst plans the SQL exactly like the equivalent DataFrame calls, so
predicates and projections still reach the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], query: str) -> DataFrame:
    """Run ``query`` with each frame known by its name.

    The names hold for this query only. Temporary views of the session that have
    the same names are back in place afterwards.
    """
    own = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    before = {name: spark.table(name) for name in views if name in own}
    try:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        # Names are resolved here, so the result outlives the views.
        return spark.sql(query)
    finally:
        for name in views:
            spark.catalog.dropTempView(name)
        for name, df in before.items():
            df.createOrReplaceTempView(name)
