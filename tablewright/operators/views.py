"""Register DataFrames as temporary views for SQL queries."""

from pyspark.sql import DataFrame

from tablewright.functions.names import quoted


def register_view(df: DataFrame, name: str, *, shared: bool = False) -> str:
    """Create or replace a temporary view of `df` and return its quoted identifier for use in a FROM clause.

    A `shared` view is global, visible to all sessions in the application. Otherwise it is scoped to `df`'s session.
    """
    if not shared:
        df.createOrReplaceTempView(quoted(name))
        return quoted(name)
    df.createOrReplaceGlobalTempView(quoted(name))
    return f"{quoted(df.sparkSession.conf.get('spark.sql.globalTempDatabase'))}.{quoted(name)}"
