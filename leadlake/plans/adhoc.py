"""Ad hoc Spark SQL queries over the warehouse's tables and views."""

from __future__ import annotations

from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake import model
from leadlake.params import REPORT_TIME, clamp
from leadlake.plans import views
from leadlake.warehouse import Warehouse

MAX_ROWS = 500

STALE_LEADS_BY_OWNER_AND_SOURCE = """
    SELECT assigned_to_user_id, lead_source, count(*) AS stale_leads
    FROM activity_decay
    WHERE decay_bucket IN (:bucket, :other_bucket)
    GROUP BY assigned_to_user_id, lead_source
    ORDER BY stale_leads DESC, assigned_to_user_id, lead_source
"""


def register_views(warehouse: Warehouse) -> list[str]:
    """Register the warehouse's tables and views as temporary views and return their names."""
    dfs_by_name = {table.name: warehouse.rows(table) for table in model.CORE_TABLES}
    for table in (model.CUSTOM_FIELDS, model.CUSTOM_FIELD_VALUES, model.TAGS):
        try:
            dfs_by_name[table.name] = warehouse.rows(table)
        except FileNotFoundError:
            warehouse.spark.catalog.dropTempView(table.name)
    dfs_by_name[model.CONTACT_TAGS.name] = views.stored_contact_tags(warehouse)
    dfs_by_name |= {name: view(warehouse) for name, view in views.VIEWS.items()}
    for name, df in dfs_by_name.items():
        df.createOrReplaceTempView(name)
    return list(dfs_by_name)


def execute_adhoc_sql(
    warehouse: Warehouse,
    statement: str,
    parameters: dict[str, Any] | list[Any] | None = None,
    max_rows: int = 200,
) -> DataFrame:
    """Run a query with bound ``:name`` or ``?`` parameters and return its first rows.

    A trailing ``truncated`` column indicates whether the result exceeded the row limit. Commands
    such as DROP or INSERT are rejected to prevent accidents; this does not replace access control.
    """
    spark = warehouse.spark
    row_limit = clamp(max_rows, MAX_ROWS)
    register_views(warehouse)
    try:
        # Spark executes commands eagerly, so validate with DESCRIBE QUERY, which accepts only queries.
        spark.sql(f"DESCRIBE QUERY {statement}", parameters)
    except ParseException as error:
        raise ValueError(
            f"the statement is not a single valid query: {error}"
        ) from error
    limited_df = spark.sql(statement, parameters).limit(row_limit + 1)
    has_more = F.count("*").over(Window.partitionBy()) > row_limit
    return limited_df.select("*", has_more.alias("truncated")).limit(row_limit)


def run_adhoc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stale leads by owner and source using a parameterised query over a view."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    bucket_params = {"bucket": "Cold", "other_bucket": "Dormant"}
    return execute_adhoc_sql(warehouse, STALE_LEADS_BY_OWNER_AND_SOURCE, bucket_params)
