"""Warehouse profiling reports: totals, frequent values, data quality and a PII-masked preview."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake import model
from leadlake.functions import crm, text, times
from leadlake.functions.rates import percent, total
from leadlake.operators import audit
from leadlake.operators.cleaning import mask_pii_columns
from leadlake.operators.joins import combine_aggregates
from leadlake.params import REPORT_TIME
from leadlake.session import checkpoint
from leadlake.warehouse import Warehouse


def kpi_totals(warehouse: Warehouse) -> DataFrame:
    """Return the dashboard KPIs as a single row."""
    contact_stats = warehouse.contacts.agg(
        F.count("*").alias("contacts"),
        F.count_if(warehouse.added_within(7)).alias("new_leads_7d"),
    )
    conversation_stats = warehouse.conversations.agg(
        F.count("*").alias("conversation_count")
    )
    message_stats = warehouse.messages.agg(F.count("*").alias("messages"))
    deal_stats = warehouse.opportunities.agg(
        F.count("*").alias("opportunities"), F.count_if(crm.is_won()).alias("won")
    )
    return combine_aggregates(
        contact_stats, conversation_stats, message_stats, deal_stats
    ).select(
        "contacts",
        "conversation_count",
        "messages",
        "opportunities",
        "won",
        "new_leads_7d",
    )


def phone_quality(warehouse: Warehouse) -> DataFrame:
    """Count contacts with a missing, short or unprefixed phone number. Categories can overlap."""
    phone = F.rtrim(F.coalesce("phone", F.lit("")))
    return warehouse.contacts.agg(
        F.count_if(phone == "").alias("no_phone"),
        F.count_if(F.length(phone).between(1, 9)).alias("invalid_short"),
        F.count_if(phone.startswith("+1")).alias("e164_us_format"),
        F.count_if((phone != "") & ~phone.startswith("+")).alias("non_e164"),
        F.count("*").alias("total"),
    )


def warehouse_summary(warehouse: Warehouse) -> DataFrame:
    """Return one row of contact, conversation and message totals, date ranges and engagement."""
    contact_stats = warehouse.contacts.agg(
        F.count("*").alias("contacts"),
        *_date_range("date_added_utc", "lead_date"),
        F.count_distinct(crm.default_if_empty("lead_source")).alias("sources"),
        F.count_distinct(_state()).alias("states"),
        F.count(_owner()).alias("assigned_contacts"),
        F.count_distinct(_owner()).alias("agents"),
    )
    conversation_stats = warehouse.conversations.agg(
        F.count("*").alias("conversation_count"),
        *_date_range("last_message_date_utc", "activity_date"),
        total("unread_count").alias("unread_total"),
        F.count_if("is_starred").alias("starred"),
    )
    inbound_conversation_id = F.when(
        F.col("direction") == "inbound", F.col("conversation_id")
    )
    message_stats = warehouse.messages.agg(
        F.count("*").alias("messages"),
        *_date_range("date_added_utc", "message_date"),
        F.count_if("has_attachment").alias("with_attachment"),
        F.count_distinct(inbound_conversation_id).alias("inbound_conversations"),
    )
    engagement_pct = percent(
        "inbound_conversations", F.greatest("conversation_count", F.lit(1))
    )
    return combine_aggregates(
        contact_stats, conversation_stats, message_stats
    ).withColumn("engagement_pct", engagement_pct)


def warehouse_top_values(
    warehouse: Warehouse, contact_values: int = 10, message_values: int = 8
) -> DataFrame:
    """Return the most frequent values of seven columns, with each value's share of table rows.

    Conversation type and direction have low cardinality, so all their values are returned.
    """

    def with_defaults(*columns: str) -> dict[str, Column]:
        return {column: crm.default_if_empty(column) for column in columns}

    contact_dimensions = with_defaults("lead_source") | {
        "state_code": _state(),
        "assigned_to_user_id": _owner(),
    }
    message_dimensions = with_defaults("direction", "message_type", "message_status")
    per_table_counts = [
        _value_counts(warehouse.contacts, contact_dimensions),
        _value_counts(warehouse.conversations, with_defaults("conversation_type")),
        _value_counts(warehouse.messages, message_dimensions),
    ]
    counts = checkpoint(reduce(DataFrame.unionByName, per_table_counts))
    rank_window = Window.partitionBy("dimension").orderBy(
        F.desc("row_count"), "dimension_value"
    )

    def rank_values(*dimensions: str) -> DataFrame:
        values = counts.filter(F.col("dimension").isin(*dimensions)).dropna()
        return values.withColumn("value_rank", F.row_number().over(rank_window))

    # A constant rank limit lets each task keep only its local top-k rows before the shuffle.
    top_values = [
        rank_values(*contact_dimensions).filter(F.col("value_rank") <= contact_values),
        rank_values("message_type", "message_status").filter(
            F.col("value_rank") <= message_values
        ),
        rank_values("conversation_type", "direction"),
    ]
    dimension_totals = counts.groupBy("dimension").agg(
        F.sum("row_count").alias("table_rows")
    )
    values_with_totals = reduce(DataFrame.unionByName, top_values).join(
        dimension_totals, "dimension"
    )
    return values_with_totals.withColumn(
        "share_pct", percent("row_count", "table_rows")
    ).drop("table_rows")


def audit_warehouse_fields(warehouse: Warehouse) -> DataFrame:
    """Profile each stored text column for completeness and export audit violations.

    Text is loaded unchanged, so this exposes bad values introduced by manually edited files.
    """
    reports = (
        audit.profile_text_columns(warehouse.rows(table), table).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in model.CORE_TABLES
    )
    return reduce(DataFrame.unionByName, reports)


def orphaned_references(warehouse: Warehouse) -> DataFrame:
    """Count rows with an empty or orphaned reference for each foreign key.

    Foreign keys are not enforced, so this shows how much is excluded from reports that require
    a matching parent row.
    """

    def check_foreign_key(
        table: model.Table, column: str, parent: model.Table
    ) -> DataFrame:
        key_counts = (
            warehouse.rows(table)
            .groupBy(text.null_if_empty(F.col(column)).alias("id"))
            .count()
        )
        parent_keys = (
            warehouse.rows(parent).select(parent.key, F.lit(True)).toDF("id", "known")
        )
        is_orphan = F.isnotnull("id") & F.isnull("known")
        return key_counts.join(parent_keys, "id", "left").agg(
            F.lit(table.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(parent.name).alias("parent_table"),
            total("count").alias("row_count"),
            total(F.when(F.isnull("id"), F.col("count"))).alias("unset_rows"),
            total(F.when(is_orphan, F.col("count"))).alias("orphaned_rows"),
            F.count_if(is_orphan).alias("unknown_ids"),
        )

    reports = (
        check_foreign_key(table, column, parent)
        for table in model.CORE_TABLES
        for column, parent in model.PARENT_TABLES.items()
        if column in table.columns[1:]
    )
    return reduce(DataFrame.unionByName, reports)


def mask_personal_data(warehouse: Warehouse) -> DataFrame:
    """Return the PII columns of all contacts, conversations and messages, masked for display."""
    preview_columns = ["email", "phone", "address1", "body", "full_name", "tag_list"]
    column_renames = {
        "contact_email": "email",
        "contact_phone": "phone",
        "last_message_body": "body",
        "contact_name": "full_name",
    }

    def build_preview(table: model.Table) -> DataFrame:
        df = warehouse.rows(table).withColumnsRenamed(
            {table.key: "row_id", **column_renames}
        )
        df = df.select(
            "row_id", *(column for column in preview_columns if column in df.columns)
        )
        masked = mask_pii_columns(df, keep=["row_id"])
        return masked.withColumn("table_name", F.lit(table.name))

    return (
        build_preview(model.CONTACTS)
        .unionByName(build_preview(model.CONVERSATIONS), allowMissingColumns=True)
        .unionByName(build_preview(model.MESSAGES), allowMissingColumns=True)
        .select("table_name", "row_id", *preview_columns)
    )


def _state() -> Column:
    return F.upper(text.null_if_empty(F.col("state_code")))


def _owner() -> Column:
    return text.null_if_empty(F.col("assigned_to_user_id"))


def _date_range(timestamp_column: str, suffix: str) -> list[Column]:
    return [
        times.utc_day(F.min(timestamp_column)).alias(f"first_{suffix}"),
        times.utc_day(F.max(timestamp_column)).alias(f"last_{suffix}"),
    ]


def _value_counts(df: DataFrame, dimensions: dict[str, Column]) -> DataFrame:
    """Count rows by dimension and value in a single scan. Missing values are grouped under null."""
    values = df.select(*(value.alias(name) for name, value in dimensions.items()))
    return (
        values.unpivot([], list(dimensions), "dimension", "dimension_value")
        .groupBy("dimension", "dimension_value")
        .agg(F.count("*").alias("row_count"))
    )


def run_kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return kpi_totals(warehouse)


def run_warehouse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals, date ranges and engagement as a single row."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return warehouse_summary(warehouse)


def run_warehouse_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent sources, states, owners, and conversation and message categories."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return warehouse_top_values(warehouse)


def run_phone_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contacts with a missing or malformed phone number."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return phone_quality(warehouse)


def run_audit_warehouse_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stored text column for completeness and export audit violations."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return audit_warehouse_fields(warehouse)


def run_orphaned_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows for each foreign key."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return orphaned_references(warehouse)


def run_mask_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contacts, conversations and messages with their PII columns masked."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return mask_personal_data(warehouse)
