"""Map API records to warehouse columns.

Each entity has a function that maps raw values to target columns. Values are then cleaned
according to the column definitions in :mod:`leadlake.model`. The CRM has renamed fields over
time and may send either name, so the mappings use ``coalesce_empty`` to accept both.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake import model
from leadlake.functions import json_values
from leadlake.functions.json_values import coalesce_empty, get_member
from leadlake.functions.text import strip
from leadlake.model import Field, Kind, Table
from leadlake.operators.cleaning import clean_values
from leadlake.sources.pages import explode_page_records, read_pages

# Sort key that orders records by arrival.
ARRIVAL_ORDER = ("page_id", "record_no")

# Maps each target column name to its source JSON expression.
ColumnMapping = dict[str, Column]


class JsonRecord:
    """Accessor for a JSON object column. Its schema is built from the fields accessed."""

    def __init__(self, column: str = "record"):
        self._column = column
        self._fields: dict[str, Column] = {}

    def __getitem__(self, name: str) -> Column:
        return self._fields.setdefault(name, F.col(f"_fields.{name}"))

    def clean(
        self,
        df: DataFrame,
        table: Table,
        mapping: ColumnMapping,
        keep_cents: bool = False,
    ) -> DataFrame:
        """Parse the JSON once and add the ``mapping`` columns, cleaning those in ``table``."""
        schema = ", ".join(f"`{name}` string" for name in self._fields)
        parsed_df = df.withColumn("_fields", F.from_json(self._column, schema))
        raw_columns = {
            name: value for name, value in mapping.items() if name not in table.columns
        }
        values = {
            field: mapping[field.name]
            for field in table.fields
            if field.name in mapping
        }
        return clean_values(
            parsed_df.withColumns(raw_columns), values, keep_cents
        ).drop("_fields")


def _request_param(column: str) -> Column:
    """Return a request parameter of the page as JSON, as a fallback for records that omit it."""
    return json_values.from_text(F.col(column))


def _to_json_boolean(condition: Column) -> Column:
    return condition.cast("string")


def _map_contact(record: JsonRecord) -> ColumnMapping:
    first = record["firstName"]
    last = record["lastName"]
    return {
        "contact_id": record["id"],
        "location_id": record["locationId"],
        "first_name": first,
        "last_name": last,
        "full_name": coalesce_empty(
            record["contactName"], json_values.join_non_empty(first, last)
        ),
        "email": record["email"],
        "phone": record["phone"],
        "contact_type": record["type"],
        "lead_source": record["source"],
        "assigned_to_user_id": record["assignedTo"],
        "address1": record["address1"],
        "city": record["city"],
        "state_code": record["state"],
        "postal_code": record["postalCode"],
        "country": record["country"],
        "date_of_birth": record["dateOfBirth"],
        "tag_list": record["tags"],
        "date_added_utc": record["dateAdded"],
        "date_updated_utc": record["dateUpdated"],
    }


def _map_conversation(record: JsonRecord) -> ColumnMapping:
    unread = record["unreadCount"]
    # The flag requires a JSON number or an integer string, although the count also accepts "2.0".
    is_valid_count = strip(unread).rlike(r"\A[+-]?\d+\z") | json_values.is_number(
        unread
    )
    is_unread = F.when(
        is_valid_count, json_values.whole_number(unread).try_cast("int") > 0
    )
    return {
        "conversation_id": record["id"],
        "location_id": record["locationId"],
        "contact_id": record["contactId"],
        "contact_name": coalesce_empty(record["fullName"], record["contactName"]),
        "contact_email": record["email"],
        "contact_phone": record["phone"],
        "last_message_type": record["lastMessageType"],
        "last_message_body": record["lastMessageBody"],
        "last_message_date_utc": record["lastMessageDate"],
        "last_message_direction": record["lastMessageDirection"],
        "is_unread": _to_json_boolean(is_unread),
        "is_starred": record["starred"],
        "unread_count": unread,
        "conversation_type": record["type"],
        "date_added_utc": record["dateAdded"],
        "date_updated_utc": record["dateUpdated"],
    }


def _map_message(record: JsonRecord) -> ColumnMapping:
    return {
        "message_id": record["id"],
        "conversation_id": coalesce_empty(
            record["conversationId"], _request_param("conversation_id")
        ),
        "contact_id": coalesce_empty(record["contactId"], _request_param("contact_id")),
        "location_id": coalesce_empty(
            record["locationId"], _request_param("location_id")
        ),
        "direction": record["direction"],
        "message_type": coalesce_empty(record["messageType"], record["type"]),
        "message_status": record["status"],
        "body": record["body"],
        "has_attachment": _to_json_boolean(
            json_values.is_non_empty_array(record["attachments"])
        ),
        "date_added_utc": record["dateAdded"],
    }


def _map_opportunity(record: JsonRecord) -> ColumnMapping:
    last_stage_change = coalesce_empty(
        record["lastStageChangeAt"], record["lastStatusChangeAt"]
    )
    return {
        "opportunity_id": record["id"],
        "location_id": record["locationId"],
        "board_id": record["pipelineId"],
        "stage_id": coalesce_empty(record["pipelineStageId"], record["stageId"]),
        "contact_id": coalesce_empty(
            record["contactId"], get_member(record["contact"], "id")
        ),
        "assigned_to_user_id": record["assignedTo"],
        "opp_name": record["name"],
        "opp_status": record["status"],
        "monetary_value": record["monetaryValue"],
        "lead_source": record["source"],
        "lost_reason_id": record["lostReasonId"],
        "date_added_utc": coalesce_empty(record["createdAt"], record["dateAdded"]),
        "date_updated_utc": coalesce_empty(record["updatedAt"], record["dateUpdated"]),
        "date_last_stage_change_utc": last_stage_change,
        "date_closed_utc": coalesce_empty(record["dateClosed"], record["closedAt"]),
    }


def _map_appointment(record: JsonRecord) -> ColumnMapping:
    user = F.get(json_values.items(record["users"]), 0)
    first_user_id = F.when(json_values.is_non_empty_text(user), user).otherwise(
        get_member(user, "id")
    )
    return {
        "appointment_id": record["id"],
        "location_id": record["locationId"],
        "calendar_id": record["calendarId"],
        "contact_id": record["contactId"],
        "assigned_to_user_id": coalesce_empty(first_user_id, record["assignedUserId"]),
        "title": record["title"],
        "appointment_status": coalesce_empty(
            record["appointmentStatus"], record["status"]
        ),
        "lead_source": record["source"],
        "start_time_utc": record["startTime"],
        "end_time_utc": record["endTime"],
        "date_added_utc": coalesce_empty(record["dateAdded"], record["createdAt"]),
        "date_updated_utc": coalesce_empty(record["dateUpdated"], record["updatedAt"]),
    }


def _map_user(record: JsonRecord) -> ColumnMapping:
    first = record["firstName"]
    last = record["lastName"]
    roles = record["roles"]
    deleted = record["deleted"]
    # When roles is a string or an array rather than an object, role and type are top-level fields.
    roles_are_flat = json_values.is_non_empty_array(
        roles
    ) | json_values.is_non_empty_text(roles)
    role_source = F.when(roles_are_flat, F.col("record")).otherwise(roles)
    is_deleted = json_values.is_non_empty_text(deleted) | json_values.flag(deleted)
    return {
        "user_id": record["id"],
        "location_id": record["locationId"],
        "first_name": first,
        "last_name": last,
        "full_name": coalesce_empty(
            record["name"], json_values.join_non_empty(first, last)
        ),
        "email": record["email"],
        "phone": record["phone"],
        "user_role": get_member(role_source, "role"),
        "role_type": get_member(role_source, "type"),
        "is_active": _to_json_boolean(~is_deleted.eqNullSafe(True)),
        "date_added_utc": coalesce_empty(record["dateAdded"], record["createdAt"]),
    }


def _map_board(record: JsonRecord) -> ColumnMapping:
    return {
        "board_id": record["id"],
        "location_id": coalesce_empty(
            record["locationId"], _request_param("location_id")
        ),
        "board_name": record["name"],
        "date_added_utc": coalesce_empty(record["dateAdded"], record["createdAt"]),
        "date_updated_utc": coalesce_empty(record["dateUpdated"], record["updatedAt"]),
        "stages": json_values.items(record["stages"]),
    }


def _map_stage(record: JsonRecord) -> ColumnMapping:
    return {
        "stage_id": record["id"],
        "stage_name": record["name"],
        "stage_position": coalesce_empty(record["position"], record["order"]),
        "show_in_funnel": record["showInFunnel"],
        "show_in_pie_chart": record["showInPieChart"],
    }


def _map_custom_field(record: JsonRecord) -> ColumnMapping:
    return {
        "custom_field_id": record["id"],
        "location_id": coalesce_empty(
            record["locationId"], _request_param("location_id")
        ),
        "model": record["model"],
        "field_key": coalesce_empty(record["fieldKey"], record["key"]),
        "field_name": record["name"],
        "data_type": record["dataType"],
        "placeholder": record["placeholder"],
        "field_position": record["position"],
        "is_required": record["isRequired"],
        "date_added_utc": coalesce_empty(record["dateAdded"], record["createdAt"]),
    }


@dataclass(frozen=True)
class Entity:
    """An API entity: its ``name`` in the API, its target table and its column mapping.

    Rows are tagged with ``source_system``. Monetary values are truncated to whole units unless
    ``keep_cents`` is set.
    """

    name: str
    table: Table
    mapping: Callable[[JsonRecord], ColumnMapping]
    source_system: str = model.SOURCE_SYSTEM
    keep_cents: bool = False

    def with_options(self, **options: str | bool) -> Entity:
        return replace(self, **options)

    def records(self, pages_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Return one cleaned row per record: arrival order, table columns, then ``extra_columns``.

        Duplicates and records without an ID are retained. This is a shuffle-free projection
        that works on both batch and streaming DataFrames.
        """
        record = JsonRecord()
        raw_df = explode_page_records(pages_df, self.name)
        cleaned_df = record.clean(
            raw_df, self.table, self.mapping(record), self.keep_cents
        )
        tagged_df = with_lineage(cleaned_df, self.table, self.source_system)
        return tagged_df.select(*ARRIVAL_ORDER, *self.table.columns, *extra_columns)


CONTACTS = Entity("contacts", model.CONTACTS, _map_contact)
CONVERSATIONS = Entity("conversations", model.CONVERSATIONS, _map_conversation)
MESSAGES = Entity("messages", model.MESSAGES, _map_message)
OPPORTUNITIES = Entity("opportunities", model.OPPORTUNITIES, _map_opportunity)
APPOINTMENTS = Entity("events", model.APPOINTMENTS, _map_appointment)
USERS = Entity("users", model.USERS, _map_user)
BOARDS = Entity("pipelines", model.BOARDS, _map_board)
CUSTOM_FIELDS = Entity("customFields", model.CUSTOM_FIELDS, _map_custom_field)

# Entities that grow with business activity, as opposed to configuration data.
INCREMENTAL_ENTITIES = (CONTACTS, CONVERSATIONS, MESSAGES, OPPORTUNITIES, APPOINTMENTS)


def with_lineage(
    df: DataFrame, table: Table, system: str = model.SOURCE_SYSTEM
) -> DataFrame:
    """Add lineage columns for the source system and the record's ID in that system."""
    return df.withColumns(
        {"source_system": F.lit(system), "source_system_id": F.col(table.key)}
    )


def sort_by_arrival(df: DataFrame) -> DataFrame:
    """Sort records by arrival for export, since loads keep the first row per key in file order.

    Sorting samples the input in a separate pass, so stage the records to avoid cleaning them twice.
    """
    return df.orderBy(*ARRIVAL_ORDER)


def explode_board_stages(boards_df: DataFrame) -> DataFrame:
    """Explode each board's ``stages`` array into one row per stage, indexed by ``stage_no``.

    A board without stages produces one row with null stage columns.
    """
    exploded_df = boards_df.select(
        "*", F.posexplode_outer("stages").alias("stage_no", "stage")
    )
    record = JsonRecord("stage")
    mapping = _map_stage(record)
    cleaned_df = record.clean(exploded_df, model.STAGES, mapping)
    return cleaned_df.select(*boards_df.drop("stages").columns, "stage_no", *mapping)


def clean_fields(
    pages_df: DataFrame, entity: Entity, fields: dict[model.Field, str]
) -> DataFrame:
    """Clean selected fields of an entity. ``fields`` maps target fields to source JSON keys."""
    record = JsonRecord()
    mapping = {field.name: record[name] for field, name in fields.items()}
    table = Table(entity.table.name, entity.table.entity, tuple(fields))
    return record.clean(
        explode_page_records(pages_df, entity.name), table, mapping
    ).select(*ARRIVAL_ORDER, *mapping)


def run_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize message bodies for CSV files and databases, in full and truncated to length 32."""
    pages_df = read_pages(spark, f"{data_dir}/api_pages.parquet")
    fields = {Field("body"): "body", Field("body_capped", cap=32): "body"}
    return clean_fields(pages_df, MESSAGES, fields)


def run_flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the array, object and boolean fields of contacts to strings for storage."""
    pages_df = read_pages(spark, f"{data_dir}/api_pages.parquet")
    fields = {
        Field("tag_list"): "tags",
        Field("lead_source"): "source",
        Field("custom_fields"): "customFields",
        Field("dnd"): "dnd",
    }
    return clean_fields(pages_df, CONTACTS, fields)


def run_clean_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the IDs, email addresses and phone numbers of contacts."""
    pages_df = read_pages(spark, f"{data_dir}/api_pages.parquet")
    fields = {
        Field("contact_id", Kind.ID): "id",
        Field("assigned_to_user_id", Kind.ID): "assignedTo",
        Field("email", Kind.EMAIL): "email",
        Field("phone", Kind.PHONE): "phone",
    }
    return clean_fields(pages_df, CONTACTS, fields)


def run_clean_numbers_and_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the loosely typed counts and boolean flags of conversations."""
    pages_df = read_pages(spark, f"{data_dir}/api_pages.parquet")
    fields = {
        Field("unread_count", Kind.INTEGER): "unreadCount",
        Field("is_starred", Kind.FLAG): "starred",
    }
    return clean_fields(pages_df, CONVERSATIONS, fields)


def run_clean_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert contacts' ISO and epoch timestamps to UTC and parse their dates of birth."""
    pages_df = read_pages(spark, f"{data_dir}/api_pages.parquet")
    fields = {
        Field("date_added_utc", Kind.TIME): "dateAdded",
        Field("date_updated_utc", Kind.TIME): "dateUpdated",
        Field("date_of_birth", Kind.DATE): "dateOfBirth",
    }
    return clean_fields(pages_df, CONTACTS, fields)
