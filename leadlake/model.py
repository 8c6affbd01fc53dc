"""Warehouse table definitions.

Each table is declared once. Cleaning rules, Spark schemas, CSV headers, load checks and
database column types are all derived from these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


class Kind(Enum):
    """A column's logical type, which determines how it is cleaned, stored and formatted as text."""

    ID = auto()
    TEXT = auto()
    EMAIL = auto()
    PHONE = auto()
    FLAG = auto()
    INTEGER = auto()
    COUNT = auto()
    MONEY = auto()
    TIME = auto()
    DATE = auto()


_SPARK_TYPES = {
    Kind.FLAG: BooleanType(),
    Kind.INTEGER: IntegerType(),
    Kind.COUNT: LongType(),
    Kind.MONEY: DecimalType(18, 2),
    Kind.TIME: TimestampType(),
    Kind.DATE: DateType(),
}


@dataclass(frozen=True)
class Field:
    """A column definition. ``cap`` is the maximum length in code points."""

    name: str
    kind: Kind = Kind.TEXT
    cap: int | None = None
    required: bool = False
    exported_as: str | None = None

    @property
    def type(self) -> DataType:
        return _SPARK_TYPES.get(self.kind, StringType())

    @property
    def is_text(self) -> bool:
        return self.kind not in _SPARK_TYPES

    @property
    def header(self) -> str:
        """The column's CSV header: ``exported_as`` if set, otherwise its name in PascalCase."""
        return self.exported_as or self.name.title().replace("_", "")


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the key.

    ``name`` is used in the warehouse and ``entity`` in file names. ``time`` is the timestamp column
    that determines row recency, and ``looked_up_by`` is the most common lookup key. These two
    determine the table's storage layout.
    """

    name: str
    entity: str
    fields: tuple[Field, ...]
    time: str | None = None
    looked_up_by: str | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def only(self, *columns: str) -> Table:
        """Return a copy of this definition with only the given columns, for column pruning."""
        return replace(
            self, fields=tuple(field for field in self.fields if field.name in columns)
        )


SOURCE_SYSTEM = "crm"

LINEAGE_FIELDS = (
    Field("source_system", cap=32, required=True),
    Field("source_system_id", Kind.ID, required=True),
    Field("extracted_at_utc", Kind.TIME, required=True),
)

CONTACTS = Table(
    "crm_contacts",
    "Contacts",
    (
        Field("contact_id", Kind.ID, required=True),
        Field("location_id", Kind.ID, required=True),
        Field("first_name", cap=100),
        Field("last_name", cap=100),
        Field("full_name", cap=200),
        Field("email", Kind.EMAIL, cap=254),
        Field("phone", Kind.PHONE, cap=20),
        Field("contact_type", cap=32),
        Field("lead_source", cap=100, exported_as="Source"),
        Field("assigned_to_user_id", Kind.ID),
        Field("address1", cap=255),
        Field("city", cap=100),
        Field("state_code", cap=50, exported_as="State"),
        Field("postal_code", cap=20),
        Field("country", cap=8),
        Field("date_of_birth", Kind.DATE),
        Field("tag_list", exported_as="Tags"),
        Field("date_added_utc", Kind.TIME),
        Field("date_updated_utc", Kind.TIME),
        *LINEAGE_FIELDS,
    ),
    time="date_added_utc",
)

CONVERSATIONS = Table(
    "crm_conversations",
    "Conversations",
    (
        Field("conversation_id", Kind.ID, required=True),
        Field("location_id", Kind.ID, required=True),
        Field("contact_id", Kind.ID),
        Field("contact_name", cap=200),
        Field("contact_email", Kind.EMAIL, cap=254),
        Field("contact_phone", Kind.PHONE, cap=20),
        Field("last_message_type", cap=64),
        Field("last_message_body"),
        Field("last_message_date_utc", Kind.TIME),
        Field("last_message_direction", cap=16),
        Field("is_unread", Kind.FLAG),
        Field("is_starred", Kind.FLAG),
        Field("unread_count", Kind.INTEGER),
        Field("conversation_type", cap=32),
        Field("date_added_utc", Kind.TIME),
        Field("date_updated_utc", Kind.TIME),
        *LINEAGE_FIELDS,
    ),
    time="last_message_date_utc",
    looked_up_by="contact_id",
)

MESSAGES = Table(
    "crm_messages",
    "ConversationMessages",
    (
        Field("message_id", Kind.ID, required=True),
        Field("conversation_id", Kind.ID, required=True),
        Field("contact_id", Kind.ID),
        Field("location_id", Kind.ID, required=True),
        Field("direction", cap=16),
        Field("message_type", cap=64),
        Field("message_status", cap=32, exported_as="Status"),
        Field("body"),
        Field("has_attachment", Kind.FLAG),
        Field("date_added_utc", Kind.TIME),
        *LINEAGE_FIELDS,
    ),
    time="date_added_utc",
    looked_up_by="conversation_id",
)

OPPORTUNITIES = Table(
    "crm_opportunities",
    "Opportunities",
    (
        Field("opportunity_id", Kind.ID, required=True),
        Field("location_id", Kind.ID, required=True),
        Field("board_id", Kind.ID, exported_as="PipelineId"),
        Field("stage_id", Kind.ID, exported_as="PipelineStageId"),
        Field("contact_id", Kind.ID),
        Field("assigned_to_user_id", Kind.ID),
        Field("opp_name", cap=255, exported_as="Name"),
        Field("opp_status", cap=32, exported_as="Status"),
        Field("monetary_value", Kind.MONEY),
        Field("lead_source", cap=100, exported_as="Source"),
        Field("lost_reason_id", Kind.ID),
        Field("date_added_utc", Kind.TIME),
        Field("date_updated_utc", Kind.TIME),
        Field("date_last_stage_change_utc", Kind.TIME),
        Field("date_closed_utc", Kind.TIME),
        *LINEAGE_FIELDS,
    ),
    time="date_added_utc",
    looked_up_by="contact_id",
)

APPOINTMENTS = Table(
    "crm_appointments",
    "Appointments",
    (
        Field("appointment_id", Kind.ID, required=True),
        Field("location_id", Kind.ID, required=True),
        Field("calendar_id", Kind.ID),
        Field("contact_id", Kind.ID),
        Field("assigned_to_user_id", Kind.ID),
        Field("title", cap=255),
        Field("appointment_status", cap=32),
        Field("lead_source", cap=100, exported_as="Source"),
        Field("start_time_utc", Kind.TIME),
        Field("end_time_utc", Kind.TIME),
        Field("date_added_utc", Kind.TIME),
        Field("date_updated_utc", Kind.TIME),
        *LINEAGE_FIELDS,
    ),
    time="start_time_utc",
    looked_up_by="contact_id",
)

USERS = Table(
    "crm_users",
    "Users",
    (
        Field("user_id", Kind.ID, required=True),
        Field("location_id", Kind.ID),
        Field("first_name", cap=100),
        Field("last_name", cap=100),
        Field("full_name", cap=200),
        Field("email", Kind.EMAIL, cap=254),
        Field("phone", Kind.PHONE, cap=20),
        Field("user_role", cap=50, exported_as="Role"),
        Field("role_type", cap=50),
        Field("is_active", Kind.FLAG),
        Field("date_added_utc", Kind.TIME),
        *LINEAGE_FIELDS,
    ),
    time="date_added_utc",
)

BOARDS = Table(
    "crm_boards",
    "Pipelines",
    (
        Field("board_id", Kind.ID, required=True, exported_as="PipelineId"),
        Field("location_id", Kind.ID, required=True),
        Field("board_name", cap=200, exported_as="Name"),
        Field("date_added_utc", Kind.TIME),
        Field("date_updated_utc", Kind.TIME),
        *LINEAGE_FIELDS,
    ),
    time="date_added_utc",
)

STAGES = Table(
    "crm_stages",
    "PipelineStages",
    (
        Field("stage_id", Kind.ID, required=True, exported_as="PipelineStageId"),
        Field("board_id", Kind.ID, required=True, exported_as="PipelineId"),
        Field("location_id", Kind.ID),
        Field("stage_name", cap=200, exported_as="Name"),
        Field("stage_position", Kind.INTEGER, exported_as="Position"),
        Field("show_in_funnel", Kind.FLAG),
        Field("show_in_pie_chart", Kind.FLAG),
        *LINEAGE_FIELDS,
    ),
)

CUSTOM_FIELDS = Table(
    "crm_custom_fields",
    "CustomFields",
    (
        Field("custom_field_id", Kind.ID, required=True),
        Field("location_id", Kind.ID, required=True),
        Field("model", cap=32),
        Field("field_key", cap=128),
        Field("field_name", cap=255, exported_as="Name"),
        Field("data_type", cap=32),
        Field("placeholder", cap=255),
        Field("field_position", Kind.INTEGER, exported_as="Position"),
        Field("is_required", Kind.FLAG),
        Field("date_added_utc", Kind.TIME),
        *LINEAGE_FIELDS,
    ),
    time="date_added_utc",
)

TAGS = Table(
    "crm_tags",
    "Tags",
    (
        Field("tag_id", cap=128, required=True),
        Field("tag_name", cap=255),
        Field("contacts_count", Kind.COUNT),
        Field("first_seen_at_utc", Kind.TIME),
        Field("last_seen_at_utc", Kind.TIME),
        *LINEAGE_FIELDS,
    ),
)

# Bridge table derived from contacts. It has no lineage fields, and both columns form its key.
CONTACT_TAGS = Table(
    "contact_tags",
    "ContactTags",
    (
        Field("contact_id", Kind.ID, required=True),
        Field("tag_slug", cap=128, required=True),
    ),
)

# Custom field values per contact. The first two columns form the composite key.
CUSTOM_FIELD_VALUES = Table(
    "crm_custom_field_values",
    "CustomFieldValues",
    (
        Field("contact_id", Kind.ID, required=True),
        Field("custom_field_id", Kind.ID, required=True),
        Field("field_value"),
        *CUSTOM_FIELDS.only("field_key", "field_name", "data_type").fields,
        Field("is_defined", Kind.FLAG, required=True),
        *LINEAGE_FIELDS,
    ),
)

# The tables that views and reports read.
CORE_TABLES = (
    CONTACTS,
    CONVERSATIONS,
    MESSAGES,
    OPPORTUNITIES,
    APPOINTMENTS,
    USERS,
    BOARDS,
    STAGES,
)

# Foreign key columns and their parent tables. They are not enforced, so orphan rows are possible.
PARENT_TABLES = {
    "contact_id": CONTACTS,
    "conversation_id": CONVERSATIONS,
    "assigned_to_user_id": USERS,
    "board_id": BOARDS,
    "stage_id": STAGES,
}

# The tables that can be exported and loaded, keyed by the entity name used in their file names.
TABLES_BY_ENTITY = {
    table.entity: table for table in (*CORE_TABLES, CUSTOM_FIELDS, TAGS)
}

# Message feed schema: cleaned messages as delivered by each pull, numbered in arrival order.
FEED_SCHEMA = StructType([StructField("feed_no", LongType()), *MESSAGES.schema])
