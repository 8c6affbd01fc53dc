"""Search and latest-record queries. Each applies its row limit before joining to name lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake import model
from leadlake.functions.crm import SEARCH_COLUMNS
from leadlake.operators.joins import look_up
from leadlake.operators.ranking import top_k_per_group, top_k
from leadlake.operators.selection import FilterValue, paginate_by_keyset, matching
from leadlake.params import REPORT_TIME, clamp, validate_choice, validate_positive
from leadlake.plans import facts
from leadlake.warehouse import Warehouse

SEARCHABLE_TABLES = {
    "contacts": model.CONTACTS,
    "conversations": model.CONVERSATIONS,
    "messages": model.MESSAGES,
    "opportunities": model.OPPORTUNITIES,
    "appointments": model.APPOINTMENTS,
    "users": model.USERS,
    "boards": model.BOARDS,
    "custom_fields": model.CUSTOM_FIELDS,
}
MAX_ROWS = 200


def search(
    warehouse: Warehouse,
    table: str,
    limit: int = 10,
    order_by: str | None = None,
    descending: bool = True,
    skip: int = 0,
    **filters: FilterValue,
) -> DataFrame:
    """Return a page of a table's rows that match all filters, newest first by default.

    Nulls sort last in either direction, and the key breaks ties, so pages neither skip nor repeat a
    row. Any text column can be filtered, by one value or several, as in
    ``search(warehouse, "messages", conversation_id="c1", message_type=["TYPE_SMS", "TYPE_CALL"])``.
    A page has at most ``MAX_ROWS`` rows.
    """
    return _get_page(
        warehouse, table, clamp(limit, MAX_ROWS), order_by, descending, skip, filters
    )


def _get_page(
    warehouse: Warehouse,
    table: str,
    limit: int,
    order_by: str | None,
    descending: bool,
    skip: int,
    filters: dict[str, FilterValue],
) -> DataFrame:
    table_spec = SEARCHABLE_TABLES[validate_choice(table, SEARCHABLE_TABLES, "table")]
    for column in filters:
        validate_choice(
            column,
            [field.name for field in table_spec.fields if field.is_text],
            "a filter",
        )
    if skip < 0:
        raise ValueError(f"skip must not be negative; got {skip}")
    sort_col = F.col(
        validate_choice(order_by or table_spec.time, table_spec.columns, "order_by")
    )
    order = [
        sort_col.desc_nulls_last() if descending else sort_col.asc_nulls_last(),
        table_spec.key,
    ]
    matches = matching(warehouse.rows(table_spec), **filters)
    top_rows = top_k(matches, order, skip + validate_positive(limit, "limit"), "row_no")
    return top_rows.filter(F.col("row_no") > skip)


def search_users(
    warehouse: Warehouse,
    location_id: str | None = None,
    user_ids: FilterValue = None,
    order_by: str = "full_name",
    descending: bool = False,
    skip: int = 0,
    limit: int = 100,
) -> DataFrame:
    """Return a page of users, including inactive ones, filtered by location or user ids."""
    filters = {"location_id": location_id, "user_id": user_ids}
    return _get_page(
        warehouse, "users", limit, order_by, descending, skip, filters
    ).select(
        "row_no",
        "user_id",
        "location_id",
        "full_name",
        "email",
        "phone",
        "user_role",
        "role_type",
        "is_active",
        "date_added_utc",
    )


def search_messages(
    warehouse: Warehouse,
    conversation_id: FilterValue = None,
    message_type: FilterValue = None,
    page_size: int = 20,
    newest_first: bool = True,
    after: str | None = None,
) -> DataFrame:
    """Return the first page of matching messages per conversation, with a ``has_more`` flag.

    Null timestamps sort last, and the message id breaks ties. Pass the id of a page's last message
    as ``after`` to get the next page of that message's conversation.
    """
    matches = matching(
        warehouse.messages, conversation_id=conversation_id, message_type=message_type
    )
    micros = F.unix_micros("date_added_utc")
    sort_key = F.coalesce(-micros if newest_first else micros, F.lit(2**63 - 1))
    if after is not None:
        last_message = warehouse.messages.filter(F.col("message_id") == after)
        if not (
            cursor := last_message.select(
                "conversation_id", sort_key.alias("place")
            ).first()
        ):
            raise ValueError(f"there is no message {after!r} to continue after")
        matches = matches.filter(
            F.col("conversation_id") == cursor.conversation_id
        ).filter(
            (sort_key > cursor.place)
            | ((sort_key == cursor.place) & (F.col("message_id") > after))
        )

    size = validate_positive(page_size, "page_size")
    window = Window.partitionBy("conversation_id")
    return (
        top_k_per_group(
            matches, "conversation_id", [sort_key, "message_id"], size + 1, "message_id"
        )
        .withColumn("has_more", F.max("row_no").over(window) > size)
        .filter(F.col("row_no") <= size)
        .select(
            "conversation_id",
            "row_no",
            "message_id",
            "contact_id",
            "direction",
            "message_type",
            "message_status",
            "body",
            "date_added_utc",
            "has_more",
        )
    )


def search_opportunities(
    warehouse: Warehouse, limit: int = 10, **filters: FilterValue
) -> DataFrame:
    """Return the newest deals matching :func:`search` filters, with contact, board and stage."""
    deal_cols = ["row_no", "opportunity_id", "opp_name", "opp_status", "monetary_value"]
    page = search(warehouse, "opportunities", limit, **filters).select(
        *deal_cols, "contact_id", "board_id", "stage_id", "date_added_utc"
    )
    return (
        _with_contact_names(warehouse, page)
        .join(warehouse.boards.select("board_id", "board_name"), "board_id", "left")
        .join(warehouse.stages.select("stage_id", "stage_name"), "stage_id", "left")
        .select(
            *deal_cols, "contact_name", "board_name", "stage_name", "date_added_utc"
        )
    )


def search_boards(warehouse: Warehouse, location_id: str) -> DataFrame:
    """Return a location's boards, with one row per stage. A board without stages keeps one row."""
    board_cols = ["location_id", "board_name", "date_added_utc", "date_updated_utc"]
    stage_cols = ["stage_name", "stage_position", "show_in_funnel", "show_in_pie_chart"]
    boards = matching(warehouse.boards, location_id=location_id).select(
        "board_id", *board_cols
    )
    stages = warehouse.stages.select("board_id", "stage_id", *stage_cols)
    return boards.join(stages, "board_id", "left").select(
        "board_id", "stage_id", *board_cols, *stage_cols
    )


def search_custom_fields(
    warehouse: Warehouse, location_id: str, field_model: str | None = None
) -> DataFrame:
    """Return a location's custom-field definitions, optionally for one model (e.g. ``contact``)."""
    fields = warehouse.rows(model.CUSTOM_FIELDS)
    matches = matching(fields, location_id=location_id, model=field_model)
    return matches.drop(*(field.name for field in model.LINEAGE_FIELDS))


def find_contact(warehouse: Warehouse, text: str, limit: int = 10) -> DataFrame:
    """Return the newest contacts whose name, email or phone contains ``text``, ignoring case.

    ``%`` and ``_`` in the text act as SQL ``LIKE`` wildcards. If the warehouse has an up-to-date
    search index, only the candidate contacts from the index are read.
    """
    pattern = "%" + text.strip().replace("\\", "\\\\") + "%"
    name_match, email_match, phone_match = (
        F.col(column).ilike(pattern) for column in SEARCH_COLUMNS
    )
    index_lookup = warehouse.contacts_like
    contacts = index_lookup(text.strip()) if index_lookup else warehouse.contacts
    filtered = warehouse.narrowed(
        model.CONTACTS, contacts.filter(name_match | email_match | phone_match)
    )
    return (
        search(filtered, "contacts", clamp(limit, 100))
        .join(facts.get_agent_names(warehouse), "assigned_to_user_id", "left")
        .select(
            "row_no",
            "contact_id",
            "full_name",
            "email",
            "phone",
            "lead_source",
            "city",
            "state_code",
            "agent",
            "date_added_utc",
        )
    )


def recent_conversations(warehouse: Warehouse, limit: int = 10) -> DataFrame:
    """Return the most recently active conversations, using the CRM's own summary fields."""
    return search(warehouse, "conversations", clamp(limit, 100)).select(
        "row_no",
        "conversation_id",
        "contact_name",
        "contact_email",
        "contact_phone",
        "last_message_direction",
        "last_message_type",
        "last_message_date_utc",
        "last_message_body",
    )


def recent_messages(
    warehouse: Warehouse, limit: int = 20, direction: str | None = None
) -> DataFrame:
    """Return the latest messages, with contact names joined on the message's own ``contact_id``."""
    message_cols = [
        "row_no",
        "message_id",
        "date_added_utc",
        "direction",
        "message_type",
    ]
    page = search(warehouse, "messages", limit, direction=direction)
    enriched = _with_contact_names(
        warehouse, page.select(*message_cols, "contact_id", "body")
    )
    return enriched.select(*message_cols, "contact_name", "body")


def _with_contact_names(warehouse: Warehouse, page: DataFrame) -> DataFrame:
    names = warehouse.contacts.select(
        "contact_id", F.col("full_name").alias("contact_name")
    )
    return look_up(page, names, "contact_id", MAX_ROWS)


def run_keyset_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next ten pages of contacts after a cursor, using keyset pagination."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    cursor = ("2023-12-15T15:05:00Z", "a")
    contacts = warehouse.window(model.CONTACTS, since=cursor[0])
    projected = contacts.select("contact_id", "date_added_utc", "full_name")
    return paginate_by_keyset(projected, "date_added_utc", "contact_id", cursor)


def run_search_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 newest won deals, with their contact, board and stage."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return search_opportunities(warehouse, opp_status="won")


def run_search_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 latest conversations whose last message is an email."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return search(warehouse, "conversations", last_message_type="TYPE_EMAIL")


def run_search_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 latest no-show or cancelled appointments."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    missed_statuses = ["noshow", "cancelled"]
    return search(warehouse, "appointments", appointment_status=missed_statuses)


def run_search_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 newest SMS messages per conversation, with a ``has_more`` flag."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return search_messages(warehouse, message_type="TYPE_SMS")


def run_search_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 agents of one location, ordered by name."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return search_users(warehouse, location_id="VNNWD0nzopK")


def run_search_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boards of one location, each with its stages."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return search_boards(warehouse, "xGdbOCpxDfL")


def run_find_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 newest contacts whose name, email or phone contains a substring."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return find_contact(warehouse, " VELMAR ")


def run_recent_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most recently active conversations."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return recent_conversations(warehouse)


def run_recent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest messages, with contact names."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return recent_messages(warehouse)
