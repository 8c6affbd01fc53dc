"""Expected results for the JSON and CSV jobs, computed row by row in plain Python."""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from itertools import groupby
from pathlib import Path

from leadlake import model
from leadlake.functions.crm import SHOWED_STATUSES
from leadlake.model import Field, Kind, Table
from tests.support import ago, at, read_rows

WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]\d\d(:\d\d(:\d\d([.,]\d+)?)?)?(Z|[+-]\d\d(:?\d\d)?)?)?"
)
DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)"


# Value parsing and cleaning


def try_or_none(func):
    try:
        return func()
    except (ValueError, ArithmeticError):
        return None


def matches_pattern(pattern: str, text: str) -> bool:
    return bool(re.fullmatch(pattern, text, re.ASCII))


def is_number(value) -> bool:
    return type(value) in (int, float)


def collapse_runs(text: str, characters: str, min_length: int) -> str:
    runs = [
        (is_match, "".join(run))
        for is_match, run in groupby(text, lambda c: c in characters)
    ]
    return "".join(
        " " if is_match and len(run) >= min_length else run for is_match, run in runs
    )


def as_json(value) -> str:
    return (
        value
        if type(value) is str
        else json.dumps(value, ensure_ascii=False, separators=",:")
    )


def as_text(value) -> str | None:
    match value:
        case None:
            return None
        case True | False:
            return str(int(value))
        case [*items]:
            return (
                "|".join(
                    as_text(item) or "" for item in items if item not in (None, "")
                )
                or None
            )
    sanitized = "".join(c for c in as_json(value) if c >= " " or c in "\t\n\r")
    line = unicodedata.normalize("NFC", collapse_runs(sanitized, "\t\n\r", 1))
    line = collapse_runs(line, WHITESPACE, 2).strip(WHITESPACE)
    return None if line.lower() in ("", "none", "null", "nan", "undefined") else line


def as_integer(value, bound: int) -> int | None:
    if type(value) is str and matches_pattern(
        DECIMAL_PATTERN + r"([eE][+-]?\d+)?", value.strip(WHITESPACE)
    ):
        value = Decimal(value.strip(WHITESPACE))
    if isinstance(value, int | float | Decimal) and -bound <= int(value) < bound:
        return int(value)
    return None


def as_iso_time(text: str) -> datetime | None:
    parsed = (
        try_or_none(lambda: at(text))
        if matches_pattern(ISO_TIMESTAMP_PATTERN, text)
        else None
    )
    return parsed and parsed - timedelta(microseconds=parsed.microsecond % 1000)


def as_time(value) -> datetime | None:
    text = value.strip(WHITESPACE) if type(value) is str else ""
    if not (is_number(value) or matches_pattern(r"-?\d+", text)):
        return as_iso_time(text)
    unix_time = int(text or value)
    return try_or_none(
        lambda: EPOCH
        + timedelta(seconds=unix_time // (1 if abs(unix_time) < 1e12 else 1000))
    )


def as_date(text: str | None) -> date | None:
    day = (text or "")[:10]
    return (
        try_or_none(lambda: date.fromisoformat(day))
        if matches_pattern(r"\d{4}-\d\d-\d\d", day)
        else None
    )


def clean_value(field: Field, value):
    text = as_text(value) or ""
    match field.kind:
        case Kind.ID:
            text = "".join(
                c for c in text if c in "_-" or unicodedata.category(c)[0] in "LN"
            )
        case Kind.EMAIL:
            text = text.lower()
        case Kind.PHONE:
            raw = as_json(value).strip(WHITESPACE)
            text = "".join(filter(str.isdecimal, raw))
            text = text and "+" * raw.startswith("+") + text
        case Kind.FLAG if type(value) is str:
            flag_values = dict.fromkeys("1 true t yes y".split(), True)
            flag_values |= dict.fromkeys("0 false f no n".split(), False)
            return flag_values.get(value.strip(WHITESPACE).lower())
        case Kind.FLAG:
            return value != 0 if isinstance(value, int | float) else None
        case Kind.INTEGER:
            return as_integer(value, 2**31)
        case Kind.MONEY:
            return as_integer(value, 10**16)
        case Kind.TIME:
            return as_time(value)
        case Kind.DATE:
            return as_date(text)
    return text[: field.cap].strip(WHITESPACE) or None


# API records. In a mapping, "column:a/b" falls back to b when a is missing or empty.

MAPPINGS = {
    "contacts": (
        model.CONTACTS,
        """contact_id:id location_id:locationId first_name:firstName last_name:lastName
        full_name:contactName/bothNames email:email phone:phone contact_type:type lead_source:source
        assigned_to_user_id:assignedTo address1:address1 city:city state_code:state
        postal_code:postalCode country:country date_of_birth:dateOfBirth tag_list:tags
        date_added_utc:dateAdded date_updated_utc:dateUpdated""",
    ),
    "conversations": (
        model.CONVERSATIONS,
        """conversation_id:id location_id:locationId contact_id:contactId
        contact_name:fullName/contactName contact_email:email contact_phone:phone
        last_message_type:lastMessageType last_message_body:lastMessageBody
        last_message_date_utc:lastMessageDate last_message_direction:lastMessageDirection
        is_unread:hasUnread is_starred:starred unread_count:unreadCount conversation_type:type
        date_added_utc:dateAdded date_updated_utc:dateUpdated""",
    ),
    "messages": (
        model.MESSAGES,
        """message_id:id conversation_id:conversationId/conversation_id
        contact_id:contactId/contact_id location_id:locationId/location_id direction:direction
        message_type:messageType/type message_status:status body:body has_attachment:hasFiles
        date_added_utc:dateAdded""",
    ),
    "opportunities": (
        model.OPPORTUNITIES,
        """opportunity_id:id location_id:locationId board_id:pipelineId
        stage_id:pipelineStageId/stageId contact_id:contactId/innerContact
        assigned_to_user_id:assignedTo opp_name:name opp_status:status monetary_value:monetaryValue
        lead_source:source lost_reason_id:lostReasonId date_added_utc:createdAt/dateAdded
        date_updated_utc:updatedAt/dateUpdated date_closed_utc:dateClosed/closedAt
        date_last_stage_change_utc:lastStageChangeAt/lastStatusChangeAt""",
    ),
    "events": (
        model.APPOINTMENTS,
        """appointment_id:id location_id:locationId calendar_id:calendarId contact_id:contactId
        assigned_to_user_id:firstUser/assignedUserId title:title lead_source:source
        appointment_status:appointmentStatus/status start_time_utc:startTime end_time_utc:endTime
        date_added_utc:dateAdded/createdAt date_updated_utc:dateUpdated/updatedAt""",
    ),
    "users": (
        model.USERS,
        """user_id:id location_id:locationId first_name:firstName last_name:lastName
        full_name:name/bothNames email:email phone:phone user_role:heldRole role_type:heldType
        is_active:active date_added_utc:dateAdded/createdAt""",
    ),
    "pipelines": (
        model.BOARDS,
        """board_id:id location_id:locationId/location_id board_name:name
        date_added_utc:dateAdded/createdAt date_updated_utc:dateUpdated/updatedAt""",
    ),
    "stages": (
        model.STAGES,
        """stage_id:id stage_name:name stage_position:position/order show_in_funnel:showInFunnel
        show_in_pie_chart:showInPieChart""",
    ),
    "customFields": (
        model.CUSTOM_FIELDS,
        """custom_field_id:id location_id:locationId/location_id model:model field_key:fieldKey/key
        field_name:name data_type:dataType placeholder:placeholder field_position:position
        is_required:isRequired date_added_utc:dateAdded/createdAt""",
    ),
}


def get_member(value, name):
    return value.get(name) if type(value) is dict else None


def derived(record: dict) -> dict:
    """Compute the derived fields referenced in ``MAPPINGS`` from a raw API record."""
    get = record.get
    unread = get("unreadCount")
    roles = get("roles")
    deleted = get("deleted")
    is_numeric = is_number(unread) or (
        type(unread) is str and matches_pattern(r"[+-]?\d+", unread.strip(WHITESPACE))
    )
    unread_count = as_integer(unread, 2**31) if is_numeric else None
    user = get("users")[0] if type(get("users")) is list and get("users") else None
    role_source = record if type(roles) in (str, list) and roles else roles
    names = [get("firstName"), get("lastName")]
    return {
        "bothNames": " ".join(
            as_json(name) for name in names if name not in (None, "")
        ),
        "hasUnread": None if unread_count is None else unread_count > 0,
        "hasFiles": type(get("attachments")) is list and len(get("attachments")) > 0,
        "innerContact": get_member(get("contact"), "id"),
        "firstUser": user if type(user) is str else get_member(user, "id"),
        "heldRole": get_member(role_source, "role"),
        "heldType": get_member(role_source, "type"),
        "active": type(deleted) in (list, dict) or not deleted,
    }


def map_record(entity: str, record: dict, page: dict) -> dict:
    table, mapping = MAPPINGS[entity]
    values = page | record | derived(record)
    fields = {f.name: f for f in table.fields}
    row = {}
    for column, names in (rule.split(":") for rule in mapping.split()):
        candidates = [
            values.get(name)
            for name in names.split("/")
            if values.get(name) not in (None, "")
        ]
        row[column] = clean_value(fields[column], candidates[0] if candidates else None)
    return row


def opened(page: dict) -> tuple[str, list[tuple[int, dict]]]:
    """Parse an API page and return its state and its (index, record) pairs."""
    if page["payload"] is None:
        return "no_payload", []
    parsed = try_or_none(lambda: [json.loads(page["payload"], parse_constant=int)])
    if not parsed:
        return "bad_json", []
    items = get_member(parsed[0], page["entity"])
    if page["entity"] == "messages" and type(items) is dict:
        items = items.get("messages")
    if type(items) is not list:
        return "no_array", []
    records = [
        (record_no, item) for record_no, item in enumerate(items) if type(item) is dict
    ]
    return "ok" if records else "empty", records


# CSV files


@cache
def csv_rows(content: bytes) -> list[list[str]]:
    return [cells for cells, _ in parse_csv_records(content)]


def parse_csv_records(content: bytes) -> list[tuple[list[str], str]]:
    """Parse CSV content character by character into a (cells, raw text) pair per row."""
    text = content.decode("utf-8-sig", "replace")
    rows = []
    row = []
    cell = None
    in_quotes = False
    pos = 0
    row_start = 0
    while pos < len(text):
        char, char_pair = text[pos], text[pos : pos + 2]
        pos += 2 if char_pair == ('""' if in_quotes else "\r\n") else 1
        if in_quotes and char == '"' and char_pair != '""':
            in_quotes = False
        elif in_quotes:
            cell += char
        elif char == '"' and cell is None:
            cell, in_quotes = "", True
        elif char == ",":
            row, cell = [*row, cell or ""], None
        elif char == "\n" or char_pair == "\r\n":
            line = text[row_start : pos - (1 if char == "\n" else 2)]
            rows.append(([*row, cell or ""] if line else [], line))
            row, cell, row_start = [], None, pos
        else:
            cell = (cell or "") + char
    return rows + ([([*row, cell or ""], text[row_start:])] if text[row_start:] else [])


def parse_header(file: dict) -> list[str]:
    return next(iter(csv_rows(file["file_bytes"])), [])


def data_rows(file: dict) -> list[tuple[int, list[str]]]:
    return list(enumerate(csv_rows(file["file_bytes"]), start=1))[1:]


def data_cells(file: dict) -> list[tuple[int, str, str]]:
    names = dict(enumerate(parse_header(file)))
    return [
        (row_no, names.get(index, f"col{index}"), cell)
        for row_no, row in data_rows(file)
        for index, cell in enumerate(row)
    ]


def find_cell_issues(cell: str) -> set[str]:
    issue_by_char = {"\n": "newline", "\r": "newline", "\t": "tab"}
    issues = {issue_by_char.get(c, "control") for c in cell if c < " "}
    issues |= {"untrimmed" for c in cell[:1] + cell[-1:] if c in WHITESPACE}
    return issues if unicodedata.is_normalized("NFC", cell) else issues | {"not_nfc"}


def parse_extract_name(file_name: str) -> str:
    return file_name.rpartition("_part_")[0]


def cast_cell(field: Field, cell: str):
    match field.kind:
        case Kind.FLAG:
            return {"1": True, "0": False}.get(cell)
        case Kind.INTEGER:
            return (
                as_integer(cell, 2**31) if matches_pattern(r"[+-]?\d+", cell) else None
            )
        case Kind.MONEY:
            if (
                not matches_pattern(DECIMAL_PATTERN, cell)
                or abs(Decimal(cell)) >= 10**16
            ):
                return None
            return Decimal(cell).quantize(Decimal("0.01"), ROUND_HALF_UP)
        case Kind.TIME:
            return as_iso_time(cell)
        case Kind.DATE:
            return as_date(cell)
    return cell or None


def quoted(text: str) -> str:
    return '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text


def csv_line(table: Table, row: dict) -> str:
    def format_cell(value) -> str:
        if isinstance(value, datetime):
            return value.replace(tzinfo=None).isoformat(timespec="milliseconds") + "Z"
        text = (
            "" if value is None else str(int(value) if type(value) is bool else value)
        )
        return quoted(text)

    return ",".join(format_cell(row[name]) for name in table.columns)


def compute_file_stats(file: dict) -> dict:
    content = file["file_bytes"]
    return {
        "row_count": content.removesuffix(b"\n").count(b"\n"),
        "byte_count": len(content),
        "sha256": hashlib.sha256(content).hexdigest(),
        "schema_fingerprint": hashlib.sha256(
            "\n".join(parse_header(file)).encode()
        ).hexdigest(),
    }


# Expected query results


def has_required_fields(table: Table, row: dict) -> bool:
    return all(row[field.name] is not None for field in table.fields if field.required)


def deduplicate_by_key(table: Table, rows) -> dict[str, dict]:
    return {row[table.key]: row for row in reversed(list(rows))}


def select_columns(row: dict, names) -> dict:
    return {
        name: row[name] for name in (names.split() if isinstance(names, str) else names)
    }


def contacts_like(contacts: list[dict], text: str) -> list[dict]:
    """Return the contacts whose name, email or phone matches the search text, newest first."""
    wildcards = {"%": ".*", "_": "."}
    pattern = re.compile(
        "".join(wildcards.get(c, re.escape(c)) for c in text.lower()), re.DOTALL
    )

    def matches(row: dict) -> bool:
        values = (row[name] for name in ("full_name", "email", "phone"))
        return any(
            pattern.search(value.lower()) for value in values if value is not None
        )

    def sort_key(row: dict) -> tuple:
        added_at = row["date_added_utc"]
        return added_at is None, EPOCH - (added_at or EPOCH), row["contact_id"]

    return sorted(filter(matches, contacts), key=sort_key)


def expected_load_results(table: Table, content: bytes) -> list[dict]:
    """Return the expected outcome of each data row when loading a table from one CSV file."""
    file = {"file_bytes": content}
    seen_keys = set()
    rows = []
    header = parse_header(file)
    for row_no, row in data_rows(file):
        cells = dict(zip(header, row, strict=False))
        values = {
            field.name: cast_cell(field, cells.get(field.header, ""))
            for field in table.fields
        }
        outcome = "rejected"
        if len(row) == len(header) and has_required_fields(table, values):
            outcome = "duplicate" if values[table.key] in seen_keys else "loaded"
            seen_keys.add(values[table.key])
        result = {"row_no": row_no, "field_count": len(row), "outcome": outcome}
        result["field_issues"] = sum(len(find_cell_issues(cell)) for cell in row)
        rows.append(result | (values if outcome == "loaded" else dict.fromkeys(values)))
    return rows


class ExpectedResults:
    """Compute expected results for the snapshot in ``folder``, with one method per query."""

    def __init__(self, folder: Path):
        self._table = cache(lambda name: read_rows(folder / f"{name}.parquet"))

    def _raw(self, entity: str):
        for page in sorted(self._table("api_pages"), key=lambda page: page["page_id"]):
            for record_no, record in (
                opened(page)[1] if page["entity"] == entity else []
            ):
                yield {"page_id": page["page_id"], "record_no": record_no}, record, page

    def _records(self, entity: str) -> list[dict]:
        rows = []
        for position, record, page in self._raw(entity):
            row = (
                position
                | map_record(entity, record, page)
                | select_columns(page, "extracted_at_utc")
            )
            key = row[MAPPINGS[entity][0].key]
            rows.append(row | {"source_system": "crm", "source_system_id": key})
        return rows

    def _fields(self, entity: str, **fields: tuple) -> list[dict]:
        return [
            position
            | {
                n: clean_value(Field(n, *spec), record.get(source))
                for n, (source, *spec) in fields.items()
            }
            for position, record, _ in self._raw(entity)
        ]

    def validate_api_pages(self):
        for page in self._table("api_pages"):
            state, records = opened(page)
            ids = [
                clean_value(Field("id", Kind.ID), record.get("id"))
                for _, record in records
            ]
            yield select_columns(page, "page_id entity") | {
                "page_state": state,
                "record_count": len(ids),
                "records_without_id": ids.count(None),
                "first_id": ids[0] if ids else None,
                "last_id": ids[-1] if ids else None,
            }

    def clean_text(self):
        return self._fields(
            "messages", body=("body",), body_capped=("body", Kind.TEXT, 32)
        )

    def flatten_nested(self):
        names = {
            "tag_list": "tags",
            "lead_source": "source",
            "custom_fields": "customFields",
        }
        return self._fields(
            "contacts", dnd=("dnd",), **{n: (source,) for n, source in names.items()}
        )

    def clean_identifiers(self):
        return self._fields(
            "contacts",
            contact_id=("id", Kind.ID),
            assigned_to_user_id=("assignedTo", Kind.ID),
            email=("email", Kind.EMAIL),
            phone=("phone", Kind.PHONE),
        )

    def clean_numbers_and_flags(self):
        count_spec = ("unreadCount", Kind.INTEGER)
        flag_spec = ("starred", Kind.FLAG)
        return self._fields(
            "conversations", unread_count=count_spec, is_starred=flag_spec
        )

    def clean_timestamps(self):
        return self._fields(
            "contacts",
            date_added_utc=("dateAdded", Kind.TIME),
            date_updated_utc=("dateUpdated", Kind.TIME),
            date_of_birth=("dateOfBirth", Kind.DATE),
        )

    def extract_contacts(self):
        return self._records("contacts")

    def extract_conversations(self):
        return self._records("conversations")

    def extract_messages(self):
        return self._records("messages")

    def extract_opportunities(self):
        return self._records("opportunities")

    def extract_users(self):
        return self._records("users")

    def extract_custom_fields(self):
        return self._records("customFields")

    def extract_appointments(self):
        for row in self._records("events"):
            if row["calendar_id"] and row["start_time_utc"]:
                if (
                    timedelta(0)
                    <= row["extracted_at_utc"] - row["start_time_utc"]
                    <= timedelta(90)
                ):
                    yield row

    def extract_boards_and_stages(self):
        for position, record, page in self._raw("pipelines"):
            board = (
                position
                | map_record("pipelines", record, page)
                | select_columns(page, "extracted_at_utc")
            )
            stages = record["stages"] if type(record.get("stages")) is list else []
            for stage_no, stage in list(enumerate(stages)) or [(None, {})]:
                values = map_record(
                    "stages", stage if type(stage) is dict else {}, page
                )
                yield board | {"stage_no": stage_no} | values

    def _mark(self, entity: str) -> datetime:
        entries = self._table("manifest_entries")
        entity_entries = [
            e for e in entries if re.fullmatch(f"{entity}(_inc_.*)?", e["extract_name"])
        ]
        return max(
            (e["extracted_at_utc"] for e in entity_entries),
            default=at("2024-01-30T06:30"),
        )

    _CHANGED = {
        "conversations": "last_message_date_utc",
        "opportunities": "date_updated_utc",
    }

    def extract_increments(self):
        for entity, time_col in self._CHANGED.items():
            table = MAPPINGS[entity][0]
            watermark = self._mark(table.entity)
            for row in self._records(entity):
                if row[time_col] and row[time_col] >= watermark:
                    timestamp = row["extracted_at_utc"].strftime("%Y%m%dT%H%M%SZ")
                    yield select_columns(row, "page_id record_no") | {
                        "entity": table.entity,
                        "row_id": row[table.key],
                        "changed_at_utc": row[time_col],
                        "since_utc": watermark,
                        "increment_name": f"{table.entity}_inc_{timestamp}",
                    }

    def resolve_referenced_users(self):
        contact_counts, deal_counts = (
            Counter(
                (row["assigned_to_user_id"] or "").strip(WHITESPACE)
                for row in self._table(name)
            )
            for name in ("crm_contacts", "crm_opportunities")
        )
        users = {user["user_id"]: user for user in self._records("users")}
        for user_id in set(contact_counts + deal_counts) - {""}:
            details = select_columns(
                users.get(user_id, defaultdict(lambda: None)),
                "full_name email is_active",
            )
            counts = {
                "contacts": contact_counts[user_id],
                "opportunities": deal_counts[user_id],
            }
            yield {"user_id": user_id, "found": user_id in users} | counts | details

    def stream_ingest_pages(self):
        columns = (
            "page_id record_no location_id contact_id date_added_utc extracted_at_utc"
        )
        for entity in ("contacts", "conversations", "messages", "opportunities"):
            for row in self._records(entity):
                yield select_columns(row, columns) | {
                    "entity": entity,
                    "row_id": row["source_system_id"],
                }

    def daily_refresh(self):
        pages = {page["page_id"]: page for page in self._table("api_pages")}
        batch_times = sorted({page["extracted_at_utc"] for page in pages.values()})
        get_records = cache(self._records)

        def get_batch_rows(entity, batch_time, time_col=None, since=None):
            rows = [
                row
                for row in get_records(entity)
                if row["extracted_at_utc"] == batch_time
            ]
            rows = [
                row for row in rows if has_required_fields(MAPPINGS[entity][0], row)
            ]
            return [
                row
                for row in rows
                if not time_col or (row[time_col] and row[time_col] >= since)
            ]

        for entity, time_col in (
            self._CHANGED | {"messages": "date_added_utc"}
        ).items():
            table = MAPPINGS[entity][0]
            existing = deduplicate_by_key(table, self._table(table.name))
            state = dict(existing)
            watermark = self._mark(table.entity)
            for batch_time in batch_times:
                if entity == "messages":
                    activity_col = self._CHANGED["conversations"]
                    active = get_batch_rows(
                        "conversations",
                        batch_time,
                        activity_col,
                        batch_time - timedelta(2),
                    )
                    active_ids = {row["conversation_id"] for row in active}
                    rows = get_batch_rows(entity, batch_time)
                    rows = [
                        row
                        for row in rows
                        if pages[row["page_id"]]["conversation_id"] in active_ids
                    ]
                    state = deduplicate_by_key(table, rows) | state
                else:
                    state |= deduplicate_by_key(
                        table, get_batch_rows(entity, batch_time, time_col, watermark)
                    )
                watermark = batch_time
            for key, row in state.items():
                change_type = "replaced" if key in existing else "inserted"
                yield select_columns(row, "extracted_at_utc") | {
                    "table_name": table.name,
                    "row_id": key,
                    "outcome": "kept" if row is existing.get(key) else change_type,
                    "activity_utc": row[time_col],
                }

    def tables_from_pages(self) -> dict[Table, list[dict]]:
        extracts = {
            model.CONTACTS: self.extract_contacts(),
            model.CONVERSATIONS: self.extract_conversations(),
            model.MESSAGES: self.extract_messages(),
            model.OPPORTUNITIES: self.extract_opportunities(),
            model.APPOINTMENTS: self.extract_appointments(),
        }
        return {
            table: list(
                deduplicate_by_key(
                    table, (r for r in rows if has_required_fields(table, r))
                ).values()
            )
            for table, rows in extracts.items()
        }

    def _extracts(self) -> dict[str, list[dict]]:
        extracts = defaultdict(list)
        for file in sorted(
            self._table("csv_shards"), key=lambda file: file["file_name"]
        ):
            extracts[parse_extract_name(file["file_name"])].append(file)
        return extracts

    def audit_file_bytes(self):
        for file in self._table("csv_shards"):
            content = file["file_bytes"]
            line_endings = Counter(re.findall(b"\r?\n", content))
            row_count = len(csv_rows(content))
            yield select_columns(file, "file_name") | {
                "has_bom": content[:3].hex() == "efbbbf",
                "nul_bytes": content.count(0),
                "valid_utf8": try_or_none(content.decode) is not None,
                "crlf_count": line_endings[b"\r\n"],
                "bare_lf_count": line_endings[b"\n"],
                "physical_lines": line_endings.total(),
                "logical_rows": row_count,
                "embedded_newlines": max(0, line_endings.total() - row_count),
            }

    def audit_shard_rows(self):
        for file in self._table("csv_shards"):
            width, rows = len(parse_header(file)), data_rows(file)
            malformed_rows = [
                f"{row_no}:{len(row)}" for row_no, row in rows if len(row) != width
            ]
            yield select_columns(file, "file_name") | {
                "header_fields": width,
                "data_rows": len(rows),
                "wrong_width_rows": len(malformed_rows),
                "first_wrong_rows": ",".join(malformed_rows[:5]) or None,
                "empty_key_rows": sum(row[:1] == [""] for _, row in rows),
            }

    def audit_shard_fields(self):
        for file in self._table("csv_shards"):
            issue_counts = Counter(
                (n, issue)
                for _, n, cell in data_cells(file)
                for issue in find_cell_issues(cell)
            )
            for (name, issue), cell_count in issue_counts.items():
                yield select_columns(file, "file_name") | {
                    "column_name": name,
                    "issue": issue,
                    "cells": cell_count,
                }

    def audit_warehouse_fields(self):
        for table in model.CORE_TABLES:
            rows = self._table(table.name)
            for name in (
                field.name for field in table.fields if field.is_text and rows
            ):
                cells = [row[name] for row in rows if row[name] is not None]
                issue_counts = Counter(
                    issue for cell in cells for issue in find_cell_issues(cell)
                )
                yield select_columns(
                    issue_counts, "newline tab control untrimmed not_nfc"
                ) | {
                    "table_name": table.name,
                    "column_name": name,
                    "filled_cells": sum(map(bool, cells)),
                    "longest_cell": max(map(len, cells), default=None),
                }

    def audit_long_fields(self):
        for file in self._table("csv_shards"):
            longest_cells = sorted(data_cells(file), key=lambda entry: -len(entry[2]))[
                :5
            ]
            for rank, (row_no, name, cell) in enumerate(longest_cells, start=1):
                if len(cell) > 1000:
                    position = {
                        "length_rank": rank,
                        "row_no": row_no,
                        "column_name": name,
                    }
                    yield select_columns(file, "file_name") | position | {
                        "cell_length": len(cell)
                    }

    def audit_gate(self):
        for name, files in self._extracts().items():
            rows = [
                (len(parse_header(file)), row)
                for file in files
                for _, row in data_rows(file)
            ]
            malformed_count = sum(width != len(row) for width, row in rows)
            issue_count = sum(
                len(find_cell_issues(cell)) for _, row in rows for cell in row
            )
            yield {
                "extract_name": name,
                "files": len(files),
                "data_rows": len(rows),
                "wrong_width_rows": malformed_count,
                "field_issues": issue_count,
                "total_issues": malformed_count + issue_count,
                "passed": malformed_count + issue_count == 0,
            }

    def build_manifests(self):
        listed_extracts = {
            entry["extract_name"] for entry in self._table("manifest_entries")
        }
        for name, files in self._extracts().items():
            extract_stats = select_columns(
                compute_file_stats(files[0]), "schema_fingerprint"
            ) | {
                "extract_name": name,
                "extract_rows": sum(
                    compute_file_stats(file)["row_count"] for file in files
                ),
            }
            if name not in listed_extracts:
                yield from (
                    select_columns(file, "file_name")
                    | compute_file_stats(file)
                    | extract_stats
                    for file in files
                )

    def verify_manifests(self):
        files = {
            file["file_name"]: compute_file_stats(file)
            for file in self._table("csv_shards")
        }
        entries = {
            entry["file_name"]: entry for entry in self._table("manifest_entries")
        }
        checks = {
            "schema_differs": ("schema_fingerprint", "schema_fingerprint"),
            "rows_differ": ("row_count", "listed_rows"),
            "bytes_differ": ("byte_count", "listed_bytes"),
            "digest_differs": ("sha256", "listed_sha256"),
        }
        for name in files | entries:
            file, entry = files.get(name), entries.get(name)
            verdict = "unlisted" if file else "missing"
            if file and entry:
                verdict = next(
                    (v for v, (a, b) in checks.items() if file[a] != entry[b]), "ok"
                )
            yield {
                "file_name": name,
                "extract_name": parse_extract_name(name),
                "verdict": verdict,
            }

    def _accepted(self, extract: str, table: Table) -> list[dict]:
        valid_rows = []
        for file in self._extracts()[extract]:
            header = parse_header(file)
            for row_no, row in data_rows(file):
                cells = dict(zip(header, row, strict=False))
                values = {
                    f.name: cast_cell(f, cells.get(f.header, "")) for f in table.fields
                }
                if len(row) == len(header) and has_required_fields(table, values):
                    valid_rows.append(
                        values | {"file_name": file["file_name"], "row_no": row_no}
                    )
        return valid_rows

    def load_warehouse(self):
        for table in model.CORE_TABLES:
            files, valid_rows = self._extracts()[table.entity], self._accepted(
                table.entity, table
            )
            rows_read = sum(len(data_rows(file)) for file in files)
            loaded = deduplicate_by_key(table, valid_rows)
            yield {
                "entity": table.entity,
                "files": len(files),
                "rows_read": rows_read,
                "rejected": rows_read - len(valid_rows),
                "duplicates": len(valid_rows) - len(loaded),
                "loaded": len(loaded),
                "null_cells": sum(
                    list(row.values()).count(None) for row in loaded.values()
                ),
            }

    def load_opportunities(self):
        table = model.OPPORTUNITIES
        return deduplicate_by_key(table, self._accepted(table.entity, table)).values()

    def upsert_conversations(self):
        table = model.CONVERSATIONS
        run_start = at("2024-01-31T10:00")
        new_increments = [
            parse_extract_name(file["file_name"])
            for file in self._table("csv_shards")
            if file["file_name"].startswith("Conversations_inc_")
            and file["modified_at_utc"] >= run_start
        ]
        state = {
            row[table.key]: row | {"outcome": "kept"} for row in self._table(table.name)
        }
        for key, row in deduplicate_by_key(
            table, self._accepted(max(new_increments, default=""), table)
        ).items():
            outcome = "replaced" if key in state else "inserted"
            state[key] = select_columns(row, table.columns) | {"outcome": outcome}
        return state.values()

    def stream_upsert_opportunities(self):
        table = model.OPPORTUNITIES
        state = {
            row[table.key]: row | {"increment_name": None}
            for row in self._table(table.name)
        }
        for name in sorted(
            row["extract_name"] for row in self.audit_gate() if row["passed"]
        ):
            if name.startswith("Opportunities_inc_"):
                for key, row in deduplicate_by_key(
                    table, self._accepted(name, table)
                ).items():
                    state[key] = select_columns(row, table.columns) | {
                        "increment_name": name
                    }
        return state.values()

    def build_deal_history(self):
        table = model.OPPORTUNITIES
        states_by_key = defaultdict(list)
        for row in self._table(table.name):
            states_by_key[row[table.key]].append((None, row))
        for name in sorted(
            row["extract_name"] for row in self.audit_gate() if row["passed"]
        ):
            if name.startswith("Opportunities_inc_"):
                for key, row in deduplicate_by_key(
                    table, self._accepted(name, table)
                ).items():
                    states_by_key[key].append((name, row))

        def get_tracked_values(state: tuple) -> dict:
            names = "board_id stage_id assigned_to_user_id opp_status monetary_value"
            return {
                n: None if value == "" else value
                for n, value in select_columns(state[1], names).items()
            }

        for key, states in states_by_key.items():
            versions = [next(run) for _, run in groupby(states, get_tracked_values)]
            boundaries = [row["extracted_at_utc"] for _, row in versions] + [None]
            for version_no, state in enumerate(versions, start=1):
                yield get_tracked_values(state) | {
                    "opportunity_id": key,
                    "version_no": version_no,
                    "valid_from_utc": boundaries[version_no - 1],
                    "valid_to_utc": boundaries[version_no],
                    "increment_name": state[0],
                }

    def rejected_rows(self):
        for file in self._table("csv_shards"):
            table = model.TABLES_BY_ENTITY.get(
                parse_extract_name(file["file_name"]).partition("_inc_")[0]
            )
            header = parse_header(file)
            records = parse_csv_records(file["file_bytes"])[1:] if table else []
            for row_no, (row, line) in enumerate(records, start=2):
                cells = dict(zip(header, row, strict=False))
                required = [field for field in table.fields if field.required]
                null_columns = [
                    f.name
                    for f in required
                    if cast_cell(f, cells.get(f.header, "")) is None
                ]
                result = select_columns(file, "file_name") | {
                    "entity": table.entity,
                    "row_no": row_no,
                }
                if len(row) != len(header):
                    yield result | {
                        "reason": "wrong_width",
                        "column_name": None,
                        "csv_line": line,
                    }
                elif null_columns:
                    reason = (
                        "missing_key"
                        if table.key in null_columns
                        else "missing_required"
                    )
                    yield result | {
                        "reason": reason,
                        "column_name": null_columns[0],
                        "csv_line": line,
                    }

    def refresh_export_folder(self):
        keys = [
            ("Conversations", row["conversation_id"])
            for row in self.extract_conversations()
        ]
        for name, files in self._extracts().items():
            if name != "Conversations":
                rows = (row for file in files for _, row in data_rows(file))
                keys += [(name, "".join(row[:1]) or None) for row in rows]
        for (name, key), copies in Counter(keys).items():
            yield {"extract_name": name, "row_id": key, "copies": copies}

    def preload_funnel_by_source(self):
        return self.preload_funnel("lead_date lead_source")

    def preload_funnel(self, group_by: str = "lead_date"):
        def iter_rows(entity: str):
            for file in self._extracts()[entity]:
                for _, row in data_rows(file):
                    yield defaultdict(str, zip(parse_header(file), row, strict=False))

        def get_contact_ids(entity: str, column: str = "", *statuses: str) -> set[str]:
            return {
                r["ContactId"]
                for r in iter_rows(entity)
                if not column or r[column].lower() in statuses
            }

        contacts = [
            (row, as_iso_time(row["DateAddedUtc"])) for row in iter_rows("Contacts")
        ]
        groups = {
            row["ContactId"]: (added_at.date(), row["Source"] or "(unknown)")[
                : len(group_by.split())
            ]
            for row, added_at in contacts
            if row["ContactId"] and added_at and added_at >= ago(days=90)
        }
        conversations = [
            (row["ConversationId"], row["ContactId"])
            for row in iter_rows("Conversations")
        ]
        contact_by_conversation = dict(filter(all, conversations))
        inbound = [
            row
            for row in iter_rows("ConversationMessages")
            if row["Direction"] == "inbound"
        ]
        contacts_by_stage = {
            "leads_created": set(groups),
            "engaged": {
                contact_by_conversation.get(row["ConversationId"], row["ContactId"])
                for row in inbound
            },
            "booked": get_contact_ids("Appointments"),
            "showed": get_contact_ids(
                "Appointments", "AppointmentStatus", *SHOWED_STATUSES
            ),
            "opps_created": get_contact_ids("Opportunities"),
            "opps_won": get_contact_ids("Opportunities", "Status", "won"),
        }
        total_group = (None, "(all sources)")
        for group in {total_group, *groups.values()} if groups else ():
            leads = {key for key in groups if group in (total_group, groups[key])}
            counts = {
                stage: len(leads & ids) for stage, ids in contacts_by_stage.items()
            }
            rate = {"engaged_pct": 100 * counts["engaged"] / len(leads)}
            yield dict(zip(group_by.split(), group, strict=False)) | rate | counts

    def compact_warehouse(self):
        feed = sorted(self._table("message_feed"), key=lambda row: row["feed_no"])
        messages = deduplicate_by_key(
            model.MESSAGES, self._table("crm_messages") + feed
        ).values()
        deals = self.stream_upsert_opportunities()
        since = at("2024-01-27T06:30")

        def is_recent(row: dict) -> bool:
            return row["date_added_utc"] is not None and row["date_added_utc"] >= since

        conversation_ids = ("sEjODgV5Pt9", "qCVyoBGog61")
        for lookup, rows, predicate in [
            ("messages_7d", messages, is_recent),
            ("deals_7d", deals, is_recent),
            (
                "conversation_messages",
                messages,
                lambda row: row["conversation_id"] in conversation_ids,
            ),
            ("contact_deals", deals, lambda row: row["contact_id"] == "fCXYOvERoQ7"),
        ]:
            for row in filter(predicate, rows):
                yield select_columns(
                    row, "contact_id date_added_utc extracted_at_utc"
                ) | {
                    "lookup": lookup,
                    "row_id": row.get("message_id", row.get("opportunity_id")),
                    "row_status": row.get("message_status", row.get("opp_status")),
                    "table_rows": len(rows),
                }

    def match_unlinked_conversations(self):
        contacts = self._table("crm_contacts")
        columns = "contact_id full_name email phone"
        contact_ids = {row["contact_id"] for row in contacts}
        columns = [*columns.split(), "date_added_utc"]
        for conversation in self._table("crm_conversations"):
            for search_field in ("contact_name", "contact_email", "contact_phone"):
                text = (conversation[search_field] or "").strip(WHITESPACE)
                if text and conversation["contact_id"] not in contact_ids:
                    matches = contacts_like(contacts, text)
                    search = select_columns(conversation, "conversation_id") | {
                        "searched_by": search_field
                    }
                    search |= {"search_text": text, "matches": len(matches)}
                    for row_no, row in [*enumerate(matches[:10], 1)] or [
                        (0, dict.fromkeys(columns))
                    ]:
                        yield search | select_columns(row, columns) | {"row_no": row_no}

    def refresh_contacts(self):
        table = model.CONTACTS
        existing = deduplicate_by_key(table, self._table("crm_contacts"))
        rows = {key: row | {"outcome": "kept"} for key, row in existing.items()}
        for record in self._records("contacts"):
            key, extracted_at = record["contact_id"], record["extracted_at_utc"]
            is_newer = key not in rows or extracted_at > rows[key]["extracted_at_utc"]
            if is_newer and has_required_fields(table, record):
                outcome = "replaced" if key in existing else "inserted"
                rows[key] = select_columns(record, table.columns) | {"outcome": outcome}
        return list(rows.values())

    def refresh_contact_search(self):
        existing = deduplicate_by_key(model.CONTACTS, self._table("crm_contacts"))
        contacts = self.refresh_contacts()
        columns = ["contact_id", "full_name", "email", "phone", "date_added_utc"]
        for upserted in (row for row in contacts if row["outcome"] != "kept"):
            current, previous = select_columns(upserted, "email phone"), existing.get(
                upserted["contact_id"], upserted
            )
            former_values = {
                f"former_{name}": previous[name]
                for name in current
                if previous[name] != current[name]
            }
            for search_field, text in (current | former_values).items():
                if any(map(str.isalnum, text or "")):
                    matches = contacts_like(contacts, text.strip(WHITESPACE))
                    search = {
                        "pulled_contact_id": upserted["contact_id"],
                        "searched_by": search_field,
                    }
                    search |= {"search_text": text, "matches": len(matches)}
                    for row_no, row in [*enumerate(matches[:3], 1)] or [
                        (0, dict.fromkeys(columns))
                    ]:
                        yield search | select_columns(row, columns) | {"row_no": row_no}

    def repair_export_shards(self):
        for file in self._table("csv_shards"):
            width = len(parse_header(file))
            for row_no, row in data_rows(file):
                result = {"outcome": "set_aside", "cells_repaired": 0, "csv_line": None}
                if len(row) == width:
                    cells = [
                        (as_text(cell) or "") if find_cell_issues(cell) else cell
                        for cell in row
                    ]
                    repaired_count = sum(bool(find_cell_issues(cell)) for cell in row)
                    line = '""' if cells == [""] else ",".join(map(quoted, cells))
                    outcome = "repaired" if repaired_count else "kept"
                    result = {
                        "outcome": outcome,
                        "cells_repaired": repaired_count,
                        "csv_line": line,
                    }
                yield result | {"file_name": file["file_name"], "row_no": row_no}

    def field_definitions(self) -> dict[str, dict]:
        table = model.CUSTOM_FIELDS
        valid_rows = (
            row
            for row in self.extract_custom_fields()
            if has_required_fields(table, row)
        )
        return deduplicate_by_key(
            table, (select_columns(row, table.columns[:-3]) for row in valid_rows)
        )

    def search_custom_fields(self):
        for row in self.field_definitions().values():
            if (
                row["location_id"] == "VNNWD0nzopK"
                and (row["model"] or "").lower() == "contact"
            ):
                yield row

    def build_custom_field_values(self):
        id_field = Field("id", Kind.ID)
        definitions = self.field_definitions()
        latest_by_contact = {}
        newest_first = sorted(
            self._raw("contacts"), key=lambda raw: EPOCH - raw[2]["extracted_at_utc"]
        )
        for _, record, page in newest_first:
            contact_id = clean_value(id_field, record.get("id"))
            latest_by_contact.setdefault(contact_id, (record.get("customFields"), page))
        latest_by_contact.pop(None, None)
        metadata_columns = ["field_key", "field_name", "data_type"]
        for contact_id, (items, page) in latest_by_contact.items():
            objects = (
                [i for i in items if isinstance(i, dict)]
                if isinstance(items, list)
                else []
            )
            values = {
                clean_value(id_field, item.get("id")): item.get("value")
                for item in objects[::-1]
            }
            for field_id in values.keys() - {None}:
                yield select_columns(
                    definitions.get(field_id, dict.fromkeys(metadata_columns)),
                    metadata_columns,
                ) | {
                    "contact_id": contact_id,
                    "custom_field_id": field_id,
                    "field_value": clean_value(Field("value"), values[field_id]),
                    "is_defined": field_id in definitions,
                    "extracted_at_utc": page["extracted_at_utc"],
                }

    def exported_lines(self):
        for table in (model.CONTACTS, model.CONVERSATIONS, model.MESSAGES):
            for row in self._table(table.name):
                line = csv_line(table, row)
                yield {
                    "entity": table.entity,
                    "row_id": row[table.key],
                    "csv_line": line,
                }
