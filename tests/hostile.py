"""Generate an adversarial snapshot that guarantees only unique keys and non-null required columns.

All names, numbers, addresses and corrupted text are synthetic test data.
"""

from __future__ import annotations

import json
import random
import re
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

from leadlake import model
from leadlake.model import Field, Kind, Table
from leadlake.sources import manifests, pages, shards
from tests import brute_force
from tests.support import NOW, PULL_TIMES, at, shard, write_rows

LANDED_SCHEMAS = {
    "api_pages": pages.PAGE_SCHEMA,
    "csv_shards": shards.FILE_SCHEMA,
    "manifest_entries": manifests.ENTRY_SCHEMA,
    "message_feed": model.FEED_SCHEMA,
}
ROW_COUNTS = {"contact": 2600, "conversation": 900, "message": 5000, "opportunity": 900}
ROW_COUNTS |= {"appointment": 300, "user": 22, "board": 6, "stage": 12}

TEXTS = [
    *[
        "plain",
        "Plain",
        "",
        " ",
        " padded ",
        "two  spaces",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash",
    ],
    *[
        "line\nbreak",
        "cr\r\nlf",
        "bare\rcr",
        "tab\tbed",
        "nul\0",
        "\x1fsep",
        "no\xa0break",
    ],
    *[
        "\xa0edge",
        "end\u2028",
        "e\u0301",
        "\xe9",
        "\U0001f600 smile",
        "\uff5e",
        "#hash",
        "None",
    ],
    *["(unknown)", "\u01c6", "Ann Velmar", "VELMARS"],
]
CATEGORICAL_VALUES = {
    "direction": [
        "inbound",
        "inbound",
        "outbound",
        "outbound",
        "INBOUND",
        "Outbound",
        "",
        "other",
    ],
    "message_type": ["TYPE_SMS", "TYPE_SMS", "type_sms", "TYPE_EMAIL", "", *"abcdefg"],
    "last_message_type": ["TYPE_SMS", "TYPE_EMAIL", "type_email"],
    "opp_status": [
        "open",
        "OPEN",
        "won",
        "Won",
        "lost",
        "abandoned",
        "",
        "paused",
        "won ",
    ],
    "appointment_status": [
        "new",
        "showed",
        "CONFIRMED",
        "completed",
        "noshow",
        "cancelled",
        "",
    ],
    "board_name": ["Sales", "Sales", "sales", "", "\U0001f600", "\uff5e"],
    "stage_name": [
        "Won't Sell",
        "SMS Reply",
        "Appointment Set",
        "Responded",
        "SOLD",
        "New",
        "",
    ],
    "phone": [
        "",
        "  ",
        "+1",
        "123456789 ",
        "+10000000000",
        "0000000000",
        "+4400000000",
    ],
}
RARE_TAGS = [
    "Hot Lead",
    "hot-lead",
    " VIP ",
    "vip",
    "",
    " ",
    "3+ Beds",
    "\u2605",
    "null",
    "tab\t",
]
RARE_TAGS += [
    "D\xc9J\xc0",
    "de\u0301ja\u0300",
    "list b",
    "list\xa0b",
    "\U0001d41a",
    "\uff41",
]
AGES = [
    timedelta(days=days)
    for days in (-3, 0, 1, 2, 7, 8, 29, 30, 31, 60, 90, 91, 180, 181, 400)
]
TIME_OFFSETS = [
    timedelta(seconds=s)
    for s in (0, 0, 0.001, -0.001, 0.9, 60.1, 300, 3600, -23400, 62999)
]

JSON_TIMES = json.loads("""[
    "2024-02-01T05:00:00.123456Z", "2024-02-02 07:00", "2024-01-31", "2024-01-31T23:30-05:00",
    "2023-12-01T10:00:00+0530", "2023-11-03T06:00:00Z", " 2024-02-02T06:00:00,5 ", "2024-01-31T07",
    1706767200, 1706853600999, " 1706680800 ", 1706767200.9, -1, -1000000000001, "20240131"
    ]""")
JSON_VALUES = [*TEXTS, *JSON_TIMES, "x" * 7 + " y" * 150] + json.loads(r"""[
    null, true, false, 0, 1, 2, -3.9, 0.0, 2.0, 0.75, 2147483648, 100000000000000000000,
    12500000.5, 0.0005, 1e22, 999999999999,
    "true", "FALSE", " Yes ", "2", "2.0", " 3 ", "2e0", "1d", "1,500", "+7", ".5", "1e400", "NaN",
    "now", "12:30:00", "2024-1-5", "2023-02-30", "1706767200.9", "0000-01-01",
    "[1]", "[oops", "{\"a\": 1}", "{", "[]", "\u16802", "a\": 1.5, \"",
    " +1 (100) 555-0123", "tel:+1100", "A@Example.TEST",
    [], [null], [5], ["a", null, " ", "", "b"], [1, true, "true", "[2]"], [["a", ["b"]], [], "c"],
    [{"id": "u1"}, "u2"], [null, "u1"], [0.0005, 16881811590.0], ["\\", "[", 1.5],
    {}, {"id": "contact3"}, {"z": 1, "a": null, "\u00e9": "x  y\n"}, {"c": "\u001f\u000b"},
    {"role": "admin", "type": null}, {"role": true, "type": ["a", "b"]},
    {"price": 12500000.5, "note": "1.5E7"}, {"1": "\ud83d\ude00 \\u001F", "true": "\u1680x"}
    ]""")

# Payloads with invalid JSON or an unexpected structure. The @ is a placeholder for the entity.
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "<html>",
    '{"error": 429}',
    '{"@": null}',
    '{"@": {}}',
    '{"@": []}',
    '{"@": [1, null]}',
    '{"@": "[{}]"}',
    '{"@": {"@": [{}]}}',
    '[{"@": [{}]}]',
    "{'@': [{}]}",
    '{"@": [{"id": NaN}]}',
    '{"@": [{"id": "a"}]',
    '{"@": [{"id": "a"}]}}',
    '{"@": [{"id": "a"}]} x',
    '{"@": [{"id": "a"}]}, "more": 1',
    '{"@": ["{}", "{oops", {"id": "a", "id": "b", "tags": ["x"], "dnd": "true"}]}',
]


class SnapshotGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.choice = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def some_id(self, name: str) -> str:
        """Return a random ID for the named entity. A third are one hot key; some match no row."""
        entity = next(
            (entity for entity in ROW_COUNTS if entity in name.lower()), "other"
        )
        if self.chance(0.33):
            return f"{entity}1"
        base_id = (
            f"{entity}{self.random.randrange(int(ROW_COUNTS.get(entity, 3) * 1.2))}"
        )
        return self.choice([base_id] * 20 + ["", base_id.upper(), f" {base_id}"])

    def value(self, field: Field):
        if not field.required and self.chance(0.12):
            return None
        if field.name == "tag_list":
            common = [
                tag
                for tag in ("bulk", "List A", "texted", "owner")
                if self.chance(0.75)
            ]
            return "|".join(
                common + self.random.choices(RARE_TAGS, k=self.random.randrange(4))
            )
        match field.kind:
            case Kind.ID:
                return self.some_id(field.name)
            case Kind.EMAIL if self.chance(0.8):
                return f"p{self.random.randrange(2500)}@example.test"
            case Kind.PHONE if self.chance(0.8):
                return f"+1100555{self.random.randrange(2500):04d}"
            case Kind.FLAG:
                return self.chance(0.5)
            case Kind.INTEGER:
                return self.choice([0, 1, 2, -1, 2**31 - 1])
            case Kind.MONEY:
                return Decimal(
                    self.choice(["0.00", "0.01", "-5.50", "1200.00", "99999999999.99"])
                )
            case Kind.TIME:
                return NOW - self.choice(AGES) + self.choice(TIME_OFFSETS)
            case Kind.DATE:
                return self.choice([date(1958, 2, 12), date(2000, 2, 29)])
        return self.choice(
            CATEGORICAL_VALUES.get(field.name, [*TEXTS, "\U0001f600" * 1200])
        )[: field.cap]

    def row(self, table: Table, row_number: int) -> dict:
        row = {field.name: self.value(field) for field in table.fields}
        return row | {table.key: f"{table.key.removesuffix('_id')}{row_number}"}

    def warehouse_rows(self, table: Table) -> list[dict]:
        rows = [
            self.row(table, i) for i in range(ROW_COUNTS[table.key.removesuffix("_id")])
        ]
        if table is model.CONTACTS:
            rows += [
                self.row(table, -n) | {"tag_list": "silent"} for n in range(1, 1001)
            ]
        return rows

    def record(self, entity: str) -> dict:
        table, mapping = brute_force.MAPPINGS[entity]
        field_names = set(re.findall(r"[:/](\w+)", mapping)) - set(
            brute_force.derived({})
        )
        field_names |= {
            "contact",
            "users",
            "roles",
            "role",
            "deleted",
            "attachments",
            "dnd",
            "customFields",
        }
        record = {}
        for name in sorted(name for name in field_names if "_" not in name):
            if self.chance(0.3):
                record[name] = self.choice(JSON_VALUES)
            elif name == "id" or name.endswith("Id"):
                record[name] = self.some_id(table.key if name == "id" else name)
            elif re.search("^date|At$|Time$|Date$", name) and self.chance(0.8):
                record[name] = self.choice(JSON_TIMES)
            elif name in ("direction", "status"):
                record[name] = self.choice(["inbound", "won", "showed"])
        if entity == "pipelines":
            stages = [self.record("stages") for _ in range(self.random.randrange(4))]
            record["stages"] = stages if self.chance(0.8) else self.choice(JSON_VALUES)
        return record

    def pages(self) -> list[dict]:
        raw_pages = []
        for entity in sorted(set(brute_force.MAPPINGS) - {"stages"}):
            payloads = [
                template and template.replace("@", entity)
                for template in MALFORMED_PAYLOADS
            ]
            for _ in range(30):
                items = [
                    self.record(entity) if self.chance(0.95) else 7 for _ in range(25)
                ]
                body = (
                    {"messages": items}
                    if entity == "messages" and self.chance(0.5)
                    else items
                )
                json_options = {
                    "ensure_ascii": self.chance(0.5),
                    "indent": self.choice([None, 1]),
                }
                payloads.append(
                    json.dumps({"meta": {"total": 1}, entity: body}, **json_options)
                )
            raw_pages += [
                {
                    "entity": entity,
                    "extracted_at_utc": self.choice(PULL_TIMES),
                    "location_id": self.choice(["L1", " L 2", ""]),
                    "conversation_id": self.value(Field("conversation_id", Kind.ID)),
                    "contact_id": self.value(Field("contact_id", Kind.ID)),
                    "payload": payload,
                }
                for payload in payloads
            ]
        self.random.shuffle(raw_pages)
        return [page | {"page_id": 7 * i - 50} for i, page in enumerate(raw_pages)]

    def csv_file(self, table: Table, well_formed: bool) -> bytes:
        """Generate a CSV shard. Well-formed shards pass the audit but can have unloadable rows."""
        fields = list(table.fields)
        if self.chance(0.3):
            fields[1], fields[3] = fields[3], fields[1]
        edge_cases = [
            "",
            "2.0",
            "true",
            '"1,200"',
            "1.005",
            "next week",
            "2024-01-05T10:30Z",
            "-7",
        ]
        edge_cases += (
            [] if well_formed else ['5" nail', '"a"b""c', "x,y", "a\rb", '""', " 5"]
        )
        lines = [",".join(field.header for field in fields)]
        for _ in range(self.choice([0, 40, 40, 40])):
            row = self.row(table, 0) | {table.key: self.some_id(table.key).strip()}
            if well_formed:
                row = {
                    k: brute_force.as_text(v) if type(v) is str else v
                    for k, v in row.items()
                }
            cells = [
                brute_force.csv_line(table.only(field.name), row) for field in fields
            ]
            cells = [
                self.choice(edge_cases) if self.chance(0.04) else cell for cell in cells
            ]
            lines.append(
                ",".join(
                    cells
                    if well_formed or self.chance(0.9)
                    else cells[: self.choice([0, 3])]
                )
            )
        newline = self.choice(["\r\n", "\r\n", "\n"])
        content = (
            self.choice(["\ufeff", "\ufeff", ""]) + newline.join(lines) + newline
        ).encode()
        if not well_formed and self.chance(0.5):
            content = content[: -self.random.randrange(1, 200)].replace(
                b"plain", b"pl\xe9in"
            )
        return content

    def shards(self) -> list[dict]:
        extracts = [(table.entity, table, False, 0) for table in model.CORE_TABLES[:-1]]
        for table in (model.CONVERSATIONS, model.OPPORTUNITIES):
            for hour in (9, 12, 15, 18):
                extracts.append(
                    (
                        f"{table.entity}_inc_20240131T{hour:02d}0000Z",
                        table,
                        hour != 12,
                        hour,
                    )
                )
        files = [
            shard(
                f"{name}_part_{part}.csv",
                self.csv_file(table, well_formed),
                NOW.replace(hour=hour % 18),
            )
            for name, table, well_formed, hour in extracts
            for part in ("002", "10", "9")
        ]
        malformed = [
            b"",
            b"\xef\xbb\xbf",
            b"\n\n",
            b'Id\r\n"never closed\r\n',
            b"Id\r",
            b"\xf0\x9f\x98",
        ]
        return files + [
            shard(f"Users_part_x_part_{n}.csv", b) for n, b in enumerate(malformed)
        ]

    def manifest_entries(self, files: list[dict]) -> list[dict]:
        entries = []
        for file in [*files[:12], *files[21:27], shard("Contacts_part_77.csv", "gone")]:
            stats = brute_force.compute_file_stats(file)
            entry = {
                "file_name": file["file_name"],
                "extract_name": brute_force.parse_extract_name(file["file_name"]),
                "extracted_at_utc": file["modified_at_utc"] - self.choice(TIME_OFFSETS),
                "created_at_utc": at("2024-02-09"),
                "schema_fingerprint": stats["schema_fingerprint"],
                "shard_size": 40,
                "listed_rows": stats["row_count"],
                "listed_bytes": stats["byte_count"],
                "listed_sha256": stats["sha256"],
            }
            mismatches = [
                {"schema_fingerprint": "0"},
                {"listed_rows": -1},
                {"listed_bytes": -1},
            ]
            entries.append(
                entry | self.choice([{}, {}, {"listed_sha256": "0"}, *mismatches])
            )
        return entries

    def feed(self) -> list[dict]:
        ids = [
            self.choice([5001, self.random.randrange(4500, 5500)]) for _ in range(1500)
        ]
        rows = [
            self.row(model.MESSAGES, n) | {"feed_no": 3 * i} for i, n in enumerate(ids)
        ]
        rows += self.random.choices(rows, k=100)
        self.random.shuffle(rows)
        return rows


def write_adversarial_snapshot(folder: Path, seed: int = 1) -> None:
    generator = SnapshotGenerator(seed)
    files = generator.shards()
    tables = {
        table.name: generator.warehouse_rows(table) for table in model.CORE_TABLES
    }
    tables |= {"api_pages": generator.pages(), "message_feed": generator.feed()}
    tables |= {
        "csv_shards": files,
        "manifest_entries": generator.manifest_entries(files),
    }
    write_snapshot(folder, tables)


def write_snapshot(folder: Path, tables: dict[str, list[dict]]) -> None:
    """Write every snapshot table as Parquet. Omitted tables are written empty."""
    schemas = {table.name: table.schema for table in model.CORE_TABLES} | LANDED_SCHEMAS
    for name, schema in schemas.items():
        write_rows(folder / f"{name}.parquet", schema, tables.get(name, []))
