"""Fuzz a sample dataset with skewed keys and dirty values. All edge-case values here are synthetic."""

import json
import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from ticketlake.schema import TABLE_SCHEMAS

# Key and ordering columns, which are excluded from fuzzing.
ID_COLUMNS = {
    "tickets": {"numero_ticket"},
    "ticket_messages": {"message_offset", "sent_at"},
    "ticket_updates": {"arrival"},
    "sheet_rows": {"source_file", "row_idx"},
    "edit_queue": {"id"},
    "edit_requests": {"request_id"},
    "report_requests": {"selection_id", "screen"},
    "site_locations": set(),
    "pages": {"page_id"},
}

EDGE_CASE_TEXTS = [
    "",
    " ",
    "\t",
    "-",
    "a-b",
    "Inconnu",
    "😀",
    "～",
    "0",
    "a/b?utm_source=&x",
    "'\"\\%_",
    "é" * 300,
]
EDGE_CASE_VALUES = {
    pa.string(): EDGE_CASE_TEXTS,
    pa.int32(): [0, -1, 240, 241, 1440, 2**31 - 1, -(2**31)],
    pa.float64(): [
        0.0,
        0.15,
        240.5,
        241.5,
        -90.0,
        3e9,
        float("nan"),
        float("inf"),
        -float("inf"),
    ],
    pa.timestamp("us"): [
        datetime(1499, 12, 31, 23, 59, 59, 999_999),
        datetime(1970, 1, 1),
        datetime(2024, 3, 31, 2, 30),
        datetime(2024, 10, 27, 2, 30),
        datetime(2030, 12, 31),
    ],
}
EDGE_CASE_JSON = [
    "",
    "{}",
    "[]",
    "7",
    '"text"',
    '{"numero_ticket": {"nested": 1}}',
    "{} trailing",
]


def write_fuzzed_copy(source_dir, target_dir, seed=0):
    """Copy each table as shuffled part files, skewing a third of the rows to hot keys and injecting edge cases."""
    rng = random.Random(seed)
    for name in [*TABLE_SCHEMAS, "pages"]:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        if name in ID_COLUMNS:
            _fuzz_rows(
                rows,
                [field for field in table.schema if field.name not in ID_COLUMNS[name]],
                rng,
            )
        rng.shuffle(rows)
        (target_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], table.schema),
                target_dir / f"{name}.parquet/{part}.parquet",
            )


def _fuzz_rows(rows, fields, rng):
    skewed_columns = {
        "numero_ticket",
        "client",
        "site_client",
        "id",
        "payload",
        "old_row",
    }
    hot_values = {
        field.name: rows[1][field.name]
        for field in fields
        if field.name in skewed_columns
    }
    for row in rows:
        if rng.random() < 1 / 3:
            row.update(hot_values)
        for field in fields:
            if field.name in ("payload", "old_row", "new_row"):
                row[field.name] = _fuzz_json(row[field.name], rng)
            elif rng.random() < (0.3 if pa.types.is_list(field.type) else 0.05):
                row[field.name] = _fuzz_value(row[field.name], field.type, rng)


def _fuzz_value(value, data_type, rng):
    if pa.types.is_list(data_type):
        choices = [None, *EDGE_CASE_VALUES[data_type.value_type], *(value or [])]
        return [
            rng.choice(choices) if rng.random() < 0.3 else item for item in value or []
        ]
    return rng.choice([None, *EDGE_CASE_VALUES[data_type]])


def _fuzz_json(text, rng):
    if rng.random() < 0.03:
        return rng.choice(EDGE_CASE_JSON)
    if rng.random() < 0.6 or not (text or "").endswith("}"):
        return text
    fields = list(json.loads(text).items())
    rng.shuffle(fields)
    fields[0] = fields[0][0], rng.choice(
        [None, True, 12345678.0, -7, 2**31, "2024-02-30", *EDGE_CASE_TEXTS]
    )
    return json.dumps(dict(fields[:-1]), indent=rng.choice([None, 1]))
