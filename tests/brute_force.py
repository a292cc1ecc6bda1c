"""Slow, pure-Python reference implementations of the file-based jobs, which cannot be expressed in SQL.

They share no logic with the library: workbooks are parsed with regular expressions and processed row by row.
"""

import email
import email.policy
import html
import io
import re
import unicodedata
import zipfile
from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from ticketlake.schema import (
    DURATION_COLUMNS,
    INTEGER,
    SHEET_HEADERS,
    TICKET_FIELDS,
    TIMESTAMP,
)


def load(data_dir, table_name):
    """Load a sample table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_first_sheet(content):
    """Parse a sample workbook's first sheet into {row: {column: value}}, or return None if it is not a workbook."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml):
        return html.unescape("".join(re.findall(r"<t(?: [^>]*)?>(.*?)</t>", xml, re.S)))

    rel_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        rf'Id="{rel_id}"[^>]*Target="([^"]+)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    strings = [
        extract_text(item)
        for item in re.findall(
            r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
        )
    ]
    format_ids = re.findall(
        r'numFmtId="(\d+)"', parts["xl/styles.xml"].split("<cellXfs")[1]
    )
    rows = {}
    for column_letters, row_number, attrs, body in re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>]*)>(.*?)</c>', parts[f"xl/{sheet_path}"], re.S
    ):
        raw_value = re.sub("<[^>]*>", "", body)
        style = re.search(r's="(\d+)"', attrs)
        if 't="s"' in attrs:
            value = strings[int(raw_value)]
        elif "inlineStr" in attrs:
            value = extract_text(body)
        elif 't="b"' in attrs:
            value = raw_value == "1"
        elif style and format_ids[int(style[1])] not in ("0", "2"):
            value = datetime(1899, 12, 30) + timedelta(
                days=float(raw_value), milliseconds=500
            )
            value = value.replace(microsecond=0)
        else:
            value = (
                int(float(raw_value))
                if float(raw_value).is_integer()
                else float(raw_value)
            )
        if value != "":
            column = sum(
                (ord(letter) - 64) * 26**power
                for power, letter in enumerate(reversed(column_letters))
            )
            rows.setdefault(int(row_number) - 1, {})[column - 1] = value
    return rows


def cell_to_text(value):
    """Format a cell value as a string, matching the library's output."""
    if isinstance(value, datetime):
        return value.isoformat()
    return (
        str(value).lower()
        if isinstance(value, bool)
        else None if value is None else str(value)
    )


def load_attachments(
    data_dir, filename_filter=lambda name: name.lower().endswith((".xlsx", ".xls"))
):
    """Yield the email attachments that match the filename filter, in mailbox order."""
    for mail in sorted(load(data_dir, "mails"), key=lambda mail: mail["mail_id"]):
        parts = email.message_from_bytes(
            mail["content"], policy=email.policy.default
        ).walk()
        attachments = [
            part
            for part in parts
            if part.is_attachment() and filename_filter(part.get_filename(""))
        ]
        for attachment_no, part in enumerate(attachments, 1):
            yield mail | {
                "attachment_no": attachment_no,
                "source_file": part.get_filename(),
                "archive_key": f"{mail['received_at']:%Y%m%d_%H%M%S}_{part.get_filename()}",
                "content": part.get_payload(decode=True),
            }


def extract_mail_messages(data_dir):
    """Yield the ticket messages extracted from the mailbox, in order, with payloads as dicts."""
    for file in load_attachments(data_dir):
        rows = read_first_sheet(file["content"]) or {}
        header_indices = [
            index
            for index, row in rows.items()
            if re.search("ticket|etat", str(list(row.values())).lower())
        ]
        if not header_indices:
            continue
        headers, name_counts = {}, Counter()
        for column, cell in sorted(rows[min(header_indices)].items()):
            if name := cell_to_text(cell).strip():
                headers[column] = (
                    f"{name}_{name_counts[name]}" if name_counts[name] else name
                )
                name_counts[name] += 1
        key_column = next(
            (column for column, name in headers.items() if "ticket" in name.lower()),
            None,
        )
        for index, row in sorted(rows.items()):
            if index > min(header_indices) and row.get(key_column, 0) != 0:
                cells = {name: row.get(column) for column, name in headers.items()}
                payload = {
                    name: cell_to_text(cell) if isinstance(cell, datetime) else cell
                    for name, cell in cells.items()
                }
                payload["source_file"], payload["minio_archive_path"] = (
                    file["source_file"],
                    file["archive_key"],
                )
                payload["ingestion_timestamp"] = file["received_at"].isoformat()
                yield {
                    name: file[name]
                    for name in (
                        "mail_id",
                        "attachment_no",
                        "source_file",
                        "archive_key",
                    )
                } | {
                    "row_idx": index,
                    "ticket_ref": cell_to_text(row[key_column]),
                    "n_filled": sum(cell is not None for cell in cells.values()),
                    "payload": payload,
                }


def expected_tickets_from_mail(data_dir, run_time):
    """Return the expected ticket table after upserting the mailbox's messages in order."""

    def normalize_header(header):
        ascii_header = (
            unicodedata.normalize("NFKD", header.replace("°", "o"))
            .encode("ascii", "ignore")
            .decode()
            .lower()
        )
        name = "_".join(
            word
            for word in re.findall("[a-z0-9]+", ascii_header)
            if word not in ("de", "du", "d")
        )
        return (
            "numero_ticket"
            if name in ("id_ticket", "no_ticket", "num_ticket")
            else name
        )

    versions = [
        {
            normalize_header(header): cell_to_text(value)
            for header, value in message["payload"].items()
        }
        for message in extract_mail_messages(data_dir)
    ]
    closed = [
        row
        for row in versions
        if (row.get("etat") or "").strip(" ") in ("Clos", "Clos pour tableaux de bord")
    ]
    return _upsert_versions(data_dir, closed, run_time)


def expected_tickets_from_folder(data_dir, run_time):
    """Return the expected ticket table after upserting the drop folder's workbooks in order."""
    files = sorted(
        load(data_dir, "workbooks"),
        key=lambda file: (file["modified_at"], file["file_name"]),
    )
    return _upsert_workbooks(
        data_dir,
        [file for file in files if file["file_name"].endswith(".xlsx")],
        run_time,
    )


def expected_tickets_from_mailed_workbooks(data_dir, run_time):
    """Return the expected ticket table when the drop folder is imported after each email."""
    files = list(load_attachments(data_dir, lambda name: name.endswith(".xlsx")))
    latest_by_key = {(file["mail_id"], file["source_file"]): file for file in files}
    deduplicated_files = [
        file
        for file in files
        if latest_by_key[file["mail_id"], file["source_file"]] is file
    ]
    return _upsert_workbooks(data_dir, deduplicated_files, run_time)


def _upsert_workbooks(data_dir, files, run_time):
    versions = []
    for file in files:
        rows = read_first_sheet(file["content"]) or {}
        header = sorted(rows.get(3, {}).items(), reverse=True)
        columns = {
            SHEET_HEADERS[cell]: column
            for column, cell in header
            if cell in SHEET_HEADERS
        }
        for index, row in sorted(rows.items()):
            record = {
                name: cell_to_text(
                    row.get(column, 0 if name == "gtr_respectee" else None)
                )
                for name, column in columns.items()
            }
            if index > 3 and (record.get("etat", "Clos") or "").strip() == "Clos":
                versions.append(record)
    return _upsert_versions(data_dir, versions, run_time)


def _upsert_versions(data_dir, versions, run_time):
    existing_table = pq.read_table(f"{data_dir}/tickets.parquet")
    tickets_by_id = {row["numero_ticket"]: row for row in existing_table.to_pylist()}
    for record in versions:
        within_limits = all(
            len(record.get(field.name) or "") <= field.limit
            for field in TICKET_FIELDS
            if field.limit
        )
        if within_limits and record.get("numero_ticket") is not None:
            parsed_record = {
                field.name: _parse_field(field, record.get(field.name))
                for field in TICKET_FIELDS
            }
            tickets_by_id[record["numero_ticket"]] = parsed_record | {
                "ingestion_timestamp": run_time
            }
    return pa.Table.from_pylist(list(tickets_by_id.values()), existing_table.schema)


def _parse_field(field, text):
    try:
        if field.type == TIMESTAMP:
            return datetime.fromisoformat(text) if "-" in text else None
        if field.type == INTEGER:
            flag_values = {"Oui": 1, "Non": 0} if field.name == "gtr_respectee" else {}
            number = (round if field.name in DURATION_COLUMNS else int)(
                float(flag_values.get(text, text))
            )
            return number if -(2**31) <= number < 2**31 else None
    except (TypeError, ValueError, OverflowError):
        return None
    return text
