"""Schemas for the ticket table and related feeds. Columns keep the French names used by the source systems."""

from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = IntegerType()
TIMESTAMP = TimestampNTZType()


class TicketField(NamedTuple):
    """A ticket column definition, with its spreadsheet export header and maximum length in characters."""

    name: str
    type: DataType
    header: str | None
    limit: int | None = None


# The stored ticket columns in table order, with their sheet headers and length limits.
TICKET_FIELDS = (
    TicketField("numero_ticket", TEXT, "N° ticket", 255),
    TicketField("etat", TEXT, "Etat", 100),
    TicketField("date_debut_ticket", TIMESTAMP, "Date début ticket"),
    TicketField("date_creation", TIMESTAMP, "Date création"),
    TicketField("date_retablissement", TIMESTAMP, "Date rétablissement"),
    TicketField("date_cloture", TIMESTAMP, "Date clôture"),
    TicketField("description", TEXT, "Description"),
    TicketField("id", TEXT, "ID", 255),
    TicketField("client", TEXT, "Client", 255),
    TicketField("site_client", TEXT, "Site Client", 255),
    TicketField("categ", TEXT, "Catég", 100),
    TicketField("criticite", TEXT, "Criticité", 50),
    TicketField("week_creation", INTEGER, "Week Creation"),
    TicketField("year_creation", INTEGER, "Year Creation"),
    TicketField("week_cloture", INTEGER, "Week Cloture"),
    TicketField("year_cloture", INTEGER, "Year Cloture"),
    TicketField("service", TEXT, "Service", 255),
    TicketField("detail_service", TEXT, "Détail Service"),
    TicketField("niveau_resolution", TEXT, "Niveau Résolution", 100),
    TicketField(
        "duree_traitement_mn_oceane", INTEGER, "Durée de traitement (mn) OCEANE"
    ),
    TicketField(
        "duree_traitement_mn_global", INTEGER, "Durée de traitement (mn) GLOBAL"
    ),
    TicketField("duree_retablissement_mn", INTEGER, "Durée de rétablissement (mn)"),
    TicketField("duree_gel_mn", INTEGER, "Durée gel (mn)"),
    TicketField("gtr_respectee", INTEGER, "GTR respectée ?"),
    TicketField("cause_retard_gtr", TEXT, "Cause Retard GTR"),
    TicketField("action_resolution", TEXT, "Action de résolution"),
    TicketField("famille_probleme", TEXT, "Famille de problème", 255),
    TicketField("detail_probleme", TEXT, "Détail problème"),
    TicketField("acces_last_mile", TEXT, "Acces Last Mile", 255),
    TicketField("rsp", TEXT, "RSP", 255),
    TicketField(
        "site_client_corresp_local_2", TEXT, "Site client corresp. local 2", 255
    ),
    TicketField("dms", TIMESTAMP, "DMS"),
    TicketField("type_produit", TEXT, "Type produit", 255),
    TicketField("type_ticket", TEXT, "Type ticket", 255),
    TicketField("engagement", TEXT, "Engagement", 255),
    TicketField("source_file", TEXT, None, 255),
    TicketField("ingestion_timestamp", TIMESTAMP, None),
)

TICKET_KEY = "numero_ticket"
TICKET_COLUMNS = tuple(field.name for field in TICKET_FIELDS)
TICKET_SCHEMA = StructType(
    [StructField(field.name, field.type) for field in TICKET_FIELDS]
)
SHEET_HEADERS = {field.header: field.name for field in TICKET_FIELDS if field.header}
TEXT_LIMITS = {field.name: field.limit for field in TICKET_FIELDS if field.limit}
INTEGER_COLUMNS = tuple(field.name for field in TICKET_FIELDS if field.type == INTEGER)
TIMESTAMP_COLUMNS = tuple(
    field.name for field in TICKET_FIELDS if field.type == TIMESTAMP
)

# The SLA is measured on handling time, excluding pauses.
SLA_DURATION = "duree_traitement_mn_oceane"
DURATION_COLUMNS = (
    SLA_DURATION,
    "duree_traitement_mn_global",
    "duree_retablissement_mn",
    "duree_gel_mn",
)

# The ticket message field that holds the path of the archived original.
ARCHIVE_FIELD = "minio_archive_path"

_UPDATE_FIELDS = ", ".join(
    f"{field.name} {'double' if field.name in DURATION_COLUMNS else field.type.simpleString()}"
    for field in TICKET_FIELDS
)

TABLE_SCHEMAS = {
    "tickets": TICKET_SCHEMA,
    "ticket_updates": f"arrival bigint, {_UPDATE_FIELDS}",
    "ticket_messages": "message_offset bigint, sent_at timestamp_ntz, payload string",
    "mails": "mail_id bigint, received_at timestamp_ntz, content binary",
    "workbooks": "file_name string, modified_at timestamp_ntz, content binary",
    "sheet_rows": "source_file string, row_idx int, cells array<string>",
    "edit_queue": (
        "id bigint, utilisateur string, numero_ticket string, old_row string, new_row string, status string"
    ),
    "edit_requests": (
        "request_id bigint, submitted_at timestamp_ntz, utilisateur string, user_role string, "
        "old_row string, new_row string"
    ),
    "edit_decisions": "decision_id bigint, edit_id bigint, verdict string, decided_at timestamp_ntz",
    "report_requests": (
        "selection_id bigint, requested_at timestamp_ntz, screen string, client string, "
        "annees array<int>, periodes array<string>"
    ),
    "site_locations": (
        "client string, site_client string, latitude double, longitude double, "
        "node_latitude double, node_longitude double"
    ),
    "lookup_files": "file_name string, content string",
}
