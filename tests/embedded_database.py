"""Embedded ticket database for testing the database jobs without a server.

It uses Derby, which ships with Spark. Only the Spark process can open it, so it only works in local mode.
"""

from ticketlake.schema import INTEGER, TIMESTAMP, TicketField


def _column_type(field: TicketField) -> str:
    """Return the Derby column type for a field.

    Derby measures length in UTF-16 code units, so the widest VARCHAR is used and the jobs enforce length limits.
    """
    text_type = "VARCHAR(32672)" if field.limit else "CLOB"
    return {INTEGER: "INTEGER", TIMESTAMP: "TIMESTAMP"}.get(field.type, text_type)
