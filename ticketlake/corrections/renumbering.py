"""Resolve former ticket numbers to current ones after a correction renumbers a ticket.

An edit references the ticket number its author saw, which another edit may change while it is still queued.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from ticketlake.operators.execution import cached
from ticketlake.operators.joins import join_summary, semi_join
from ticketlake.schema import TICKET_KEY
from ticketlake.sources.stored import WRITES_PER_FOLD, StoredTable

_SCHEMA = f"{TICKET_KEY} string, current_number string"


class TicketNumberMapping:
    """A ticket table's ``former_numbers`` lookup table, which maps each former number to its ``current_number``."""

    def __init__(self, tickets: StoredTable):
        self.tickets = tickets
        path = f"{tickets.path}/former_numbers"
        self.table = StoredTable(
            tickets.spark, path, [TICKET_KEY], _SCHEMA, compact_after=WRITES_PER_FOLD
        )

    def followed(self, edits: DataFrame) -> DataFrame:
        """Remap edits to their tickets' current numbers. A reused number refers to the ticket that now has it."""
        if not self.table.exists():
            return edits
        mappings = self.table.read()
        applicable_mappings = mappings.join(
            self._in_use(mappings), TICKET_KEY, "left_anti"
        )
        joined_df = join_summary(edits, applicable_mappings, [TICKET_KEY])
        return joined_df.withColumn(
            TICKET_KEY, coalesce("current_number", TICKET_KEY)
        ).drop("current_number")

    def record(self, edits: DataFrame, label: str) -> None:
        """Record the renumberings in the edits' patches. Call this after writing the patches to the ticket table.

        A new number was previously unused, so it exists in the table only if its renumbering was applied.
        """
        requested = (
            edits.select(TICKET_KEY, col("patch")[TICKET_KEY])
            .toDF("given_up", TICKET_KEY)
            .dropna()
        )
        applied = requested.join(self._in_use(requested), TICKET_KEY).select(
            "given_up", col(TICKET_KEY).alias("taken")
        )
        with cached(applied):
            if applied.count():
                existing_mappings = self.table.read().join(
                    applied, col(TICKET_KEY) == col("given_up"), "left_anti"
                )
                transitive_mappings = existing_mappings.join(
                    applied, col("current_number") == col("given_up")
                ).select(TICKET_KEY, "taken")
                self.table.upsert(
                    applied.union(transitive_mappings).toDF(
                        TICKET_KEY, "current_number"
                    ),
                    label,
                )

    def _in_use(self, ticket_numbers: DataFrame) -> DataFrame:
        return semi_join(self.tickets.read(), ticket_numbers, [TICKET_KEY]).select(
            TICKET_KEY
        )
