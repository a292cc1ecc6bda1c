"""Ticket business rules as column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, trim, when

from ticketlake.functions.columns import ColumnOrName, as_column, first_match
from ticketlake.rules import DEFAULT_RULES, Rules
from ticketlake.schema import SLA_DURATION


def is_closed(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the state, with spaces trimmed, exactly matches a closed state. Never returns null."""
    state = col("etat")
    return state.isNotNull() & trim(state).isin(*rules.closed_states)


def is_incident() -> Column:
    """Check whether the ticket type is "incident", ignoring case and surrounding whitespace."""
    return col("type_ticket").rlike(
        r"(?i)\A\p{IsWhite_Space}*incident\p{IsWhite_Space}*\z"
    )


def responsibility(
    family: ColumnOrName = "famille_probleme", rules: Rules = DEFAULT_RULES
) -> Column:
    """Return the party responsible for a root-cause family. Unlisted and null families default to the provider."""
    family = as_column(family)
    cases = {
        rules.client_label: family.isin(*rules.client_families),
        rules.other_label: family.isin(*rules.other_families),
    }
    return first_match(cases, default=rules.provider_label)


def is_breach(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a blocking fault attributed to the provider exceeded the SLA duration.

    Never returns null, and uses only predicates that can be pushed down to a Parquet or database scan.
    """
    severity = col("criticite")
    minutes = col(SLA_DURATION)
    family = col("famille_probleme")
    exceeds_sla = minutes.isNotNull() & (minutes > rules.sla_minutes)
    is_provider_fault = family.isNull() | ~family.isin(
        *rules.client_families, *rules.other_families
    )
    return severity.eqNullSafe(rules.sla_severity) & exceeds_sla & is_provider_fault


def sla_status(rules: Rules = DEFAULT_RULES) -> Column:
    """Return ``NOK`` for an SLA breach, otherwise ``OK``."""
    return when(is_breach(rules), "NOK").otherwise("OK")
