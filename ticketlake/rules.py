"""Business configuration: ticket classification rules and job scope filters."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path
from typing import Self


@dataclass(frozen=True)
class Rules:
    """Business rules for closed states, fault responsibility and time-to-restore SLA breaches."""

    closed_states: tuple[str, ...] = ("Clos", "Clos pour tableaux de bord")
    severities: tuple[str, ...] = ("Mineur", "Majeur", "Bloquant")
    sla_severity: str = "Bloquant"
    sla_minutes: int = 240
    provider_label: str = "Opérateur"
    client_label: str = "Client"
    other_label: str = "Autres"
    # Root-cause families attributed to the client, and those attributed to neither party.
    client_families: tuple[str, ...] = (
        "CLIENTS",
        "Aucune anomalie côté Opérateur : Configuration client",
        "Aucune anomalie côté Opérateur : Environnement client",
    )
    other_families: tuple[str, ...] = (
        "Assistance",
        "AUTRE",
        "Aucune anomalie côté Opérateur : Assistance",
        "Aucune anomalie côté Opérateur : Autres",
        "Hors Responsabilité Groupe Opérateur",
    )

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load rules from a JSON file, using the defaults for omitted fields."""
        overrides = json.loads(Path(path).read_text(encoding="utf-8"))
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in overrides.items()
            }
        )

    @property
    def responsibilities(self) -> tuple[str, str, str]:
        """The responsible parties in chart stacking order."""
        return self.provider_label, self.client_label, self.other_label


DEFAULT_RULES = Rules()


@dataclass(frozen=True)
class Scope:
    """A ticket filter on stored closing year, exact client name and period of the closing date.

    Periods are the quarters ``T1`` to ``T4`` and the half-years ``S1`` and ``S2``. An empty list disables
    that filter, but reports require at least one year.
    """

    years: Sequence[int] = ()
    clients: Sequence[str] = ()
    periods: Sequence[str] = ()

    @property
    def sorted_years(self) -> list[int]:
        """The distinct years in ascending order."""
        return sorted(set(self.years))


# Reporting years and load timestamp for the named queries, fixed to keep results reproducible.
STANDARD_SCOPE = Scope(years=(2023, 2024))
STANDARD_RUN_TIME = datetime(2025, 10, 1)
