"""Staging, dimension and fact models for the warehouse.

Surrogate keys are hashes of natural keys. The fact table recomputes them instead of looking them up, so it
is built without a join or a shuffle.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_format,
    dayofmonth,
    desc,
    lower,
    month,
    quarter,
    to_date,
    trim,
    weekday,
    weekofyear,
    year,
)

from ticketlake.functions.keys import surrogate_key
from ticketlake.operators.merge import deduplicate
from ticketlake.operators.series import date_spine
from ticketlake.schema import DURATION_COLUMNS, TICKET_KEY

# Staging defaults for a null client or site, and for a null service.
UNKNOWN_CLIENT = "Inconnu"
UNKNOWN_SERVICE = "Non renseigné"

# Range of the date dimension: start inclusive, end exclusive.
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)

# Maps each date key in the fact table to its source timestamp column.
DATE_KEYS = {
    "dim_date_creation_id": "date_creation",
    "date_debut_ticket_id": "date_debut_ticket",
    "date_cloture_id": "date_cloture",
    "date_retablissement_id": "date_retablissement",
    "date_dms_id": "dms",
}


@dataclass(frozen=True)
class Dimension:
    """A dimension definition. ``hashed`` is the ordered subset of ``columns`` used to compute the surrogate key."""

    name: str
    columns: tuple[str, ...]
    hashed: tuple[str, ...]

    def key(self) -> Column:
        """Return the surrogate key expression shared by the dimension and the fact table."""
        return surrogate_key(self.hashed).alias(f"{self.name}_id")

    def rows(self, staged: DataFrame, unique_key: bool) -> DataFrame:
        """Return the distinct dimension rows. With ``unique_key``, keep only the highest ticket number's row per key."""
        if unique_key:
            deduplicated_df = deduplicate(staged, self.hashed, [desc(TICKET_KEY)])
        else:
            deduplicated_df = staged.select(*self.columns).distinct()
        return deduplicated_df.select(self.key(), *self.columns)


DIM_CLIENT = Dimension(
    "dim_client",
    columns=("client", "site_client", "categ", "rsp", "site_client_corresp_local_2"),
    hashed=("client", "site_client"),
)
DIM_SERVICE = Dimension(
    "dim_service",
    columns=("service", "detail_service", "type_ticket", "engagement", "type_produit"),
    hashed=("service", "type_produit", "engagement"),
)
DIM_PROBLEM = Dimension(
    "dim_probleme",
    columns=("famille_probleme", "detail_probleme", "description", "criticite"),
    hashed=("famille_probleme", "detail_probleme", "criticite"),
)
DIM_RESOLUTION = Dimension(
    "dim_resolution",
    columns=(
        "niveau_resolution",
        "etat",
        "gtr_respectee",
        "cause_retard_gtr",
        "action_resolution",
        "acces_last_mile",
    ),
    hashed=(
        "niveau_resolution",
        "gtr_respectee",
        "cause_retard_gtr",
        "action_resolution",
        "acces_last_mile",
    ),
)


def stg_tickets(tickets: DataFrame) -> DataFrame:
    """Stage tickets: drop null keys, fill null client, site and service, and trim and lowercase severity and state.

    Reports must not read this model because they match severities in their original case.
    """
    fill_values = {
        "client": UNKNOWN_CLIENT,
        "site_client": UNKNOWN_CLIENT,
        "service": UNKNOWN_SERVICE,
    }
    normalized_cols = {name: lower(trim(name)) for name in ("criticite", "etat")}
    valid_df = tickets.where(col(TICKET_KEY).isNotNull()).withColumnRenamed(
        "id", "ticket_id_source"
    )
    return valid_df.fillna(fill_values).withColumns(normalized_cols)


def dim_client(staged: DataFrame) -> DataFrame:
    """Build the client dimension: one row per client and site, with attributes from its highest-numbered ticket."""
    return DIM_CLIENT.rows(staged, unique_key=True)


def dim_service(staged: DataFrame, unique_key: bool = False) -> DataFrame:
    """Build the service dimension. The key excludes the offer and ticket type, so duplicate keys are possible."""
    return DIM_SERVICE.rows(staged, unique_key)


def dim_probleme(staged: DataFrame, unique_key: bool = False) -> DataFrame:
    """Build the problem dimension. The key excludes the description, so duplicate keys are possible."""
    return DIM_PROBLEM.rows(staged, unique_key)


def dim_resolution(staged: DataFrame, unique_key: bool = False) -> DataFrame:
    """Build the resolution dimension. The key excludes the state, so duplicate keys are possible."""
    return DIM_RESOLUTION.rows(staged, unique_key)


def dim_date(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the date dimension: one row per day in ``[start, end)``, with ISO week and weekday numbers."""
    day = col("date_day")
    return date_spine(spark, "day", start, end).select(
        day.alias("dim_date_id"),
        day.alias("date_complete"),
        dayofmonth(day).alias("jour"),
        month(day).alias("mois"),
        year(day).alias("annee"),
        weekofyear(day).alias("semaine"),
        quarter(day).alias("trimestre"),
        date_format(day, "EEEE").alias("jour_semaine"),
        (weekday(day) + 1).alias("num_jour_semaine"),
        (weekday(day) < 5).alias("est_jour_ouvre"),
        date_format(day, "yyyy-MM").alias("annee_mois"),
    )


def fct_tickets(staged: DataFrame) -> DataFrame:
    """Build the fact table: one row per ticket with its dimension keys, date keys and measures."""
    return staged.select(
        surrogate_key([TICKET_KEY]).alias("ticket_id"),
        TICKET_KEY,
        *[
            dimension.key()
            for dimension in (DIM_CLIENT, DIM_SERVICE, DIM_PROBLEM, DIM_RESOLUTION)
        ],
        *[
            to_date(timestamp_col).alias(date_key)
            for date_key, timestamp_col in DATE_KEYS.items()
        ],
        *DURATION_COLUMNS,
        "gtr_respectee",
    )
