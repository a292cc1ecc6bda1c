"""Tests for the analyses on handcrafted tickets, and for approximate aggregates against exact values."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from tests.brute_force import load
from tests.support import collect_sorted_rows, make_input_df, make_tickets_df
from ticketlake.insights import availability, estimates, queries, recurrence, themes
from ticketlake.schema import SLA_DURATION
from ticketlake.sources.tables import read_table

START = datetime(2024, 1, 1)


def test_repeat_incidents_thirty_day_gap_is_inclusive(spark):
    timestamps = [START + timedelta(days=days) for days in (0, 0, 30, 60.001, 200, 201)]
    common_fields = {
        "client": "a",
        "site_client": "s",
        "famille_probleme": "f",
        "type_ticket": "Incident",
    }
    tickets_df = make_tickets_df(
        spark,
        *[{"date_creation": timestamp} for timestamp in [*timestamps, None]],
        **common_fields,
    )
    assert collect_sorted_rows(recurrence.repeat_incidents(tickets_df)) == [
        ("a", "s", "f", 6, 3, 3, timestamps[-1])
    ]


def test_long_chain_of_alternating_relations_forms_one_group(spark, many_partitions):
    chain = [
        {
            "site_client": f"s{n // 2}",
            "famille_probleme": f"f{(n + 1) // 2}",
            "date_creation": START + timedelta(hours=n),
        }
        for n in range(200)
    ]
    unlinked = [{"site_client": "", "date_creation": START}] * 2 + [
        {"site_client": "s0"},
        {**chain[0], "client": "b"},
    ]
    groups_df = recurrence.related_ticket_groups(
        make_tickets_df(spark, *chain, *unlinked, client="a")
    )
    expected = {("T1", 200): 200} | {(f"T{number}", 1): 1 for number in range(201, 205)}
    assert (
        Counter(collect_sorted_rows(groups_df, "group_ticket", "group_size"))
        == expected
    )


def test_client_name_groups_ignore_blank_line_ids_and_unknown_clients(spark):
    client_lines = [
        ("a", "1"),
        ("b", "1"),
        ("b", "2"),
        ("c", "2"),
        ("c", ""),
        ("d", ""),
        ("d", "3"),
        ("Inconnu", "3"),
    ]
    tickets_df = make_tickets_df(
        spark,
        *[
            {"client": client, "id": line_id}
            for client, line_id in [*client_lines, ("Inconnu", "1")]
        ],
    )
    expected = [
        ("a", 1, "b", 3, 5),
        ("b", 2, "b", 3, 5),
        ("c", 2, "b", 3, 5),
        ("d", 2, "d", 1, 2),
    ]
    assert collect_sorted_rows(recurrence.client_name_groups(tickets_df)) == expected


def test_reopened_tickets(spark):
    versions = [
        ("T1", None),
        ("T1", "Ouvert"),
        ("T2", "Ouvert"),
        ("T2", "Clos"),
        ("N", "Clos"),
        ("N", "Gelé"),
        ("O", "Ouvert"),
    ]
    rows = [
        {"arrival": n, "numero_ticket": key, "etat": state, "client": "fed"}
        for n, (key, state) in enumerate(versions)
    ]
    tickets_df = make_tickets_df(spark, {}, {}, etat="Clos", client="stored")
    result_df = recurrence.reopened_tickets(
        tickets_df, make_input_df(spark, "ticket_updates", *rows)
    )
    assert collect_sorted_rows(result_df) == [
        ("N", "fed", None, "Gelé", 5, 1),
        ("T1", "stored", None, "Ouvert", 1, 2),
    ]


def test_downtime_splits_at_month_boundaries_and_merges_overlaps(spark):
    periods = [
        (datetime(2024, 1, 31, 23, 59, 30), datetime(2024, 3, 1)),
        (datetime(2024, 2, 10), datetime(2024, 2, 11)),
        (datetime(2024, 3, 31, 1), datetime(2024, 3, 31, 4)),
        (datetime(2024, 5, 2), datetime(2024, 5, 1)),
    ]
    rows = [
        {"date_debut_ticket": start, "date_retablissement": end}
        for start, end in periods
    ]
    result_df = availability.site_monthly_downtime(
        make_tickets_df(spark, *rows, client="a", site_client="s", criticite="Bloquant")
    )
    assert collect_sorted_rows(
        result_df, "month_start", "n_outages", "down_minutes", "availability"
    ) == [
        (date(2024, 1, 1), 1, 0.5, pytest.approx(1 - 0.5 / 44_640)),
        (date(2024, 2, 1), 2, 29 * 1440, 0.0),
        (date(2024, 3, 1), 1, 180, pytest.approx(1 - 180 / 44_640)),
    ]


def test_backlog_has_one_row_per_service_and_day(spark):
    intervals = [
        ("a", -9, 1),
        ("a", 1, 1),
        ("a", 2, 50),
        ("early", -9, -5),
        ("late", 40, 50),
        ("backwards", 2, 1),
    ]
    rows = [
        {
            "service": service,
            "date_creation": START + timedelta(opened),
            "date_cloture": START + timedelta(closed),
        }
        for service, opened, closed in intervals
    ]
    result_df = availability.daily_open_backlog(
        make_tickets_df(spark, *rows), date(2024, 1, 1), date(2024, 1, 5)
    )
    assert [row[2:] for row in collect_sorted_rows(result_df)] == [
        (0, 0, 1),
        (1, 2, 0),
        (1, 0, 1),
        (0, 0, 1),
        *[(0, 0, 0)] * 8,
    ]


def assert_within_rank_error(estimate, values, quantile):
    assert estimate in values
    assert sum(value <= estimate for value in values) >= (quantile - 0.005) * len(
        values
    )
    assert sum(value < estimate for value in values) <= (quantile + 0.005) * len(values)


def test_sample_percentiles_are_within_rank_error(spark, each_data_dir):
    groups = defaultdict(list)
    for ticket in load(each_data_dir, "tickets"):
        if ticket[SLA_DURATION] is not None:
            groups[ticket["client"], ticket["criticite"]].append(ticket[SLA_DURATION])
    actual = queries.handling_time_percentiles(spark, each_data_dir).collect()
    assert {(row.client, row.criticite): row.n for row in actual} == {
        key: len(values) for key, values in groups.items()
    }
    for row in actual:
        for name, quantile in estimates.PERCENTILES.items():
            assert_within_rank_error(
                row[name], groups[row.client, row.criticite], quantile
            )


def test_sketches_stay_accurate_when_merged_across_partitions(spark):
    num_rows = 400_000
    tickets_df = spark.range(num_rows, numPartitions=40).selectExpr(
        "'a' AS client",
        "'b' AS criticite",
        f"int(id * 7919 % {num_rows}) AS {SLA_DURATION}",
        "string(id) AS site_client",
        "make_date(2024, id % 12 + 1, 1) AS date_cloture",
    )
    row = estimates.handling_time_percentiles(tickets_df).first()
    for name, quantile in estimates.PERCENTILES.items():
        assert_within_rank_error(row[name], range(num_rows), quantile)
    grand_total = (
        estimates.distinct_sites_affected(tickets_df).where("year IS NULL").first()
    )
    assert grand_total.approx_sites == pytest.approx(num_rows, rel=0.05)


def test_sample_approx_distinct_counts_are_within_tolerance(spark, each_data_dir):
    sites_by_period = defaultdict(list)
    for ticket in load(each_data_dir, "tickets"):
        site = (ticket["client"], ticket["site_client"])
        closed_at = ticket["date_cloture"]
        if None not in (*site, closed_at):
            for period in (
                (closed_at.year, closed_at.month),
                (closed_at.year, None),
                (None, None),
            ):
                sites_by_period[period].append(site)
    actual = queries.distinct_sites_affected(spark, each_data_dir).collect()
    assert {(row.year, row.month_no): row.n_tickets for row in actual} == {
        key: len(sites) for key, sites in sites_by_period.items()
    }
    for row in actual:
        distinct_sites = set(sites_by_period[row.year, row.month_no])
        assert row.approx_sites == pytest.approx(len(distinct_sites), rel=0.05, abs=2)
        assert row.approx_clients == pytest.approx(
            len({client for client, _ in distinct_sites}), rel=0.05, abs=2
        )


def test_themes_extract_symptoms_and_ignore_boilerplate(spark):
    symptoms = {
        "voyant optique rouge": "Fibre",
        "câble arraché": "Fibre",
        "baie hors tension": "Énergie",
        "voix hachée": "Voix",
    }
    templates = [
        "{}",
        "URGENT - {} depuis ce matin",
        "Appel du site : {} (alarme 12)",
        "{}, merci de rappeler",
    ]
    rows = [
        {
            "description": template.format(symptom.capitalize()),
            "famille_probleme": family,
        }
        for symptom, family in symptoms.items()
        for template in templates * 3
    ]
    edge_cases = [
        {"description": "bla " * 5_000 + "VOIX HACHÉE"},
        {"description": "merci de rappeler"},
        {"description": ""},
        {},
    ]
    result_df = themes.client_themes(
        make_tickets_df(spark, *rows, *edge_cases, client="a")
    )
    assert collect_sorted_rows(
        result_df, "position", "theme", "main_family", "n_tickets"
    ) == [
        (1, "voix hachée", "Voix", 13),
        (2, "baie hors tension", "Énergie", 12),
        (3, "câble arraché", "Fibre", 12),
        (4, "voyant optique rouge", "Fibre", 12),
    ]


def test_sample_themes_cover_most_tickets_and_refine_families(spark, data_dir):
    tickets_df = read_table(spark, data_dir, "tickets")
    themed_df = (
        themes.ticket_themes(tickets_df)
        .join(tickets_df, "numero_ticket")
        .select("theme", "main_family", "famille_probleme")
    )
    rows = themed_df.collect()
    assert len(rows) > 0.85 * tickets_df.count()
    assert (
        2 * len({row.famille_probleme for row in rows})
        < len({row.theme for row in rows})
        < 300
    )
    assert sum(row.main_family == row.famille_probleme for row in rows) > 0.6 * len(
        rows
    )


def test_long_and_unlabelled_themes_are_not_truncated(spark):
    long_theme = (
        "le routeur principal du site redémarre tout seul toutes les dix minutes"
    )
    rows = [
        *[
            {"description": f"{prefix} {long_theme}", "famille_probleme": "Matériel"}
            for prefix in ("", "hier", "encore") * 3
        ],
        *[{"description": "câble arraché", "famille_probleme": "Fibre"}] * 10,
        *[{"description": "certificat expiré sur le portail"}] * 200,
    ]
    assert collect_sorted_rows(
        themes.client_themes(make_tickets_df(spark, *rows, client="a")),
        "theme",
        "main_family",
        "n_tickets",
    ) == [
        ("certificat expiré sur le portail", None, 200),
        ("câble arraché", "Fibre", 10),
        (long_theme, "Matériel", 9),
    ]


def test_phrases_below_min_support_are_pruned(spark):
    clauses_df = spark.createDataFrame(
        [(" ".join(f"w{n}" for n in range(2_000)), 4)], "clause string, count long"
    )
    assert themes._mine_frequent_phrases(clauses_df, min_tickets=5).isEmpty()
