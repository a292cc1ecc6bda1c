"""Tests for reports and ticket selection on hand-written test data."""

from datetime import datetime

import pytest

from tests.support import (
    assert_same_table,
    collect_sorted_rows,
    make_input_df,
    make_tickets_df,
)
from ticketlake.reports import charts, requests, selection, service
from ticketlake.reports.pack import report_pack, write_report_pack
from ticketlake.rules import Rules, Scope
from ticketlake.schema import SLA_DURATION
from ticketlake.sources.stored import StoredTable

FIRST_QUARTER = Scope(years=[2024], periods=["t1"])
BREACH = {"criticite": "Bloquant", SLA_DURATION: 241}


@pytest.fixture(scope="module")
def tickets(spark):
    return make_tickets_df(
        spark,
        {
            "client": "A",
            "date_cloture": datetime(2024, 1, 5),
            "site_client": "b",
            **BREACH,
        },
        {
            "client": "A",
            "date_cloture": datetime(2025, 2, 1),
            "site_client": "a",
            "criticite": "Mineur",
        },
        {
            "client": "A",
            "date_cloture": datetime(2024, 2, 9),
            "site_client": "Z",
            "type_ticket": "Demande",
        },
        {"client": "A ", "date_cloture": None, "description": "Débit à 10% du_lien"},
        {"client": None, "date_cloture": datetime(2024, 1, 5), **BREACH},
        {"client": "B", "date_cloture": datetime(2024, 1, 5), "year_cloture": 2023},
        {"client": "A", "year_cloture": None},
        year_cloture=2024,
        type_ticket="Incident",
    )


def test_clients_with_only_undated_tickets_appear_in_incident_but_not_responsibility_charts(
    tickets,
):
    incidents = collect_sorted_rows(
        service.monthly_incidents(tickets, FIRST_QUARTER), "client", "month_no", "n"
    )
    assert incidents == [
        ("A", 1, 1),
        ("A", 2, 1),
        ("A", 3, 0),
        ("A ", 1, 0),
        ("A ", 2, 0),
        ("A ", 3, 0),
    ]
    responsibility_df = service.monthly_by_responsibility(tickets, FIRST_QUARTER)
    assert (
        collect_sorted_rows(responsibility_df.groupBy("client").agg({"n": "sum"}))
        == [("A", 3)]
        and responsibility_df.count() == 9
    )


def test_top_sites_breaks_ties_by_code_point(tickets):
    assert collect_sorted_rows(
        service.top_sites(tickets, FIRST_QUARTER, k=2), "position", "site_client"
    ) == [(1, "Z"), (2, "a")]


def test_sla_compliance_matches_breaches_and_uses_configured_threshold(tickets):
    assert collect_sorted_rows(service.sla_compliance(tickets, FIRST_QUARTER)) == [
        ("A", "NOK", 1, 33.3),
        ("A", "OK", 2, 66.7),
    ]
    assert collect_sorted_rows(service.sla_breaches(tickets, FIRST_QUARTER)) == [
        ("A", "T1", "Aucune description", "b", 241, "")
    ]
    assert collect_sorted_rows(
        service.sla_compliance(tickets, FIRST_QUARTER, Rules(sla_minutes=480))
    ) == [("A", "OK", 3, 100.0)]


def test_client_filter_uses_exact_match(tickets):
    incidents_df = service.monthly_incidents(
        tickets, Scope(years=[2024], clients=["A "])
    )
    assert collect_sorted_rows(incidents_df.select("client").distinct()) == [("A ",)]


def test_partial_report_pack_matches_filtered_full_pack(tickets):
    full_pack_df = report_pack(tickets, FIRST_QUARTER)
    for report_names in (
        ["monthly_incidents"],
        ["sla_breaches"],
        ["top_sites", "sla_compliance"],
    ):
        assert_same_table(
            report_pack(tickets, FIRST_QUARTER, report_names),
            full_pack_df.where(full_pack_df.report.isin(report_names)),
        )


def test_report_pack_rejects_missing_years_and_unknown_reports(tickets):
    with pytest.raises(ValueError, match="at least one year"):
        report_pack(tickets, Scope())
    with pytest.raises(ValueError, match="Choose reports"):
        report_pack(tickets, FIRST_QUARTER, ["top_secrets"])


def test_write_report_pack_includes_breach_details(spark, tickets, tmp_path):
    write_report_pack(tickets, FIRST_QUARTER, str(tmp_path))
    assert_same_table(
        StoredTable(spark, tmp_path / "breaches").read(),
        service.sla_breaches(tickets, FIRST_QUARTER),
    )


def test_browse_filters_on_stored_year_but_returns_closing_date_year(tickets):
    columns = "numero_ticket", "year_cloture", "month_clos"
    assert collect_sorted_rows(
        selection.browse_tickets(tickets, Scope(years=[2023])), *columns
    ) == [("T6", 2024, "Janvier")]
    row_counts = [
        selection.browse_tickets(tickets, Scope(periods=periods)).count()
        for periods in ([], ["Année"], ["t1"])
    ]
    assert row_counts == [7, 5, 0]


def test_search_is_literal_case_insensitive_and_accent_sensitive(tickets):
    def count_matches(**filters):
        return selection.search_columns(tickets, filters).count()

    assert [
        count_matches(description=text)
        for text in ("DÉBIT", "debit", "0% d", "1%u", "")
    ] == [1, 0, 1, 0, 7]
    assert count_matches(year_cloture="023", client="b") == 1


def test_single_year_chart_labels_omit_year(tickets):
    monthly_df = service.monthly_incidents(tickets, FIRST_QUARTER).where("client = 'A'")
    interleaved_df = charts.interleave_years(monthly_df, FIRST_QUARTER)
    assert collect_sorted_rows(interleaved_df, "position", "label") == [
        (0, "Janvier"),
        (1, "Février"),
        (2, "Mars"),
    ]
    expected_chart = (
        "A",
        "Titre",
        ["Janvier", "Février", "Mars"],
        [("2024", "2024", [1, 1, 0])],
    )
    assert collect_sorted_rows(charts.build_monthly_charts(monthly_df, "Titre")) == [
        expected_chart
    ]


def test_request_summaries_handle_edge_cases(spark, tickets):
    request_rows = [
        ("A", [2024, 2024, None], ["T1", "S1"]),
        ("A ", [2024], None),
        ("A", [None], []),
        (None, [2024], [None]),
        ("", [], None),
        ("nobody", [2024], None),
    ]
    requests_df = make_input_df(
        spark,
        "report_requests",
        *[
            dict(zip(("selection_id", "client", "annees", "periodes"), (index, *row)))
            for index, row in enumerate(request_rows)
        ],
    )
    summaries = collect_sorted_rows(
        requests.summarize_report_requests(requests_df, tickets),
        "selection_id",
        "status",
        "n_tickets",
    )
    expected = [
        ("ok", 3),
        ("ok", 0),
        ("bad_request", 0),
        ("bad_request", 0),
        ("bad_request", 0),
        ("no_data", 0),
    ]
    assert [summary[1:] for summary in summaries] == expected
    assert [
        summary[1]
        for summary in collect_sorted_rows(
            requests.summarize_browse_requests(requests_df, tickets)
        )
    ] == [3, 1, 0, 0, 7, 0]
