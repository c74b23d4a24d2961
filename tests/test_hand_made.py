"""Every job on a few made-up hospitals, with the rows worked out by hand.

010001 Alder   in both sources; its boarding time of 2026 is stated three times
020002 Birch   in the emergency-department (ED) export only, its id written without the zero
030003 Cedar   scored, but its only export rows are of another condition
040004 Dogwood ED only, boarding time not available
"""

from __future__ import annotations

from datetime import date
from hashlib import md5

import pytest

from wardlake.plans import audits, models, reports, retrieval
from wardlake.sources.tables import CARE_EXPORT_COLUMNS, PERFORMANCE_EXPORT_COLUMNS

ED = "Emergency Department"
ALDER = ("010001", " Alder ", "1 Road", "Ames", "al ", "1234", None, None)
BIRCH = ("20002", "Birch", "2 Road", "Bonn", "AL", "99999-1234", "Bee", "555")
CEDAR = ("030003", "Cedar", "3 Road", "Cork", "TX", "777", None, None)
DOGWOOD = ("040004", "Dogwood", None, "Dover", "TX", "04444", "Dee", "444")
YEAR_24, JULY_23, JULY_24 = ("01/01/2024", "12/31/2024"), ("07/01/2023", "06/30/2024"), ("07/01/2024", "06/30/2025")

CARE = [
    (*ALDER, ED, "EDV", "Volume", "high", None, None, *YEAR_24),
    (*ALDER, ED, "OP_18d", "Boarding", "95", "406.5", None, *JULY_24),
    (*ALDER, ED, "OP_18d", "Boarding", "95", "406.5", None, *JULY_24),
    (*ALDER, ED, "OP_18d", "Boarding", "100", "406.5", "5, 2,2, see text", *JULY_24),  # the smallest as text
    (*ALDER, ED, "OP_18d", "Boarding", "80", "10", "05", *JULY_23),
    (*ALDER, ED, "OP_22", "Left", "3", "1,204", None, *YEAR_24),
    (*ALDER, "Emergency department", "OP_23", "CT", "50", None, None, *JULY_24),
    (*BIRCH, ED, "EDV", "Volume", "low", None, None, *YEAR_24),
    (*BIRCH, ED, "OP_18d", "Boarding", "200", None, "2", *JULY_24),
    (*BIRCH, ED, "OP_18b", "Stay", "150", None, None, *JULY_24),  # in no catalog
    (*BIRCH, ED, "OP_22", "Left", "Not Available", None, None, *YEAR_24),
    (*BIRCH, ED, "OP_23", "CT", "60", None, None, None, ""),
    (*CEDAR, "Mortality", "MORT", "Deaths", " 12.5 ", None, None, *JULY_23),
    (*DOGWOOD, ED, "EDV", "Volume", "high", None, None, *YEAR_24),
    (*DOGWOOD, ED, "OP_18d", "Boarding", "N/A", None, None, *JULY_24),
]
SCORES = [
    ("2026", "010001", "Alder", "1 Road", "Ames", "AL", "01234", None, "10", "5.5", "Not Available", "", " 70 "),
    ("2026", "30003", "Cedar", "3 Road", "Cork", "TX", "777", None, "1", "2", "3", "4.25", "5"),
    ("2025", "10001 ", "ALDER", "1 Road", "Ames", "AL", "1234", "A", "1", "1", "1", "1", "50"),
    ("2025", "30003", "Cedar", "3 Road", "Cork", "TX", "777", None, "2", "2", "2", "2", "40"),
]
CATALOG = [
    ("EDV", "Volume", "ed_throughput", "ed", "not_applicable", "category"),
    ("OP_18d", "Boarding", "ed_throughput", "ed", "lower_is_better", "minutes"),
    ("OP_22", "Left", "ed_throughput", "ed", "lower_is_better", "percent"),
    ("OP_23", "CT", "ed_throughput", "ed", "higher_is_better", "percent"),
    ("OP_18c", "Psych", "ed_throughput", "ed", "lower_is_better", "minutes"),
    ("MORT", "Deaths", "quality_export", "mortality", "lower_is_better", "percent"),
    *[(f"HVBP_{m}", m.lower(), "hvbp", "score", "higher_is_better", "points") for m in ("CLINICAL", "SAFETY", "PERSON_COMMUNITY", "EFFICIENCY")],
]
PERIODS = [
    (2026, "ed_annual", date(2024, 1, 1), date(2024, 12, 31), 2, "calendar year"),
    (2026, "ed_rolling12", date(2024, 7, 1), date(2025, 6, 30), 1, "from July"),
    (2025, "ed_annual", date(2023, 1, 1), date(2023, 12, 31), 2, "calendar year"),
    (2025, "ed_rolling12", date(2023, 7, 1), date(2024, 6, 30), 1, "from July"),
    # no period for efficiency, so its scores reach no fact
    *[(2026, f"hvbp_{d}", date(2023, 1, 1), None, 3, "") for d in ("clinical_outcomes", "safety", "person_community")],
]
TIERS = [(60.0, "high", 0.02), (10.0, "low", -0.01), (45.0, "middle", 0.0)]


def key(text: str) -> str:
    return md5(text.encode()).hexdigest()


A, B, C, D = "010001", "020002", "030003", "040004"
PROFILE = {c: i for i, c in enumerate(retrieval.PROFILE_FIELDS)}
DETAIL = [
    (A, "EDV", "Volume", "ed", "not_applicable", "category", None, "high"),
    (A, "OP_18d", "Boarding", "ed", "lower_is_better", "minutes", 100.0, "100"),
    (A, "OP_22", "Left", "ed", "lower_is_better", "percent", 3.0, "3"),
    (A, "HVBP_CLINICAL", "clinical", "score", "higher_is_better", "points", 10.0, "10.0"),
    (A, "HVBP_SAFETY", "safety", "score", "higher_is_better", "points", 5.5, "5.5"),
    (A, "HVBP_PERSON_COMMUNITY", "person_community", "score", "higher_is_better", "points", None, None),
    (B, "EDV", "Volume", "ed", "not_applicable", "category", None, "low"),
    (B, "OP_18d", "Boarding", "ed", "lower_is_better", "minutes", 200.0, "200"),
    (B, "OP_22", "Left", "ed", "lower_is_better", "percent", None, "Not Available"),
    (C, "HVBP_CLINICAL", "clinical", "score", "higher_is_better", "points", 1.0, "1.0"),
    (C, "HVBP_SAFETY", "safety", "score", "higher_is_better", "points", 2.0, "2.0"),
    (C, "HVBP_PERSON_COMMUNITY", "person_community", "score", "higher_is_better", "points", 3.0, "3.0"),
    (D, "EDV", "Volume", "ed", "not_applicable", "category", None, "high"),
    (D, "OP_18d", "Boarding", "ed", "lower_is_better", "minutes", None, "N/A"),
]
PLACES = {
    A: ("Alder", "1 Road", "Ames", "AL", "01234", "UNKNOWN", True, True),
    B: ("Birch", "2 Road", "Bonn", "AL", "99999", "Bee", True, False),
    C: ("Cedar", None, "Cork", "TX", "777", None, False, True),
    D: ("Dogwood", None, "Dover", "TX", "04444", "Dee", True, False),
}
MART = [
    (key(A), A, *PLACES[A], "high", None, None, None, 100.0, 3.0, None, 2026, 70.0, 10.0, 5.5, None, None, "high", 200_000.0, None, 0.0, 0.0),
    (key(B), B, *PLACES[B], "low", None, 150.0, None, 200.0, None, None, None, None, None, None, None, None, None, None, None, 1.0, 0.0),
    (key(C), C, *PLACES[C], None, None, None, None, None, None, None, 2026, 5.0, 1.0, 2.0, 3.0, None, None, None, None, 0.0, 0.0),
    (key(D), D, *PLACES[D], "high", None, None, None, None, None, None, None, None, None, None, None, None, None, None, None, 0.0, 1.0),
]
DOMAINS = {"clinical_outcomes": "CLINICAL", "safety": "SAFETY", "person_community": "PERSON_COMMUNITY"}

EXPECTED = {
    models.stg_hospital_attributes: [
        (A, "Alder", "1 Road", "Ames", "AL", "01234", "UNKNOWN", "UNKNOWN"),
        (B, "Birch", "2 Road", "Bonn", "AL", "99999", "Bee", "555"),
        (D, "Dogwood", None, "Dover", "TX", "04444", "Dee", "444"),
    ],
    models.stg_scores: [
        (A, 2026, "Alder", "AL", "Ames", None, "01234", 10.0, 5.5, None, None, 70.0),
        (C, 2026, "Cedar", "TX", "Cork", None, "777", 1.0, 2.0, 3.0, 4.25, 5.0),
        (A, 2025, "ALDER", "AL", "Ames", "A", "1234", 1.0, 1.0, 1.0, 1.0, 50.0),
        (C, 2025, "Cedar", "TX", "Cork", None, "777", 2.0, 2.0, 2.0, 2.0, 40.0),
    ],
    models.ed_summary_pivot: [(A, "high", None, None, None, 100.0, 3.0, None), (B, "low", None, 150.0, None, 200.0, None, None), (D, "high", *[None] * 6)],
    models.dim_hospital: [(key(c), c, p[0], p[1], *p[2:6], p[7], p[6]) for c, p in PLACES.items()],
    models.dim_measure: [(key(m[0]), *m) for m in CATALOG],
    models.dim_fiscal_period: [(key(f"{p[0]}-{p[1]}"), *p) for p in PERIODS],
    models.fact_ed_measure: [
        (key(A), key("EDV"), key("2026-ed_annual"), None, "high", None, None),
        (key(A), key("OP_18d"), key("2026-ed_rolling12"), 100.0, "100", 407, "5, 2,2, see text"),
        (key(A), key("OP_22"), key("2026-ed_annual"), 3.0, "3", None, None),
        (key(B), key("EDV"), key("2026-ed_annual"), None, "low", None, None),
        (key(B), key("OP_18d"), key("2026-ed_rolling12"), 200.0, "200", None, "2"),
        (key(B), key("OP_22"), key("2026-ed_annual"), None, "Not Available", None, None),
        (key(D), key("EDV"), key("2026-ed_annual"), None, "high", None, None),
        (key(D), key("OP_18d"), key("2026-ed_rolling12"), None, "N/A", None, None),
    ],
    models.fact_domain_score: [
        (key(c), key(f"HVBP_{m}"), key(f"2026-hvbp_{d}"), 2026, f"hvbp_{d}", score)
        for c, scores in ((A, (10.0, 5.5, None)), (C, (1.0, 2.0, 3.0)))
        for (d, m), score in zip(DOMAINS.items(), scores, strict=True)
    ],
    models.fact_performance: [(key(A), 2026, 70.0, "high", 0.02, 200_000.0, None), (key(C), 2026, 5.0, None, None, None, None)],
    models.ed_vs_performance_mart: MART,
    reports.state_ed_summary: [("AL", 2, 2, 150.0, 150.0, 70.0), ("TX", 2, 0, None, None, 5.0)],
    reports.volume_group_summary: [("high", 2, 1, 100.0, None, 70.0), ("low", 1, 1, 200.0, None, None), (None, 1, 0, None, None, 5.0)],
    reports.slowest_boarding_by_state: [("AL", 1, B, "Birch", 200.0), ("AL", 2, A, "Alder", 100.0)],
    reports.dollar_impact_by_state: [("AL", 2, 1, 200_000.0, 0), ("TX", 2, 0, None, 0)],
    reports.volume_mix_by_state: [("AL", "high", 1, 0.5), ("AL", "low", 1, 0.5), ("TX", "high", 1, 0.5), ("TX", None, 1, 0.5)],
    reports.tps_year_over_year: [(A, 2025, 50.0, None, None, None), (A, 2026, 70.0, 2025, 50.0, 20.0), (C, 2025, 40.0, None, None, None), (C, 2026, 5.0, 2025, 40.0, -35.0)],
    reports.tier_changes: [(A, "middle", "high", 50.0, 70.0), (C, "low", None, 40.0, 5.0)],
    reports.tier_distribution: [(2025, "middle", 1, 50.0, 0.0), (2025, "low", 1, 40.0, -100_000.0), (2026, "high", 1, 70.0, 200_000.0), (2026, None, 1, 5.0, None)],
    reports.ed_measure_history: [
        (A, "EDV", 2026, None, "high", True, None),
        (A, "OP_18d", 2026, 100.0, "100", True, 407),
        (A, "OP_18d", 2025, 80.0, "80", True, 10),
        (A, "OP_22", 2026, 3.0, "3", True, None),
        (B, "EDV", 2026, None, "low", True, None),
        (B, "OP_18d", 2026, 200.0, "200", True, None),
        (B, "OP_18b", 2026, 150.0, "150", True, None),
        (B, "OP_22", 2026, None, "Not Available", False, None),
        (D, "EDV", 2026, None, "high", True, None),
        (D, "OP_18d", 2026, None, "N/A", False, None),
    ],
    reports.state_boarding_trend: [("AL", 2025, 1, 80.0, 80.0), ("AL", 2026, 2, 150.0, 150.0)],
    reports.ed_reporting_completeness: [
        (A, 2026, 3, 3, ["OP_18a", "OP_18b", "OP_18c", "OP_23"]),
        (A, 2025, 1, 1, ["EDV", "OP_18a", "OP_18b", "OP_18c", "OP_22", "OP_23"]),
        (B, 2026, 4, 3, ["OP_18a", "OP_18c", "OP_22", "OP_23"]),
        (D, 2026, 2, 1, ["OP_18a", "OP_18b", "OP_18c", "OP_18d", "OP_22", "OP_23"]),
    ],
    reports.measure_availability: [
        (ED, "EDV", 2024, 3, 3, 3, 1.0),
        (ED, "OP_18d", 2025, 3, 3, 2, 2 / 3),
        (ED, "OP_18d", 2024, 1, 1, 1, 1.0),
        (ED, "OP_18b", 2025, 1, 1, 1, 1.0),
        (ED, "OP_22", 2024, 2, 2, 1, 0.5),
        (ED, "OP_23", None, 1, 1, 1, 1.0),
        ("Emergency department", "OP_23", 2025, 1, 1, 1, 1.0),
        ("Mortality", "MORT", 2024, 1, 1, 1, 1.0),
    ],
    reports.footnote_code_counts: [("OP_18d", "5", 1), ("OP_18d", "2", 2), ("OP_18d", "05", 1)],
    reports.approx_hospitals_per_condition: [(ED, 13, 3), ("Emergency department", 1, 1), ("Mortality", 1, 1)],
    audits.ccn_length_check: [],
    audits.accepted_values_check: [("dim_measure", "source", 1, ["quality_export"], False), ("dim_measure", "direction", 0, [], True), ("stg_ed_readings", "measure_id", 0, [], True)],
    audits.reading_key_uniqueness: [("care_export", "facility_id,measure_id,start_date,end_date", 15, 2, 1), ("performance_export", "facility_id,fiscal_year", 4, 0, 0)],
    audits.restated_reading_keys: [("010001", "OP_18d", *JULY_24, 3, 2, 2)],
    audits.measure_catalog_gaps: [("OP_18b", "uncatalogued", 1), ("OP_18c", "unreported", 0), *[(f"HVBP_{m}", "unreported", 0) for m in (*DOMAINS.values(), "EFFICIENCY")]],
    audits.source_match_report: [("both", 1, 0), ("ed_only", 2, 0), ("hvbp_only", 1, 1)],
    audits.hospital_attribute_conflicts: [(A, "county", "UNKNOWN", None)],
    audits.fact_relationship_check: [(child, column, 0, True) for child, column, _, _ in audits.RELATIONSHIPS],
    retrieval.hospital_measure_detail: DETAIL,
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "care_export": (CARE, ", ".join(f"{c} string" for c in CARE_EXPORT_COLUMNS)),
        "performance_export": (SCORES, ", ".join(f"{c} string" for c in PERFORMANCE_EXPORT_COLUMNS)),
        "measure_catalog": (CATALOG, "measure_id string, measure_name string, source string, domain string, direction string, unit string"),
        "reporting_periods": (PERIODS, "fiscal_year int, domain string, performance_start date, performance_end date, lag_years int, lag_note string"),
        "payment_tiers": (TIERS, "min_score double, tier_label string, adjustment_rate double"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_rows_worked_out_by_hand(spark, root, job):
    assert sorted(map(tuple, job(spark, root).collect()), key=str) == sorted(EXPECTED[job], key=str)


def test_profiles_nest_the_details(spark, root):
    found = {r.ccn: r for r in retrieval.hospital_profiles(spark, root).collect()}
    assert set(found) == {A, B, C, D}
    for ccn, profile in found.items():
        own = sorted((d[1:] for d in DETAIL if d[0] == ccn), key=lambda d: (d[0], d[6] or ""))
        assert [tuple(m) for m in profile.measures] == own
    assert tuple(found[A])[:-1] == (A, "Alder", "Ames", "AL", "01234", True, True, 70.0, "high", 200_000.0, None)
    assert [r.ccn for r in retrieval.hospital_profiles(spark, root, ccn=B).collect()] == [B]


def test_changes_between_years(spark, root):
    # In 2025 only Alder and Cedar have scores, and only Alder a reading; Birch and Dogwood lose theirs.
    assert {tuple(r) for r in retrieval.fingerprint_changes(spark, root).collect()} == {(c, "changed") for c in (A, B, C, D)}
    assert len({r.fingerprint for r in retrieval.record_fingerprints(spark, root).collect()}) == 4


def test_marts_of_all_years(spark, root):
    marts = {}
    for r in models.mart_all_years(spark, root).collect():
        marts.setdefault(r.report_year, []).append(tuple(r)[:-1])
    assert sorted(marts[2026], key=str) == sorted(MART, key=str)
    boarding = {r[1]: (r[14], r[18]) for r in marts[2025]}
    assert boarding == {A: (80.0, 50.0), B: (None, None), C: (None, 40.0), D: (None, None)}
