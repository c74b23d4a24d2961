import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wardlake.plans import bronze, landing, staging
from wardlake.plans import warehouse as wh
from wardlake.sources.tables import CARE_EXPORT_COLUMNS, RawTables


@pytest.fixture(scope="module")
def built(spark, sf001):
    return wh.build_mart(RawTables.load(spark, sf001)).checkpoint(eager=True)


def test_mart_keeps_one_row_per_hospital(built):
    assert built.count() == built.select("ccn").distinct().count()


def made_up_export(spark, rows):
    """Raw export rows made up for the test; unspecified columns are filled in."""
    base = dict.fromkeys(CARE_EXPORT_COLUMNS)
    base.update(facility_name="Test Hospital", state="AL", condition="Emergency Department", measure_name="m")
    full = [tuple({**base, **r}[c] for c in CARE_EXPORT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in CARE_EXPORT_COLUMNS))


def test_standardized_readings_vectors(spark):
    raw = made_up_export(
        spark,
        [
            dict(facility_id="10001", measure_id="OP_18a", score="218", start_date="07/01/2024", end_date="06/30/2025"),
            dict(facility_id="10002", measure_id="OP_18a", score="Not Available", start_date="07/01/2024", end_date="06/30/2025"),
            dict(facility_id="10003", measure_id="OP_18a", score=None, start_date="", end_date=None),
            dict(facility_id="10004", measure_id="OP_22", score="2", start_date="01/01/2024", end_date="12/31/2024"),
            dict(facility_id="10004", measure_id="OP_22", score="1", start_date="01/01/2024", end_date="12/31/2024"),
            dict(facility_id="10005", measure_id="OP_18b", score="5", condition="Emergency department"),
        ],
    )
    got = {r.facility_id: r for r in landing.standardize_readings(landing.landing_readings(raw)).collect()}
    assert set(got) == {"010001", "010002", "010003", "010004"}
    assert [got[k].score_numeric for k in ("010001", "010002", "010003", "010004")] == [218.0, None, None, None]
    assert [got[k].score_available for k in ("010001", "010002", "010003", "010004")] == [True, False, False, True]
    assert got["010004"].score_raw == "1"
    assert got["010003"].start_date is None and str(got["010001"].start_date) == "2024-07-01"


def test_staged_readings_vectors(spark):
    raw = made_up_export(
        spark,
        [
            dict(facility_id="1", measure_id="OP_22", score="2", sample="406.0"),
            dict(facility_id="2", measure_id="EDV", score="high", sample="406.5"),
            dict(facility_id="3", measure_id="OP_23", score=" 7 ", sample="1,204"),
        ],
    )
    got = {r.ccn: r for r in wh.staged_readings(landing.landing_readings(raw)).collect()}
    assert (got["000001"].reported_value, got["000001"].sample_size) == (2.0, 406)
    assert (got["000002"].reported_value, got["000002"].sample_size) == (None, 407)
    assert (got["000003"].reported_value, got["000003"].sample_size) == (7.0, None)


def test_smallest_row_survives_per_hospital(spark):
    raw = made_up_export(
        spark,
        [
            dict(facility_id="010001", facility_name="B name", measure_id="EDV"),
            dict(facility_id="010001", facility_name="A name", measure_id="EDV"),
            dict(facility_id="010001", facility_name=None, measure_id="EDV"),
        ],
    )
    got = landing.landing_hospitals(raw).collect()
    assert len(got) == 1 and got[0].facility_name is None


def test_warehouse_checks_pass_but_the_catalog_source_list(spark, sf001):
    from wardlake.plans.audits import model_checks

    raw = RawTables.load(spark, sf001)
    rows = model_checks(wh.stage(raw), 2026).collect()
    assert len(rows) == 40
    # the catalog also lists quality-export measures, a source outside the declared list
    assert [(r.check_name, r.failure_count) for r in rows if not r.passed] == [("accepted_values[source]", 1)]
