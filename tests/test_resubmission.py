"""Replacing payer-years of a stored claims table, on claims made up for the tests."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from claimscope.plans import resubmission
from claimscope.plans.resubmission import replace_payer_years, replacement_report, store_claims, stored_claims
from claimscope.sources.releases import current_parts
from claimscope.sources.schemas import CLAIMS, ENROLLMENT, PAYER
from claimscope.sources.tables import Tables


def _claim(claim_id, payer, year, allowed="10.00"):
    day = year and datetime.date(year, 5, 3)
    return (claim_id, "M1", payer, "ORG1", "Commercial", "East", day, "2021-05", "Inpatient", "Asthma", Decimal(allowed),
            Decimal("1.00"), Decimal("0.00"), "Paid", day, 1)


CLAIMS_BEFORE = [_claim("A1", "P/1", 2021), _claim("A1", "P/1", 2021), _claim("A2", "P/1", 2022), _claim("B1", None, 2021), _claim("B2", "P/1", None),
                 _claim("B3", "", 2022), _claim("C1", "P2", 2022), _claim("C2", "P2", 2023)]
AGAIN = [_claim("A2", "P/1", 2022), _claim("A3", "P/1", 2022), _claim("Z", "P/1", 2021), _claim("Z", None, 2022)]
CELLS = [("P/1", 2022), ("P2", 2022)]


def _ids(df):
    return sorted(r.claim_id for r in df.collect())


def test_only_named_payer_years_change(spark, tmp_path):
    root = str(tmp_path / "claims")
    claims, again = spark.createDataFrame(CLAIMS_BEFORE, CLAIMS), spark.createDataFrame(AGAIN, CLAIMS)
    cells = spark.createDataFrame(CELLS, "payer_id string, year int")
    store_claims(claims, root)
    assert stored_claims(spark, root).exceptAll(claims).isEmpty() and stored_claims(spark, root).count() == 8
    before = current_parts(spark, root)
    for _ in range(2):  # doing it again changes nothing
        replace_payer_years(again, cells, root)
        assert _ids(stored_claims(spark, root)) == ["A1", "A1", "A2", "A3", "B1", "B2", "B3", "C2"]
    after = current_parts(spark, root)
    changed = {part for (_, part), folder in before.items() if after.get(("claims", part)) != folder}
    assert changed == {"payer P/1, 2022", "payer P2, 2022"}


def test_stopped_replacement_changes_nothing(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "claims")
    store_claims(spark.createDataFrame(CLAIMS_BEFORE, CLAIMS), root)
    monkeypatch.setattr(resubmission, "put_in_force", lambda *_: 1 / 0)  # all new files are written, the switch is not
    with pytest.raises(ZeroDivisionError):
        replace_payer_years(spark.createDataFrame(AGAIN, CLAIMS), spark.createDataFrame(CELLS, "payer_id string, year int"), root)
    assert _ids(stored_claims(spark, root)) == ["A1", "A1", "A2", "B1", "B2", "B3", "C1", "C2"]


def test_report_shows_both_verdicts(spark):
    """Ten claims a year, but only two in 2022, at a steady price: complete years have no growth."""
    months = [("M1", "P1", "ORG1", f"{y}-{m:02d}", y, "0-17", "East", "Commercial") for y in (2021, 2022, 2023) for m in range(1, 13)]
    payer = spark.createDataFrame([("P1", "One", "Commercial", 1.0, 0.0)], PAYER)
    whole = [_claim(f"{y}-{i}", "P1", y) for y in (2021, 2022, 2023) for i in range(10)]
    tables = lambda rows: Tables(claims=spark.createDataFrame(rows, CLAIMS), enrollment=spark.createDataFrame(months, ENROLLMENT), payer=payer)
    thin = [r for r in whole if not (r[0].startswith("2022") and r[0] not in ("2022-0", "2022-1"))]
    cells = spark.createDataFrame([("P1", 2022), ("P1", 2023)], "payer_id string, year int")
    [row] = replacement_report(tables(thin), tables(whole), cells).collect()
    assert (row.payer_id, row.replaced_years, row.claims_before, row.claims_after) == ("P1", 2, 22, 30)
    assert (row.verdict_before, row.verdict_after, row.cagr_before, row.cagr_after) == ("not assessed", "within", None, pytest.approx(0.0))
