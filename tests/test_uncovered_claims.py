"""Claims outside enrollment: the covered-month set lookup against a brute-force reading."""

from __future__ import annotations

import datetime as dt

from claimscope.operators import quality

ENROLLMENT = "member_id string, enrollment_month string"
CLAIMS = "claim_id string, member_id string, service_date date"


def _brute_force(claims, enrollment):
    """Enrolled member, dated claim, and no enrollment row whose label is that exact month text."""
    members = {m for m, _ in enrollment if m is not None}
    covered = {(m, label) for m, label in enrollment if m is not None}
    out = set()
    for claim_id, member, day in claims:
        if day is None or member not in members:
            continue
        label = f"{day.year:04d}-{day.month:02d}"
        if (member, label) not in covered:
            out.add((claim_id, label))
    return out


def test_uncovered_claims_match_exact_month_text(spark):
    # made-up enrollment and claims rows for this test, with odd month labels on purpose
    enrollment = [
        ("M1", "2022-01"), ("M1", "2022-02"), ("M1", "2022-02"),   # a repeated row
        ("M2", "2022-3"), ("M2", "2022-03 "), ("M2", None),         # no readable month at all
        ("M3", "2021-12"), ("M3", "2022-13"),                       # one label names no month
        (None, "2022-01"),
    ]
    claims = [
        ("C1", "M1", dt.date(2022, 1, 31)),   # covered
        ("C2", "M1", dt.date(2022, 3, 1)),    # enrolled member, uncovered month
        ("C3", "M1", None),                   # no date: not judged
        ("C4", "M2", dt.date(2022, 3, 15)),   # labels are not the exact month text
        ("C5", "M3", dt.date(2021, 12, 5)),   # covered
        ("C6", "M3", dt.date(2023, 1, 5)),    # "2022-13" is not January 2023
        ("C7", "M9", dt.date(2022, 1, 5)),    # never enrolled: an orphan, not uncovered
        ("C8", "M1", dt.date(2019, 2, 1)),    # any year counts
    ]
    e = spark.createDataFrame(enrollment, ENROLLMENT)
    c = spark.createDataFrame(claims, CLAIMS)
    got = {tuple(r) for r in quality.dq_uncovered(c, e).collect()}
    assert got == _brute_force(claims, enrollment)
    assert got == {("C2", "2022-03"), ("C4", "2022-03"), ("C6", "2023-01"), ("C8", "2019-02")}
