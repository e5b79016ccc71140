"""Both metric views from one read: the same tables as when each base is cleaned on its own."""

from __future__ import annotations

import os

import pytest

from claimscope.operators.cleaning import without_payers
from claimscope.params import DEFAULT
from claimscope.plans import jobs
from claimscope.plans.metric_tables import OUTPUT_NAMES, metric_tables
from claimscope.sources.sinks import staging
from claimscope.sources.tables import load_tables


def _rows(df):
    def rounded(row):
        return tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row)

    return sorted(map(rounded, df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_views_from_one_read_equal_views_on_their_own(spark, data_root, folder, tmp_path):
    t = load_tables(spark, os.path.join(data_root, folder), ("claims", "enrollment", "payer", "provider_org"))
    with staging(spark, str(tmp_path)) as store:
        for view, bases in jobs.stored_bases(t, store).items():
            shared, alone = metric_tables(t, DEFAULT, view, bases), metric_tables(t, DEFAULT, view)
            for name in OUTPUT_NAMES:
                assert _rows(shared[name]) == _rows(alone[name]), (view, name)
    assert not [n for n in os.listdir(tmp_path) if n.startswith("_staging")]


def test_job_writes_both_views_and_keeps_no_staged_copy(spark, tiny, tmp_path):
    t = load_tables(spark, tiny, ("claims", "enrollment", "payer", "provider_org"))
    out = {(r.view, r.output_name): r.row_count for r in jobs.metric_tables_job(spark, t, str(tmp_path)).collect()}
    assert set(out) == {(v, n) for v in ("raw", "adjusted") for n in OUTPUT_NAMES.values()}
    names = {written: name for name, written in OUTPUT_NAMES.items()}
    alone = {view: metric_tables(t, DEFAULT, view) for view in ("raw", "adjusted")}
    for (view, name), rows in out.items():
        written = _rows(spark.read.parquet(str(tmp_path / name if view == "raw" else tmp_path / view / name)))
        assert len(written) == rows and written == _rows(alone[view][names[name]]), (view, name)
    assert sorted(os.listdir(tmp_path)) == sorted([*OUTPUT_NAMES.values(), "adjusted"])


def test_holding_out_payers_shuffles_no_claims_and_keeps_null_payers(spark, capsys):
    claims = spark.createDataFrame([("C1", "P1"), ("C2", "P2"), ("C3", None)], "claim_id string, payer_id string").selectExpr(
        "*", "date'2022-01-01' as service_date")
    enrollment = spark.createDataFrame([("P1", 2022)], "payer_id string, year int")
    cells = spark.createDataFrame([("P1", 2021)], "payer_id string, year int")
    kept, members = without_payers(claims, enrollment, cells)
    assert {r.claim_id for r in kept.collect()} == {"C2", "C3"} and members.count() == 0
    kept.explain()
    assert "hashpartitioning(payer_id" not in capsys.readouterr().out
