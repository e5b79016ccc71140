"""Reading tables as they are stored, CSV quoting, and writing several outputs at once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from claimscope.operators import quality
from claimscope.sources.sinks import read_output, write_outputs, write_table
from claimscope.sources.tables import read_table, table_path


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_reading_adds_no_shuffle_and_keeps_pruning(spark, tiny, capsys):
    claims = read_table(spark, table_path(tiny, "claims"), "claims")
    assert "Exchange" not in _plan(claims, capsys)
    plan = _plan(quality.dq_no_payer(claims), capsys)
    assert "IsNull(payer_id)" in plan
    assert "ReadSchema: struct<claim_id:string,payer_id:string>" in plan


def test_csv_keeps_quotes_and_commas_inside_values(spark, tmp_path):
    names = ['Foo "Bar", Inc', 'plain', '"', 'a\\b, "c"']  # names made up for the test
    payers = spark.createDataFrame([(f"P{i}", n, "Commercial", 1.0, 0.1) for i, n in enumerate(names)],
                                   "payer_id string, payer_name string, payer_type string, base_pmpm double, annual_trend double")
    path = write_table(payers, str(tmp_path / "payer.csv"), "csv")
    back = read_table(spark, path, "payer", "csv")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, payers.collect()))


def test_outputs_written_together_are_all_committed(spark, tmp_path):
    frames = {f"out_{n}": spark.range(n).withColumn("half", F.col("id") / 2) for n in (0, 1, 5, 17, 40, 3)}
    counts = {r.output_name: r.row_count for r in write_outputs(spark, frames, str(tmp_path)).collect()}
    assert counts == {name: df.count() for name, df in frames.items()}
    for name in frames:
        assert read_output(spark, os.path.join(str(tmp_path), name)).count() == counts[name]
