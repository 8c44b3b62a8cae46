import numpy as np
import pytest
from quarry.operators import label_bins as lb
from quarry.operators.submission import fill_template, unmatched_forecasts
from quarry.plans.ads import label_guided_bins
from tests.conftest import data_root


def test_bins_cover_all_labelled_clicks(spark):
    folder = f"{data_root()}/odd"
    clicks = spark.read.parquet(f"{folder}/ad_clicks.parquet").filter("label is not null").select("age", "hour", "label").toPandas()
    rows = label_guided_bins(spark, folder).collect()
    for column in ("age", "hour"):
        known = clicks[clicks[column].notna() & ((clicks[column] != 0) | (column == "hour"))]
        for method in ("chi", "ks"):
            bins = sorted((r for r in rows if r["column"] == column and r.method == method), key=lambda r: r.bin)
            assert [r.bin for r in bins] == list(range(5)) and all(a.hi < b.lo for a, b in zip(bins, bins[1:]))
            for r in bins:
                inside = known[known[column].between(r.lo, r.hi)]
                assert (r.rows, r.conversions) == (len(inside), (inside.label == 1).sum())
            assert sum(r.rows for r in bins) == len(known)


def test_bins_by_hand():
    rows, hits = np.array([10, 10, 10, 10]), np.array([1, 1, 9, 8])
    assert lb.merge_by_chi_square(rows, hits, 2).tolist() == [0, 2]
    # 2 x 2 table of 1 and 9 against 9 and 1: 20 (1 - 81)^2 / 10^4
    assert lb.chi_square(rows, hits)[1] == pytest.approx(12.8)
    assert lb.split_by_ks(rows, hits, 2).tolist() == [0, 2] and lb.split_by_ks(rows, rows, 3).tolist() == [0]


def test_template_keeps_its_rows(spark):
    template = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (3, 1)], "id int, step int")
    model = spark.createDataFrame([(1, 1, 5.0), (1, 1, 5.0), (2, 1, None), (9, 1, 7.0)], "id int, step int, y double")
    base = spark.createDataFrame([(1, 0.5), (2, 0.25), (2, 0.25)], "id int, y double")
    got = sorted(map(tuple, fill_template(template, model, base, ["id", "step"], ["id"], "y").collect()))
    assert got == [(1, 1, 5.0, "model"), (1, 2, 0.5, "base"), (2, 1, 0.25, "base"), (3, 1, None, "none")]
    assert [tuple(r) for r in unmatched_forecasts(template, model, ["id", "step"]).collect()] == [(9, 1, 7.0)]
