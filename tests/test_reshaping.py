import math

import numpy as np
import pytest
from quarry.operators import reshape as rs
from quarry.plans import reshaping
from quarry.sources.tables import read_table
from tests.conftest import data_dir

SCALES = ["sf0.001", "odd"]


def at_least(values, share):
    """The smallest value that ``share`` of the sorted values don't exceed."""
    return values[max(0, math.ceil(round(share * len(values), 6)) - 1)]


@pytest.mark.parametrize("scale", SCALES)
def test_tails_are_capped(spark, scale):
    cols = ["PASS_MILE", "NOPASS_MILE", "WAITING_TIME"]
    before = read_table(spark, data_dir(scale), "taxi_orders").select("GETON_DATE", *cols)
    got, given = reshaping.truncate_long_tail(spark, data_dir(scale)), [tuple(r) for r in before.collect()]
    assert got.schema.simpleString() == before.schema.simpleString()
    caps = [at_least(sorted(r[i] for r in given if r[i] is not None), 0.99) for i in (1, 2, 3)]
    wanted = [(r[0], *[None if v is None else min(v, c) for v, c in zip(r[1:], caps)]) for r in given]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(wanted, key=str)


@pytest.mark.parametrize("scale", SCALES)
def test_stability_index_matches_plain_bins(spark, scale):
    got = {(r.table, r.column): r for r in reshaping.distribution_psi(spark, data_dir(scale)).collect()}
    for table, label in (("ad_clicks", "label"), ("weather", "temperature")):
        rows = read_table(spark, data_dir(scale), table)
        for c in [c for c, kind in rows.dtypes if kind in reshaping.NUMERIC and c != label]:
            pairs = [(r[0], float(r[1])) for r in rows.select(label, c).collect() if r[1] is not None]
            e, a = sorted(v for k, v in pairs if k is not None), [v for k, v in pairs if k is None]
            r = got.pop((table, c))
            assert (r.n_expected, r.n_actual) == (len(e), len(a))
            if not e or not a:
                assert r.psi is None
                continue
            edges = sorted({at_least(e, j / 10) for j in range(1, 10)})
            shares = [np.maximum(np.bincount(np.searchsorted(edges, v), minlength=len(edges) + 1) / len(v), 0.0001) for v in (e, a)]
            assert r.psi == pytest.approx(((shares[1] - shares[0]) * np.log(shares[1] / shares[0])).sum(), abs=1e-9)
    assert not got


@pytest.mark.parametrize("scale", SCALES)
def test_price_power_is_the_most_likely(spark, scale):
    rows = reshaping.price_box_cox(spark, data_dir(scale)).collect()
    usable = [r for r in rows if r.price is not None and 0 < r.price < math.inf and r.price != reshaping.UNKNOWN_PRICE]
    x = np.array([r.price for r in usable])
    fit = {g / 10: (g / 10 - 1) * np.log(x).sum() - len(x) / 2 * np.log(np.var(np.log(x) if g == 0 else (x ** (g / 10) - 1) / (g / 10)))
           for g in range(-20, 21)}
    assert {r["lambda"] for r in rows} == {max(fit, key=fit.get)}
    assert sum(r.price_boxcox is not None for r in rows) == len(usable)
    same = rs.box_cox_transform(spark.createDataFrame([(2.0,), (2.0,), (None,)], "price double"), "price")
    assert {tuple(r)[1:] for r in same.collect()} == {(None, None)}


def test_sizes_are_split(spark, tmp_path):
    # Sizes made up for the test.
    cases = {"10 x 20 cm": (None, [10.0, 20.0], "cm"), "Pack of 3": ("pack of", [3.0], None), " m ": ("m", [], None),
             None: (None, [], None), "": (None, [], None), "１.５Ｌ": (None, [1.5], "l"), "Set  2-pcs": ("set", [2.0], None)}
    rows = [(str(i), size) for i, size in enumerate(cases)]
    spark.createDataFrame(rows, "id string, size string").write.parquet(str(tmp_path / "products.parquet"))
    got = {r.id: (r.words, r.numbers, r.unit) for r in reshaping.product_sizes(spark, str(tmp_path)).collect()}
    assert got == {str(i): wanted for i, wanted in enumerate(cases.values())}
