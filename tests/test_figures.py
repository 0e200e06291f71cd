import math

import numpy as np
import pytest

from parcelflow import jobs
from parcelflow.operators import price_index, revisions
from parcelflow.operators.markets import TRANSACTIONS_SQL
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_revisions_match_states_built_whole(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(jobs.published_figure_revisions(spark, data_dir), revisions.PUBLISHED_FIGURE_REVISIONS_SQL, data_dir)


def least_squares(sales):
    """Year effects of (cell, year, y) by dummy columns, with the sum of squares minimal."""
    cells, years = (sorted({s[i] for s in sales}, key=str) for i in (0, 1))
    columns = np.zeros((len(sales), len(cells) + len(years)))
    for row, (cell, year, _) in zip(columns, sales):
        row[cells.index(cell)] = row[len(cells) + years.index(year)] = 1
    effects = np.linalg.lstsq(columns, np.array([s[2] for s in sales]), rcond=None)[0]
    return dict(zip(years, effects[len(cells):]))


def test_index_is_the_least_squares_fit(spark, sf_small):
    rows = duck(sf_small).execute("WITH" + TRANSACTIONS_SQL + """
        SELECT commune_key, typologie, (land >= 250)::INT + (land >= 1000)::INT + (land >= 5000)::INT, year(datemut), ln(price / land_m2)
        FROM (SELECT *, round(land_m2, 2) AS land FROM tx) WHERE land_m2 > 0 AND price > 1""").fetchall()
    sales = [(r[:3], r[3], r[4]) for r in rows]
    effects = least_squares(sales)
    got = {r.year: r for r in jobs.like_for_like_price_index(spark, sf_small).collect()}
    assert {y: r.sales for y, r in got.items()} == {y: sum(s[1] == y for s in sales) for y in effects}
    base = min(got, key=lambda y: (-got[y].sales, y))
    linked = [y for y in got if got[y]["index"] is not None]
    assert len(linked) > 2 and got[base]["index"] == 100
    for year in linked:
        assert math.isclose(got[year]["index"], 100 * math.exp(effects[year] - effects[base]), rel_tol=1e-6)


def test_index_of_made_up_sales(spark):
    # Prices double from 2020 to 2021 in both places; 2019 shares a cell only with 2018.
    sales = [("a", 2020, 1.0), ("a", 2020, 3.0), ("a", 2021, 2 + math.log(2)), ("b", 2021, 9 + math.log(2)), (None, 2021, 5.0),
             ("b", 2020, 9.0), ("c", 2018, 0.0), ("c", 2019, 1.0), (None, 2022, 5.0)]
    rows = spark.createDataFrame([(c, "t", 0, y, v) for c, y, v in sales], "commune_key string, typologie string, size int, year int, y double")
    found = price_index.solve_years([tuple(r) for r in price_index.year_equations(rows).collect()])
    assert [(y, n) for y, n, _ in found] == [(2018, 1), (2019, 1), (2020, 3), (2021, 3), (2022, 1)]
    assert [None if i is None else round(i, 6) for *_, i in found] == [None, None, 100, 200, 200]
    assert price_index.solve_years([]) == []
