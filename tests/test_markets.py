import datetime as dt

import pytest

from parcelflow import jobs
from parcelflow.operators import markets
from tests.compare import assert_same_rows

CASES = [
    ("parcel_price_allocation", markets.PARCEL_PRICE_ALLOCATION_SQL),
    ("market_cube", markets.MARKET_CUBE_SQL),
    ("comparable_sales", markets.COMPARABLE_SALES_SQL),
    ("postcode_repair", markets.POSTCODE_REPAIR_SQL),
]

STAGED = ("run_id long, idg long, idmutation long, idpar string, datemut date, valeur_fonciere double, vendu boolean, "
          "codepostal string, typologie string, staged_at timestamp")
CLASSES = "run_id long, idg long, libelle string, surface double"


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, data_dir), sql, data_dir)


def staged(spark, rows):
    """Rows (idmutation, idpar, price, sold, postcode), made up for the test."""
    day, at = dt.date(2024, 5, 1), dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(0, i, m, p, day, price, sold, code, "house", at)
                                  for i, (m, p, price, sold, code) in enumerate(rows)], STAGED)


def test_price_goes_to_sold_parcels_by_land(spark):
    mutations = staged(spark, [(1, "a", 90.0, True, None), (1, "b", 90.0, True, None), (1, "c", 90.0, False, None),
                               (2, "a", 10.0, False, None), (2, "b", 10.0, False, None)])
    classes = spark.createDataFrame([(0, 0, "x", 1.0), (0, 1, "x", 2.0), (0, 2, "x", 5.0)], CLASSES)
    got = {(r.idmutation, r.idpar): r.allocated_price
           for r in markets.parcel_price_allocation(mutations, classes).collect()}
    assert got == {(1, "a"): 30.0, (1, "b"): 60.0, (1, "c"): 0.0, (2, "a"): 5.0, (2, "b"): 5.0}


def test_postcodes_are_repaired_from_the_commune(spark):
    rows = staged(spark, [(1, "01001a", 1.0, True, "01400"), (2, "01001b", 1.0, True, "01400"),
                          (3, "01001c", 1.0, True, "01090"), (4, "01001d", 1.0, True, "1090"),
                          (5, "01001e", 1.0, True, "1999"), (6, "01001f", 1.0, True, None),
                          (7, "02002a", 1.0, True, "01400\n")])
    got = {r.idmutation: (r.repaired, r.source) for r in markets.with_repaired_postcodes(rows).collect()}
    assert got == {1: ("01400", "kept"), 2: ("01400", "kept"), 3: ("01090", "kept"), 4: ("01090", "zeros"),
                   5: ("01400", "commune"), 6: ("01400", "commune"), 7: (None, "none")}


def test_cube_totals_add_up(spark, sf_mid):
    rows = jobs.market_cube(spark, sf_mid).collect()
    total, = [r for r in rows if r.year is None and r.department is None and r.typologie is None]
    years = [r for r in rows if r.year and r.department is None and r.typologie is None]
    assert sum(r.value for r in years) == pytest.approx(total.value)
    assert sum(r.land_m2 for r in years) == pytest.approx(total.land_m2)
