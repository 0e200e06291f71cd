import math

import pytest

from parcelflow import jobs
from parcelflow.functions.text import fold_name
from parcelflow.operators import names, resales
from tests.compare import assert_same_rows, duck

CASES = [
    ("commune_name_canonical", names.COMMUNE_NAME_CANONICAL_SQL),
    ("address_normalize_key", names.ADDRESS_NORMALIZE_KEY_SQL),
    ("parcel_resale_history", resales.PARCEL_RESALE_HISTORY_SQL),
    ("repeat_sales_pairs", resales.REPEAT_SALES_PAIRS_SQL),
    ("near_duplicate_sales", resales.NEAR_DUPLICATE_SALES_SQL),
    ("repeat_sales_index", resales.REPEAT_SALES_INDEX_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_mid, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf_mid), sql, sf_mid)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), sql, odd_dir)


def test_fold_name_merges_spelling_variants():
    # Precomposed, decomposed, lower-case and badly spaced forms of one name.
    variants = ["Gânan", "Gânan", "GÂNAN ", "  gânan", "GÂNAN"]
    assert {fold_name(v) for v in variants} == {"GANAN"}
    assert fold_name("Saint  Jean de  Luz") == "SAINT JEAN DE LUZ"
    assert fold_name(None) is None


def test_near_duplicates_found_by_band_join(spark):
    from parcelflow.operators.resales import near_duplicate_sales
    # Made-up rows: one parcel sold at one price by three transactions 0, 7 and 9 days apart.
    rows = [(0, "b", i, "P1", m, d, 1.0, "2025-01-01 00:00:00")
            for i, (m, d) in enumerate([(10, "2024-01-01"), (11, "2024-01-08"), (12, "2024-01-10"),
                                        (13, "2024-03-01")])]
    df = spark.createDataFrame(rows, "run_id long, batch string, idg long, idpar string, "
                                     "idmutation long, datemut string, valeur_fonciere double, "
                                     "staged_at string")
    df = df.selectExpr("*", "cast(datemut as date) as d2", "cast(staged_at as timestamp) as ts") \
        .drop("datemut", "staged_at").withColumnRenamed("d2", "datemut").withColumnRenamed("ts", "staged_at")
    got = {(r.idmutation_a, r.idmutation_b, r.days_apart) for r in near_duplicate_sales(df).collect()}
    assert got == {(10, 11, 7), (11, 12, 2)}


def test_approx_distinct_within_bounds(spark, sf_mid):
    got = {r.commune_key: r.parcels for r in jobs.approx_distinct_parcels_by_commune(spark, sf_mid).collect()}
    con = duck(sf_mid)
    exact = dict(con.execute(
        "SELECT " + names.COMMUNE_KEY_SQL.format(c="commune") + ", count(DISTINCT idpar) "
        "FROM staged_mutations WHERE vendu GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for key, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(got[key] - n) <= allowed, (key, got[key], n)


def test_approx_deciles_within_rank_bounds(spark, sf_mid):
    from parcelflow.operators.current import TRANSACTIONS_SQL
    got = jobs.approx_price_quantiles_by_typology(spark, sf_mid).collect()
    con = duck(sf_mid)
    prices = {}
    for typ, price in con.execute("WITH" + TRANSACTIONS_SQL + " SELECT typologie, price FROM tx").fetchall():
        prices.setdefault(typ, []).append(price)
    assert {r.typologie for r in got} == set(prices)
    for r in got:
        values = sorted(prices[r.typologie])
        n = len(values)
        assert r.n == n
        target = math.ceil(r.q * n)
        lo = sum(1 for v in values if v < r.price_q) + 1
        hi = sum(1 for v in values if v <= r.price_q)
        slack = max(1, 0.01 * n)
        assert lo - slack <= target <= hi + slack, (r, lo, hi, target)


def test_frequent_streets_close_to_exact(spark, sf_mid):
    got = jobs.frequent_streets_topk(spark, sf_mid).collect()
    assert [r.rank for r in got] == list(range(1, 21))
    con = duck(sf_mid)
    k = names.COMMUNE_KEY_SQL
    exact = dict(((t, v, c), n) for t, v, c, n in con.execute(
        f"SELECT coalesce({k.format(c='typvoie')}, ''), {k.format(c='voie')}, "
        f"{k.format(c='commune')}, count(*) FROM staged_mutations WHERE voie IS NOT NULL "
        "GROUP BY ALL").fetchall())
    total = con.execute("SELECT count(*) FROM staged_mutations WHERE voie IS NOT NULL").fetchone()[0]
    twentieth = sorted(exact.values(), reverse=True)[19]
    for r in got:
        n = exact[(r.typvoie, r.voie, r.commune_key)]
        assert n >= twentieth - 0.001 * total
        assert abs(r.rows - n) <= 0.001 * total
