import pytest

from parcelflow import jobs
from parcelflow.operators import analytics
from tests.compare import assert_same_rows

CASES = [
    ("commune_sales_summary", analytics.COMMUNE_SALES_SUMMARY_SQL),
    ("transaction_rollup", analytics.TRANSACTION_ROLLUP_SQL),
    ("price_per_m2_by_commune", analytics.PRICE_PER_M2_BY_COMMUNE_SQL),
    ("monthly_sales_by_commune", analytics.MONTHLY_SALES_BY_COMMUNE_SQL),
    ("rolling_12m_median_price", analytics.ROLLING_12M_MEDIAN_PRICE_SQL),
    ("land_use_mix_by_commune", analytics.LAND_USE_MIX_BY_COMMUNE_SQL),
    ("top_communes_by_sales", analytics.TOP_COMMUNES_BY_SALES_SQL),
    ("vefa_share_by_year", analytics.VEFA_SHARE_BY_YEAR_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_mid, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf_mid), sql, sf_mid)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), sql, odd_dir)
