from parcelflow.operators.markets import market_cube


def test_rows_are_not_copied_to_every_level(spark):
    # Made-up sale of two parcels in two departments; it counts once in the total.
    mutations = spark.createDataFrame(
        [(0, i, f"0{i}001000AA0001", 1, "Maison", 100.0, True) for i in (1, 2)],
        "run_id bigint, idg bigint, idpar string, idmutation bigint, typologie string, valeur_fonciere double, vendu boolean"
    ).selectExpr("*", "date'2020-01-01' AS datemut", "timestamp'2025-01-01' AS staged_at")
    classes = spark.createDataFrame([(0, 1, 30.0), (0, 2, 10.0)], "run_id bigint, idg bigint, surface double")
    cube = market_cube(mutations, classes)
    assert "Expand" not in cube._jdf.queryExecution().toString()
    rows = {tuple(r) for r in cube.collect()}
    assert (None, None, None, None, 1, 2, 100.0, 40.0) in rows
    assert (2020, "01", "01001", "Maison", 1, 1, 75.0, 30.0) in rows
    assert len(rows) == 2 * 2 * (2 + 2 + 1)
