"""Data-quality checks and load constraints over staged and curated tables.

A check returns the offending rows and passes when it returns none. The
declared test suite of the curated tables is: ``idg`` unique and not NULL,
``idpar``, ``idmutation`` and ``vefa`` not NULL, postcodes of exactly five
characters, class ``idg``, ``libelle`` and ``surface`` not NULL and class
areas of at least 1.0 ("strictly positive" in this project's sense).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.operators.id_sets import repeated_ids, rows_without_parent

# Required (NOT NULL) columns of the curated tables.
MUTATIONS_REQUIRED = ("idg", "idpar", "idmutation", "vefa", "datemut", "valeur_fonciere")
CLASSES_REQUIRED = ("idg", "libelle", "surface")

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
PRICE_LIMIT = 1e13      # decimal(15,2) holds less than 10^13
SURFACE_LIMIT = 1e10    # decimal(12,2) holds less than 10^10

# Declared tests: (table, column, check, argument).
DECLARED_TESTS = (
    ("mutations", "idg", "unique", None),
    ("mutations", "idg", "not_null", None),
    ("mutations", "idpar", "not_null", None),
    ("mutations", "idmutation", "not_null", None),
    ("mutations", "vefa", "not_null", None),
    ("mutations", "codepostal", "text_length", 5),
    ("classes", "idg", "not_null", None),
    ("classes", "libelle", "not_null", None),
    ("classes", "surface", "not_null", None),
    ("classes", "surface", "strict_positive", None),
)


def not_null_violation(col: Column) -> Column:
    return col.isNull()


def text_length_violation(col: Column, n: int) -> Column:
    """Non-NULL text whose length in characters is not ``n``; no trimming."""
    return col.isNotNull() & (F.char_length(col) != n)


def strict_positive_violation(col: Column) -> Column:
    """Values below 1.0 fail; NULL passes."""
    return col < 1.0


def violation(check: str, col: Column, argument: int | None = None) -> Column:
    """Whether a value fails a declared test that looks at single rows."""
    return {"not_null": lambda: not_null_violation(col), "strict_positive": lambda: strict_positive_violation(col),
            "text_length": lambda: text_length_violation(col, argument)}[check]()


def check_not_null(mutations: DataFrame, column: str = "codepostal") -> DataFrame:
    return mutations.where(not_null_violation(F.col(column))).select("run_id", "idg")


def check_unique(mutations: DataFrame, column: str = "idpar",
                 run_id: int | None = None) -> DataFrame:
    """Non-NULL values occurring in more than one row, with their row counts."""
    rows = mutations if run_id is None else mutations.where(F.col("run_id") == run_id)
    return (rows.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def check_strict_positive(classes: DataFrame, column: str = "surface") -> DataFrame:
    return (classes.where(strict_positive_violation(F.col(column)))
            .select("run_id", "idg", "libelle", F.col(column).alias("surface")))


def check_text_length(mutations: DataFrame, column: str = "codepostal", n: int = 5) -> DataFrame:
    return (mutations.where(text_length_violation(F.col(column), n))
            .select("run_id", "idg", F.col(column).alias("value"),
                    F.char_length(column).alias("len")))


def _declared_failures(table: str, df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Failure counts of every declared test on one table, per ``group``.

    All counting tests run in one aggregate; uniqueness needs its own
    grouping by value and is unioned in.
    """
    tests = [t for t in DECLARED_TESTS if t[0] == table]
    counted = []
    for _, column, check, arg in tests:
        if check != "unique":
            counted.append((column, check, F.count_if(violation(check, F.col(column), arg))))
    aggs = [expr.alias(f"{c}|{k}") for c, k, expr in counted]
    wide = df.groupBy(*group).agg(*aggs) if group else df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(k).alias("check_name"),
                 F.col(f"`{c}|{k}`").alias("failures")) for c, k, _ in counted]))
    long = wide.select(*group, stack.alias("t")).select(
        *group, F.lit(table).alias("table_name"), "t.column_name", "t.check_name", "t.failures")
    for _, column, check, _ in tests:
        if check != "unique":
            continue
        repeated = (df.where(F.col(column).isNotNull()).groupBy(*group, column).count()
                    .where(F.col("count") > 1))
        labels = [F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                  F.lit(check).alias("check_name")]
        if group:
            repeated = repeated.groupBy(*group).agg(F.count(F.lit(1)).alias("f"))
            base = df.select(*group).distinct()
            uniq = (base.join(repeated, list(group), "left")
                    .select(*group, *labels,
                            F.coalesce("f", F.lit(0)).cast("bigint").alias("failures")))
        else:
            uniq = repeated.agg(F.count(F.lit(1)).alias("failures")).select(*labels, "failures")
        long = long.unionByName(uniq)
    return long


def quality_report(mutations: DataFrame, classes: DataFrame,
                   group: Sequence[str] = ("run_id",)) -> DataFrame:
    """Every declared test per ``group`` (default: per run), passing ones included.

    Columns: *group, table_name, column_name, check_name, failures, passed.
    Groups present in only one table get zero failures for the other's tests.
    """
    group = list(group)
    report = _declared_failures("mutations", mutations, group).unionByName(
        _declared_failures("classes", classes, group))
    if group:
        keys = mutations.select(*group).union(classes.select(*group)).distinct()
        tests = F.explode(F.array(*[
            F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                     F.lit(k).alias("check_name")) for t, c, k, _ in DECLARED_TESTS]))
        grid = keys.select(*group, tests.alias("t")).select(*group, "t.*")
        ids = group + ["table_name", "column_name", "check_name"]
        report = (grid.join(report, [grid[c].eqNullSafe(report[c]) for c in ids], "left")
                  .select(*[grid[c] for c in ids],
                          F.coalesce(report["failures"], F.lit(0)).cast("bigint").alias("failures")))
    return report.withColumn("passed", F.col("failures") == 0)


def constraint_check(mutations: DataFrame, classes: DataFrame) -> DataFrame:
    """Per run of ``mutations``: violations of the curated tables' load constraints.

    Constraints: repeated ``idg`` values, NULLs in required columns of both
    tables, and class rows (of batches that have parent rows) whose ``idg`` has
    no parent row in the run. Zero-violation rows are included.
    """
    runs = mutations.select("run_id").distinct()
    m_nulls = mutations.groupBy("run_id").agg(*[
        F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in MUTATIONS_REQUIRED])
    repeated = repeated_ids(mutations, "run_id").groupBy("run_id").agg(F.count(F.lit(1)).alias("idg_repeated"))
    c_nulls = classes.groupBy("run_id").agg(*[
        F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in CLASSES_REQUIRED])
    parent_batches = mutations.select("run_id", "batch").distinct()
    orphans = (rows_without_parent(classes.select("run_id", "batch", "idg"), mutations, "run_id")
               .join(parent_batches, ["run_id", "batch"], "left_semi").groupBy("run_id").agg(F.count(F.lit(1)).alias("orphan_class")))
    wide = (runs.join(m_nulls, "run_id", "left").join(repeated, "run_id", "left")
            .join(c_nulls.select("run_id", *[F.col(f"null_{c}").alias(f"c_null_{c}")
                                             for c in CLASSES_REQUIRED]), "run_id", "left")
            .join(orphans, "run_id", "left"))
    entries = ([("mutations", "idg_repeated", "idg_repeated")]
               + [("mutations", f"null_{c}", f"null_{c}") for c in MUTATIONS_REQUIRED]
               + [("classes", f"null_{c}", f"c_null_{c}") for c in CLASSES_REQUIRED]
               + [("classes", "orphan_class", "orphan_class")])
    stack = F.explode(F.array(*[
        F.struct(F.lit(t).alias("table_name"), F.lit(n).alias("constraint_name"),
                 F.coalesce(F.col(src), F.lit(0)).cast("bigint").alias("violations"))
        for t, n, src in entries]))
    return (wide.select("run_id", stack.alias("v")).select("run_id", "v.*")
            .withColumn("ok", F.col("violations") == 0))


def foreign_key_check(mutations: DataFrame, classes: DataFrame) -> DataFrame:
    """Class rows (repeats kept) with no parent row of the same run and idg."""
    return rows_without_parent(classes.select("run_id", "batch", "idg", "libelle", "surface"), mutations, "run_id")


def cast_overflow_rows(mutations: DataFrame, classes: DataFrame) -> DataFrame:
    """Rows whose values cannot be narrowed to the curated types, one per failing column."""
    def out_of_int(c: str) -> Column:
        return (F.col(c) < INT_MIN) | (F.col(c) > INT_MAX)

    checks = [
        ("idg", out_of_int("idg")),
        ("idmutation", out_of_int("idmutation")),
        ("valeur_fonciere", F.abs(F.round("valeur_fonciere", 2)) >= PRICE_LIMIT),
    ]
    m = mutations.select("run_id", "idg", F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), failing.alias("failing"),
                 F.col(name).cast("string").alias("value")) for name, failing in checks]))
        .alias("c"))
    m = (m.where("c.failing").select(F.lit("mutations").alias("tbl"), "run_id", "idg",
                                     "c.column_name", "c.value"))
    c = (classes.where(F.abs(F.round("surface", 2)) >= SURFACE_LIMIT)
         .select(F.lit("classes").alias("tbl"), "run_id", "idg",
                 F.lit("surface").alias("column_name"),
                 F.col("surface").cast("string").alias("value")))
    return m.unionByName(c)


def search_filter(mutations: DataFrame, max_price: float = 1e17,
                  before: str = "2025-08-15") -> DataFrame:
    """Rows inside the extraction's search bounds: price <= 1e17 and date before the cut-off."""
    return (mutations.where((F.col("valeur_fonciere") <= F.lit(max_price))
                            & (F.col("datemut") < F.lit(before).cast("date")))
            .select("run_id", "idg", "idmutation", "idpar", "datemut", "valeur_fonciere"))


def staged_batch_pairing(mutations: DataFrame, classes: DataFrame) -> DataFrame:
    """Each (run, batch) of either table with row counts and pairing status."""
    p = mutations.groupBy("run_id", "batch").agg(F.count(F.lit(1)).alias("parent_rows"))
    c = classes.groupBy("run_id", "batch").agg(F.count(F.lit(1)).alias("class_rows"))
    j = p.join(c, ["run_id", "batch"], "full_outer")
    status = (F.when(F.col("parent_rows").isNotNull() & F.col("class_rows").isNotNull(), "paired")
              .when(F.col("parent_rows").isNotNull(), "no_classes")
              .otherwise("orphan_classes"))
    return j.select("run_id", "batch",
                    F.coalesce("parent_rows", F.lit(0)).cast("bigint").alias("parent_rows"),
                    F.coalesce("class_rows", F.lit(0)).cast("bigint").alias("class_rows"),
                    status.alias("status"))


CHECK_NOT_NULL_SQL = "SELECT run_id, idg FROM staged_mutations WHERE codepostal IS NULL"

CHECK_UNIQUE_SQL = """
SELECT idpar AS value, count(*) AS n FROM staged_mutations WHERE idpar IS NOT NULL
GROUP BY idpar HAVING count(*) > 1"""

CHECK_STRICT_POSITIVE_SQL = """
SELECT run_id, idg, libelle, surface FROM staged_classes WHERE surface < 1.0"""

CHECK_TEXT_LENGTH_SQL = """
SELECT run_id, idg, codepostal AS value, length(codepostal) AS len FROM staged_mutations
WHERE codepostal IS NOT NULL AND length(codepostal) <> 5"""

FOREIGN_KEY_CHECK_SQL = """
SELECT run_id, batch, idg, libelle, surface FROM staged_classes c
WHERE NOT EXISTS (SELECT 1 FROM staged_mutations m WHERE m.run_id = c.run_id AND m.idg = c.idg)"""

SEARCH_FILTER_SQL = """
SELECT run_id, idg, idmutation, idpar, datemut, valeur_fonciere FROM staged_mutations
WHERE valeur_fonciere <= 1e17 AND datemut < DATE '2025-08-15'"""

STAGED_BATCH_PAIRING_SQL = """
WITH p AS (SELECT run_id, batch, count(*) AS parent_rows FROM staged_mutations GROUP BY ALL),
c AS (SELECT run_id, batch, count(*) AS class_rows FROM staged_classes GROUP BY ALL)
SELECT coalesce(p.run_id, c.run_id) AS run_id, coalesce(p.batch, c.batch) AS batch,
       coalesce(parent_rows, 0) AS parent_rows, coalesce(class_rows, 0) AS class_rows,
       CASE WHEN p.batch IS NOT NULL AND c.batch IS NOT NULL THEN 'paired'
            WHEN p.batch IS NOT NULL THEN 'no_classes' ELSE 'orphan_classes' END AS status
FROM p FULL OUTER JOIN c ON p.run_id = c.run_id AND p.batch = c.batch"""

CAST_OVERFLOW_ROWS_SQL = """
SELECT 'mutations' AS tbl, run_id, idg, 'idg' AS column_name, idg::VARCHAR AS value
FROM staged_mutations WHERE idg NOT BETWEEN -2147483648 AND 2147483647
UNION ALL
SELECT 'mutations', run_id, idg, 'idmutation', idmutation::VARCHAR
FROM staged_mutations WHERE idmutation NOT BETWEEN -2147483648 AND 2147483647
UNION ALL
SELECT 'mutations', run_id, idg, 'valeur_fonciere', valeur_fonciere::VARCHAR
FROM staged_mutations WHERE abs(round(valeur_fonciere, 2)) >= 1e13
UNION ALL
SELECT 'classes', run_id, idg, 'surface', surface::VARCHAR
FROM staged_classes WHERE abs(round(surface, 2)) >= 1e10"""

QUALITY_REPORT_SQL = """
WITH runs AS (SELECT run_id FROM staged_mutations UNION SELECT run_id FROM staged_classes),
m AS (SELECT run_id, count(*) FILTER (WHERE idg IS NULL) AS n_idg,
             count(*) FILTER (WHERE idpar IS NULL) AS n_idpar,
             count(*) FILTER (WHERE idmutation IS NULL) AS n_idmutation,
             count(*) FILTER (WHERE vefa IS NULL) AS n_vefa,
             count(*) FILTER (WHERE codepostal IS NOT NULL AND length(codepostal) <> 5) AS t_cp
      FROM staged_mutations GROUP BY run_id),
u AS (SELECT run_id, count(*) AS u_idg FROM (
        SELECT run_id, idg FROM staged_mutations WHERE idg IS NOT NULL
        GROUP BY ALL HAVING count(*) > 1) GROUP BY run_id),
c AS (SELECT run_id, count(*) FILTER (WHERE idg IS NULL) AS n_idg,
             count(*) FILTER (WHERE libelle IS NULL) AS n_libelle,
             count(*) FILTER (WHERE surface IS NULL) AS n_surface,
             count(*) FILTER (WHERE surface < 1.0) AS p_surface
      FROM staged_classes GROUP BY run_id),
w AS (SELECT runs.run_id, m.*, u.u_idg, c.n_idg AS c_idg, c.n_libelle, c.n_surface, c.p_surface
      FROM runs LEFT JOIN m USING (run_id) LEFT JOIN u USING (run_id) LEFT JOIN c USING (run_id)),
l AS (
  SELECT run_id, 'mutations' AS table_name, 'idg' AS column_name, 'unique' AS check_name, u_idg AS failures FROM w
  UNION ALL SELECT run_id, 'mutations', 'idg', 'not_null', n_idg FROM w
  UNION ALL SELECT run_id, 'mutations', 'idpar', 'not_null', n_idpar FROM w
  UNION ALL SELECT run_id, 'mutations', 'idmutation', 'not_null', n_idmutation FROM w
  UNION ALL SELECT run_id, 'mutations', 'vefa', 'not_null', n_vefa FROM w
  UNION ALL SELECT run_id, 'mutations', 'codepostal', 'text_length', t_cp FROM w
  UNION ALL SELECT run_id, 'classes', 'idg', 'not_null', c_idg FROM w
  UNION ALL SELECT run_id, 'classes', 'libelle', 'not_null', n_libelle FROM w
  UNION ALL SELECT run_id, 'classes', 'surface', 'not_null', n_surface FROM w
  UNION ALL SELECT run_id, 'classes', 'surface', 'strict_positive', p_surface FROM w)
SELECT run_id, table_name, column_name, check_name, coalesce(failures, 0) AS failures,
       coalesce(failures, 0) = 0 AS passed FROM l"""

CONSTRAINT_CHECK_SQL = """
WITH runs AS (SELECT DISTINCT run_id FROM staged_mutations),
m AS (SELECT run_id, count(*) FILTER (WHERE idg IS NULL) AS idg, count(*) FILTER (WHERE idpar IS NULL) AS idpar,
             count(*) FILTER (WHERE idmutation IS NULL) AS idmutation, count(*) FILTER (WHERE vefa IS NULL) AS vefa,
             count(*) FILTER (WHERE datemut IS NULL) AS datemut,
             count(*) FILTER (WHERE valeur_fonciere IS NULL) AS valeur_fonciere
      FROM staged_mutations GROUP BY run_id),
r AS (SELECT run_id, count(*) AS n FROM (SELECT run_id, idg FROM staged_mutations WHERE idg IS NOT NULL
      GROUP BY ALL HAVING count(*) > 1) GROUP BY run_id),
c AS (SELECT run_id, count(*) FILTER (WHERE idg IS NULL) AS idg, count(*) FILTER (WHERE libelle IS NULL) AS libelle,
             count(*) FILTER (WHERE surface IS NULL) AS surface FROM staged_classes GROUP BY run_id),
o AS (SELECT run_id, count(*) AS n FROM staged_classes c
      WHERE EXISTS (SELECT 1 FROM staged_mutations m WHERE m.run_id = c.run_id AND m.batch = c.batch)
        AND NOT EXISTS (SELECT 1 FROM staged_mutations m WHERE m.run_id = c.run_id AND m.idg = c.idg)
      GROUP BY run_id),
l AS (
  SELECT runs.run_id, 'mutations' AS table_name, 'idg_repeated' AS constraint_name, r.n AS violations FROM runs LEFT JOIN r USING (run_id)
  UNION ALL SELECT run_id, 'mutations', 'null_idg', m.idg FROM runs LEFT JOIN m USING (run_id)
  UNION ALL SELECT run_id, 'mutations', 'null_idpar', m.idpar FROM runs LEFT JOIN m USING (run_id)
  UNION ALL SELECT run_id, 'mutations', 'null_idmutation', m.idmutation FROM runs LEFT JOIN m USING (run_id)
  UNION ALL SELECT run_id, 'mutations', 'null_vefa', m.vefa FROM runs LEFT JOIN m USING (run_id)
  UNION ALL SELECT run_id, 'mutations', 'null_datemut', m.datemut FROM runs LEFT JOIN m USING (run_id)
  UNION ALL SELECT run_id, 'mutations', 'null_valeur_fonciere', m.valeur_fonciere FROM runs LEFT JOIN m USING (run_id)
  UNION ALL SELECT run_id, 'classes', 'null_idg', c.idg FROM runs LEFT JOIN c USING (run_id)
  UNION ALL SELECT run_id, 'classes', 'null_libelle', c.libelle FROM runs LEFT JOIN c USING (run_id)
  UNION ALL SELECT run_id, 'classes', 'null_surface', c.surface FROM runs LEFT JOIN c USING (run_id)
  UNION ALL SELECT run_id, 'classes', 'orphan_class', o.n FROM runs LEFT JOIN o USING (run_id))
SELECT run_id, table_name, constraint_name, coalesce(violations, 0) AS violations,
       coalesce(violations, 0) = 0 AS ok FROM l"""
