import duckdb

from parcelflow import jobs
from parcelflow.operators import analytics, graph
from parcelflow.operators.graph import property_groups
from tests.compare import assert_same_rows, duck


def _union_find_groups(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_tx = {}
    for idpar, idm in pairs:
        find(idpar)
        by_tx.setdefault(idm, []).append(idpar)
    for members in by_tx.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for p in list(parent):
        comp.setdefault(find(p), []).append(p)
    out = {}
    for members in comp.values():
        gid = min(members)
        txs = {m for p_, m in pairs if p_ in set(members)}
        for p in members:
            out[p] = (gid, len(members), len(txs))
    return out


def test_property_groups_match_union_find(spark, sf_mid):
    got = {r.idpar: (r.group_id, r.group_size, r.transactions)
           for r in jobs.property_groups(spark, sf_mid).collect()}
    pairs = duck(sf_mid).execute(
        "SELECT DISTINCT idpar, idmutation FROM staged_mutations "
        "WHERE idpar IS NOT NULL AND idmutation IS NOT NULL").fetchall()
    assert got == _union_find_groups(pairs)


def test_property_groups_chain(spark):
    # Made-up chain A-B (sale 1), B-C (sale 2), C-D (sale 3) plus a lone parcel E.
    rows = [("B", 1), ("A", 1), ("C", 2), ("B", 2), ("D", 3), ("C", 3), ("E", 4)]
    df = spark.createDataFrame(rows, "idpar string, idmutation long")
    got = {r.idpar: (r.group_id, r.group_size, r.transactions)
           for r in property_groups(df).collect()}
    assert got == {"A": ("A", 4, 3), "B": ("A", 4, 3), "C": ("A", 4, 3), "D": ("A", 4, 3),
                   "E": ("E", 1, 1)}


def test_price_anomaly_flags_match_sql(spark, sf_mid):
    assert_same_rows(jobs.price_anomaly_flags(spark, sf_mid), analytics.PRICE_ANOMALY_FLAGS_SQL, sf_mid)


def test_long_chain_converges_to_its_smallest_parcel(spark):
    # Made-up chain of 40 parcels, each sale linking two neighbours, listed out of order.
    names = [f"P{i:03d}" for i in range(40)]
    rows = [(names[i], i) for i in range(39)] + [(names[i + 1], i) for i in range(39)]
    rows.reverse()
    df = spark.createDataFrame(rows, "idpar string, idmutation long")
    got = {r.idpar: (r.group_id, r.group_size, r.transactions) for r in property_groups(df).collect()}
    assert got == {n: ("P000", 40, 39) for n in names}


def test_parcels_sold_alone_stay_out_of_the_search(spark, monkeypatch):
    # Made-up sales: a chain of three, and ten parcels sold alone.
    rows = [("A", 1), ("B", 1), ("B", 2), ("C", 2), *[(f"Z{i}", 10 + i) for i in range(10)]]
    seen, search = [], graph.component_labels
    monkeypatch.setattr(graph, "component_labels", lambda links: seen.append(links.count()) or search(links))
    got = {tuple(r) for r in property_groups(spark.createDataFrame(rows, "idpar string, idmutation bigint")).collect()}
    assert seen == [2]
    assert got == {(p, "A", 3, 2) for p in "ABC"} | {(f"Z{i}", f"Z{i}", 1, 1) for i in range(10)}
