"""Address clusters and premise groups against brute-force answers."""

from __future__ import annotations

import itertools


from rillbill.operators.graph import connected_components
from rillbill.plans import premises
from rillbill.plans.stages import normalized_address_keys
from rillbill.sources.tables import load_tables
from tests.golden import golden_tables


def edit_distance(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(members), len(members)) for members in groups.values() for n in members}


def test_connected_components_chain_and_star(spark):
    # A long chain and a star: labels are component minima.
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, j) for j in range(101, 130)]
    edges = spark.createDataFrame(chain + star, "src long, dst long")
    nodes = spark.createDataFrame([(n,) for n in range(1, 131)] + [(500,)], "node long")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    want = components(list(range(1, 131)) + [500], chain + star)
    assert got == {n: c for n, (c, _) in want.items()}


def brute_clusters(keys):
    def split(k):
        return (k.split(" ", 1) + [""])[:2] if " " in k else [k, ""]
    edges = [(a, b) for a, b in itertools.combinations(keys, 2)
             if split(a)[0] == split(b)[0] and edit_distance(split(a)[1], split(b)[1]) <= 2]
    return components(keys, edges)


def test_address_variant_clusters_match_brute_force(spark, data_dir):
    tables = load_tables(spark, f"{data_dir}/sf0.01")
    keys = sorted({r.norm_key for r in normalized_address_keys(tables).collect() if r.norm_key is not None})
    # Invented typo variants so that some clusters have several members.
    extra = ["2400 QUARY BEND RD", "2400 QUARRY BND RD", "2400 QUARRY BEND", "2401 QUARRY BEND RD"]
    lots = tables.lots.unionByName(spark.createDataFrame(
        [(9_000_000 + i, k.split(" ", 1)[0], "", k.split(" ", 1)[1], None, None, None, None, None)
         for i, k in enumerate(extra)], tables.lots.schema))
    got = {r.norm_key: (r.cluster_key, r.cluster_size)
           for r in premises.address_variant_clusters(tables.replace(lots=lots)).collect()}
    assert got == brute_clusters(sorted(set(keys) | set(extra)))
    assert got["2400 QUARY BEND RD"] == ("2400 QUARRY BEND RD", 3)


def test_close_addresses_are_found_without_broadcasting_them(spark):
    # Invented streets under one number: some a letter or two apart, some not.
    rests = ["MAIN ST", "MAIN STR", "MAN ST", "MIAN ST", "ELM ST", "ELMS RD", "OAK AVE", "OAK AV", "", "A", "ABC", "MAIN ST W"]
    keys = spark.createDataFrame([(f"{number} {rest}", number, rest) for number in ("10", "20") for rest in rests],
                                 "norm_key string, number string, rest string")
    want = {(f"{number} {a}", f"{number} {b}") for number in ("10", "20")
            for a, b in itertools.permutations(rests, 2) if a < b and edit_distance(a, b) <= 2}
    for together in (2, 100):
        found = premises.close_addresses(keys, together)
        assert {tuple(row) for row in found.collect()} == want
        joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines()
                 if "Join" in line and "strategy=merge" in line]
        assert len(joins) == 2


def test_premise_groups_match_brute_force(spark):
    tables = golden_tables(spark)
    got = {(r.cust_no, r.cust_sequence): ((r.group_cust_no, r.group_cust_sequence), r.group_size)
           for r in premises.premise_groups(tables).collect()}
    accts = [(r.cust_no, r.cust_sequence, r.lot_no) for r in tables.accounts.collect()]
    norm = {r.lot_no: r.norm_key for r in normalized_address_keys(tables).collect()}
    edges = []
    for (a, b) in itertools.combinations(accts, 2):
        if a[0] == b[0] or (a[2] is not None and a[2] == b[2]) or (
                norm.get(a[2]) is not None and norm.get(a[2]) == norm.get(b[2])):
            edges.append(((a[0], a[1]), (b[0], b[1])))
    assert got == components([(a[0], a[1]) for a in accts], edges)


def test_address_variant_groups_finds_spellings(spark):
    df = premises.address_variant_groups(golden_tables(spark))
    rows = {r.norm_key: (r.n_variants, r.n_lots, r.variants) for r in df.collect()}
    # Spellings that differ only in case share one address key, so they are not variants.
    assert "20 N BIRCH AVE" not in rows
    assert rows["30 CEDAR BLVD"] == (2, 2, ["30  Cedar Blvd", "30  Cedar Boulevard"])
    assert all(v[0] >= 2 for v in rows.values())


def test_premise_groups_match_brute_force_on_tables(spark, data_dir):
    tables = load_tables(spark, f"{data_dir}/sf0.01")
    got = {(r.cust_no, r.cust_sequence): ((r.group_cust_no, r.group_cust_sequence), r.group_size)
           for r in premises.premise_groups(tables).collect()}
    accts = [(r.cust_no, r.cust_sequence, r.lot_no) for r in tables.accounts.collect()]
    norm = {r.lot_no: r.norm_key for r in normalized_address_keys(tables).collect()}
    edges = [((a[0], a[1]), (b[0], b[1])) for a, b in itertools.combinations(accts, 2)
             if a[0] == b[0] or (a[2] is not None and a[2] == b[2])
             or (norm.get(a[2]) is not None and norm.get(a[2]) == norm.get(b[2]))]
    assert got == components([(a[0], a[1]) for a in accts], edges)
