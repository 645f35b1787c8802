"""Identity clusters against a brute-force union-find over the same users."""

from __future__ import annotations

import re

import pytest

from shoplake import jobs
from shoplake.plans.customers import identity_graph
from tests.conftest import data_dir


def _email(e):
    if e is None:
        return None
    e = re.sub(r"^\s+|\s+$", "", e).lower()
    return e or None


def _phone(p):
    if p is None:
        return None
    d = re.sub(r"[^0-9]", "", p)
    return d[-10:] if len(d) >= 10 else None


def brute_force(rows):
    parent = {r["user_id"]: r["user_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in rows:
        for tok in (("e", _email(r["email"])), ("p", _phone(r["phone_number"]))):
            if tok[1] is None:
                continue
            if tok in owner:
                a, b = find(owner[tok]), find(r["user_id"])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[tok] = r["user_id"]
    groups = {}
    for u in parent:
        groups.setdefault(find(u), []).append(u)
    out = {}
    for members in groups.values():
        for u in members:
            out[u] = (min(members), len(members))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clusters_match_union_find(spark, scale):
    users = jobs.Build(spark, data_dir(scale)).users()
    from shoplake.operators.latest import latest_per_key
    current = [r.asDict() for r in latest_per_key(users, ["user_id"]).collect()]
    want = brute_force(current)
    got = {r["user_id"]: (r["cluster_id"], r["cluster_size"])
           for r in identity_graph(users).collect()}
    assert got == want


def test_chain_links_through_phone_and_email(spark):
    # Made-up accounts: a-b share an e-mail, b-c share a phone, d stands alone.
    rows = [("a", " X@Mail.com", "555-000-1111", "2024-01-01 00:00:00"),
            ("b", "x@mail.com", "+1 (555) 123-4567", "2024-01-01 00:00:00"),
            ("c", "other@mail.com", "5551234567", "2024-01-01 00:00:00"),
            ("d", "", "123", "2024-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "user_id string, email string, phone_number string, s string")
    df = df.selectExpr("user_id", "email", "phone_number",
                       "cast(s as timestamp_ntz) as _fivetran_synced")
    got = {r["user_id"]: (r["cluster_id"], r["cluster_size"]) for r in identity_graph(df).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1)}


def test_long_chain_converges(spark):
    # Made-up accounts linked in a chain u00-u01-...-u39 through alternating e-mails and phones.
    rows = []
    for i in range(40):
        email = f"m{i // 2}@x.org"
        phone = f"555{(i + 1) // 2:07d}"
        rows.append((f"u{i:02d}", email, phone))
    df = spark.createDataFrame(rows, "user_id string, email string, phone_number string")
    df = df.selectExpr("*", "cast('2024-01-01 00:00:00' as timestamp_ntz) as _fivetran_synced")
    got = {r.user_id: (r.cluster_id, r.cluster_size) for r in identity_graph(df).collect()}
    assert set(got.values()) == {("u00", 40)}


def test_long_chain_is_one_component(spark):
    from shoplake.operators.components import min_label_components
    # Made-up chain a0-a1-...-a9, each neighbour pair sharing one token.
    nodes = spark.createDataFrame([(f"a{i}",) for i in range(10)], "node string")
    edges = spark.createDataFrame(
        [(f"a{i}", f"t{i}") for i in range(10)] + [(f"a{i + 1}", f"t{i}") for i in range(9)],
        "node string, token string")
    assert {r.label for r in min_label_components(nodes, edges).collect()} == {"a0"}


def test_hot_token_and_isolated_nodes(spark):
    from shoplake.operators.components import min_label_components
    # Made-up graph: 200 nodes share one token, two nodes share none, one edge repeats.
    nodes = spark.createDataFrame([(f"n{i:03d}",) for i in range(202)], "node string")
    edges = spark.createDataFrame(
        [(f"n{i:03d}", "hot") for i in range(200)] + [("n000", "hot")],
        "node string, token string")
    got = {r.node: r.label for r in min_label_components(nodes, edges).collect()}
    assert len(got) == 202
    assert {got[f"n{i:03d}"] for i in range(200)} == {"n000"}
    assert got["n200"] == "n200" and got["n201"] == "n201"
