"""Identity clusters equal the connected components found by a plain union-find."""

import pytest

from starloom.plans.feed_audit import customer_identity_clusters
from starloom.sources.tables import TableSet


def brute_force(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_link = {}
    for email, phone in rows:
        if email is None:
            continue
        parent.setdefault(email, email)
        links = ["e:" + email.strip().lower()]
        if phone is not None:
            digits = "".join(ch for ch in phone if ch.isdigit())
            if digits.startswith("001"):
                digits = digits[3:]
            if len(digits) >= 7:
                links.append("p:" + digits)
        for link in links:
            if link in by_link:
                union(email, by_link[link])
            else:
                by_link[link] = email
    clusters = {}
    for e in parent:
        clusters.setdefault(find(e), []).append(e)
    out = {}
    for members in clusters.values():
        cid = min(members)
        for e in members:
            out[e] = (cid, len(members))
    return out


def test_chains_are_followed(spark):
    # Made-up customers for the test: a -> b by phone, b -> c by case, d alone.
    rows = [("a@x.com", "555-123-4567"), ("B@x.com", "555 123 4567"), ("b@x.com ", None), ("b@x.com", "12"),
            ("d@x.com", "001-555-999-0000"), (None, "555-123-4567")]
    feed = spark.createDataFrame(rows, "Email string, PhoneNumber string")
    got = {r.Email: (r.cluster_id, r.cluster_size) for r in customer_identity_clusters(feed).collect()}
    assert got == brute_force(rows)
    assert got["a@x.com"] == ("B@x.com", 4)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_union_find(spark, request, folder):
    feed = TableSet(spark, request.getfixturevalue(folder)).read("sales_feed")
    rows = [(r.Email, r.PhoneNumber) for r in feed.select("Email", "PhoneNumber").collect()]
    got = {r.Email: (r.cluster_id, r.cluster_size) for r in customer_identity_clusters(feed).collect()}
    assert got == brute_force(rows)


def test_long_chain_is_one_component(spark):
    from starloom.operators.components import connected_components
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (950, 950), (1, None)], "a int, b int")
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {**dict.fromkeys(range(301), 0), 900: 900, 901: 900, 950: 950}
