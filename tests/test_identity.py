"""Identity clusters against a union-find over the same link rules."""

from __future__ import annotations

import random
import re

from orderlake.operators.identity import customer_identity_clusters


def _norm_email(e):
    if e is None:
        return None
    e = e.strip().lower()
    return e or None


def _norm_phone(p):
    if p is None:
        return None
    d = re.sub(r"[^0-9]", "", p)
    if d.startswith("62"):
        d = "0" + d[2:]
    return d if len(d) >= 8 else None


def test_clusters_match_union_find(spark):
    rnd = random.Random(5)
    # Made-up customers: shared emails in other case or with spaces, phones in several formats.
    emails = ["a@x.test", " A@X.test", "b@x.test", "", None, "c@x.test"]
    phones = ["+62 812-3456-7890", "0812 3456 7890", "(021) 555", "0899-1111-2222", None, "62899 1111 2222"]
    rows = [(f"C{i:03d}", rnd.choice(emails), rnd.choice(phones)) for i in range(60)]
    rows += [("C900", "chain1@x.test", "0811-0000-0001"), ("C901", "chain1@x.test", "0811-0000-0002"),
             ("C902", "chain2@x.test", "0811 0000 0002"), ("C903", "chain2@x.test", None)]
    df = spark.createDataFrame(rows, "customer_id string, email string, phone string")
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in customer_identity_clusters(df).collect()}

    parent = {c: c for c, _, _ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    seen = {}
    for c, e, p in rows:
        for g in (("e", _norm_email(e)), ("p", _norm_phone(p))):
            if g[1] is None:
                continue
            if g in seen:
                a, b = find(seen[g]), find(c)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                seen[g] = c
    clusters = {}
    for c, _, _ in rows:
        clusters.setdefault(find(c), []).append(c)
    expected = {}
    for members in clusters.values():
        for c in members:
            expected[c] = (min(members), len(members))
    assert got == expected
    assert got["C903"] == ("C900", 4)
