"""Connected components and PageRank against plain-Python versions."""
from __future__ import annotations

import numpy as np

from caratflow.operators import graph


def union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_group = {}
    for n, g in links:
        by_group.setdefault(g, []).append(n)
    for members in by_group.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {n: find(n) for n in nodes}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {n: (min(m for m in nodes if comp[m] == comp[n]), sizes[comp[n]]) for n in nodes}


def test_connected_components(spark):
    nodes = [f"d{i:02d}" for i in range(20)]
    # a chain through alternating groups, a hot group, and loners
    links = [("d05", "g1"), ("d03", "g1"), ("d03", "g2"), ("d09", "g2"), ("d09", "g3"), ("d01", "g3"),
             ("d10", "hot"), ("d11", "hot"), ("d12", "hot"), ("d13", "hot"), ("d14", "hot"),
             ("d15", "g4"), ("d15", "g4")]
    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    ldf = spark.createDataFrame(links, "node string, group string")
    got = {r.node: (r.component, r.component_size) for r in graph.connected_components(ndf, ldf).collect()}
    assert got == union_find(nodes, links)


def numpy_pagerank(edges, d=0.85):
    nodes = sorted({s for s, _, _ in edges} | {t for _, t, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[idx[t], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        contrib = m @ np.divide(r, out, out=np.zeros(n), where=out > 0)
        r = (1 - d) / n + d * (contrib + dangling / n)
    return dict(zip(nodes, r))


def test_pagerank(spark):
    edges = [("a", "b", 1.0), ("a", "b", 1.0), ("a", "c", 1.0), ("b", "c", 1.0), ("c", "a", 1.0),
             ("c", "c", 1.0), ("d", "c", 1.0), ("b", "e", 1.0)]  # e has no out-edges
    df = spark.createDataFrame(edges, "src string, dst string, weight double")
    got = {r.node: r.rank for r in graph.pagerank(df).collect()}
    want = numpy_pagerank(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9, k
