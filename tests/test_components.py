"""Connected components against a plain union-find."""

from domainsignals.operators.components import connected_components


def by_union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            lo, hi = sorted((root(a), root(b)))
            parent[hi] = lo
    return {x: root(x) for x in parent}


def test_chain_star_and_odd_edges(spark):
    chain = [(k, k + 1) for k in range(100, 400)]
    star = [(1000 + k, 999) for k in range(50)]
    odd = [(5, 5), (None, 7), (8, None), (2, 1), (1, 2), (2, 3), (2, 3)]
    edges = chain + star + odd
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == by_union_find(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
