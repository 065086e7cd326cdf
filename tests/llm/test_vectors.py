"""Near-duplicate vectors and components against brute force."""

import numpy as np

from seatwise.llm.components import connected_components
from seatwise.llm.embedding_dedup import near_duplicate_vectors


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(10, 40)]
    star = [(100, i) for i in range(101, 160)]
    edges = spark.createDataFrame(chain + star + [(7, 7), (None, 3)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 160)}}
    assert connected_components(edges.limit(0)).count() == 0


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(size=16) * (0.02 if i % 5 else 0.4)).tolist(), i % 2) for i in range(600)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 1), (903, rows[0][1], None),
           (904, [1.0, None] * 8, 0), (905, [], 0), (906, [1.0, 2.0], 0), (907, [2.0, 4.0], 0), (None, rows[1][1], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")
    found = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (x @ x.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    reach = near | np.eye(len(x), dtype=bool)
    while (wider := reach @ reach).sum() > reach.sum():
        reach = wider
    for i in range(len(x)):
        assert (found[i].n_links, found[i].component_id) == (near[i].sum(), reach[i].argmax())
    assert all(found[i].n_links == 0 and found[i].kept for i in (900, 901, 902, 903, 904, 905, None))
    assert found[907].component_id == 906 and found[906].n_links == 1
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_no_link_is_lost_in_a_dense_label(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=64) + rng.normal(size=(5000, 64)) * rng.uniform(0.13, 0.2, size=(5000, 1))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in near_duplicate_vectors(table).collect()}
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.98).sum(1) - 1
    assert 0 < (links > 0).sum() < len(x)
    assert [found[i] for i in range(len(x))] == links.tolist()
