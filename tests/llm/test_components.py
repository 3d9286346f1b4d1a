"""Connected components against a brute-force search."""

import random

from tablesight.llm.components import connected_components


def smallest_reachable(links):
    label = {node: node for link in links if link[0] != link[1] for node in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a != b and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(100, 130)]
    star = [(500, i) for i in range(501, 520)] + [(501, 500), (501, 500)]
    loose = [(rng.randrange(1000, 1060), rng.randrange(1000, 1060)) for _ in range(40)]
    links = [*chain, *star, *loose, (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    rows = [tuple(r) for r in found.select("node", "component").collect()]
    assert len(rows) == len(dict(rows))
    assert dict(rows) == smallest_reachable(links)


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
