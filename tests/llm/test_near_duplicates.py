import random
import re

from marquee.llm.components import components
from marquee.llm.near_duplicates import least_matches, near_duplicate_groups

SCHEMA = "doc_id long, text string, component_id int"


def roots(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def expected(rows, k, share):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j:j + k]) for j in range(max(1, len(words) - k + 1))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= share * len(sets[a] | sets[b])]
    root = roots(sets, links)
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(0, None), (1, ""), (2, "one TWO"), (3, "One two"), (4, "one"), (5, "É x y z"), (6, "é x y z")]
    for _ in range(12):
        base = [rng.choice("abcdefghijklmnop") * rng.randrange(1, 4) for _ in range(rng.choice([12, 80, 300]))]
        for _ in range(rng.choice([1, 3, 12])):
            rows.append((len(rows), " ".join(base)))
            base = list(base)
            for _ in range(rng.randrange(3)):
                base[rng.randrange(len(base))] = f"w{rng.random()}"
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, 3, 85).collect()}
    assert got == expected(rows, 3, 85)


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (200, 201), (201, 200), (200, 201)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {n: r for n, r in roots({x for e in links for x in e}, links).items()}


def test_pruning_bound_and_empty_table(spark):
    assert least_matches(100, 0.85, 1e-6) < 70 and least_matches(1, 0.5, 0.2) == 0
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
