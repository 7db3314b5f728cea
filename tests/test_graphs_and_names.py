"""Check the iterative graph and fuzzy matching operators against brute-force results."""

from random import Random

from claimloom.jobs.parties.aliases import suggest_party_aliases
from claimloom.operators.components import connected_components
from claimloom.operators.hierarchy import resolve_party_roots
from tests.support import to_multiset, write_tables


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = Random(7)
    chain = rng.sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 400)),
        *((rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)),
        (-5, -5),
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    assert to_multiset(
        connected_components(
            spark.createDataFrame(edges * 2, "node long, neighbour long")
        )
    ) == to_multiset(expected)


def test_deep_hierarchies_resolve_as_rooted_dangling_or_cyclic(spark):
    rooted = [("TPA", n, n - 1 if n else None, f"name {n}") for n in range(20)]
    dangling = [("TPA", n, n - 1, None) for n in range(100, 140)]
    cyclic = [("Coverholder", n, (n + 1) % 5, None) for n in range(9)]
    schema = "party_role string, id long, parent_id long, party_name string"
    assert to_multiset(
        resolve_party_roots(spark.createDataFrame(rooted + dangling + cyclic, schema))
    ) == to_multiset(
        [
            *((role, n, "rooted", 0, "name 0", n) for role, n, *_ in rooted),
            *((role, n, "dangling", None, None, None) for role, n, *_ in dangling),
            *((role, n, "loop", None, None, None) for role, n, *_ in cyclic),
        ]
    )


def edit_distance(source, target):
    previous = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        current = [row]
        for column, target_char in enumerate(target):
            current.append(
                min(
                    previous[column + 1] + 1,
                    current[-1] + 1,
                    previous[column] + (source_char != target_char),
                )
            )
        previous = current
    return previous[-1]


def test_suggested_aliases_have_minimum_edit_distance(spark, tmp_path):
    rng = Random(3)

    def generate_names(count):
        alphabet = "aabBÉè損🌀 \t\N{NO-BREAK SPACE}"
        return [
            None,
            *(
                "".join(rng.choices(alphabet, k=rng.randrange(10)))
                for _ in range(count)
            ),
        ]

    def normalise(name):
        return (
            (name or "")
            .replace("\t", " ")
            .replace("\N{NO-BREAK SPACE}", " ")
            .strip(" ")
            .lower()
        )

    known_names = {"TPA": generate_names(150), "Coverholder": generate_names(4)}
    reported_names = generate_names(600)
    data_dir = write_tables(
        tmp_path,
        claims=[
            {"id": n, "tpa_name": name, "coverholder_name": name}
            for n, name in enumerate(reported_names)
        ],
        tpa_parties=[
            {"id": n, "tpa": name} for n, name in enumerate(known_names["TPA"])
        ],
        coverholder_parties=[
            {"id": n, "coverholder": name}
            for n, name in enumerate(known_names["Coverholder"])
        ],
    )

    spellings = list(map(normalise, reported_names))
    expected = []
    for role, names in known_names.items():
        for spelling in set(spellings) - set(map(normalise, names)):
            distance, party_id, name = min(
                (edit_distance(spelling, normalise(name)), n, name)
                for n, name in enumerate(names)
                if normalise(name)
            )
            suggestion = (
                (party_id, name, distance) if distance <= 2 else (None, None, None)
            )
            expected.append((role, spelling, spellings.count(spelling), *suggestion))
    assert {row[-1] for row in expected} == {1, 2, None}
    assert to_multiset(suggest_party_aliases(spark, data_dir)) == to_multiset(expected)
