"""Tests for fuzzy name matching, including a brute-force pairwise check. All customer data is synthetic."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from tallyhouse.plans.name_matching import match_similar_customers
from tallyhouse.queries import quality
from tallyhouse.queries.statements import render_sql
from tallyhouse.schema import CUSTOMERS
from tests import brute_force
from tests.support import query_duckdb_records, create_raw_df


def is_one_edit_apart(left, right):
    left_only = set(left.split()) - set(right.split())
    right_only = set(right.split()) - set(left.split())
    if len(left_only) != 1 or len(right_only) != 1:
        return not left_only and not right_only
    shorter, longer = sorted([*left_only, *right_only], key=len)
    variants = set()
    for pos in range(len(longer)):
        prefix, suffix = longer[:pos], longer[pos + 1 :]
        variants |= {
            prefix + suffix,
            prefix + shorter[pos : pos + 1] + suffix,
            prefix + suffix[:1] + longer[pos] + suffix[1:],
        }
    return shorter in variants


def make_dissimilar_customers(count):
    return [(f"S{i}", f"{i} {i}x", None) for i in range(count)]


def persons(spark, customers, **options):
    matches_df = match_similar_customers(
        create_raw_df(spark, CUSTOMERS, customers), **options
    )
    return dict(matches_df.select("line_no", "person_id").collect())


def test_name_variants_resolve_to_same_person(spark):
    customers = [
        ("C1", "João Ferreira", "joao@example.test"),
        ("C2", "FERREIRA, JOAO", "other@example.test"),
        ("C3", "João Fereira", " JOAO@example.test"),
        ("C01", "Joao Ferriera", None),
        ("C5", "Joana Ferreira", "joao@example.test"),
        ("C6", "Ana Lima", None),
        ("C7", "Ada Lima", None),
        ("C8", "Account_100001", None),
        ("C9", "Account_100002", None),
        ("C10", "NA", None),
        ("C11", "NA", None),
    ]
    matches = sorted(
        match_similar_customers(
            create_raw_df(spark, CUSTOMERS, customers + make_dissimilar_customers(200))
        ).collect()
    )
    assert [
        (m.line_no, m.person_id, m.person_records, m.same_id, m.same_email)
        for m in matches
    ] == [
        (1, 1, 4, True, True),
        (2, 1, 4, False, False),
        (3, 1, 4, False, True),
        (4, 1, 4, True, False),
    ]
    assert [match.name_similarity for match in matches] == pytest.approx(
        [1, 1, 12 / 13, 11 / 13]
    )


def test_common_name_alone_does_not_match(spark):
    filler_names = [f"{token} {i}" for i in range(100) for token in ("Maria", "Silva")]
    names = [
        "Maria Silva",
        "Silva, Maria",
        "Quirino Zabal",
        "Zabal, Quirino",
        *filler_names,
    ]
    customers = [(f"C{i}", name, None) for i, name in enumerate(names)] + [
        ("C0", "MARIA SILVA", None)
    ]
    assert persons(spark, customers) == {1: 1, len(customers): 1, 3: 3, 4: 3}


@pytest.mark.parametrize("others", [0, 5000])
def test_typos_match_with_shared_email_and_do_not_chain_without_it(spark, others):
    customers = [
        ("C1", "Katherine Johnson", "kj@example.test"),
        ("C2", "Katharine Jonson", "kj@example.test"),
        ("C3", "John Smith", "js@example.test"),
        ("C4", "Jonh Smith", "js@example.test"),
    ]
    for name in ("Maria", "Mario", "Marco", "Marta", "Dario"):
        customers.append((name, f"{name} Silva", f"{name}@example.test"))
    assert persons(spark, customers + make_dissimilar_customers(others)) == {
        1: 1,
        2: 1,
        3: 3,
        4: 3,
    }


@pytest.mark.parametrize("others", [0, 5000])
def test_typo_in_rare_name_matches_without_shared_id_or_email(spark, others):
    customers = [
        ("C1", "Quirino Zabaleta", "qz@example.test"),
        ("C2", "Quirino Zabaletta", None),
    ]
    customers += [
        (name, f"{name} Silva", None)
        for name in ("Maria", "Mario", "Marco", "Marta", "Dario")
    ]
    # Also one edit apart, but both tokens occur in other customers' names, so neither is treated as a typo.
    valid_names = [
        "Alexander Okonkwo",
        "Alexandre Okonkwo",
        "Alexander Huber",
        "Alexandre Petit",
    ]
    customers += [(name, name, None) for name in valid_names]
    assert persons(spark, customers + make_dissimilar_customers(others)) == {1: 1, 2: 1}


def test_precision_and_recall_for_typos_without_shared_id_or_email(spark):
    rng = Random(0)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    given_names, family_names = (
        ["".join(rng.choices(syllables, k=rng.randint(3, 5))) for _ in range(1000)]
        for _ in "ab"
    )
    names = sorted(
        {f"{rng.choice(given_names)} {rng.choice(family_names)}" for _ in range(3000)}
    )
    expected_links = {}
    # Inject synthetic typos.
    for line_no in rng.sample(range(1, len(names) + 1), 300):
        token, other_token = rng.sample(names[line_no - 1].split(), 2)
        pos = rng.randrange(len(token) - 1)
        first, second = token[pos : pos + 2]
        typo = rng.choice(
            [second, second + first, f"x{second}", first + first + second]
        )
        names.append(f"{token[:pos]}{typo}{token[pos + 2 :]} {other_token}")
        expected_links[len(names)] = line_no
    person_ids = persons(spark, [(f"C{i}", name, None) for i, name in enumerate(names)])
    predicted_links = {
        (line_no, person_id)
        for line_no, person_id in person_ids.items()
        if line_no != person_id
    }
    assert len(predicted_links & expected_links.items()) >= 0.98 * max(
        len(predicted_links), len(expected_links)
    )


def test_precision_and_recall_for_common_names(spark):
    rng = Random(0)
    given_names = "Maria Mario Marco Marta Dario Ana Ada Jose Joao John Joan Luis Lucia Paulo Paula".split()
    family_names = "Silva Silvia Lima Lime Santos Souza Sousa Costa Rocha Smith".split()
    customers, ground_truth = [], []
    for person_id in range(1500):
        name = f"{rng.choice(given_names)} {rng.choice(family_names)}"
        email = (
            "none@example.test" if person_id % 3 == 0 else f"p{person_id}@example.test"
        )
        pos = rng.randrange(len(name) - 3, len(name) - 1)
        misspelt = name[:pos] + name[pos + 1] + name[pos] + name[pos + 2 :]
        duplicates = [
            (f"C0{person_id}", misspelt, f"new{person_id}@example.test"),
            (f"C{person_id}", name.upper(), None),
        ]
        duplicates += [(f"D{person_id}", misspelt, email)] * (person_id % 3 > 0)
        person_records = [
            (f"C{person_id}", name, email),
            *rng.sample(duplicates, rng.choice([0, 0, 0, 1, 2])),
        ]
        customers, ground_truth = customers + person_records, ground_truth + [
            person_id
        ] * len(person_records)

    def count_pairs(cluster_labels):
        return sum(size * (size - 1) // 2 for size in Counter(cluster_labels).values())

    person_ids = persons(spark, customers)
    true_positives = count_pairs(
        (person_id, ground_truth[line_no - 1])
        for line_no, person_id in person_ids.items()
    )
    assert true_positives >= 0.98 * count_pairs(
        person_ids.values()
    ) and true_positives >= 0.98 * count_pairs(ground_truth)


def test_blocking_keys_produce_same_matches_as_brute_force(spark, like_a_cluster):
    rng = Random(0)
    tokens = ("".join(rng.choices("abcde", k=rng.randint(3, 7))) for _ in range(400))
    names = [f"{token} {rng.choice(['xxy', 'xxzzz', 'xxzzw'])}" for token in tokens] + [
        "xxzzz hot"
    ] * 200
    pairs = [
        pair
        for pair in combinations(range(len(names)), 2)
        if is_one_edit_apart(names[pair[0]], names[pair[1]])
    ]
    expected = brute_force.find_connected_components(range(len(names)), pairs)
    component_sizes = Counter(expected.values())
    person_ids = persons(
        spark, [(None, name, None) for name in names], min_confidence=0
    )
    assert person_ids == {
        index + 1: component + 1
        for index, component in expected.items()
        if component_sizes[component] > 1
    }


def test_most_accounts_with_shared_email_are_matched(spark, sample_dir):
    person_ids = dict(
        quality.similar_customer_matching(spark, sample_dir)
        .select("line_no", "person_id")
        .collect()
    )
    lines_by_email = defaultdict(list)
    for customer in query_duckdb_records(sample_dir, render_sql("parsed_customers")):
        if customer["customer_name"] and "@" in (customer["customer_email"] or ""):
            lines_by_email[customer["customer_email"].strip().lower()].append(
                customer["line_no"]
            )
    match_flags = [
        len({person_ids.get(line_no, line_no) for line_no in lines}) == 1
        for lines in lines_by_email.values()
        if len(lines) > 1
    ]
    assert sum(match_flags) >= 0.95 * len(match_flags) > 0
