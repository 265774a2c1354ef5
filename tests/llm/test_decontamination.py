"""Tests for benchmark contamination detection. All questions are synthetic."""

import re

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import drop_contaminated, detect_contamination
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_parquet_records

DISTANCE_QUESTION_TEMPLATE = "{0} rides {2} {3} to the lake while {1} walks {4} {3}. How much further than {1} does {0} get in the end?"
ORIGINAL_QUESTION = DISTANCE_QUESTION_TEMPLATE.format("Alice", "Bob", 12, "miles", 3)
RECIPE_QUESTION_TEMPLATE = "A recipe for {0} cakes takes 6 {1} of flour and {2} {3} of milk. What goes into each of the {4} cakes?"
SHORT_QUESTION = "Name the largest desert planet"
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (9, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, "12 + 34 * 56 - 78 / 90 + 11 - 22 * 33 + 44"),
    (4, "too short"),
    (5, None),
    (6, ""),
    (7, RECIPE_QUESTION_TEMPLATE.format(4, "cups", 9, "cups", 4)),
    (None, "小明有三个苹果他又买了五个"),
]
FILLER = generate_text(40, 1)

# Each case is (text, expected benchmark item IDs, expected reparameterised flag).
CASES = [
    (ORIGINAL_QUESTION, [1], False),
    (ORIGINAL_QUESTION.upper().replace(" ", " \n "), [1], False),
    (ORIGINAL_QUESTION.lower(), [1], False),
    (" ".join(ORIGINAL_QUESTION.split()[3:17]), [1], False),
    (
        DISTANCE_QUESTION_TEMPLATE.format(
            "Mary Ann", "Émile", "1,250.5", "km", "forty-two"
        ),
        [1],
        True,
    ),
    (
        f"{DISTANCE_QUESTION_TEMPLATE.format('Ann', 'Joe', 1, 'km', 2)} or {DISTANCE_QUESTION_TEMPLATE.format('Joe', 'Kim', 5, 'feet', 7)}",
        [1],
        True,
    ),
    (
        f"{SHORT_QUESTION}! {generate_text(150_000, 2)} {ORIGINAL_QUESTION}",
        [1, 2],
        False,
    ),
    (BENCHMARK[3][1], [3], False),
    (
        f"Exercise {DISTANCE_QUESTION_TEMPLATE.format('Ann', 'Joe', 1, 'km', 2)}",
        [1],
        True,
    ),
    (f"Exercise {ORIGINAL_QUESTION}", [1], False),
    (DISTANCE_QUESTION_TEMPLATE.format("Ann Lee", "Joe Lee", 1, "km", 2), [1], True),
    (RECIPE_QUESTION_TEMPLATE.format(8, "liters", 1, "litre", 8), [7], True),
    (RECIPE_QUESTION_TEMPLATE.format(12, "kg", 5, "kilograms", "twelve"), [7], True),
    (RECIPE_QUESTION_TEMPLATE.format(8, "kg", 5, "grams", 8), [], False),
    (RECIPE_QUESTION_TEMPLATE.format("1.5", "kg", 5, "kg", "5.1"), [], False),
    (
        DISTANCE_QUESTION_TEMPLATE.format("Ann", "Joe", 1, "km", 2).replace(
            "Ann", "Exercise Kim", 1
        ),
        [],
        False,
    ),
    (DISTANCE_QUESTION_TEMPLATE.format("Ann", "Ann", 1, "km", 2), [], False),
    (
        "Ann rides 1 km to the lake while Joe walks 2 km. How much further than Kim does Lee get in the end?",
        [],
        False,
    ),
    (" ".join(ORIGINAL_QUESTION.split()[:10]), [], False),
    ("1 2 3 4 5 6 7 8 9 10 11 12 13 14 too short", [], False),
]


@pytest.fixture
def benchmark(spark):
    return with_conflicting_columns(
        create_df(spark, "item_id long, text string", BENCHMARK)
    )


def test_detects_copies_and_consistently_reparameterised_variants(spark, benchmark):
    texts = [f"{FILLER}. {text} {FILLER}" for text, _, _ in CASES]
    results_by_id = collect_by_id(
        detect_contamination(
            with_conflicting_columns(create_documents_df(spark, texts)), benchmark
        )
    )
    actual = {
        doc_id: (row.contaminated, row.item_ids, row.reparameterised)
        for doc_id, row in results_by_id.items()
    }
    assert actual == {
        doc_id: (bool(item_ids), item_ids, reparameterised)
        for doc_id, (_, item_ids, reparameterised) in enumerate(CASES)
    }
    assert (results_by_id[0].coverage, results_by_id[3].coverage) == (1, 14 / 23)


def test_detects_variants_of_questions_with_many_parameters(spark):
    speed_template = "{} runs {} {} in {} minutes. What is her average speed?"
    mean_template = "What is the mean of {}, {}, {}, {}, {} and {}?"
    sort_template = "Please put these values in order: {} and then tell which of them is the largest"
    benchmark_texts = [
        speed_template.format("Alice", 5, "km", 30),
        mean_template.format(1, 2, 3, 4, 5, 1),
        sort_template.format(list(range(10))),
    ]
    sort_variant = sort_template.format(list(range(30, 40)))
    cases = [
        (speed_template.format("Mary", 7, "miles", 45), [0], 1),
        (mean_template.format(9, 8, 7, 6, 5, 9), [1], 1),
        (sort_variant, [2], 1),
        (sort_variant.partition(" and ")[0], [2], 16 / 25),
        (sort_variant.partition(":")[2], [2], 19 / 25),
        (
            speed_template.format("Mary", 7, "miles", 45).replace("Mary", "nobody"),
            [],
            0,
        ),
        (mean_template.format(9, 8, 7, 6, 5, 4), [], 0),
        (str(list(range(30, 60))), [], 0),
    ]
    documents_df = create_documents_df(
        spark, [f"{FILLER}. {text}" for text, _, _ in cases]
    )
    results_by_id = collect_by_id(
        detect_contamination(
            documents_df,
            create_df(spark, "item_id long, text string", enumerate(benchmark_texts)),
        )
    )
    assert [results_by_id[doc_id][2:4] for doc_id in range(len(cases))] == [
        case[1:] for case in cases
    ]


def test_handles_nulls_empty_text_duplicate_ids_and_cjk(spark, benchmark):
    question_halves = SHORT_QUESTION.split(" ", 2)[:2], SHORT_QUESTION.split()[2:]
    rows = [
        (1, None),
        (2, ""),
        (3, ORIGINAL_QUESTION),
        (3, ORIGINAL_QUESTION),
        (3, FILLER),
        (None, ORIGINAL_QUESTION),
        (4, BENCHMARK[-1][1]),
    ]
    rows += [(5, " ".join(half)) for half in question_halves]
    documents_df = (
        with_conflicting_columns(create_documents_df(spark, rows))
        .coalesce(1)
        .sortWithinPartitions("doc_id", "text")
    )
    results = detect_contamination(documents_df, benchmark).collect()
    assert sorted(row.doc_id or 0 for row in results if row.contaminated) == [
        0,
        3,
        3,
        4,
    ]
    decontaminated_df = drop_contaminated(documents_df, benchmark)
    assert decontaminated_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in decontaminated_df.collect()) == [1, 2, 3, 5, 5]


def test_handles_empty_tables(spark, benchmark):
    assert (
        detect_contamination(create_documents_df(spark, []), benchmark).collect() == []
    )
    assert detect_contamination(
        create_documents_df(spark, [ORIGINAL_QUESTION]), benchmark.limit(0)
    ).collect() == [(0, False, [], 0, False)]


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    def normalise_text(text):
        return " ".join(["", *re.findall(r"\w+", text.casefold()), ""])

    item_text_by_id = {
        item["item_id"]: normalise_text(item["text"])
        for item in read_parquet_records(sample_dir, "benchmark")
    }
    results_by_id = collect_by_id(queries.benchmark_leaks(spark, sample_dir))
    for document in read_parquet_records(sample_dir, "documents"):
        text = normalise_text(document["text"])
        assert results_by_id[document["doc_id"]].item_ids == [
            item_id
            for item_id, item_text in item_text_by_id.items()
            if item_text in text
        ]
    assert any(row.contaminated for row in results_by_id.values())
