"""All benchmark items and their modified copies are synthetic."""

import random
from itertools import combinations

import pytest

from quayside.llm import decontamination
from quayside.llm.decontamination import (
    SpacedSeeds,
    measure_contamination,
    decontaminate,
    find_overlaps,
)
from tests.llm.by_hand import tokens
from tests.tables import assert_rows

ITEM_SCHEMA = "item_id bigint, text string"
WORDS = [f"w{number}" for number in range(13)]


def reference_matches(docs, items):
    best_matches = {}
    for doc_id, text in docs:
        for item_id, item_text in items:
            doc_tokens, item_tokens = tokens(text), tokens(item_text)
            width = min(13, len(item_tokens))
            for start in range(len(doc_tokens) - width + 1) if width >= 7 else ():
                for item_start in range(len(item_tokens) - width + 1):
                    distance = sum(
                        a != b
                        for a, b in zip(
                            doc_tokens[start : start + width], item_tokens[item_start:]
                        )
                    )
                    if distance <= (2 if width == 13 else 0):
                        best_matches[doc_id, start, width] = min(
                            (distance, item_id),
                            best_matches.get((doc_id, start, width), (9, 0)),
                        )
    return [
        (*window, item_id, distance)
        for window, (distance, item_id) in best_matches.items()
    ]


@pytest.mark.parametrize("max_places", [0, 64])
def test_matches_up_to_two_substitutions_but_not_three(table, monkeypatch, max_places):
    monkeypatch.setattr(decontamination, "MAX_COMPARED_PLACES", max_places)
    substitutions = [
        positions for n in range(4) for positions in combinations(range(13), n)
    ]
    docs = [
        (n, " ".join("x" if i in positions else word for i, word in enumerate(WORDS)))
        for n, positions in enumerate(substitutions)
    ]
    overlaps_df = find_overlaps(table(docs), table([(1, " ".join(WORDS))], ITEM_SCHEMA))
    assert_rows(
        overlaps_df.select("doc_id", "n_substitutions"),
        [
            (n, len(positions))
            for n, positions in enumerate(substitutions)
            if len(positions) < 3
        ],
    )


@pytest.mark.parametrize("max_places", [1, 64])
def test_overlaps_match_brute_force_on_small_vocabulary(
    table, join_plan, monkeypatch, max_places
):
    monkeypatch.setattr(decontamination, "MAX_COMPARED_PLACES", max_places)
    rng = random.Random(3)
    docs = [
        (n, " ".join(rng.choices("abc", [3, 2, 1], k=rng.randrange(70))))
        for n in range(40)
    ]
    items = [
        (n, " ".join(rng.choices("ab", k=length)))
        for n, length in enumerate([6, 7, 8, 12, 13, 14, 40])
    ]
    expected = reference_matches(docs, items)
    assert {width for _, _, width, *_ in expected} >= {7, 13}
    assert_rows(
        find_overlaps(table(docs), table(items, ITEM_SCHEMA)).drop("text_key"), expected
    )


def test_shared_template_causes_no_false_matches_or_join_explosion(table):
    def make_question(subject):
        return "Which of the following is the best answer to " + " ".join(
            f"{subject}x{n}" for n in range(6)
        )

    items_df = table(
        [(n, make_question(f"item{n}")) for n in range(5_000)], ITEM_SCHEMA
    )
    docs_df = table(
        [
            (n, make_question(f"doc{n}" if n % 1_000 else f"item{n}"))
            for n in range(5_000)
        ]
    )
    expected = [
        (n, first_token, 13, n, 0)
        for n in range(0, 5_000, 1_000)
        for first_token in range(3)
    ]
    assert_rows(find_overlaps(docs_df, items_df).drop("text_key"), expected)


def test_handles_edge_case_rows(table, join_plan):
    item_text = " ".join(WORDS)
    items_df = table(
        [(7, item_text), (5, item_text), (6, None), (None, "")], ITEM_SCHEMA
    )
    contaminated_rows = [
        (1, "pad " * 300_000 + item_text),
        (None, ",\n".join(WORDS).upper()),
        (2, item_text),
        (2, item_text),
    ]
    clean_rows = [(2, "same id, other text"), (3, None), (4, ""), (None, "w0 w1")]
    docs_df = table(contaminated_rows + clean_rows)
    expected = [(doc_id, True, 13, [5]) for doc_id, _ in contaminated_rows] + [
        (doc_id, False, 0, []) for doc_id, _ in clean_rows
    ]
    assert_rows(measure_contamination(docs_df, items_df), expected)
    assert_rows(
        decontaminate(docs_df, items_df).select("doc_id", "text", "seed"),
        [(*row, "extra") for row in clean_rows],
    )


def test_empty_inputs_have_no_overlaps(table):
    assert_rows(
        measure_contamination(table([]), table([(1, " ".join(WORDS))], ITEM_SCHEMA)), []
    )
    assert_rows(
        measure_contamination(table([(1, " ".join(WORDS))]), table([], ITEM_SCHEMA)),
        [(1, False, 0, [])],
    )


def test_rejects_seed_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SpacedSeeds(masks=("######",))
