from collections import defaultdict

from quayside.llm.line_dedup import drop_repeated_lines
from tests.tables import assert_rows

FOOTER = "Subscribe to our newsletter for more of this"


def reference_line_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    docs_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add((doc_id, text))

    def should_keep(doc_id, line):
        matching_docs = docs_by_line[normalize(line)]
        keep_id = max(
            (
                candidate_id
                for candidate_id, _ in matching_docs
                if candidate_id is not None
            ),
            default=None,
        )
        return len(normalize(line)) < 40 or len(matching_docs) < 5 or doc_id == keep_id

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def test_keeps_duplicate_line_in_document_with_largest_id(table):
    rows = [(n, f"own {n}\n{FOOTER}") for n in range(4)] + [
        (9, f"\t{FOOTER.upper()}\r\n{FOOTER}")
    ]
    assert_rows(
        drop_repeated_lines(table(rows)),
        [*((n, f"own {n}", 2, 1) for n in range(4)), (*rows[-1], 2, 0)],
    )


def test_edge_case_rows_match_reference_implementation(table, join_plan):
    rows = [
        (n, f"{'é' * 39}\n{'😀' * 40}\n{'É' if n else 'é'}{'x' * 40}\n\n{FOOTER}\n")
        for n in range(5)
    ]
    rows += [
        (5, None),
        (6, ""),
        (None, FOOTER),
        (None, None),
        (7, FOOTER),
        (7, f"tie\n{FOOTER}"),
        (8, f"\xa0{FOOTER}"),
    ]
    rows += (
        [(-1, "y" * 50)] * 5
        + [(-2, FOOTER)] * 2
        + [(-3, f"{FOOTER}\nkept\n" * 20_000 + "z" * 1_000_000)]
    )
    assert_rows(drop_repeated_lines(table(rows)), reference_line_dedup(rows))


def test_empty_input_returns_no_rows(table):
    assert_rows(drop_repeated_lines(table([])), [])
