"""Tests for ingesting files landed as raw bytes. All file contents, including corrupt ones, are synthetic."""

from functools import partial
from hashlib import sha256

import pytest

from quayside.jobs import load
from quayside.jobs.sync import held_copies, sync_files
from quayside.model import PRODUCT
from quayside.plans import ingest
from quayside.sources import landing
from tests import by_hand
from tests.tables import assert_rows, make_poll, read_rows

REFERENCE_IMPLEMENTATIONS = {
    "load_product_facts": partial(by_hand.typed_facts, names=by_hand.PRODUCT_FILES),
    "load_municipal_facts": partial(by_hand.typed_facts, names=by_hand.MUNICIPAL_FILES),
    "load_code_files": by_hand.code_cells,
    "load_country_dimension": by_hand.countries,
    "audit_fact_files": by_hand.audits,
    "monthly_update": by_hand.update_stages,
}


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_plan_matches_reference_implementation(spark, data_dir, name):
    expected = REFERENCE_IMPLEMENTATIONS[name](read_rows(data_dir, "landing_files"))
    assert_rows(getattr(ingest, name)(spark, data_dir), expected)


HEADER = "CO_ANO;CO_MES;VL_FOB\n"


def test_malformed_file_is_rejected_without_fallback_to_older_version(
    publish, tmp_path
):
    polls = [
        make_poll(1, "EXP_2025.csv", HEADER + "2025;1;1\n"),
        make_poll(2, "EXP_2025.csv", HEADER + "2025;1;2\n2025;1;two\n"),
        make_poll(3, "IMP_2025.csv", HEADER + "2025;1;3\n"),
        make_poll(4, "IMP_2025.csv", HEADER + "2025;1;4", announced=999),
        make_poll(5, "IMP_2026.csv", HEADER),
    ]
    loaded = load.load_landed_facts(
        publish(landing_files=polls).polls, PRODUCT, str(tmp_path)
    )
    assert_rows(loaded.facts.select("flow", "fob_usd"), [("imp", 3.0)])
    statuses = {
        "EXP_2025": "REJECTED",
        "EXP_2026": "SKIPPED",
        "IMP_2025": "LOADED",
        "IMP_2026": "LOADED",
    }
    assert_rows(
        loaded.files, [(1, f"{name}.csv", status) for name, status in statuses.items()]
    )
    assert loaded.counts == {"LOADED": 2, "REJECTED": 1, "SKIPPED": 1}
    assert loaded.written.n_rows == 1 and loaded.written.n_bytes > 0
    assert list(tmp_path.glob("facts/flow=imp/year=2025/*.snappy.parquet"))


def test_integer_overflow_in_year_or_month_rejects_file(publish, tmp_path):
    lines = {
        "EXP_2025": "99999999999;1;1",
        "EXP_2026": "2026;99999999999;1",
        "IMP_2025": "0000000002025;0;1",
    }
    polls = [
        make_poll(poll_id, f"{name}.csv", HEADER + line)
        for poll_id, (name, line) in enumerate(lines.items())
    ]
    loaded = load.load_landed_facts(
        publish(landing_files=polls).polls, PRODUCT, str(tmp_path)
    )
    assert loaded.counts["REJECTED"] == 2
    assert_rows(loaded.facts.select("year", "month"), [(2025, 0)])


@pytest.mark.parametrize(
    "name", ["load_product_facts", "load_code_files", "audit_fact_files"]
)
def test_results_are_independent_of_block_size(spark, folders, monkeypatch, name):
    monkeypatch.setattr(landing, "LINES_PER_BLOCK", 2)
    expected = REFERENCE_IMPLEMENTATIONS[name](
        read_rows(folders["awkward"], "landing_files")
    )
    assert_rows(getattr(ingest, name)(spark, folders["awkward"]), expected)


def test_audit_writes_bad_lines_with_line_numbers(spark, publish, tmp_path):
    polls = [
        make_poll(
            1, "EXP_2025.csv", HEADER + '2025;1;1\n\n\n2025;;1\n2025;1\n2025;1;"1;5"'
        ),
        make_poll(2, "EXP_2026.csv", "CO_ANO\n2026\n"),
        make_poll(3, "IMP_2026.csv", ""),
    ]
    audit_df = load.audit_fact_files(
        publish(landing_files=polls).polls, str(tmp_path / "bad")
    )
    assert_rows(audit_df.select("n_lines", "n_bad_lines"), [(4, 2), (1, 1), (0, 0)])
    assert_rows(
        spark.read.parquet(str(tmp_path / "bad")),
        [
            (1, "EXP_2025.csv", 2, "2025;;1"),
            (1, "EXP_2025.csv", 4, '2025;1;"1;5"'),
            (1, "EXP_2026.csv", 1, "2026"),
        ],
    )


def test_cached_files_persist_across_runs_and_truncated_downloads(
    spark, publish, tmp_path
):
    first_batch = [make_poll(1, "NCM.csv", "old", "monday")]
    second_batch = [
        make_poll(2, "NCM.csv", "other", "monday"),
        make_poll(3, "NCM.csv", "ne", "friday", announced=3),
    ]
    assert sync_files(publish(landing_files=first_batch).polls, str(tmp_path)).ok

    report = sync_files(
        publish(landing_files=first_batch + second_batch).polls, str(tmp_path)
    )
    assert_rows(
        report.outcomes, [(2, 1, "NCM.csv", "CACHE", 1), (3, 1, "NCM.csv", "ERROR", 1)]
    )
    assert report.counts == {"DOWNLOADED": 0, "CACHE": 1, "ERROR": 1} and not report.ok
    assert_rows(
        held_copies(spark, str(tmp_path)),
        [(1, "NCM.csv", 1, "monday", 3, sha256(b"old").hexdigest(), b"old")],
    )

    forced_report = sync_files(
        publish(landing_files=second_batch).polls, str(tmp_path), force=True
    )
    assert_rows(
        forced_report.outcomes.select("status", "held_poll_id"),
        [("DOWNLOADED", 2), ("ERROR", 2)],
    )
    assert_rows(
        held_copies(spark, str(tmp_path)).select(
            "folder_id", "file_name", "file_bytes"
        ),
        [(1, "NCM.csv", b"other")],
    )
