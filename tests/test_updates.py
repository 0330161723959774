"""Tests for incremental file store updates. All file contents, including the corrupt ones, are synthetic."""

from functools import partial
from pathlib import Path

import pytest

from quayside import FileStore, PolledFiles, PublishedTables, run_update
from quayside.jobs.incremental import stage_changed_files, update_facts
from quayside.model import PRODUCT
from tests import by_hand
from tests.tables import assert_rows, list_file_mtimes, make_poll, read_rows

EXPORTS, IMPORTS = "EXP_2025.csv", "IMP_2025.csv"
ONE_YEAR = {"groups": ["ncm", "tabelas"], "years": [2025]}


def facts(*values):
    return "CO_ANO;CO_MES;CO_PAIS;QT_ESTAT;KG_LIQUIDO;VL_FOB\n" + "".join(
        f"2025;1;07;0;0;{v}\n" for v in values
    )


def control(file_name, *values):
    return f"ARQUIVO;NUMERO_LINHAS;QT_ESTAT;KG_LIQUIDO;VL_FOB\n{file_name};{len(values)};0;0;{sum(values)}\n"


VALID_FOLDER_POLLS = [
    make_poll(1, EXPORTS, facts(1, 2), "a"),
    make_poll(2, IMPORTS, facts(10), "a"),
    make_poll(3, "EXP_TOTAIS_CONFERENCIA.csv", control(EXPORTS, 1, 2)),
    make_poll(4, "IMP_TOTAIS_CONFERENCIA.csv", control(IMPORTS, 10)),
    make_poll(5, "PAIS.csv", "CO_PAIS;NO_PAIS\n07;Norlandia\n"),
    make_poll(6, "PAIS_BLOCO.csv", "CO_PAIS;NO_BLOCO\n07;North\n"),
]


@pytest.fixture
def store(spark, tmp_path):
    return FileStore(spark, str(tmp_path))


@pytest.fixture
def polls(publish):
    return lambda *extra_polls: publish(
        landing_files=[*VALID_FOLDER_POLLS, *extra_polls]
    ).polls


@pytest.fixture
def hashed(monkeypatch):
    """Spy on ``PolledFiles.checksums`` and record the ID of every poll it hashes."""
    poll_ids = []
    original_checksums = PolledFiles.checksums

    def spy_checksums(*args):
        checksums_df = original_checksums(*args)
        poll_ids.extend(row.poll_id for row in checksums_df.collect())
        return checksums_df

    monkeypatch.setattr(PolledFiles, "checksums", spy_checksums)
    return poll_ids


def assert_fob_values(store, *values):
    assert_rows(store.lines.select("fob_usd"), [(float(value),) for value in values])


def test_update_is_idempotent_unless_forced(store, polls):
    first_report = run_update(store, polls(), **ONE_YEAR)
    assert (
        first_report.ok
        and first_report.n_files_loaded == 4
        and list(first_report.seconds) == ["fetch", "load", "validate"]
    )

    mtimes_before = list_file_mtimes(store.root)
    second_report = run_update(store, polls(), **ONE_YEAR)
    assert (
        second_report.ok
        and second_report.n_files_loaded == 0
        and list_file_mtimes(store.root) == mtimes_before
    )

    third_report = run_update(
        store,
        polls(make_poll(7, EXPORTS, facts(1, 2), "new stamp, same bytes")),
        **ONE_YEAR,
    )
    changed_files = list_file_mtimes(store.root).items() ^ mtimes_before.items()
    assert (
        third_report.ok
        and third_report.n_files_loaded == 0
        and all("ledger" in path.parts for path, _ in changed_files)
    )

    assert (
        run_update(
            store, polls(), **ONE_YEAR, force=True, skip_validation=True
        ).n_files_loaded
        == 4
    )
    assert_fob_values(store, 1, 2, 10)


@pytest.mark.parametrize(
    "update",
    [
        partial(run_update, groups=["ncm"], years=[2025], skip_validation=True),
        update_facts,
    ],
)
def test_only_new_polls_are_hashed(store, polls, hashed, update):
    new_poll = make_poll(7, EXPORTS, facts(1, 2), "b")
    for polls_df in (polls(), polls(new_poll), polls(new_poll)):
        update(store, polls_df)
    assert sorted(hashed) == [1, 2, 7]


def test_later_complete_poll_is_loaded_despite_unchanged_stamp(store, polls):
    run_update(store, polls(), **ONE_YEAR, skip_validation=True)
    run_update(
        store,
        polls(make_poll(7, EXPORTS, facts(5), "a")),
        **ONE_YEAR,
        skip_validation=True,
    )
    assert_fob_values(store, 5, 10)


def test_update_replaces_changed_files_and_validates_stored_data(store, polls):
    run_update(store, polls(), **ONE_YEAR, skip_validation=True)
    changed_polls = make_poll(7, EXPORTS, facts(5), "b"), make_poll(
        8, "PAIS_BLOCO.csv", "CO_PAIS;NO_BLOCO\n07;South\n"
    )
    report = run_update(store, polls(*changed_polls), **ONE_YEAR)
    assert_rows(
        report.stages, [(1, "fetch", True), (1, "load", True), (1, "validate", False)]
    )
    assert not report.ok and report.n_files_loaded == 2
    enriched_df = store.dimensions.attach(
        store.lines, "country_name", "bloc_name", "mode_name"
    )
    expected = [(value, "Norlandia", "South", None) for value in (5.0, 10.0)]
    assert_rows(
        enriched_df.select("fob_usd", "country_name", "bloc_name", "mode_name"),
        expected,
    )


def test_folder_with_invalid_file_is_rejected_and_not_reread_until_changed(
    store, polls, hashed
):
    invalid_poll = make_poll(7, EXPORTS, facts("five"), "b")
    for _ in range(2):
        report = run_update(store, polls(invalid_poll), **ONE_YEAR)
        assert_rows(report.stages, [(1, "fetch", True), (1, "load", False)])
        assert {path.parent for path in list_file_mtimes(store.root)} == {
            Path(store.rejected.path, "version=0")
        }
    assert sorted(hashed) == [2, 5, 6, 7]
    assert run_update(
        store, polls(invalid_poll, make_poll(8, EXPORTS, facts(1, 2), "b")), **ONE_YEAR
    ).ok


def test_control_totals_in_wrong_control_file_fail_validation(store, polls):
    swapped_polls = [
        {
            **VALID_FOLDER_POLLS[i],
            "poll_id": 10 + i,
            "file_bytes": VALID_FOLDER_POLLS[5 - i]["file_bytes"],
        }
        for i in (2, 3)
    ]
    assert not run_update(store, polls(*swapped_polls), **ONE_YEAR).ok


def test_dimension_files_can_be_updated_without_facts(store, polls):
    assert run_update(store, polls(), groups=["tabelas"]).ok
    assert_rows(
        store.dimension_per_folder("country"), [(1, "07", "", "Norlandia", "North")]
    )
    assert_fob_values(store)
    with pytest.raises(ValueError, match="unknown file groups"):
        run_update(store, polls(), groups=["everything"])


def test_uncommitted_run_is_not_visible_and_can_be_retried(store, polls):
    assert update_facts(store, polls())
    stage_changed_files(
        store,
        polls(
            make_poll(7, EXPORTS, facts(7, 7), "b"),
            make_poll(8, IMPORTS, facts(8), "b"),
        ),
    )
    assert_fob_values(store, 1, 2, 10)

    retry_polls_df = polls(make_poll(7, EXPORTS, facts(7, 7), "b"))
    assert update_facts(store, retry_polls_df)
    assert_fob_values(store, 7, 7, 10)

    mtimes_before = list_file_mtimes(store.root)
    assert not update_facts(store, retry_polls_df)
    assert list_file_mtimes(store.root) == mtimes_before


def test_invalid_file_keeps_stored_rows_and_empty_file_deletes_them(store, polls):
    update_facts(store, polls())
    update_facts(
        store,
        polls(
            make_poll(7, EXPORTS, facts("1e3"), "b"),
            make_poll(8, IMPORTS, facts(), "b"),
        ),
    )
    totals_df = store.file_totals(PRODUCT).drop("net_kg", "stat_qty")
    assert_rows(totals_df, [(1, EXPORTS, 1, 2, 3.0), (1, IMPORTS, 8, 0, None)])


def test_result_is_independent_of_batch_boundaries(spark, store, folders):
    rows = read_rows(folders["awkward"], "landing_files")
    positions = {
        poll["poll_id"]: i
        for history in by_hand.group_polls_by_file(rows).values()
        for i, poll in enumerate(history)
    }
    polls_df = PublishedTables(spark, folders["awkward"]).polls
    for batch in ([0], [1, 2], [2, 3, 4]):
        update_facts(
            store,
            polls_df.filter(
                polls_df.poll_id.isin(
                    [poll_id for poll_id in positions if positions[poll_id] in batch]
                )
            ),
        )
    assert_rows(
        store.file_totals(PRODUCT).drop("stat_qty"), by_hand.compute_stored_totals(rows)
    )
