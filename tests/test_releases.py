"""Test full releases: dimension loading from raw code files, code history, and the end-to-end warehouse update."""

from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from quayside import FileStore, PolledFiles, PublishedTables, update_warehouse
from quayside.jobs.code_history import CodeHistory
from quayside.jobs.dimension_files import load_dimensions
from quayside.model import PRODUCT
from quayside.plans import ingest
from tests import by_hand
from tests.releases import CODE_LAYOUTS
from tests.tables import (
    assert_rows,
    day,
    list_file_mtimes,
    make_poll,
    read_rows,
    collect_tuples,
)

# File name -> (dimension, name column, parent column).
DIMENSIONS = {
    "NCM.csv": ("product", "NO_NCM_ESP", "CO_SH6"),
    "NCM_SH.csv": ("hs", "NO_SH6_ESP", "CO_SH4"),
    "PAIS.csv": ("country", "NO_PAIS_ESP", None),
    "UF.csv": ("state", "NO_UF", "NO_REGIAO"),
    "UF_MUN.csv": ("municipality", "NO_MUN", "SG_UF"),
    "VIA.csv": ("mode", "NO_VIA", None),
    "URF.csv": ("customs", "NO_URF", None),
    "NCM_FAT_AGREG.csv": ("factor", "NO_FAT_AGREG", "NO_FAT_AGREG_GP"),
    "NCM_UNIDADE.csv": ("unit", "NO_UNID", None),
}


def first_row_per_code(poll):
    key_column = CODE_LAYOUTS[poll["file_name"]].split()[0]
    return {
        row[key_column]: row
        for row in reversed(by_hand.parse_csv(poll["file_bytes"])[2])
        if row.get(key_column)
    }


def get_spanish_value(row, column):
    return row.get(f"{column}_ESP", row.get(column))


def dimension_cells(polls):
    latest_polls = by_hand.get_latest_complete_polls(polls, CODE_LAYOUTS)
    for (folder_id, name), poll in latest_polls.items():
        blocs = (
            first_row_per_code(latest_polls[folder_id, "PAIS_BLOCO.csv"])
            if (folder_id, "PAIS_BLOCO.csv") in latest_polls
            else {}
        )
        for code, row in first_row_per_code(poll).items() if name in DIMENSIONS else ():
            dimension = DIMENSIONS[name][0]
            if dimension == "country":
                names = {
                    "NO_PAIS": get_spanish_value(row, "NO_PAIS"),
                    "NO_BLOCO": get_spanish_value(blocs.get(code, {}), "NO_BLOCO"),
                }
                row = {
                    "CO_PAIS": code,
                    "CO_PAIS_ISO3": row.get("CO_PAIS_ISOA3", ""),
                    **names,
                }
            elif dimension in ("product", "hs", "state", "municipality"):
                selected_columns = [
                    column for column in CODE_LAYOUTS[name].split() if column in row
                ]
                row = {
                    column.removesuffix("_ESP").removesuffix("_GEO"): row[column]
                    for column in selected_columns
                }
            yield from [(folder_id, dimension, code, *cell) for cell in row.items()]


def code_versions(polls):
    complete_polls = [
        poll
        for poll in polls
        if by_hand.is_complete(poll) and poll["file_name"] in DIMENSIONS
    ]
    for (folder_id, name), editions in by_hand.group_polls_by_file(
        complete_polls
    ).items():
        (dimension, name_column, parent_column), versions = DIMENSIONS[
            name
        ], defaultdict(list)
        for edition in editions:
            snapshot = {
                code: [
                    (
                        get_spanish_value(row, "NO_PAIS")
                        if dimension == "country"
                        else row.get(name_column)
                    ),
                    row.get(parent_column),
                ]
                for code, row in first_row_per_code(edition).items()
            }
            for code, (*_, latest) in versions.items():
                if latest[-1] is None and snapshot.get(code) != latest[:2]:
                    latest[-2:] = edition["polled_at"], (
                        "CHANGED" if code in snapshot else "REMOVED"
                    )
            for code, attributes in snapshot.items():
                if code not in versions or versions[code][-1][-1]:
                    versions[code].append(
                        [*attributes, edition["polled_at"], None, None]
                    )
        for code, history in versions.items():
            yield from [
                (folder_id, dimension, code, number, *version)
                for number, version in enumerate(history, 1)
            ]


def expected_stored_copies(polls):
    """Simulate daily updates of one folder and return the stored poll for each file name."""
    required_files = [*by_hand.FACT_FILES, *CODE_LAYOUTS]
    downloaded = {}
    stored = {}
    sorted_polls = sorted(
        polls, key=lambda poll: (poll["polled_at"].date(), poll["poll_id"])
    )
    for _, daily_polls in groupby(
        sorted_polls, key=lambda poll: poll["polled_at"].date()
    ):
        failed = False
        for poll in (
            poll for poll in daily_polls if poll["file_name"] in required_files
        ):
            if poll["file_bytes"] is not None and by_hand.matches_last_modified(
                poll, downloaded.get(poll["file_name"])
            ):
                continue
            if by_hand.is_complete(poll):
                downloaded[poll["file_name"]] = poll
            else:
                failed = True
        is_release_complete = not failed and len(downloaded) == len(required_files)
        if is_release_complete and all(
            by_hand.is_loadable(downloaded[name]) for name in by_hand.FACT_FILES
        ):
            stored = dict(downloaded)
    return stored


def enriched_rows(polls):
    for (folder_id,), folder_polls in by_hand.group_rows(polls, "folder_id").items():
        stored = expected_stored_copies(folder_polls)
        lookups = {
            name: defaultdict(dict, first_row_per_code(stored[name]))
            for name in CODE_LAYOUTS
            if stored
        }
        for name in by_hand.FACT_FILES if stored else ():
            for row in by_hand.parse_csv(stored[name]["file_bytes"])[2]:
                country = lookups["PAIS.csv"][row.get("CO_PAIS")]
                bloc = get_spanish_value(
                    lookups["PAIS_BLOCO.csv"][country.get("CO_PAIS")], "NO_BLOCO"
                )
                if name in by_hand.MUNICIPAL_FILES:
                    item = row.get("CO_MUN"), lookups["UF_MUN.csv"][
                        row.get("CO_MUN")
                    ].get("NO_MUN")
                    state = row.get("SG_UF_MUN")
                    product_labels = [None] * 5
                else:
                    product = lookups["NCM.csv"][row.get("CO_NCM")]
                    item = (row.get("CO_NCM"), product.get("NO_NCM_ESP"))
                    state = row.get("SG_UF_NCM")
                    product_labels = [
                        lookups["VIA.csv"][row.get("CO_VIA")].get("NO_VIA"),
                        lookups["URF.csv"][row.get("CO_URF")].get("NO_URF"),
                        *map(
                            lookups["NCM_SH.csv"][product.get("CO_SH6")].get,
                            ("NO_SH4_ESP", "NO_SEC_ESP"),
                        ),
                        lookups["NCM_FAT_AGREG.csv"][product.get("CO_FAT_AGREG")].get(
                            "NO_FAT_AGREG"
                        ),
                    ]
                geo_labels = (
                    get_spanish_value(country, "NO_PAIS"),
                    bloc,
                    lookups["UF.csv"][state].get("NO_UF"),
                )
                measures = [
                    row.get(column) and float(row[column])
                    for column in ("KG_LIQUIDO", "VL_FOB")
                ]
                yield folder_id, name, int(row["CO_ANO"]), int(
                    row["CO_MES"]
                ), *item, *geo_labels, *product_labels, *measures


@pytest.mark.parametrize(
    ("name", "worked_by_hand"),
    [
        ("load_dimension_files", dimension_cells),
        ("code_history", code_versions),
        ("update_warehouse", enriched_rows),
    ],
)
def test_plan_matches_reference_implementation(spark, data_dir, name, worked_by_hand):
    assert_rows(
        getattr(ingest, name)(spark, data_dir),
        worked_by_hand(read_rows(data_dir, "release_files")),
    )


def test_incremental_updates_match_backfill_and_rerun_is_noop(spark, folders, tmp_path):
    polls = PublishedTables(spark, folders["awkward"]).releases
    store = FileStore(spark, str(tmp_path))
    for day_number in (1, 3):
        report = update_warehouse(
            store,
            PolledFiles(polls.filter(col("polled_at") <= day(day_number))),
            skip_validation=True,
        )
    assert {ok for (ok,) in collect_tuples(report.folders.select("ok"))} == {
        True,
        False,
    }
    assert report.folders.filter("ok and updated_at is null").isEmpty()

    mtimes_before = list_file_mtimes(tmp_path)
    rerun = ingest.update_warehouse(spark, folders["awkward"], str(tmp_path))
    assert_rows(rerun, enriched_rows(read_rows(folders["awkward"], "release_files")))
    assert (
        list_file_mtimes(tmp_path) == mtimes_before
        and store.enriched(PRODUCT).count() == store.lines.count() > 0
    )


def test_pass_through_dimensions_keep_extra_columns_and_missing_files_are_reported(
    publish, tmp_path
):
    polls = [
        make_poll(1, "VIA.csv", "Nota 1.º;CO_VIA\nslow;01\nfast;01"),
        make_poll(2, "UF.csv", "SG_UF;Nota\nNA;dropped"),
    ]
    loaded = load_dimensions(publish(release_files=polls).releases, str(tmp_path))
    assert loaded.tables["mode"].first().other_columns == {"Nota 1.º": "slow"}
    assert "other_columns" not in loaded.tables["state"].columns
    assert {name for name, n_rows in loaded.n_rows.items() if n_rows} == {
        "mode",
        "state",
    }
    assert loaded.missing_files.count() == 8


def test_code_history_recovers_from_failure_between_writes_and_ignores_replays(
    spark, folders, tmp_path, monkeypatch
):
    polls = PublishedTables(spark, folders["awkward"]).releases
    history = CodeHistory(spark, str(tmp_path))
    assert history.apply(polls.filter(col("polled_at") <= day(1)))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(history.applied, "upsert", lambda _: 1 / 0)
        history.apply(polls.filter(col("polled_at") == day(2)))
    assert history.apply(polls.filter(col("polled_at") > day(1)))

    mtimes_before = list_file_mtimes(tmp_path)
    assert history.apply(polls) == 0 and list_file_mtimes(tmp_path) == mtimes_before
    assert_rows(
        history.read(), code_versions(read_rows(folders["awkward"], "release_files"))
    )
