"""Tests that driver and per-task memory usage does not grow with table size. All data is synthetic."""

from contextlib import ExitStack

import pytest
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from quayside import Warehouse, runtime
from quayside.jobs.edition_archive import EditionArchive
from quayside.jobs.enrich import write_enriched
from quayside.jobs.file_store import FileStore
from quayside.model import CODE_GROUP, CODE_TABLES, MUNICIPAL, PRODUCT
from quayside.sources.parquet import MAX_OPEN_FILES, table_writer
from tests.tables import assert_rows, collect_tuples


def generate_rows(spark, n_rows, schema, **values):
    """Generate a single-partition DataFrame. ``values`` are SQL expressions over ``id``; other columns are null."""
    fields = StructType.fromDDL(schema)
    columns = [
        expr(values.get(field.name, "null")).cast(field.dataType).alias(field.name)
        for field in fields
    ]
    return spark.range(0, n_rows, numPartitions=1).select(columns)


def generate_interleaved_facts(spark, grain=PRODUCT, **values):
    """Generate 1,000 rows of 1 USD for each combination of two flows and five years, interleaved."""
    columns = {
        "flow": "if(id % 2 = 0, 'exp', 'imp')",
        "year": "2022 + id % 5",
        "fob_usd": "1",
        **values,
    }
    return generate_rows(
        spark,
        10_000,
        f"volume_id bigint, released_at timestamp, {grain.schema}",
        **columns,
    )


def peak_write_task_memory(events):
    """Return the peak execution memory (sorts and hash tables) of any task that wrote rows."""
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    return max(
        task["Peak Execution Memory"]
        for task in tasks
        if task["Output Metrics"]["Records Written"]
    )


def peak_write_task_memory_granted(events):
    """Like :func:`peak_write_task_memory`, but includes the writer's fallback sort when too many files are open."""
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    return max(
        task["Peak On Heap Execution Memory"]
        for task in tasks
        if task["Output Metrics"]["Records Written"]
    )


@pytest.fixture
def long_history(spark, configure):
    """Return a factory for interleaved facts with 200 rows for each combination of two flows and 25 years.

    AQE partition coalescing is disabled so that shuffles stay split as they would for a large table.
    """
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return lambda grain=PRODUCT, **values: generate_interleaved_facts(
        spark, grain, year="2002 + id % 25", **values
    )


def find_broadcast_nodes(node, is_broadcast=False):
    """Yield the description of each node at or below a ``BroadcastExchange`` in a logged query plan."""
    is_broadcast |= node["nodeName"] == "BroadcastExchange"
    if is_broadcast:
        yield node["simpleString"]
    for child in node["children"]:
        yield from find_broadcast_nodes(child, is_broadcast)


def test_dimensions_small_on_disk_but_large_in_memory_are_not_broadcast(
    spark, events_of, tmp_path
):
    store = FileStore(spark, str(tmp_path))
    n_folders = 200

    def generate_per_folder(n_rows, schema, **values):
        values["folder_id"] = f"id % {n_folders}"
        return generate_rows(
            spark, n_rows * n_folders, f"folder_id bigint, {schema}", **values
        )

    for name, n_codes in {"product": 100, "country": 1, "bloc": 100, "mode": 1}.items():
        table = CODE_TABLES[name]
        code_exprs = {
            table.key: f"id div {n_folders}",
            f"{name}_name": "repeat(string(id % 2), 1000)",
        }
        store.stage_codes(
            generate_per_folder(n_codes, table.schema, **code_exprs), name
        )
    fact_exprs = {
        "file_name": "'EXP_2025.csv'",
        "flow": "'exp'",
        "year": "2025",
        **dict.fromkeys(PRODUCT.codes, "0"),
    }
    store.stage_facts(
        generate_per_folder(1, f"file_name string, {PRODUCT.schema}", **fact_exprs),
        PRODUCT,
    )
    store.ledger.record(
        generate_per_folder(
            5,
            "file_name string, file_group string, poll_id bigint, polled_at timestamp, "
            "last_modified string, checksum string",
            file_name=f"array('EXP_2025.csv', 'NCM.csv', 'PAIS.csv', 'PAIS_BLOCO.csv', 'VIA.csv')[id div {n_folders}]",
            file_group=f"if(id < {n_folders}, '{PRODUCT.group}', '{CODE_GROUP}')",
        )
    )
    assert (
        sum(map(store.ledger.size_in_bytes, CODE_TABLES))
        < runtime.MAX_BROADCAST_BYTES / 16
    )

    plans = [
        event["sparkPlanInfo"]
        for event in events_of(store.refresh_enriched)
        if "sparkPlanInfo" in event
    ]
    broadcast_plan = " ".join(
        node for plan in plans for node in find_broadcast_nodes(plan)
    )
    name_columns = ["product_name", "bloc_name", "mode_name"]
    assert [name for name in name_columns if name in broadcast_plan] == ["mode_name"]
    expected = [
        (folder_id, *[str(folder_id % 2) * 1000] * len(name_columns))
        for folder_id in range(n_folders)
    ]
    assert_rows(store.enriched(PRODUCT).select("folder_id", *name_columns), expected)


def test_archiving_editions_does_not_buffer_rows(spark, events_of):
    archive = EditionArchive(spark)
    editions = generate_interleaved_facts(
        spark, released_at="timestamp_seconds(id div 10 % 2)"
    )
    assert peak_write_task_memory(events_of(lambda: archive.add(editions))) == 0
    assert_rows(
        archive.stored_totals().select("n_records", "fob_usd"), [(500, 500.0)] * 20
    )
    assert archive.purge().n_editions == 10


def test_overwriting_revised_years_does_not_buffer_rows(spark, events_of, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.store(lines=generate_interleaved_facts(spark))
    revisions = generate_interleaved_facts(
        spark, released_at="timestamp_seconds(1)", fob_usd="2"
    ).filter("year > 2024")
    assert (
        peak_write_task_memory(events_of(lambda: warehouse.apply_editions(revisions)))
        == 0
    )
    expected = [
        (2022, 2000.0),
        (2023, 2000.0),
        (2024, 2000.0),
        (2025, 4000.0),
        (2026, 4000.0),
    ]
    assert_rows(warehouse.lines.groupBy("year").sum("fob_usd"), expected)


def test_enriching_facts_does_not_buffer_rows(spark, events_of, publish, tmp_path):
    facts = generate_interleaved_facts(spark)
    dimensions = publish().dimensions
    path = str(tmp_path / "enriched")
    assert (
        peak_write_task_memory(
            events_of(lambda: write_enriched(facts, dimensions, PRODUCT, path))
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(path).groupBy("flow", "year").count().select("count"),
        [(1000,)] * 10,
    )


def test_storing_both_fact_tables_does_not_buffer_rows(spark, events_of, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    lines = generate_interleaved_facts(spark)
    municipal = generate_interleaved_facts(spark, MUNICIPAL)
    assert (
        peak_write_task_memory(
            events_of(lambda: warehouse.store(lines=lines, municipal=municipal))
        )
        == 0
    )
    for stored_df in (warehouse.lines, warehouse.municipal):
        assert_rows(
            stored_df.groupBy("flow", "year").count().select("count"), [(1000,)] * 10
        )
    assert len(list(tmp_path.rglob("*.parquet"))) == 20


def test_writes_all_rows_when_partitions_exceed_max_open_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    n_years = 40
    assert n_years > MAX_OPEN_FILES
    warehouse.store(
        lines=generate_interleaved_facts(spark, year=f"1987 + id % {n_years}")
    )
    assert_rows(
        warehouse.lines.groupBy("year").count(),
        [(1987 + offset, 250) for offset in range(n_years)],
    )


def test_storing_long_history_does_not_buffer_rows(
    spark, events_of, long_history, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    reports = []
    lines = long_history(volume_id="id div 100")
    municipal = long_history(MUNICIPAL, volume_id="id")
    events = events_of(
        lambda: reports.extend(warehouse.store(lines=lines, municipal=municipal))
    )
    assert peak_write_task_memory_granted(events) == 0
    assert [report.n_rows for report in reports] == [10_000, 10_000]
    for stored_df, source_df in (
        (warehouse.lines, lines),
        (warehouse.municipal, municipal),
    ):
        assert_rows(stored_df, collect_tuples(source_df.select(stored_df.columns)))


def test_revising_long_history_does_not_buffer_rows(
    spark, events_of, long_history, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    revisions = long_history(released_at="timestamp_seconds(1)")
    warehouse.store(lines=generate_interleaved_facts(spark))
    assert (
        peak_write_task_memory_granted(
            events_of(lambda: warehouse.apply_editions(revisions))
        )
        == 0
    )
    assert_rows(
        warehouse.lines.groupBy("flow", "year").count().select("count"), [(200,)] * 50
    )


def test_archiving_long_history_does_not_buffer_rows(spark, events_of, long_history):
    archive = EditionArchive(spark)
    editions = long_history(released_at="timestamp_seconds(nullif(id div 50 % 2, 0))")
    assert peak_write_task_memory_granted(events_of(lambda: archive.add(editions))) == 0
    assert_rows(
        archive.stored_totals().select("n_records", "fob_usd"), [(100, 100.0)] * 100
    )


def test_enriching_long_history_does_not_buffer_rows(
    spark, events_of, long_history, publish, tmp_path
):
    facts = long_history()
    dimensions = publish().dimensions
    path = str(tmp_path / "enriched")
    assert (
        peak_write_task_memory_granted(
            events_of(lambda: write_enriched(facts, dimensions, PRODUCT, path))
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(path).groupBy("flow", "year").count().select("count"),
        [(200,)] * 50,
    )


def test_storing_long_history_skips_shuffle_when_each_task_has_few_years(
    spark, events_of, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    lines = spark.range(0, 20_000, numPartitions=2).selectExpr(
        "id as volume_id",
        "if(id % 2 = 0, 'exp', 'imp') as flow",
        "int(if(id < 10000, 1997, 2012) + id % 15) as year",
    )
    events = events_of(lambda: warehouse.store(lines=lines))
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    write_tasks = [task for task in tasks if task["Output Metrics"]["Records Written"]]
    assert [
        task["Shuffle Read Metrics"]["Total Records Read"] for task in write_tasks
    ] == [0, 0]
    assert peak_write_task_memory_granted(events) == 0
    assert warehouse.lines.count() == 20_000


def test_writer_config_is_restored_only_after_last_overlapping_write(spark):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    facts = generate_interleaved_facts(spark)
    with ExitStack() as first_write:
        first_write.enter_context(table_writer(facts, ["flow"]))
        with table_writer(facts, ["flow"]):
            first_write.close()
            assert spark.conf.get(conf_key) == str(MAX_OPEN_FILES)
    assert spark.conf.get(conf_key, None) is None
