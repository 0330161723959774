"""Track each code's name and parent over time (SCD Type 2), so that earlier reports remain auditable."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    lead,
    max_by,
    min_by,
    struct,
    when,
)

from quayside.functions.literals import map_lookup
from quayside.model import CODE_GROUP, CODE_TABLES, DIMENSIONS, FILE_KEY, expected_files
from quayside.operators.dimensions import PARENT_COLUMNS, keep_first_per_key
from quayside.operators.polls import (
    POLL_KEY,
    filter_selected_polls,
    select_poll_metadata,
    filter_by_files,
)
from quayside.runtime import materialize
from quayside.sources import landing
from quayside.sources.versioned import KeyedTable

log = logging.getLogger(__name__)

_DIMENSION_BY_FILE = {CODE_TABLES[name].file_name: name for name in DIMENSIONS}
_DIMENSION_FILES = expected_files([CODE_GROUP], code_files=_DIMENSION_BY_FILE)
_CODE_KEY = [*FILE_KEY, "code"]
_APPLIED_POLLS_SCHEMA = "folder_id bigint, file_name string, last_poll bigint"
_VERSIONS_SCHEMA = """
    folder_id bigint, file_name string, code string, version_no int, name string, parent string,
    valid_from timestamp, valid_to timestamp, end_reason string, first_poll bigint, ending_poll bigint
"""


class CodeHistory:
    """SCD Type 2 history of codes. Each complete poll of a code file is a full *snapshot* of its dimension.

    A *version* spans consecutive snapshots (numbered by the ``edition`` column) in which a code has the
    same name and parent. Each run reads only new snapshots and upserts only the versions they open or
    close. The per-file high-water mark is advanced last, and stored changes beyond it are ignored, so
    a run can safely be retried after a failure at any point.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.versions = KeyedTable(
            spark, f"{root}/versions", _VERSIONS_SCHEMA, [*_CODE_KEY, "version_no"]
        )
        self.applied = KeyedTable(
            spark, f"{root}/applied", _APPLIED_POLLS_SCHEMA, FILE_KEY
        )

    def read(self) -> DataFrame:
        """Return each version with its validity interval and, if closed, its end reason ('CHANGED' or 'REMOVED')."""
        dimension = map_lookup("file_name", _DIMENSION_BY_FILE).alias("dimension")
        version_columns = (
            "code",
            "version_no",
            "name",
            "parent",
            "valid_from",
            "valid_to",
            "end_reason",
        )
        return self.versions.read().select("folder_id", dimension, *version_columns)

    def apply(self, polls: DataFrame) -> int:
        """Apply the snapshots after each file's high-water mark, and return the number applied."""
        complete_polls = select_poll_metadata(
            filter_by_files(polls, _DIMENSION_FILES)
        ).filter("usable")
        with_last_poll = complete_polls.join(self.applied.read(), FILE_KEY, "left")
        new_polls = with_last_poll.filter(
            isnull("last_poll") | (col("poll_id") > col("last_poll"))
        )
        row_number = F.row_number().over(
            Window.partitionBy(FILE_KEY).orderBy("poll_id")
        )
        snapshots = materialize(
            new_polls.select(
                *POLL_KEY, "polled_at", "last_poll", row_number.alias("edition")
            )
        )
        if n_snapshots := snapshots.count():
            blocks = landing.read_blocks(
                filter_selected_polls(
                    filter_by_files(polls, _DIMENSION_FILES), snapshots, n_snapshots
                ),
                _DIMENSION_FILES,
            )
            members = _parse_dimension_members(blocks).join(
                snapshots.drop("last_poll"), POLL_KEY
            )
            entries = members.unionByName(
                self._last_versions(snapshots), allowMissingColumns=True
            )
            self.versions.upsert(_compute_changed_versions(entries, snapshots))
            self.applied.upsert(
                snapshots.groupBy(FILE_KEY).agg(F.max("poll_id").alias("last_poll"))
            )
        log.info("applied %d editions of code files", n_snapshots)
        return n_snapshots

    def _last_versions(self, snapshots: DataFrame) -> DataFrame:
        """Return each code's latest applied version, with ``edition`` set to 0 if it is open and -1 if closed."""
        high_water_marks = snapshots.filter(col("edition") == 1).select(
            *FILE_KEY, "last_poll"
        )
        applied_df = (
            self.versions.read()
            .join(high_water_marks, FILE_KEY)
            .filter(col("first_poll") <= col("last_poll"))
        )
        entry = struct(
            when(col("ending_poll") <= col("last_poll"), -1)
            .otherwise(0)
            .alias("edition"),
            col("first_poll").alias("poll_id"),
            col("valid_from").alias("polled_at"),
            col("version_no").alias("stored_no"),
            "name",
            "parent",
        )
        return (
            applied_df.groupBy(_CODE_KEY)
            .agg(max_by(entry, "version_no").alias("entry"))
            .select(*_CODE_KEY, "entry.*")
        )


def _parse_dimension_members(blocks: DataFrame) -> DataFrame:
    """Parse each code's name and parent per snapshot, keeping the first line of duplicate codes."""
    source_columns = {"code": {}, "name": {}, "parent": {}}
    for file_name, dimension in _DIMENSION_BY_FILE.items():
        table = CODE_TABLES[dimension]
        for field, column in zip(
            source_columns,
            (table.key, table.key.replace("_code", "_name"), PARENT_COLUMNS[dimension]),
        ):
            source_columns[field][file_name] = table.columns.get(column)
    lines = landing.read_columns_by_file(blocks, source_columns)
    return keep_first_per_key(lines.filter(isnotnull("code")), [*POLL_KEY, "code"])


def _compute_changed_versions(entries: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Collapse each code's consecutive unchanged entries into versions; return those the new snapshots open or close."""
    window = Window.partitionBy(_CODE_KEY).orderBy("edition")
    edition = col("edition")
    attributes = struct("name", "parent")
    is_same_version = (lag(edition).over(window) == edition - 1) & (
        lag(attributes).over(window) == attributes
    )
    flagged_df = entries.withColumns(
        {
            "step": coalesce("stored_no", when(is_same_version, 0).otherwise(1)),
            "in_next": lead(edition).over(window).eqNullSafe(edition + 1),
        }
    )
    versions = (
        flagged_df.withColumn("version_no", F.sum("step").over(window).cast("int"))
        .filter(edition >= 0)
        .groupBy(*_CODE_KEY, "version_no", "name", "parent")
        .agg(
            F.min("poll_id").alias("first_poll"),
            min_by("polled_at", edition).alias("valid_from"),
            (F.min(edition) > 0).alias("is_new"),
            (F.max(edition) + 1).alias("next_edition"),
            max_by("in_next", edition).alias("in_next"),
        )
    )
    closing_polls = snapshots.select(
        *FILE_KEY,
        edition.alias("next_edition"),
        col("poll_id").alias("ending_poll"),
        col("polled_at").alias("valid_to"),
    )
    is_closed = isnotnull("ending_poll")
    end_reason = when(col("in_next"), "CHANGED").when(is_closed, "REMOVED")
    joined_df = versions.join(closing_polls, [*FILE_KEY, "next_edition"], "left")
    return joined_df.filter(col("is_new") | is_closed).withColumn(
        "end_reason", end_reason
    )
