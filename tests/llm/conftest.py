import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside import runtime
from quayside.llm import joins

# Column names that the operators use internally. They are added to every test table to catch name collisions.
CONFLICTING_COLUMNS = (
    "text_key decided_id position line key count digest kept keep_id root mask seed tokens ids row arc cell tie "
    "fingerprint component_id payload place step json grade judged salt shard slot"
).split()


@pytest.fixture
def table(spark):
    def create_df(rows, schema="doc_id bigint, text string"):
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        df = spark.createDataFrame(
            pa.Table.from_pylist(
                [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
            )
        )
        return df.withColumns(
            {
                name: lit("extra")
                for name in CONFLICTING_COLUMNS
                if name not in arrow_schema.names
            }
        )

    return create_df


@pytest.fixture(params=["broadcast", "salted"])
def join_plan(request, monkeypatch, configure):
    """Run a test with broadcast joins, and again with the salted joins used for large, skewed tables."""
    if request.param == "salted":
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
        monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
        monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 1)


@pytest.fixture
def corpus_dir(folders):
    return folders["realistic"]
