import tempfile

import pytest

from airmerge.session import build_session
from airmerge.sources.tables import literal_table
from tests.awkward_archive import build_edge_case_tables, write_archive

# Test tables are tiny, so query planning and compilation dominate the runtime. The unusual time
# zone verifies that no result depends on the session time zone.
TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.default.parallelism": "3",
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = build_session("local[*]", TEST_SETTINGS | warehouse_conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            tempfile.mkdtemp(prefix="airmerge-tests-")
        )
    return session


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Write a small archive of edge cases and return its path."""
    return write_archive(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: literal_table(spark, rows, schema)
