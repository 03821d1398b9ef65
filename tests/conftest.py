import os

import pytest

from riskmill.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # Use a half-hour offset with DST, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # On small test tables, codegen and rendering query plans dominate the runtime.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        # Tests read stage metrics, and a full status store evicts even recently skipped stages.
        "spark.ui.retainedStages": "100000",
    }
    session = build_session("riskmill-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    """Path to a dataset of about 2,400 transactions and 300 labelled customers."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    """Path to a dataset of about 24,000 transactions and 3,000 labelled customers."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
