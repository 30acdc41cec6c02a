import os
from pathlib import Path

import pytest
from cohortforge.operators import cells, points, silhouette, tasks
from cohortforge.session import build_session
from tests import builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.local.dir": str(tmp_path_factory.mktemp("local")),
        # As on a cluster, the workers can't import the library from the working directory.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.log.level": "ERROR",
    }
    # Allow two attempts per task to mirror task retries on a cluster.
    return build_session("local[*,2]", spark_conf)


def get_sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def tiny_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return builders.write_tables(
        tmp_path_factory.mktemp("odd"),
        **builders.make_edge_case_retail_tables(),
        export_lines=builders.make_edge_case_deliveries(),
        shopper_vectors=builders.make_edge_case_vectors(),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return builders.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def dealt_rows(spark, monkeypatch):
    """Record the row count of each DataFrame shuffled with ``repartitionById``."""
    df_class, row_counts = type(spark.range(0)), []
    original = df_class.repartitionById
    monkeypatch.setattr(
        df_class,
        "repartitionById",
        lambda df, *args: row_counts.append(df.count()) or original(df, *args),
    )
    return row_counts


@pytest.fixture
def checkpoints(spark):
    """Return a function that lists the checkpoints written since the test began."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing = set(checkpoint_dir.glob("*/rdd-*"))
    return lambda: set(checkpoint_dir.glob("*/rdd-*")) - existing
