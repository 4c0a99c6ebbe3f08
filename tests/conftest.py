"""Shared fixtures for the Spark session and test data directories."""

import os
import uuid

import pytest

from kerbline.session import session_builder
from tests import made_up

# The tests run thousands of tiny jobs, too short to benefit from the JVM's optimising compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with DST to expose accidental conversions of wall-clock times to instants.
    session = (
        session_builder("kerbline-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return made_up.write_data_folder(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def constant_dir(tmp_path_factory) -> str:
    return made_up.write_data_folder(
        tmp_path_factory.mktemp("constant"), **made_up.make_constant_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request) -> str:
    """Return the data directory selected by an indirect parameter, such as ``awkward``."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stages_of(spark):
    """Return a function that runs an action and collects its stage metrics."""
    sc = spark.sparkContext

    def collect_stage_metrics(action) -> list:
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        status_store = sc._jsc.sc().statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = {
            stage
            for job in jobs
            for stage in job.stageIds
            if tracker.getStageInfo(stage)
        }
        return [status_store.lastStageAttempt(stage) for stage in stages]

    return collect_stage_metrics
