import contextlib
import os
import re

import pytest
from clickmill.runtime import SMALL_TABLE_SETTING, build_session
from clickmill.sources.tables import CommitLog
from clickmill.sources.warehouse import Warehouse
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = build_session("clickmill-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-data code paths by disabling small-table handling, auto broadcast joins and partition coalescing."""
    configure(
        {
            SMALL_TABLE_SETTING: "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


_UNSCALABLE_PLAN_PATTERNS = {
    "a join without keys": r"CartesianProduct|BroadcastNestedLoopJoin",
    "Python called row by row": r"BatchEvalPython",
    "a window over a whole table": r"Window .*\n(?:.*Sort .*\n)?.*Exchange SinglePartition",
}


@pytest.fixture
def queries_run(spark, monkeypatch):
    """Return a list that records the physical plan of every DataFrame written or collected during the test."""
    df_class, plans = type(spark.range(0)), []

    def with_plan_capture(action):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().simpleString())
            return action(df)

        return wrapper

    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )
    monkeypatch.setattr(df_class, "collect", with_plan_capture(df_class.collect))
    return plans


@pytest.fixture
def stopping_before(monkeypatch):
    """Inject a failure just before a commit to a table, after `skip` successful commits, and expect the job to raise."""
    publish = CommitLog.publish

    @contextlib.contextmanager
    def fail_before_commit(table: str, skip: int = 0):
        allowed_commits = []

        def publish_or_fail(log, *args, **options):
            if log.path.endswith(table):
                if len(allowed_commits) == skip:
                    raise InterruptedError("stopped on purpose")
                allowed_commits.append(log)
            publish(log, *args, **options)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(CommitLog, "publish", publish_or_fail)
            yield

    return fail_before_commit


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_data(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return datasets.write(
        tmp_path_factory.mktemp("awkward"), **datasets.make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return datasets.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def any_data(request, queries_run):
    """Run the test on each dataset, then check its physical plans for operators that do not scale."""
    yield request.getfixturevalue(request.param)
    for plan in queries_run:
        for description, pattern in _UNSCALABLE_PLAN_PATTERNS.items():
            assert not re.search(pattern, plan), f"Found {description} in\n{plan}"
