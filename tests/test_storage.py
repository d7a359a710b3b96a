import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from newstide.jobs.publish import publish_feed
from newstide.storage.paths import FileSystem
from newstide.storage.workspace import materialize, get_shared_dir, temporary_workspace
from tests.support import record, make_records_df


def local(uri):
    return Path(urlparse(uri).path)


def make_fake_session(master, conf):
    """Return a stub SparkSession, since tests cannot start a real cluster."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        get_shared_dir(make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///x"}))
        == "hdfs:///x"
    )
    for master in ("yarn", "spark://localhost:7077"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_dir(make_fake_session(master, {}))


def test_local_mode_creates_and_reuses_shared_dir():
    session = make_fake_session("local[2]", {})
    shared_dir = get_shared_dir(session)
    assert Path(shared_dir).is_dir() and get_shared_dir(session) == shared_dir


def test_temporary_workspace_removes_only_its_own_tables(spark):
    outer_file = local(materialize(spark.range(1)).inputFiles()[0])
    with temporary_workspace(spark):
        temp_file = local(materialize(spark.range(1)).inputFiles()[0])
        assert temp_file.exists() and temp_file.is_relative_to(
            local(get_shared_dir(spark))
        )
    assert outer_file.exists() and not temp_file.exists()


def test_marker_round_trips_and_leaves_no_temp_file(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    marker_path = str(tmp_path / "log" / "marker")
    fs.write_marker(marker_path, "café")
    assert fs.read_marker(marker_path) == "café"
    assert [str(local(path)) for path in fs.matching(f"{tmp_path}/log/*")] == [
        marker_path
    ]
    assert fs.matching(str(tmp_path / "absent")) == []


def test_publish_overwrites_feed_on_non_local_file_system(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.test.link./site", tmp_path.as_uri())
    for topic in ("Old", "New"):
        records_df = make_records_df(session, [record("20200101000000", topic)])
        publish_feed(records_df, "viewfs://test/site/feed")
    (day,) = json.loads((tmp_path / "feed" / "output.json").read_text())
    assert day["result"] == [{"topic": "New", "count": 1}]
