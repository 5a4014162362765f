"""Tests for file I/O, write-once outputs and result stores."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tests.support import wire
from trainyard.execution import materialize
from trainyard.session import (
    SHARED_FOLDER_SETTING,
    make_scratch_path,
    get_shared_folder,
)
from trainyard.sources import files
from trainyard.sources.csv_shards import read_split_csv, write_split_csv
from trainyard.sources.example_writer import write_shards, write_split_shards
from trainyard.sources.publish import COMMIT_MARKER, append_once, publish
from trainyard.sources.result_store import ResultStore
from trainyard.sources.tables import run_query


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def stop(*_):
    raise SimulatedCrash


@pytest.fixture(params=["mounted", "hadoop"])
def any_folder(request, spark, tmp_path):
    """Return a new local output path, accessed directly or through a Hadoop ViewFs mount table."""
    if request.param == "mounted":
        return f"{tmp_path}/output"
    mount_table = f"table{abs(hash(tmp_path))}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./data"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/data/output"


def make_parts_writer(spark):
    def write(staging_path):
        for name in ("train/part-0", "train/part-1", "eval/part-0"):
            files.write_bytes(spark, f"{staging_path}/{name}", name.encode())
        return {"parts": 3}

    return write


def test_publish_is_atomic_and_idempotent(spark, any_folder, tmp_path):
    with pytest.raises(SimulatedCrash):
        publish(
            spark,
            any_folder,
            lambda staging_path: stop(make_parts_writer(spark)(staging_path)),
        )
    assert not list(tmp_path.iterdir())

    assert publish(spark, any_folder, make_parts_writer(spark), {"rate": 0.1}) == {
        "parts": 3
    }
    assert publish(spark, any_folder, stop, {"rate": 0.1}) == {"parts": 3}
    assert files.children(spark, any_folder) == {
        "train": True,
        "eval": True,
        COMMIT_MARKER: False,
    }
    with pytest.raises(FileExistsError, match="other settings"):
        publish(spark, any_folder, stop, {"rate": 0.2})


def test_publish_accepts_empty_folder_but_never_overwrites_unmanaged_files(
    spark, any_folder
):
    files.make_folder(spark, f"{any_folder}/empty")
    publish(spark, f"{any_folder}/empty", make_parts_writer(spark))
    assert files.exists(spark, f"{any_folder}/empty/train/part-1")

    files.write_bytes(spark, f"{any_folder}/used/notes", b"mine")
    with pytest.raises(FileExistsError, match="did not write"):
        publish(spark, f"{any_folder}/used", make_parts_writer(spark))
    assert files.children(spark, f"{any_folder}/used") == {"notes": False}


def test_atomic_write_replaces_existing_file(spark, any_folder):
    for content in (b"first", b"second"):
        files.write_bytes_atomic(spark, f"{any_folder}/state", content)
    assert files.read_bytes(spark, f"{any_folder}/state") == b"second"
    assert files.children(spark, any_folder) == {"state": False}


def test_interrupted_append_recovers_without_duplicates(spark, folder, monkeypatch):
    renames = iter([files.rename, files.rename, stop, stop])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "rename", lambda *args: next(renames)(*args))
        append_once(spark, folder, "first", make_parts_writer(spark))
    append_once(spark, folder, "first", stop)
    append_once(spark, folder, "second", make_parts_writer(spark))
    assert sorted(files.children(spark, f"{folder}/eval")) == ["first-0", "second-0"]
    assert len(files.children(spark, f"{folder}/train")) == 4


def test_task_retry_writes_each_record_exactly_once(spark, folder):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    df = spark.range(50_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    assert write_shards(df, folder) == 50_000
    shards = sorted(Path(folder).iterdir())
    assert [shard.name for shard in shards] == [
        "part-00000.tfrecord.gz",
        "part-00001.tfrecord.gz",
    ]
    payloads = [
        payload for shard in shards for payload in wire.read_file(shard.read_bytes())[1]
    ]
    assert [wire.parse_example(payload)["id"][1] for payload in payloads] == [
        [n] for n in range(50_000)
    ]


@pytest.mark.parametrize("write", [write_split_shards, write_split_csv])
def test_writers_reject_unknown_split(spark, folder, write):
    with pytest.raises(Exception, match="holdout"):
        write(spark.sql("SELECT 'holdout' AS split, 1 AS x"), folder, ["train"])


def test_csv_shards_are_headerless_unquoted_and_partitioned_by_split(spark, folder):
    schema = "weight double, male boolean, name string"
    rows = [("train", 7.5, True, ' "a" b '), ("train", float("inf"), None, "c\\")]
    write_split_csv(
        spark.createDataFrame(rows, f"split string, {schema}"),
        folder,
        ["train", "test"],
    )
    assert sorted(path.name for path in Path(folder).iterdir()) == ["test", "train"]
    text = "".join(
        path.read_text() for path in sorted(Path(folder).glob("train/*.csv"))
    )
    assert text == '7.5,True, "a" b \ninf,None,c\\\n'
    assert (
        sorted(read_split_csv(spark, folder, ["train", "test"], schema).collect())
        == rows
    )


def test_result_store_overwrites_only_matching_key(spark, folder):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), "key string, value int")

    store = ResultStore(spark, folder, key="key", main_table="main")
    store.save(
        {
            "main": make_df(("a", 1), ("a", 2), ("", 3)),
            "extra": make_df(("a", 4), ("", 5)),
        }
    )
    store.save({"main": make_df(("a", 6))})
    assert sorted(store.load("main").collect()) == [("", 3), ("a", 6)]
    assert store.load("extra").collect() == [("", 5)]


def test_run_query_resolves_tables_without_leaking_temp_views(spark):
    query = (
        "WITH big AS (SELECT * FROM numbers WHERE id > 1) SELECT id, '{x}' FROM big;\n"
    )
    assert run_query(spark, query, {"numbers": spark.range(3)}).collect() == [
        (2, "{x}")
    ]
    assert not spark.catalog.tableExists("numbers")


def test_intermediate_data_uses_configured_shared_folder(spark, folder):
    original_folder = spark.conf.get(SHARED_FOLDER_SETTING)
    SparkSession.builder.config(SHARED_FOLDER_SETTING, folder).getOrCreate()
    try:
        assert make_scratch_path(spark, "x").startswith(folder)
        materialized_dfs = [materialize(spark.range(3)) for _ in range(2)]
    finally:
        SparkSession.builder.config(
            SHARED_FOLDER_SETTING, original_folder
        ).getOrCreate()
    (checkpoint_folder,) = Path(folder).iterdir()
    assert len(list(checkpoint_folder.iterdir())) == len(materialized_dfs)


def test_cluster_requires_shared_folder_setting():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
