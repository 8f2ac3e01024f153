from types import SimpleNamespace

import pytest

from cartlake.session import get_conf_bytes, settings, run_concurrently
from cartlake.workspace import new_scratch_path, pin_as_table, get_shared_folder


def test_intermediate_tables_are_written_to_session_shared_folder(spark):
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")
    folder = spark.conf.get("spark.checkpoint.dir", None) or get_shared_folder(spark)
    files = pin_as_table(spark.range(3)).inputFiles()
    assert files and all(folder.removeprefix("file:") in path for path in files)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize(
    ("text", "size"), [("-1", -1), ("512b", 512), ("10m", 10 << 20), ("2GB", 2 << 30)]
)
def test_scoped_settings_are_applied_and_restored(spark, text, size):
    key = "spark.sql.autoBroadcastJoinThreshold"
    with settings(spark, {key: text}):
        assert get_conf_bytes(spark, key) == size
    assert spark.conf.get(key, None) is None


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda x: 1 / x, [1, 0])
