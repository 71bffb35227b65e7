"""Session helpers: shared checkpoint folder, fresh work folders, versioned writes."""

import os

from fraglens.session import checkpoint_dir, work_dir
from fraglens.sources.tables import save_version


def test_checkpoint_folder_is_the_configured_one(spark):
    root = checkpoint_dir(spark)
    assert root == spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir(spark) == root


def test_work_folders_are_fresh(spark):
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b
    for path in (a, b):
        spark.range(3).write.parquet(path)
        assert os.path.isdir(path) and spark.read.parquet(path).count() == 3


def test_versions_never_overwrite(spark):
    root = work_dir(spark, "versions")
    df = spark.range(3)
    first, second = save_version(df, root, "t"), save_version(df.limit(1), root, "t")
    assert first != second
    assert spark.read.parquet(first).count() == 3 and spark.read.parquet(second).count() == 1
