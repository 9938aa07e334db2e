"""Working folders and the size-checked broadcast."""

from __future__ import annotations

from ledgerline.session import bounded_broadcast, new_run_dir, work_root


def test_run_folders_live_under_the_checkpoint_dir(spark):
    root = work_root(spark)
    assert root == (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()).rstrip("/")
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a.startswith(root) and b.startswith(root) and a != b


def test_broadcast_only_behind_a_size_check(spark, capsys):
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        capsys.readouterr()
        big.join(bounded_broadcast(small, 100), "k").explain()
        assert "BroadcastHashJoin" in capsys.readouterr().out
        big.join(bounded_broadcast(big, 100), "k").explain()
        assert "BroadcastHashJoin" not in capsys.readouterr().out
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
