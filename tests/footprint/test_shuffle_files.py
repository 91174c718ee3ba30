"""Materializing a DataFrame cleans up its shuffle files."""

from pathlib import Path

from pyspark import SparkFiles

from fraudspark.runtime import materialize


def test_materialize_removes_shuffle_files(spark):
    local_dir = Path(SparkFiles.getRootDirectory()).parents[1]
    original_conf = spark.conf.getAll
    n_partitions = 173

    def find_shuffle_index_files() -> set[Path]:
        """Find this test's shuffle index files by size: one 8-byte offset per partition, plus an end offset."""
        index_paths = local_dir.glob("blockmgr-*/*/shuffle_*.index")
        return {
            path
            for path in index_paths
            if path.exists() and path.stat().st_size == 8 * (n_partitions + 1)
        }

    initial_files = find_shuffle_index_files()
    df = spark.range(1000).repartition(n_partitions)
    assert sorted(materialize(df).toArrow()["id"].to_pylist()) == list(range(1000))
    assert (
        find_shuffle_index_files() <= initial_files
        and spark.conf.getAll == original_conf
    )
    assert len(df.collect()) == 1000 and find_shuffle_index_files() - initial_files
