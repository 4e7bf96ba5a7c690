"""Writing a stored table leaves no shuffle files behind."""

from tests.support import eventually, shuffle_files


def test_write_removes_shuffle_files_when_session_cleanup_is_disabled(
    spark, store, configure
):
    configure({"classic.shuffleDependency.fileCleanup.enabled": "false"})
    files_before = shuffle_files(spark)
    written_df = store.table("numbers").replace(spark.range(1000).repartition(3))
    assert eventually(lambda: shuffle_files(spark) <= files_before)
    assert written_df.count() == 1000
