from tapeline.llm.frames import BATCH_BYTES, SHUFFLE_CLEANUP, map_batches, workspace
from tapeline.storage.scratch import materialize, get_shared_folder


def test_map_batches_limits_batch_size(spark):
    def get_batch_sizes(batches):
        yield {"size": [batch.nbytes for batch in batches]}

    texts_df = spark.range(3_000, numPartitions=1).selectExpr(
        "repeat(string(id), 2000) as text"
    )
    sizes = [
        size
        for (size,) in map_batches(texts_df, get_batch_sizes, "size long").collect()
    ]
    assert sum(sizes) > 4 * BATCH_BYTES and max(sizes) < 1.1 * BATCH_BYTES


def test_workspace_cleans_up_all_but_persisted_results(spark):
    existing_dirs = set(get_shared_folder(spark).names(r"scratch-\w+"))
    original_cleanup = spark.conf.get(SHUFFLE_CLEANUP)
    with workspace(spark) as persist_result:
        result_df = persist_result(materialize(spark.range(5)).filter("id > 1"))
    assert (
        result_df.count() == 3 and spark.conf.get(SHUFFLE_CLEANUP) == original_cleanup
    )
    assert len(set(get_shared_folder(spark).names(r"scratch-\w+")) - existing_dirs) == 1
