"""Fault injection helpers that simulate executor loss by deleting shuffle output at fixed points in a job."""

from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

from postsieve.storage.folders import get_shared_dir


def simulate_shuffle_loss(df: DataFrame) -> DataFrame:
    """Run all but the final stage of a plan, then delete the shuffle files that the final stage will fetch."""
    spark = df.sparkSession
    rdd_stack = [df._jdf.queryExecution().executedPlan().execute()]
    while rdd_stack:
        for dependency in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            rdd_stack.pop().dependencies()
        ):
            if dependency.getClass().getSimpleName() == "ShuffleDependency":
                spark._jsc.sc().env().shuffleManager().unregisterShuffle(
                    dependency.shuffleId()
                )
            else:
                rdd_stack.append(dependency.rdd())
    return df


@contextmanager
def losing_shuffle_output(spark: SparkSession):
    """Simulate shuffle loss before every checkpoint and write. Yield a list populated with retried stages on exit."""
    sc, retried_stages = spark._jsc.sc(), []
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write
    first_stage_id = sc.dagScheduler().nextStageId()
    get_shared_dir(spark)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "checkpoint", lambda df: checkpoint(simulate_shuffle_loss(df))
        )
        # A writer would build a new plan and redo the shuffle, so checkpoint first to run the plan with missing files.
        patch.setattr(
            df_class, "write", property(lambda df: write.fget(df.checkpoint()))
        )
        yield retried_stages
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    stages = filter(
        None, map(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
    )
    retried_stages += [stage for stage in stages if stage.currentAttemptId > 0]
