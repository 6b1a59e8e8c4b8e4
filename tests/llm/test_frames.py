from threading import Event
from types import SimpleNamespace

from scorelake.llm.frames import stage
from scorelake.runtime import run_concurrently

CONFIG_KEYS = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "spark.sql.execution.arrow.maxBytesPerBatch",
)


def test_concurrent_staging_restores_spark_config(spark):
    df = spark.range(1)
    original_config = list(map(spark.conf.get, CONFIG_KEYS))
    first_started = Event()
    second_started = Event()
    first_done = Event()

    def make_blocking_df(started_event, resume_event):
        def parquet(folder):
            started_event.set()
            assert resume_event.wait(60)
            df.write.parquet(folder)

        return SimpleNamespace(
            sparkSession=spark, schema=df.schema, write=SimpleNamespace(parquet=parquet)
        )

    def stage_first():
        stage(make_blocking_df(first_started, second_started))
        first_done.set()

    def stage_second():
        assert first_started.wait(60)
        stage(make_blocking_df(second_started, first_done))

    run_concurrently(spark, stage_first, stage_second)
    assert list(map(spark.conf.get, CONFIG_KEYS)) == original_config
