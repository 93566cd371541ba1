"""Replay historical batches through a streaming job to test it or rebuild its table."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from varve.streaming.runner import StreamRun, parquet_files


def replay_batches(
    batches: Iterable[DataFrame],
    folder: str,
    job: Callable[[DataFrame, StreamRun], StreamingQuery],
) -> None:
    """Land each batch as files in ``folder``, then resume ``job`` from its checkpoint and wait for it to catch up."""
    landing_path = f"{folder}/landing"
    run = StreamRun(f"{folder}/checkpoint", every=None)
    for batch in batches:
        batch.write.parquet(landing_path, mode="append")
        job(
            parquet_files(batch.sparkSession, landing_path, batch.schema), run
        ).awaitTermination()
