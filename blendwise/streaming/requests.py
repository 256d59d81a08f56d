"""Serving a stream of recommendation requests from the serving table.

Requests arrive as files; each is assigned to its experiment arm and answered
with that arm's live list at the request's own time.  The stream keeps the
ids of answered requests (for an hour of request time, which covers repeats)
so a repeated request is answered once.  Each micro-batch reads the buckets of the
stored serving table that its keys fall into, in the newest version, and no others.
It is answered with the same batch plan as :func:`blendwise.operators.experiments.serve_requests` and
written to its own folder, overwritten if the batch is replayed after a
restart, so the sink holds every answer exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendwise.operators import experiments as X
from blendwise.operators.config import Config
from blendwise.operators.serving_table import ServingTable
from blendwise.sources.tables import REC_REQUESTS

REPEAT_HORIZON = "1 hour"
ANSWER_COLUMNS = ["request_id", "product", "source", "candidate_id", "score", "rank"]


def request_stream(spark: SparkSession, path: str, glob: str | None = None,
                   files_per_batch: int | None = 1) -> DataFrame:
    reader = spark.readStream.schema(REC_REQUESTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def run_request_serving(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        table: ServingTable, cfg: Config, glob: str | None = None,
          files_per_batch: int | None = 1) -> None:
    """Answer every available request file, then stop."""
    arms = X.arm_rows(cfg)
    valid = sorted({r[0] for r in arms})
    requests = (request_stream(spark, source, glob, files_per_batch)
                .where(F.col("user_id").isNotNull() & F.col("experiment").isin(*valid))
                .withWatermark("requested_at", REPEAT_HORIZON)
                .dropDuplicatesWithinWatermark(["request_id"]))

    def answer(batch: DataFrame, batch_id: int) -> None:
        # The batch is used twice, and what came before it has state.
        batch = batch.persist()
        state = table.read_keys(X.assigned_requests(batch, cfg).where("key is not null"))
        out = X.serve_requests(batch, state, cfg).select(
            "request_id", "product", "source", "candidate_id", "score", F.col("rank").cast("int"))
        out.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        batch.unpersist()

    query = (requests.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(answer).trigger(availableNow=True).start())
    query.awaitTermination()


def read_answers(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select(*ANSWER_COLUMNS)
