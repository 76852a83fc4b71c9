"""Continuous spend loading with Structured Streaming.

New spend files landing in a folder are read as a stream under the declared
schema, restricted to known county providers with a stream-static semi
join, stamped with the county labels and appended to the spend table.
The file sink records every committed batch in the table's metadata log and
the checkpoint records the source offsets, so a query stopped at any point
and started again with the same checkpoint neither skips nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claim_signals import schemas
from claim_signals.sources.spend import checked_months, scope_labels, scoped_spend

# Each batch adds at most so many files to a month's folder.
FILES_PER_MONTH = 4


def spend_stream(spark: SparkSession, landing_dir: str, providers: DataFrame, scope_zips: DataFrame,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The streaming DataFrame of in-scope canonical spend rows."""
    state, county = scope_labels(scope_zips)
    reader = spark.readStream.schema(schemas.RAW_PAYMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    payments = reader.parquet(landing_dir)
    return scoped_spend(checked_months(payments), providers, state, county).select(*schemas.SPEND_COLUMNS)


def start_spend_ingest(spark: SparkSession, landing_dir: str, providers: DataFrame, scope_zips: DataFrame,
                       table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Start appending landed spend files to the spend table at ``table_dir``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it polls on ``processing_time``.
    """
    stream = spend_stream(spark, landing_dir, providers, scope_zips, max_files_per_trigger)
    part = F.pmod(F.xxhash64("billing_npi", "hcpcs_code"), F.lit(FILES_PER_MONTH))
    writer = (
        stream.repartition("period", part).writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("period")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start(table_dir)


def read_spend_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed rows of a streamed spend table (uncommitted files are ignored)."""
    return spark.read.schema(schemas.SPEND).parquet(table_dir).select(*schemas.SPEND_COLUMNS)
