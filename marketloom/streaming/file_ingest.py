"""Streaming ingestion of raw order files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators.enrich import with_delivery_features
from marketloom.runtime import cached, run_concurrently
from marketloom.sources import files, schemas
from marketloom.sources.order_files import (
    get_accepted_orders,
    classify_lines,
    rejected_lines,
)
from marketloom.sources.parquet_files import is_parquet
from marketloom.sources.shop import Source, open_extract
from marketloom.sources.text_lines import read_numbered_lines
from marketloom.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

_ORDER_SCHEMA = f"file_name string, line_no bigint, {schemas.ORDERS_FACT.ddl}"


def stream_order_file_ingest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each new file's orders with their delivery features, and quarantine invalid lines.

    A file redelivered under the same name is skipped. When the input is a table of lines, each
    micro-batch reads all lines of the files it references, so the batch size limit cannot separate
    a line from its header.
    """
    extract = open_extract(spark, source)
    landing_path = extract.locate(schemas.ORDER_FILES)
    job = StreamJob(spark, "order_file_ingest", output, pace)
    orders = job.table("orders", [], _ORDER_SCHEMA)
    quarantine = job.table(
        "quarantine", [], f"{schemas.ORDER_FILES.ddl}, reason string"
    )
    loaded_files = job.table("loaded_files", [], "file_name string")

    def ingest_lines(raw_lines: DataFrame, batch_id: int) -> None:
        with cached(
            classify_lines(raw_lines, loaded_files.read(before=batch_id))
        ) as lines:
            accepted = with_delivery_features(
                get_accepted_orders(lines).drop("bad_times")
            )
            run_concurrently(
                spark,
                [
                    partial(orders.write, batch_id, accepted),
                    partial(quarantine.write, batch_id, rejected_lines(lines)),
                    partial(
                        loaded_files.write,
                        batch_id,
                        lines.select("file_name").distinct(),
                    ),
                ],
            )

    def process_parquet_batch(batch_df: DataFrame, batch_id: int) -> None:
        file_names = job.stage(batch_df.select("file_name").distinct())
        # Filtering on the file name range lets the scan skip other files using Parquet statistics.
        min_name, max_name = file_names.agg(
            F.min("file_name"), F.max("file_name")
        ).first()
        candidates = extract.read(schemas.ORDER_FILES).filter(
            F.col("file_name").between(min_name, max_name)
        )
        ingest_lines(candidates.join(file_names, "file_name", "left_semi"), batch_id)

    def process_url_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The trigger's files_per_batch limit bounds the size of this collect().
        if paths := [files.to_literal_glob(url) for (url,) in batch_df.collect()]:
            ingest_lines(read_numbered_lines(spark, paths), batch_id)

    if is_parquet(landing_path):
        job.run(job.read(source, schemas.ORDER_FILES), "append", process_parquet_batch)
    else:
        job.run(job.read_urls(landing_path), "append", process_url_batch)
    return orders.read()
