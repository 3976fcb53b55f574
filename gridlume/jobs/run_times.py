"""Export the timings of analysis runs and compare query variants."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, count, stddev_samp, try_divide

from gridlume.sources.formats import read_files, write_merged_csv

Timing = tuple[int, str, str, float, float]

SCHEMA = (
    "query_no long, tipo string, formato string, load_time double, exec_time double"
)

# Output directory of the export, and the mapping from column names to CSV headers.
FOLDER = "times"
HEADER = {
    "query_no": "Query",
    "tipo": "Tipo",
    "formato": "Formato",
    "load_time": "Load_time",
    "exec_time": "Exec_Time",
}


def export_run_times(
    spark: SparkSession, timings: DataFrame | Iterable[Timing], destination: str
) -> DataFrame:
    """Overwrite the ``times`` directory with a single CSV file of ``timings``, then read it back as a DataFrame."""
    if not isinstance(timings, DataFrame):
        timings = spark.createDataFrame(list(timings), SCHEMA)
    exported = timings.select(
        *(col(name).alias(header) for name, header in HEADER.items())
    )
    # A CSV file is only splittable across tasks if it has no multiline records.
    has_line_breaks = not timings.where(
        concat_ws("", "tipo", "formato").rlike(r"[\r\n]")
    ).isEmpty()
    write_merged_csv(exported, destination, FOLDER)
    return read_files(
        spark,
        f"{destination}/{FOLDER}",
        "csv",
        exported.schema,
        multiLine=has_line_breaks,
    ).toDF(*HEADER)


def summarise_run_times(timings: DataFrame) -> DataFrame:
    """Compute timing statistics per query, variant and file format.

    ``slowdown`` is the ratio of a variant's mean load plus execution time to that of the query's fastest variant.
    """
    stats = timings.groupBy("query_no", "tipo", "formato").agg(
        count("*").alias("n_runs"),
        avg("load_time").alias("avg_load_time"),
        F.min("exec_time").alias("min_exec_time"),
        avg("exec_time").alias("avg_exec_time"),
        stddev_samp("exec_time").alias("std_exec_time"),
    )
    elapsed = col("avg_load_time") + col("avg_exec_time")
    return stats.withColumn(
        "slowdown",
        try_divide(elapsed, F.min(elapsed).over(Window.partitionBy("query_no"))),
    )
