"""Streaming ingestion of CSV files into the prepared table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split_part
from pyspark.sql.types import StringType, StructField, StructType

from gridlume.functions.rows import concat_matching_labels
from gridlume.operators.prepare import prepare_text, with_published_names
from gridlume.schema import HEADERS, with_short_names
from gridlume.sources import quarantine
from gridlume.sources.datasets import decode_dataset_from_uri
from gridlume.sources.formats import CSV_READ_OPTIONS
from gridlume.sources.tables import BYTES_PER_BATCH
from gridlume.streaming.job import Sinks, StreamJob, create_append_sink

SOURCE_HEADERS = tuple(HEADERS.values())


def read_csv_stream(
    spark: SparkSession,
    input_path: str,
    headers: Sequence[str] = SOURCE_HEADERS,
    multi_line: bool = False,
) -> DataFrame:
    """Stream CSV files recursively from ``input_path``. A header that does not match ``headers`` fails the stream.

    If absent, ``dataset`` defaults to the name of the file's parent folder and ``line_id`` to null. Each line is one
    record unless ``multi_line`` is set, which requires well-formed quoting. A line with too many or too few fields,
    for example due to an unclosed quote, has its raw text stored in ``broken_line``.
    """
    schema = StructType(
        [StructField(header, StringType()) for header in (*headers, "broken_line")]
    )
    options = {
        "multiLine": multi_line,
        "columnNameOfCorruptRecord": "broken_line",
        "recursiveFileLookup": True,
    }
    reader = spark.readStream.options(
        maxBytesPerTrigger=BYTES_PER_BATCH, **CSV_READ_OPTIONS, **options
    )
    lines = reader.csv(input_path, schema)
    if "dataset" not in headers:
        lines = lines.withColumn(
            "dataset",
            decode_dataset_from_uri(
                split_part("_metadata.file_path", lit("/"), lit(-2))
            ),
        )
    line_id = col("line_id") if "line_id" in headers else lit(None)
    return with_short_names(lines.withColumn("line_id", line_id.try_cast("long")))


class CsvIngest(StreamJob):
    """Appends each line exactly once to a table partitioned by dataset and year.

    Malformed lines and lines without a valid timestamp are quarantined. Both outputs are partitions of one file sink,
    so a batch is parsed once and committed atomically. External readers should load the ``lines`` root folder and
    filter on ``verdict``: only at the root does Spark's metadata log hide files from failed attempts.
    """

    def __init__(self, lines: DataFrame, folder: str):
        super().__init__(lines.sparkSession, folder)
        raw_columns = [
            name for name in (*HEADERS, "broken_line") if name in lines.columns
        ]
        typed_df = prepare_text(
            quarantine.with_original_values(lines, raw_columns),
            keep=["line_id", "dataset", "original"],
        )
        is_malformed = col("original.broken_line").isNotNull()
        reasons = concat_matching_labels(
            {"broken_line": is_malformed, "bad_ts": col("ts").isNull()}
        )
        self._judged = quarantine.with_validation_status(
            with_published_names(typed_df), reasons
        )

    def _sinks(self) -> Sinks:
        return {
            "lines": create_append_sink(
                f"{self.folder}/lines",
                self._judged,
                [quarantine.STATUS_COLUMN, "dataset", "year"],
            )
        }

    def result(self) -> DataFrame:
        return quarantine.get_valid_rows(self._stored())

    def quarantined(self) -> DataFrame:
        """Return the lines that are malformed or have no valid timestamp, with their ``original`` values."""
        return quarantine.get_quarantined_rows(self._stored())

    def _stored(self) -> DataFrame:
        # Spark stores an empty partition value as null. Every line has a dataset, so restore the empty string.
        return self._appended("lines", self._judged.schema).fillna({"dataset": ""})
