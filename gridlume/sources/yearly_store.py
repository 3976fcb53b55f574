"""A Parquet table of prepared readings, partitioned to support reading one country-year and reloading one year."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, left, lit, regexp_replace, xxhash64

from gridlume.functions.clock import in_years
from gridlume.schema import INVALID_NAME_CHAR_PATTERN
from gridlume.sources.formats import read_files, write_files

STORED_COLUMNS = {
    "record_id": "long",
    "zone_id": "string",
    "ts": "timestamp_ntz",
    "country": "string",
    "carbon": "float",
    "cfe": "float",
    "year": "int",
    "month": "int",
}
_COUNTRY_PARTITION_COLUMN = "country_key"
_LABEL_LENGTH = 24


def _country_key(country: Column) -> Column:
    """Build a country's partition key from a readable label and a hash that distinguishes names with the same label.

    The full name is kept as a data column, because folder names cannot hold empty, very long or case-variant text.
    """
    label = regexp_replace(
        left(country, lit(_LABEL_LENGTH)), INVALID_NAME_CHAR_PATTERN, "_"
    )
    return concat(label, lit("-"), F.hex(xxhash64(country)))


def _rebalance_by_partition(readings: DataFrame) -> DataFrame:
    """Rebalance by year and country to avoid small files, and add the partition key. Skewed partitions are split."""
    rebalanced_df = readings.select(*STORED_COLUMNS).hint(
        "rebalance", "year", "country"
    )
    return rebalanced_df.withColumn(
        _COUNTRY_PARTITION_COLUMN, _country_key(col("country"))
    )


@dataclass(frozen=True)
class YearlyStore:
    """Stores readings at ``<path>/year=<year>/country_key=<label>-<hash>``. Null keys get their own partitions."""

    spark: SparkSession
    path: str

    def replace(self, readings: DataFrame) -> None:
        """Overwrite the whole store with ``readings``."""
        write_files(
            _rebalance_by_partition(readings),
            self.path,
            "parquet",
            partition_by=["year", _COUNTRY_PARTITION_COLUMN],
        )

    def reload_year(self, readings: DataFrame, year: int) -> None:
        """Overwrite one year with its rows from ``readings``. Other years are untouched, and reruns are idempotent.

        The entire year partition is overwritten, so countries that no longer have readings are removed from it. The
        partition is cleared first, so ``readings`` must not be read from this store.
        """
        year_df = readings.where(in_years(col("ts"), range(year, year + 1)))
        write_files(
            _rebalance_by_partition(year_df).drop("year"),
            f"{self.path}/year={year}",
            "parquet",
            partition_by=[_COUNTRY_PARTITION_COLUMN],
        )

    def read(self) -> DataFrame:
        """Read the whole store."""
        return self._scan().select(*STORED_COLUMNS)

    def read_division(self, country: str | None, year: int | None) -> DataFrame:
        """Read one country and year, using partition pruning to skip all other files."""
        country_name = lit(country).cast("string")
        partition_filter = col("year").eqNullSafe(year) & col(
            _COUNTRY_PARTITION_COLUMN
        ).eqNullSafe(_country_key(country_name))
        return (
            self._scan()
            .where(partition_filter & col("country").eqNullSafe(country_name))
            .select(*STORED_COLUMNS)
        )

    def _scan(self) -> DataFrame:
        schema = ", ".join(
            f"{name} {data_type}"
            for name, data_type in {
                **STORED_COLUMNS,
                _COUNTRY_PARTITION_COLUMN: "string",
            }.items()
        )
        return read_files(self.spark, self.path, "parquet", schema)
