"""Header validation, parsing and type inference for downloaded CSV files, stored one file per row.

File bodies are exploded into lines within the task that reads them. Cells are aggregated before any shuffle.
"""

from enum import IntFlag, auto
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    bit_and,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode_outer,
    regexp_replace,
    size,
    struct,
    transform,
    translate,
    trim,
    when,
)

from gridlume.functions import cells
from gridlume.functions.csv_text import (
    split_fields,
    extract_first_line,
    has_unclosed_quote,
    split_lines,
    unquote,
)
from gridlume.operators.prepare import prepare_text
from gridlume.runtime import materialized
from gridlume.schema import HEADERS, REQUIRED_COLUMNS, INVALID_NAME_CHAR_PATTERN


class _TypeCandidates(IntFlag):
    """Candidate types for a cell, narrowest first. A column gets the first type compatible with all its cells."""

    INTEGER = auto()
    DECIMAL = auto()
    TIMESTAMP = auto()
    BOOLEAN = auto()


def _is_csv() -> Column:
    return col("file_name").endswith(".csv")


def _ascii_lower(name: Column) -> Column:
    """Lowercase ASCII letters only. Known headers and stored column names contain no other letters."""
    return translate(name, ascii_uppercase, ascii_lowercase)


def _header_fields(line: Column) -> Column:
    return transform(split_fields(line), unquote)


def _with_header(files: DataFrame) -> DataFrame:
    """Add a ``header`` column with the fields of the first line, or null if the body has no lines."""
    first_lines = files.withColumn("header", extract_first_line(col("body")))
    return first_lines.withColumn("header", _header_fields(col("header")))


def _explode_lines(files: DataFrame, body: Column) -> DataFrame:
    """Explode ``body`` into lines, with ``line_no`` (0 for the header), ``fields`` and any parse error in ``flaw``.

    A file with no lines yields one row with a null ``line``.
    """
    passthrough_cols = [name for name in files.columns if name != "body"]
    lines = files.select(
        *passthrough_cols, posexplode_outer(split_lines(body)).alias("line_no", "line")
    )
    tokenized = lines.withColumns(
        {"line_no": coalesce("line_no", lit(0)), "fields": split_fields(col("line"))}
    )
    parse_error = when(has_unclosed_quote(col("line")), "open_quote")
    parse_error = parse_error.when(size("fields") != size("header"), "field_count")
    return tokenized.withColumn("flaw", when(col("line_no") > 0, parse_error))


def get_latest_file_ids(files: DataFrame) -> DataFrame:
    """Return the ``file_id`` of the latest successful download per ``dataset`` and ``file_name``."""
    return (
        files.where(col("body").isNotNull())
        .groupBy("dataset", "file_name")
        .agg(F.max("file_id").alias("file_id"))
    )


def get_latest_downloads(files: DataFrame) -> DataFrame:
    """Keep each file's latest successful download. Bodies are shuffled once, or not at all if the ids are broadcast."""
    return files.join(
        materialized(get_latest_file_ids(files).select("file_id")),
        "file_id",
        "left_semi",
    )


def read_downloads(files: DataFrame) -> DataFrame:
    """Validate each file and split it into cells, matching columns by header regardless of order and case.

    ``kind`` is the row type: ``accepted_file`` or ``rejected_file``, or, for the lines of an accepted file,
    ``broken_line`` or ``reading``. Readings hold their raw strings under the short column names. Rejected files and
    malformed lines have a ``reason``, with the whole body or the line in ``text``.
    """
    header = col("header")
    expected_headers = {name: text.lower() for name, text in HEADERS.items()}
    occurrences = [
        size(header) - size(array_remove(header, expected_headers[name]))
        for name in REQUIRED_COLUMNS
    ]
    rejection_reason = (
        when(~_is_csv(), "not_csv")
        .when(header.isNull(), "no_header")
        .when(least(*occurrences) == 0, "missing_header")
        .when(greatest(*occurrences) > 1, "repeated_header")
    )
    field_indices = struct(
        *(
            (array_position(header, text) - 1).cast("int").alias(name)
            for name, text in expected_headers.items()
        )
    )
    is_rejected = col("rejection").isNotNull()
    validated = (
        _with_header(files)
        .withColumn("header", transform(header, _ascii_lower))
        .withColumns({"rejection": rejection_reason, "places": field_indices})
        .withColumn("rejected_body", when(is_rejected, col("body")))
    )
    is_malformed = col("flaw").isNotNull()
    kind = (
        when(is_rejected, "rejected_file")
        .when(col("line_no") == 0, "accepted_file")
        .when(is_malformed, "broken_line")
        .otherwise("reading")
    )
    extracted = _explode_lines(validated, when(~is_rejected, col("body"))).select(
        "dataset",
        "file_id",
        "line_no",
        kind.alias("kind"),
        coalesce("rejection", "flaw").alias("reason"),
        when(is_malformed, col("line")).otherwise(col("rejected_body")).alias("text"),
        *(
            when(
                (col("line_no") > 0) & ~is_malformed, get("fields", f"places.{name}")
            ).alias(name)
            for name in HEADERS
        ),
    )
    return extracted.withColumns({name: unquote(col(name)) for name in HEADERS})


def parse_downloads(files: DataFrame) -> DataFrame:
    """Parse the output of ``read_downloads`` into typed columns and materialize it.

    Materializing keeps downstream filters cheap. Otherwise Spark would repeat the CSV split in every cell predicate.
    """
    raw = read_downloads(files)
    return materialized(
        prepare_text(
            raw, keep=[name for name in raw.columns if name not in REQUIRED_COLUMNS]
        )
    )


def _candidate_types(cell: Column) -> Column:
    """Return the ``_TypeCandidates`` bitmask of a trimmed cell, or null if it is blank.

    A leading letter or a colon leaves only one type to test.
    """
    return (
        when(cells.is_blank(cell), None)
        .when(
            cell >= "A",
            when(
                cells.parse_boolean(cell).isNotNull(), int(_TypeCandidates.BOOLEAN)
            ).otherwise(0),
        )
        .when(
            cell.contains(":"),
            when(
                cells.parse_time(cell).isNotNull(), int(_TypeCandidates.TIMESTAMP)
            ).otherwise(0),
        )
        .when(
            cells.is_integer(cell),
            int(_TypeCandidates.INTEGER | _TypeCandidates.DECIMAL),
        )
        .when(cells.is_number(cell), int(_TypeCandidates.DECIMAL))
        .otherwise(0)
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Count the values and infer the narrowest type of each column per CSV file, using all well-formed lines."""
    with_header = _with_header(files.where(_is_csv()).select("file_id", "body"))
    exploded_fields = _explode_lines(with_header, col("body")).select(
        "file_id",
        "header",
        "line_no",
        posexplode_outer(when(col("flaw").isNull(), col("fields"))).alias(
            "place", "field"
        ),
    )
    # Treat the header line as a row of nulls, so the columns of a header-only file still appear.
    values = exploded_fields.where(col("place").isNotNull()).select(
        "file_id",
        (col("place") + 1).alias("position"),
        get("header", "place").alias("column_name"),
        when(col("line_no") > 0, trim(unquote(col("field")))).alias("cell"),
    )
    inferred_type = when(count("fits") == 0, "empty")
    for candidate in _TypeCandidates:
        inferred_type = inferred_type.when(
            bit_and("fits").bitwiseAND(int(candidate)) != 0, candidate.name.lower()
        )
    return (
        values.withColumn("fits", _candidate_types(col("cell")))
        .groupBy("file_id", "position", "column_name")
        .agg(
            count("fits").alias("n_values"),
            inferred_type.otherwise("string").alias("inferred_type"),
        )
    )


def build_header_catalogue(files: DataFrame) -> DataFrame:
    """List each distinct CSV header field with its sanitized name, first and last seen times, and collision count.

    Most files share a few header lines, so files are grouped by header line and each distinct line is parsed once.
    """
    file_stats = {
        "n_files": count("*"),
        "first_seen": F.min("fetched_at"),
        "last_seen": F.max("fetched_at"),
    }
    header_lines = (
        files.where(_is_csv())
        .groupBy(extract_first_line(col("body")).alias("line"))
        .agg(
            F.min("file_id").alias("example_id"),
            *(stat.alias(name) for name, stat in file_stats.items()),
        )
    )
    sanitized = regexp_replace("header", INVALID_NAME_CHAR_PATTERN, "_")
    stored_names = (
        header_lines.select(
            "example_id",
            *file_stats,
            explode(_header_fields(col("line"))).alias("header"),
        )
        .groupBy("example_id", *file_stats, _ascii_lower(sanitized))
        .agg(collect_set("header").alias("headers"), (count("*") > 1).alias("collides"))
    )
    return (
        stored_names.select(*file_stats, "collides", explode("headers").alias("header"))
        .groupBy("header", sanitized.alias("sanitized"))
        .agg(
            F.sum("n_files").alias("n_files"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum(when(col("collides"), col("n_files")).otherwise(0)).alias(
                "n_collisions"
            ),
        )
    )
