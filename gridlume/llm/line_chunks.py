"""Line deduplication using content-defined chunking.

A rolling hash over line hashes determines chunk boundaries. Each boundary depends only on the lines just before it,
so a passage is chunked the same way regardless of its position or earlier insertions. Short passages and the edges of
long ones rarely fill a whole chunk, so every pair of consecutive lines is also a chunk. Only fingerprints are counted
across the corpus; a chunk's content is shuffled only if its fingerprint occurs more than once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    flatten,
    get,
    inline,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from gridlume.llm.corpus import (
    DOCUMENT_KEY,
    distinct_texts,
    select_keyed_texts,
    pack_other_columns,
    unpack_columns,
)
from gridlume.operators.skew import with_group_aggregates
from gridlume.runtime import materialized


def _lines() -> Column:
    return split("text", "\n")


def split_line_chunks(docs: DataFrame, window: int = 2, divisor: int = 2) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``first_line`` (1-based), ``n_lines`` and ``fingerprint`` for each chunk.

    A line is marked if the rolling hash of the last ``window`` lines is a multiple of ``divisor``. A chunk ends after
    a marked line that follows an unmarked one, unless that would leave a single line at either end of the text. These
    chunks average four lines by default. Each pair of consecutive lines is also emitted as an overlapping chunk, so
    any passage of two or more lines can be covered exactly. Single-line texts produce no chunks.
    """
    if window < 1 or divisor < 2:
        raise ValueError("window must be at least 1 and divisor at least 2")
    hashes = col("hashes")
    marks = col("marks")
    boundaries = col("cuts")
    n_lines = size(hashes)

    def is_marked(_: Column, line_index: Column) -> Column:
        rolling_hash = hashes[line_index]
        for lag in range(1, window):
            lagged_hash = coalesce(get(hashes, line_index - lag), lit(0))
            rolling_hash = rolling_hash.bitwiseXOR(
                shiftleft(lagged_hash, lag).bitwiseOR(
                    shiftrightunsigned(lagged_hash, 64 - lag)
                )
            )
        return pmod(rolling_hash, lit(divisor)) == 0

    def is_boundary(offset: Column) -> Column:
        is_inner_boundary = (
            offset.between(2, n_lines - 2)
            & get(marks, offset - 1)
            & ~get(marks, offset - 2)
        )
        return (offset == 0) | (offset == n_lines) | is_inner_boundary

    def build_chunk(end: Column, index: Column) -> Column:
        first_line = boundaries[index] + 1
        length = end - boundaries[index]
        fingerprint = xxhash64(F.slice(hashes, first_line, length))
        return struct(
            first_line.alias("first_line"),
            length.alias("n_lines"),
            fingerprint.alias("fingerprint"),
        )

    def build_pair_chunk(first_line: Column) -> Column:
        fingerprint = xxhash64(hashes[first_line - 1], hashes[first_line])
        return struct(
            first_line.alias("first_line"),
            lit(2).alias("n_lines"),
            fingerprint.alias("fingerprint"),
        )

    pair_chunks = transform(sequence(lit(1), n_lines - 1), build_pair_chunk)
    long_chunks = F.filter(
        transform(F.slice(boundaries, 2, size(boundaries)), build_chunk),
        lambda chunk: chunk["n_lines"] > 2,
    )
    return (
        select_keyed_texts(docs)
        .where(col("doc_id").isNotNull() & col("text").contains("\n"))
        .withColumn("hashes", transform(_lines(), lambda line: xxhash64(line)))
        .withColumn("marks", transform(hashes, is_marked))
        .withColumn("cuts", F.filter(sequence(lit(0), n_lines), is_boundary))
        .select(*DOCUMENT_KEY, inline(concat(pair_chunks, long_chunks)))
    )


def find_duplicate_chunks(chunks: DataFrame, texts: DataFrame) -> DataFrame:
    """Return chunks that are byte-identical to an earlier chunk.

    The earlier chunk must be in a document with a smaller key, or precede it in the same document without overlap.
    """
    count_agg = {"n_occurrences": count("*")}
    candidates = with_group_aggregates(
        chunks, ["fingerprint"], count_agg, "doc_id", having=col("n_occurrences") > 1
    )
    candidates_by_doc = candidates.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("first_line", "n_lines")).alias("chunks")
    )

    def with_content(chunk: Column) -> Column:
        # Look up lines by index; a slice would copy all of the text's lines for each chunk.
        line_numbers = sequence(
            chunk["first_line"], chunk["first_line"] + chunk["n_lines"] - 1
        )
        chunk_lines = transform(
            line_numbers, lambda line_number: element_at("lines", line_number)
        )
        return chunk.withField("content", array_join(chunk_lines, "\n"))

    # Exploding a one-element array makes Spark split each text once instead of once per chunk.
    split_texts = texts.join(candidates_by_doc, DOCUMENT_KEY).withColumn(
        "lines", explode(array(_lines()))
    )
    chunk_contents = split_texts.select(
        *DOCUMENT_KEY, inline(transform("chunks", with_content))
    )
    position = struct(*DOCUMENT_KEY, "first_line")
    occurrences = with_group_aggregates(
        chunk_contents.where(col("content").rlike(r"\S")),
        ["content"],
        {"first_place": F.min(position)},
        "doc_id",
    )
    # In a run of identical lines, a chunk can overlap its own first occurrence, which must be preserved in full.
    overlap_cutoff = struct(
        *DOCUMENT_KEY, (col("first_line") - col("n_lines")).alias("first_line")
    )
    return occurrences.where(col("first_place") <= overlap_cutoff).select(
        *DOCUMENT_KEY, "first_line", "n_lines"
    )


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, divisor: int = 2
) -> DataFrame:
    """Remove duplicate passages of two or more lines from ``text``, keeping the first occurrence.

    All rows are returned with ``n_removed_chunks`` and ``n_removed_lines`` added; these replace input columns of the
    same names, and all other columns pass through. Overlapping or adjacent removed chunks count as one. Lines are
    split on ``\\n`` and compared byte for byte, without normalisation. Null, empty and single-line texts,
    whitespace-only chunks and rows with a null ``doc_id`` are unchanged. A text becomes empty if all its lines are
    removed. Duplicate rows count as one document and get the same result; different texts that share an ID are
    ordered by hash. Texts are processed in full regardless of length.
    """
    texts = distinct_texts(docs)
    duplicates = find_duplicate_chunks(
        materialized(split_line_chunks(docs, window, divisor)), texts
    )
    removals = duplicates.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list("first_line")).alias("starts"),
        sort_array(collect_list(col("first_line") + col("n_lines"))).alias("ends"),
    )
    # Merge intervals: with starts and ends each sorted, a gap occurs exactly where a start exceeds the previous end.
    span_starts = F.filter(
        "starts", lambda start, index: (index == 0) | (start > get("ends", index - 1))
    )
    span_ends = F.filter(
        "ends", lambda end, index: coalesce(end < get("starts", index + 1), lit(True))
    )
    spans = zip_with(
        span_starts,
        span_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    n_removed = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    merged_spans = removals.select(*DOCUMENT_KEY, spans.alias("spans")).withColumns(
        {"n_removed_chunks": size("spans").cast("long"), "n_removed_lines": n_removed}
    )

    def remove_spans(lines: Column) -> Column:
        starts = array_prepend("spans.end", 1)
        ends = array_append("spans.start", size(lines) + 1)
        retained_segments = zip_with(
            starts, ends, lambda start, end: F.slice(lines, start, end - start)
        )
        return array_join(flatten(retained_segments), "\n")

    cleaned_text = when(
        col("spans").isNotNull(), transform(array(_lines()), remove_spans)[0]
    )
    cleaned_docs = texts.join(merged_spans, DOCUMENT_KEY, "left").withColumn(
        "text", coalesce(cleaned_text, "text")
    )
    keyed_docs = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
        when(col("doc_id").isNull(), col("text")).alias("anonymous_text"),
        pack_other_columns(docs, "text").alias("others"),
    )
    counts = {
        name: zeroifnull(name) for name in ("n_removed_chunks", "n_removed_lines")
    }
    results = {"text": coalesce("text", "anonymous_text"), **counts}
    return keyed_docs.join(cleaned_docs, DOCUMENT_KEY, "left").select(
        unpack_columns(docs, "others", results)
    )
