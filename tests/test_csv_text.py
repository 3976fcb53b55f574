"""Test regex-based CSV parsing against a character-by-character reference parser. All test data is synthetic."""

import random

from pyspark.sql.functions import col, struct, transform

from gridlume.functions.csv_text import (
    split_fields,
    extract_first_line,
    has_unclosed_quote,
    split_lines,
    unquote,
)
from gridlume.schema import BYTE_ORDER_MARK
from tests.rows import frame


def reference_split_lines(body: str) -> list[str]:
    *terminated_lines, last_line = body.removeprefix(BYTE_ORDER_MARK).split("\n")
    return [
        line
        for line in (*(line.removesuffix("\r") for line in terminated_lines), last_line)
        if line
    ]


def reference_split_fields(line: str) -> tuple[list[str], bool]:
    fields, in_quotes = [""], False
    for character in line:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character
    return fields, in_quotes


def test_parsing_matches_reference_on_random_input(spark):
    rng = random.Random(0)
    tokens = [
        ",",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        " ",
        "a",
        "😀",
        "\N{LINE SEPARATOR}",
        BYTE_ORDER_MARK,
    ]
    bodies = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(3000)]
    body = col("body")
    parsed_lines = transform(
        split_lines(body),
        lambda line: struct(split_fields(line), has_unclosed_quote(line)),
    )
    parsed_df = frame(
        spark, "source_files", [{"body": text} for text in bodies]
    ).select(body, extract_first_line(body), parsed_lines)
    for text, first_line, lines in parsed_df.collect():
        assert first_line == next(iter(reference_split_lines(text)), None)
        assert [tuple(line) for line in lines] == [
            reference_split_fields(line) for line in reference_split_lines(text)
        ]


def test_quoted_fields_round_trip_regardless_of_length(spark):
    fields = ["", '"', "a,b", 'say "hi", twice' * 50_000, " "]
    line = ",".join('"' + field.replace('"', '""') + '"' for field in fields)
    values = transform(split_fields(extract_first_line(col("body"))), unquote)
    assert (
        frame(spark, "source_files", [{"body": line}]).select(values).first()[0]
        == fields
    )
