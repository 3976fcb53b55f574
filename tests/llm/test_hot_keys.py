"""Data skew tests: a hot key with a third of all rows is spread across tasks, even when no table can be broadcast.

All rows, including chat turns, are synthetic.
"""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from gridlume.llm.chat import format_chats
from gridlume.llm.embeddings import EmbeddingSettings, find_cliques
from gridlume.llm.mixing import MixtureRecipe, build_mixture
from gridlume.llm.neighbourhoods import assign_unresolved_tiles

N_ROWS = 3000
IS_HOT = "id % 3 = 0"
ANCHOR_EXPR = f"if({IS_HOT}, 0, 1 + id div 9) AS anchor"
CONV_ID_EXPR = f"if({IS_HOT}, -1, id div 6) AS conv_id"


def one_source(rows: DataFrame) -> DataFrame:
    docs = rows.selectExpr(
        "id AS doc_id",
        "'a' AS text",
        "'en' AS lang",
        f"if({IS_HOT}, -1, id % 50) AS source",
    )
    return build_mixture(docs, MixtureRecipe(), length("text"))


def one_neighbourhood(rows: DataFrame) -> DataFrame:
    component_expr = f"if({IS_HOT}, least(id, 30), id) AS component"
    return assign_unresolved_tiles(
        rows.selectExpr(ANCHOR_EXPR, "id AS item", component_expr, "1 / 256 AS load")
    )


def one_crowd_of_vectors(rows: DataFrame) -> DataFrame:
    vectors = rows.selectExpr(
        "id AS item",
        "'' AS scope",
        "1L AS n_copies",
        "array(1d, id / 1e6) AS embedding",
    )
    return find_cliques(
        rows.selectExpr(ANCHOR_EXPR, "id AS item"), vectors, EmbeddingSettings()
    )


def one_call_identifier(rows: DataFrame) -> DataFrame:
    call_id = f"string(if({IS_HOT}, -1, id div 2))"
    is_call = "id % 2 = 0"
    call_expr = f"struct({call_id} AS id, 'look' AS name, '1' AS arguments, array({call_id}) AS depends_on)"
    tool_exprs = (
        f"if({is_call}, array({call_expr}), null) AS tool_calls",
        f"if({is_call}, null, {call_id}) AS tool_call_id",
    )
    role_expr = f"if({is_call}, 'assistant', 'tool') AS role"
    return format_chats(
        rows.selectExpr(
            CONV_ID_EXPR, "id AS turn", role_expr, "'a' AS text", *tool_exprs
        ),
        {},
    )


def one_turn_number(rows: DataFrame) -> DataFrame:
    turns = rows.selectExpr(
        CONV_ID_EXPR,
        f"if({IS_HOT}, 0, id) AS turn",
        "'user' AS role",
        "string(id) AS text",
    )
    return format_chats(turns, {})


def one_answered_call(rows: DataFrame) -> DataFrame:
    result_exprs = "'tool' AS role", "string(id) AS text", "'a' AS tool_call_id"
    return format_chats(rows.selectExpr(CONV_ID_EXPR, "0 AS turn", *result_exprs), {})


@pytest.mark.parametrize(
    "operate",
    [
        one_source,
        one_neighbourhood,
        one_crowd_of_vectors,
        one_call_identifier,
        one_turn_number,
        one_answered_call,
    ],
)
def test_hot_key_does_not_skew_joins(spark, monkeypatch, operate):
    rows, grouped_inputs = spark.range(N_ROWS), []
    original_join = type(rows).join

    def recording_join(
        left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
    ) -> DataFrame:
        grouped_inputs.append(left.groupBy(on))
        return original_join(left, right, on, how)

    monkeypatch.setattr(type(rows), "join", recording_join)
    operate(rows)
    max_key_counts = [
        grouped.count().agg(F.max("count")).first()[0] or 0
        for grouped in grouped_inputs
    ]
    assert 0 < max(max_key_counts) < N_ROWS / 20
