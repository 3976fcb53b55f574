"""Format chats with tool use as canonical JSON, with built-in functions only.

A table of turns has ``conv_id``, ``turn``, ``role`` and ``text``. A turn that calls tools also has ``tool_calls``, each
with an ``id``, a ``name``, ``arguments`` as JSON text and the ids it ``depends_on``. A turn of the role ``tool``
answers the call named in its ``tool_call_id``. Logs record results in order of completion; the output lists each turn's
calls so that every call follows those it depends on, and puts the results right after the turn, in that order.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_repeat,
    arrays_overlap,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    floor,
    lit,
    parse_json,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from gridlume.llm.json_schema import Schema, to_canonical_json, conforms_to_schema
from gridlume.operators.skew import join_salted, salt_bitmask_agg, with_salt
from gridlume.runtime import materialized

TOOL_CALLS = (
    "array<struct<id string, name string, arguments string, depends_on array<string>>>"
)

_CALL = ["conversation", "call_id"]
_TURN = ["conversation", "place"]
_NUMBER = ["conv_id", "turn"]
_BLOCK = ["conv_id", "block"]
_TURNS_PER_SALT = 64


def _collect_problem_names(problems: Mapping[str, Column]) -> Column:
    return array_compact(
        array(*(when(found, name) for name, found in problems.items()))
    )


def _div(number: Column, divisor: int) -> Column:
    return call_function("div", number, lit(divisor))


def _find_overflow_turns(rows: DataFrame, turns_per_part: int) -> DataFrame:
    """The number and ``content_hash`` of each turn in or after a crowded block, and its ``shift`` to a later part.

    A block of ``turns_per_part`` numbers is crowded if it has more different turns than that. It then fills several
    parts, in which the turns that share a number take their places by ranges of their hash.
    """
    claims = with_salt(
        rows.select(*_NUMBER, "content_hash").dropna().distinct(), "content_hash"
    )
    numbers = claims.groupBy(*_NUMBER).agg(
        count("*").alias("n_ties"), salt_bitmask_agg()
    )
    numbers = numbers.withColumn("block", _div(col("turn"), turns_per_part))
    blocks = numbers.groupBy(*_BLOCK).agg(
        _div(F.sum("n_ties") - 1, turns_per_part).alias("n_added")
    )
    added_so_far = F.sum("n_added").over(Window.partitionBy("conv_id").orderBy("block"))
    shifted = blocks.withColumn("added_so_far", added_so_far).where(
        col("added_so_far") > 0
    )
    n_before = F.sum("n_ties").over(Window.partitionBy(*_BLOCK).orderBy("turn")) - col(
        "n_ties"
    )
    layout = numbers.join(shifted, _BLOCK).withColumn("n_before", n_before)
    rank = floor((shiftright("content_hash", 32) / 2**32 + 0.5) * col("n_ties"))
    shift = (
        col("added_so_far")
        - col("n_added")
        + _div(col("n_before") + rank, turns_per_part)
    )
    return join_salted(claims, layout, _NUMBER).select(
        *_NUMBER, "content_hash", shift.alias("shift")
    )


def _assign_turn_positions(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Each row with its ``conversation`` and a ``place`` that orders even turns with the same number."""
    given = {name.lower() for name in turns.columns}
    listed = col("tool_calls") if "tool_calls" in given else lit(None).cast(TOOL_CALLS)
    fields = ("id", "name", "arguments", "depends_on")
    calls = transform(
        array_compact(listed),
        lambda call: struct(*(call[name].alias(name) for name in fields)),
    )
    answers = col("tool_call_id") if "tool_call_id" in given else lit(None)
    rows = turns.select(
        "conv_id",
        col("turn").cast("long").alias("turn"),
        "role",
        "text",
        coalesce(calls.cast(TOOL_CALLS), array().cast(TOOL_CALLS)).alias("calls"),
        answers.cast("string").alias("call_id"),
    )
    content = xxhash64(to_json(struct("turn", "role", "calls", "call_id")), "text")
    rows = rows.withColumn("content_hash", content)
    is_stray = col("conv_id").isNull() | col("turn").isNull()
    return rows.join(
        materialized(_find_overflow_turns(rows, turns_per_part)),
        [*_NUMBER, "content_hash"],
        "left",
    ).select(
        struct("conv_id", when(is_stray, col("content_hash")).alias("stray")).alias(
            "conversation"
        ),
        struct("turn", "content_hash", "shift").alias("place"),
        "role",
        "text",
        "calls",
        "call_id",
    )


def _topological_layers(calls: Column) -> Column:
    """Kahn's algorithm on one turn's calls: each call's layer, or null if it is in or behind a cycle."""

    def next_layer(layers: Column, layer: Column) -> Column:
        waiting = array_compact(
            zip_with(calls, layers, lambda call, done: when(done.isNull(), call["id"]))
        )

        def advanced(ids: Column) -> Column:
            def placed(call: Column, done: Column) -> Column:
                is_blocked = coalesce(
                    arrays_overlap(call["depends_on"], ids), lit(False)
                )
                return coalesce(done, when(~is_blocked, layer))

            return zip_with(calls, layers, placed)

        progressing = (layer == 0) | coalesce(
            array_contains(layers, layer - 1), lit(False)
        )
        return when(progressing, transform(array(waiting), advanced)[0]).otherwise(
            layers
        )

    unplaced = array_repeat(lit(None).cast("int"), size(calls))
    return aggregate(sequence(lit(0), size(calls) - 1), unplaced, next_layer)


def _validate_calls(turns: DataFrame, schemas: Mapping[str, Schema]) -> DataFrame:
    """One row per call, with its ``step`` in its turn's topological order and the ``problems`` it shows by itself."""

    def ranked(call: Column, position: Column) -> Column:
        layer = col("layers")[position]
        fields = {
            "is_cyclic": layer.isNull(),
            "layer": layer,
            "position": position,
            "call": call,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    calls = (
        turns.where(size("calls") > 0)
        .withColumn("layers", _topological_layers(col("calls")))
        .select(
            *_TURN,
            posexplode(sort_array(transform("calls", ranked))).alias("step", "ranked"),
        )
        .select(*_TURN, "step", "ranked.is_cyclic", "ranked.call.*")
        .withColumn("parsed", try_parse_json("arguments"))
    )
    name, parsed = col("name"), col("parsed")
    verdicts = (
        when(name == tool, conforms_to_schema(parsed, schema))
        for tool, schema in schemas.items()
    )
    fits = coalesce(*verdicts, lit(True))
    problems = {
        "missing_call_id": col("id").isNull(),
        "unknown_tool": ~coalesce(name.isin(list(schemas)), lit(False)),
        "malformed_arguments": parsed.isNull(),
        "invalid_arguments": parsed.isNotNull() & ~fits,
        "dependency_cycle": col("is_cyclic"),
    }
    return calls.select(
        *_TURN,
        "step",
        col("id").alias("call_id"),
        "name",
        to_canonical_json(parsed).alias("arguments"),
        when(parsed.isNull(), col("arguments")).alias("raw_arguments"),
        sort_array(array_distinct(array_compact("depends_on"))).alias("depends_on"),
        _collect_problem_names(problems).alias("problems"),
    )


def _left_hash_join(
    rows: DataFrame, one_per_key: DataFrame, keys: list[str]
) -> DataFrame:
    """A left hash join. The side that is hashed has one row per key, so no key can overfill a task's table."""
    return rows.join(one_per_key.hint("shuffle_hash"), keys, "left")


def _add_salt(mentions: DataFrame) -> DataFrame:
    """A long conversation may use one identifier throughout. Nearby turns share a salt, so most links need one only.

    Where turns crowd their numbers, the hash has to spread them instead.
    """
    nearby = _div(col("place.turn"), _TURNS_PER_SALT)
    return with_salt(
        mentions,
        when(col("place.shift").isNull(), nearby).otherwise(col("place.content_hash")),
    )


def _join_links(mentions: DataFrame, links: DataFrame) -> DataFrame:
    """A left hash join by identifier."""
    return join_salted(_add_salt(mentions), links.hint("shuffle_hash"), _CALL, "left")


def _join_where(
    concerned: Column, rows: DataFrame, join: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``join`` to the rows ``concerned``; the others get nulls without being shuffled."""
    return join(rows.where(concerned)).unionByName(
        rows.where(~concerned), allowMissingColumns=True
    )


def _explode_dependencies(calls: DataFrame) -> DataFrame:
    return calls.select(*_TURN, explode("depends_on").alias("call_id"))


def _links(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Per identifier, its first ``call``, as place and step, and the place of the first ``result`` for it.

    Its ``salts`` are those of all calls, dependencies and results that mention it.
    """
    made = calls.where(col("call_id").isNotNull()).select(
        *_TURN, "call_id", struct("place", "step").alias("call")
    )
    mentions = _add_salt(
        made.unionByName(_explode_dependencies(calls), allowMissingColumns=True)
    )
    firsts = mentions.groupBy(*_CALL).agg(
        F.min("call").alias("call"), salt_bitmask_agg()
    )
    answers = (
        _add_salt(results)
        .groupBy(*_CALL)
        .agg(F.min("place").alias("result"), salt_bitmask_agg())
    )
    links = _left_hash_join(
        firsts, answers.withColumnRenamed("salts", "result_salts"), _CALL
    )
    salts = col("salts").bitwiseOR(zeroifnull("result_salts"))
    return links.where(col("call").isNotNull()).select(
        *_CALL, "call", "result", salts.alias("salts")
    )


def _group_calls_by_turn(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Per calling turn, its ordered ``tool_calls`` and their ``call_problems``."""
    unmet = _join_links(_explode_dependencies(calls), links).where(
        ~coalesce(col("call.place") <= col("place"), lit(False))
    )
    is_first = col("call") == struct("place", "step")
    problems = _collect_problem_names(
        {
            "duplicate_call_id": ~is_first,
            "missing_result": is_first & col("result").isNull(),
        }
    )
    entry = struct(
        "step", "call_id", "name", "arguments", "raw_arguments", "depends_on"
    )
    findings = (
        _join_links(calls, links)
        .select(
            *_TURN, entry.alias("entry"), concat("problems", problems).alias("problems")
        )
        .unionByName(
            unmet.select(*_TURN, lit(["unknown_dependency"]).alias("problems")),
            allowMissingColumns=True,
        )
    )
    return findings.groupBy(*_TURN).agg(
        sort_array(collect_list("entry")).alias("tool_calls"),
        flatten(collect_set("problems")).alias("call_problems"),
    )


def _serialise_call(call: Column) -> Column:
    return struct(
        parse_json(call["arguments"]).alias("arguments"),
        when(size(call["depends_on"]) > 0, call["depends_on"]).alias("depends_on"),
        call["call_id"].alias("id"),
        call["name"].alias("name"),
        call["raw_arguments"].alias("raw_arguments"),
    )


def _serialise_message() -> Column:
    """Fields are listed in the order of their names, as canonical JSON has them."""
    message = struct(
        col("text").alias("content"),
        "role",
        col("call_id").alias("tool_call_id"),
        transform("tool_calls", _serialise_call).alias("tool_calls"),
    )
    return to_json(message, {"ignoreNullFields": "true"})


def format_chats(
    turns: DataFrame, schemas: Mapping[str, Schema], turns_per_part: int = 256
) -> DataFrame:
    """Each conversation's ``conv_id``, ``part``, ``n_messages``, ``n_calls``, ``problems``, ``valid`` and ``json``.

    ``schemas`` maps each tool's name to the JSON Schema of its arguments. ``json`` is ``{"messages":[...]}`` with
    sorted keys, no white space and no null fields. A conversation continues in a new ``part`` every ``turns_per_part``
    turn numbers, or after about that many turns where they share numbers, so no row grows without bound. Parts are
    numbered in order, possibly with gaps; links and checks span the parts, and a result stays in the part of its call.

    Nothing is dropped for being wrong. ``problems`` lists, in order, which of these occur in the part:
    ``dependency_cycle``, ``duplicate_call_id``, ``duplicate_result``, ``invalid_arguments``, ``malformed_arguments``
    (kept as ``raw_arguments``), ``missing_call_id``, ``missing_result``, ``missing_role``, ``orphan_result``,
    ``unknown_dependency`` (on no call of the same or an earlier turn), ``unknown_tool`` and ``unplaced_turn``.

    A turn without ``conv_id`` or ``turn`` is unplaced and gets a row of its own. Repeated rows count once. Different
    turns with one number, however many, are ordered by a hash. Calls that are ready together keep their given order.
    A null text is left out of its message; an empty or long one is kept. The two tool columns may be absent, other
    columns are ignored, and an empty table gives an empty result.
    """
    rows = _assign_turn_positions(turns, turns_per_part)
    is_calling = size("calls") > 0
    is_result = col("role").eqNullSafe("tool")
    tool_turns = materialized(rows.where(is_calling | is_result).distinct())
    calls = materialized(_validate_calls(tool_turns, schemas))
    names_call = is_result & col("call_id").isNotNull()
    links = materialized(_links(calls, tool_turns.where(names_call)))

    linked = _join_where(
        names_call, tool_turns, lambda results: _join_links(results, links)
    )
    ordered = _join_where(
        is_calling,
        linked,
        lambda asks: _left_hash_join(asks, _group_calls_by_turn(calls, links), _TURN),
    )
    # All other turns are shuffled only once, into their conversation, where their repeats collapse.
    complete = ordered.unionByName(
        rows.where(~is_calling & ~is_result), allowMissingColumns=True
    )

    answers = col("result") == col("place")
    position = when(answers, col("call")).otherwise(
        struct("place", lit(-1).alias("step"))
    )
    problems = {
        "unplaced_turn": col("conversation.stray").isNotNull(),
        "missing_role": col("role").isNull(),
        "orphan_result": is_result & col("call").isNull(),
        "duplicate_result": ~answers,
    }
    part = _div(position["place"]["turn"], turns_per_part) + zeroifnull(
        position["place"]["shift"]
    )
    messages = complete.select(
        "conversation",
        part.alias("part"),
        struct(position.alias("position"), _serialise_message().alias("json")).alias(
            "message"
        ),
        size("calls").alias("n_calls"),
        concat(
            _collect_problem_names(problems), coalesce("call_problems", array())
        ).alias("problems"),
    )
    parts = messages.groupBy("conversation", "part").agg(
        F.sum("n_calls").alias("n_calls"),
        sort_array(array_distinct(flatten(collect_set("problems")))).alias("problems"),
        sort_array(collect_set("message"))["json"].alias("messages"),
    )
    return parts.select(
        "conversation.conv_id",
        "part",
        size("messages").cast("long").alias("n_messages"),
        "n_calls",
        "problems",
        (size("problems") == 0).alias("valid"),
        concat(lit('{"messages":['), array_join("messages", ","), lit("]}")).alias(
            "json"
        ),
    )
