"""Convert chat logs with tool calls into canonical JSON transcripts.

A log has the columns ``conv_id``, ``turn``, ``role`` and ``text``. An assistant calls tools with a text
such as ``{"content": "...", "tool_calls": [{"id": "a", "name": "search", "arguments": {...},
"depends_on": ["b"]}]}``, where name and arguments may also be nested under ``function`` and the arguments
may be a JSON string. A row with role ``tool`` responds with ``{"tool_call_id": "a", "content": ...}``,
at any turn. Any other text is a plain message.

Each message, call and result is a *step*. In a transcript, a message is followed by its calls in
dependency order, and each call is immediately followed by its result.

Calls and results are hash-joined on call id. A conversation that fits in one part is shuffled once and
joined within its task. Longer ones use a distributed join, so no task holds the entire conversation.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    floor,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from quayside.llm.batches import flat_map, map_partitions
from quayside.llm.joins import skew_aware_join
from quayside.llm.json_values import (
    to_canonical_json,
    check_schema,
    parse_json_object,
    find_violations,
)
from quayside.runtime import materialize

ROLES = ("system", "developer", "user", "assistant", "tool")
TURNS_PER_PART = 512
MAX_TURN = 2**63 - 1
STEPS_SCHEMA = (
    "conv_id bigint, turn bigint, tie bigint, "
    "step int, kind string, call_id string, needs array<string>, problems array<string>, json string"
)
TRANSCRIPTS_SCHEMA = (
    "conv_id bigint, part array<bigint>, "
    "n_steps int, n_calls int, n_answered int, problems array<string>, valid boolean, transcript string"
)


class Step(NamedTuple):
    """A message, call or result within a row. Calls use odd ``step`` indices, reserving the next for their result."""

    step: int
    kind: str
    call_id: str | None
    needs: list[str]
    problems: list[str]
    json: str


def _normalize_id(value: object) -> str | None:
    return str(value) if type(value) in (str, int) else None


def topological_order(dependencies: Sequence[set[int]]) -> list[int]:
    """Return node indices in topological order, breaking ties by index and omitting nodes blocked by a cycle."""
    in_degree = [len(deps) for deps in dependencies]
    dependents = defaultdict(list)
    for node, deps in enumerate(dependencies):
        for dep in deps:
            dependents[dep].append(node)
    ready = [node for node, degree in enumerate(in_degree) if not degree]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for node in dependents[order[-1]]:
            in_degree[node] -= 1
            if not in_degree[node]:
                heapq.heappush(ready, node)
    return order


def _validate_call(
    raw_call: object, tools: Mapping[str, Mapping]
) -> tuple[dict, list[str]]:
    """Return the normalized call and the validation errors that can be detected from it alone."""
    raw_call = raw_call if isinstance(raw_call, dict) else {"arguments": raw_call}
    function = (
        raw_call["function"] if isinstance(raw_call.get("function"), dict) else raw_call
    )
    name, arguments, raw_deps = (
        _normalize_id(function.get("name")),
        function.get("arguments", {}),
        raw_call.get("depends_on"),
    )
    if (
        isinstance(arguments, str)
        and (parsed := parse_json_object(arguments)) is not None
    ):
        arguments = parsed
    depends_on = sorted(
        set(map(_normalize_id, raw_deps if isinstance(raw_deps, list) else [raw_deps]))
        - {None}
    )
    call = {
        "role": "tool_call",
        "id": _normalize_id(raw_call.get("id")),
        "name": name,
        "arguments": arguments,
    }
    if name not in tools:
        problems = ["unknown_tool"]
    elif not isinstance(arguments, dict):
        problems = ["malformed_arguments"]
    else:
        problems = sorted(
            {
                f"invalid_arguments {violation}"
                for violation in find_violations(arguments, tools[name], name)
            }
        )
    return call | {"depends_on": depends_on}, problems


def parse_steps(
    role: str | None, text: str, tools: Mapping[str, Mapping]
) -> Iterator[Step]:
    """Parse one row into steps. Calls in or downstream of a dependency cycle come last, in log order."""
    message = (parse_json_object(text) if role in ("assistant", "tool") else None) or {}
    if role == "tool":
        call_id = _normalize_id(message.get("tool_call_id"))
        content = (
            message["content"] if call_id is not None and "content" in message else text
        )
        yield Step(
            0,
            "result",
            call_id,
            [],
            [],
            to_canonical_json(
                {"role": "tool_result", "id": call_id, "content": content}
            ),
        )
        return
    has_calls = isinstance(message.get("tool_calls"), list)
    content = (message.get("content") or "") if has_calls else text
    role_problems = [] if role in ROLES else ["unknown_role"]
    yield Step(
        0,
        "message",
        None,
        [],
        role_problems,
        to_canonical_json({"role": role, "content": content}),
    )

    calls = (
        [_validate_call(raw_call, tools) for raw_call in message["tool_calls"]]
        if has_calls
        else []
    )
    first_index_by_id = {
        call["id"]: index for index, (call, _) in reversed(list(enumerate(calls)))
    }
    order = topological_order(
        [
            set(map(first_index_by_id.get, call["depends_on"])) - {None}
            for call, _ in calls
        ]
    )
    unresolved = sorted(set(range(len(calls))) - set(order))
    for rank, (call, problems) in enumerate(
        calls[index] for index in order + unresolved
    ):
        external_deps = [
            dep for dep in call["depends_on"] if dep not in first_index_by_id
        ]
        cycle_problems = ["dependency_cycle"] if rank >= len(order) else []
        yield Step(
            2 * rank + 1,
            "call",
            call["id"],
            external_deps,
            problems + cycle_problems,
            to_canonical_json(call),
        )


def _link_key(id_col: str) -> Column:
    """Build a fixed-width join key from the conversation id and a call id column."""
    return unhex(sha2(to_json(struct("conv_id", col(id_col).alias("id"))), 256))


def _explode_steps(rows: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    def parse_row(
        conv_id: int | None, turn: int, tiebreaker: int, role: str | None, text: str
    ) -> Iterator[tuple]:
        return (
            (conv_id, turn, tiebreaker, *step)
            for step in parse_steps(role, text, tools)
        )

    steps = flat_map(rows, parse_row, STEPS_SCHEMA)
    return steps.withColumns(
        {"link": _link_key("call_id"), "place": struct("turn", "tie", "step")}
    )


def link_calls(steps: DataFrame) -> DataFrame:
    """Return the positions of each call id's first ``call`` and first ``result``, and whether it is ``blocked``.

    Both sides are aggregated to one row per id before the hash join, so duplicate ids cannot
    cause fan-out. A call is blocked if it has an external dependency that no earlier message contains.
    """
    tool_steps = materialize(
        steps.filter(col("kind") != "message").drop("json", "problems")
    )

    def get_first_occurrences(kind: str) -> DataFrame:
        first_position = F.min(when(col("call_id").isNotNull(), col("place"))).alias(
            kind
        )
        return (
            tool_steps.filter(col("kind") == kind)
            .groupBy("link")
            .agg(first_position, count("*").alias(f"n_{kind}s"))
        )

    calls = materialize(get_first_occurrences("call"))
    deps = tool_steps.select(
        "conv_id",
        "place",
        col("link").alias("dependent"),
        explode("needs").alias("needed"),
    )
    deps = skew_aware_join(
        deps.withColumn("link", _link_key("needed")), calls, ["link"], spread=["place"]
    )
    unmet_deps = deps.filter(col("call").isNull() | (col("call") > col("place")))
    blocked = unmet_deps.groupBy(col("dependent").alias("link")).agg(
        lit(True).alias("blocked")
    )
    n_steps = (zeroifnull("n_calls") + zeroifnull("n_results")).alias("n_steps")
    return (
        calls.join(get_first_occurrences("result").hint("shuffle_hash"), "link", "full")
        .join(blocked.hint("shuffle_hash"), "link", "left")
        .select("link", "call", "result", "blocked", n_steps)
    )


def ordered_steps(rows: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return every step with its ``problems`` and ``place``, its sort key within the conversation."""
    may_use_tools = coalesce(
        (col("role") == "tool") | col("text").rlike(r"^\s*\{"), lit(False)
    )
    steps = _explode_steps(rows.filter(may_use_tools), tools)
    # Messages never match in this join, so give each its own key to avoid skew on a shared one.
    is_call = col("kind") == "call"
    is_result = col("kind") == "result"
    join_key = when(is_call | is_result, col("link")).otherwise(
        unhex(F.hex(xxhash64("conv_id", "place")))
    )
    linked = skew_aware_join(
        steps.withColumn("link", join_key),
        link_calls(steps),
        ["link"],
        spread=["place"],
        weight="n_steps",
    )

    is_first_call = col("place").eqNullSafe(col("call"))
    is_matched_result = (
        is_result & col("call").isNotNull() & col("place").eqNullSafe(col("result"))
    )
    checks = {
        "missing_call_id": is_call & col("call_id").isNull(),
        "duplicate_call_id": is_call & col("call_id").isNotNull() & ~is_first_call,
        "unanswered_call": is_first_call & col("result").isNull(),
        "unmet_dependency": is_first_call & col("blocked"),
        "orphan_result": is_result & col("call").isNull(),
        "duplicate_result": is_result & col("call").isNotNull() & ~is_matched_result,
    }
    problems = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    position_after_call = col("call").withField("step", col("call.step") + 1)
    positioned = linked.select(
        "conv_id",
        when(is_matched_result, position_after_call)
        .otherwise(col("place"))
        .alias("place"),
        when(is_matched_result, "answer").otherwise(col("kind")).alias("kind"),
        concat("problems", problems).alias("problems"),
        "json",
    )
    return positioned.union(
        _explode_steps(rows.filter(~may_use_tools), tools).select(*positioned.columns)
    )


def _find_link_problems(
    step: Step,
    position: tuple,
    calls: Mapping[str, tuple],
    results: Mapping[str, tuple],
) -> Iterator[str]:
    """Yield a step's linking errors, given the positions of each call id's first call and first result."""
    if step.kind == "result":
        if step.call_id not in calls:
            yield "orphan_result"
        elif results[step.call_id] != position:
            yield "duplicate_result"
    elif step.kind == "call" and step.call_id is None:
        yield "missing_call_id"
    elif step.kind == "call":
        if calls[step.call_id] != position:
            yield "duplicate_call_id"
        if step.call_id not in results:
            yield "unanswered_call"
        if any(dep not in calls or calls[dep] > position for dep in step.needs):
            yield "unmet_dependency"


def build_transcript(rows: Iterable[tuple], tools: Mapping[str, Mapping]) -> tuple:
    """Return the counts, problems, validity and JSON for one conversation's sorted ``(turn, tie, role, text)`` rows."""
    steps = {
        (turn, tiebreaker, step.step): step
        for turn, tiebreaker, role, text in rows
        for step in parse_steps(role, text, tools)
    }
    calls, results = {}, {}
    for position, step in steps.items():
        if step.call_id is not None:
            (calls if step.kind == "call" else results).setdefault(
                step.call_id, position
            )
    new_positions = {
        results[call_id]: (turn, tiebreaker, step + 1)
        for call_id, (turn, tiebreaker, step) in calls.items()
        if call_id in results
    }
    problems = set()
    for position, step in steps.items():
        problems.update(
            step.problems, _find_link_problems(step, position, calls, results)
        )
    messages = ",".join(
        steps[position].json
        for position in sorted(
            steps, key=lambda position: new_positions.get(position, position)
        )
    )
    n_calls = sum(step.kind == "call" for step in steps.values())
    return (
        len(steps),
        n_calls,
        len(new_positions),
        sorted(problems),
        not problems,
        f'{{"messages":[{messages}]}}',
    )


def _part_number(turn: Column, turns_per_part: int) -> Column:
    return floor(turn / turns_per_part).alias("number")


def _with_tiebreaker(rows: DataFrame) -> DataFrame:
    return rows.select(
        "conv_id", "turn", xxhash64("role", "text").alias("tie"), "role", "text"
    )


def format_within_tasks(
    rows: DataFrame, tools: Mapping[str, Mapping], turns_per_part: int
) -> DataFrame:
    """Build transcripts for single-part conversations. Each task streams its rows, holding one conversation at a time."""

    def format_partition(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for (part_number, conv_id), conv_rows in groupby(sorted_rows, itemgetter(0, 1)):
            yield conv_id, [part_number], *build_transcript(
                (row[2:] for row in conv_rows), tools
            )

    partitioned = _with_tiebreaker(rows.repartition("conv_id")).sortWithinPartitions(
        "conv_id", "turn", "tie"
    )
    return map_partitions(
        partitioned.select(_part_number(col("turn"), turns_per_part), "*"),
        format_partition,
        TRANSCRIPTS_SCHEMA,
    )


def format_across_tasks(
    rows: DataFrame, tools: Mapping[str, Mapping], turns_per_part: int
) -> DataFrame:
    """Build transcripts for conversations of any length by linking their steps, then aggregating by part."""

    def turn_range_key(turn_col: str) -> Column:
        return struct("conv_id", _part_number(col(turn_col), turns_per_part)).alias(
            "stretch"
        )

    oversized_ranges = (
        rows.groupBy(turn_range_key("turn"))
        .count()
        .filter(col("count") > turns_per_part)
    )
    steps = ordered_steps(_with_tiebreaker(rows), tools).select(
        "*", turn_range_key("place.turn")
    )
    steps = skew_aware_join(
        steps, oversized_ranges, ["stretch"], spread=["place"], weight="count"
    )
    # Tiebreakers are uniform hashes, so equal-width buckets split an oversized turn evenly and preserve its order.
    bucket = floor(
        (col("place.tie") / 2.0**64 + 0.5) * floor(col("count") / turns_per_part)
    )
    base_part = array("stretch.number")
    part = when(col("count").isNull(), base_part).otherwise(
        concat(base_part, array("place.turn", bucket))
    )
    grouped = steps.groupBy("conv_id", part.alias("part")).agg(
        sort_array(collect_set(struct("place", "kind", "problems", "json"))).alias(
            "steps"
        )
    )
    problems = array_sort(array_distinct(flatten("steps.problems")))
    return grouped.select(
        "conv_id",
        "part",
        size("steps").alias("n_steps"),
        size(F.filter("steps.kind", lambda kind: kind == "call")).alias("n_calls"),
        size(F.filter("steps.kind", lambda kind: kind == "answer")).alias("n_answered"),
        problems.alias("problems"),
        (size(problems) == 0).alias("valid"),
        concat(lit('{"messages":['), array_join("steps.json", ","), lit("]}")).alias(
            "transcript"
        ),
    )


def format_conversations(
    log: DataFrame, tools: Mapping[str, Mapping], turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format each conversation as canonical JSON, validating arguments against the JSON Schemas in ``tools``.

    Returns ``conv_id``, ``part``, ``n_steps``, ``n_calls``, ``n_answered``, the distinct ``problems``,
    ``valid`` and the ``transcript``. Invalid steps are never dropped: orphan and duplicate results
    stay at their original turn. To bound task memory, each output row covers ``turns_per_part`` turn
    numbers, and is split further if that range has more than ``turns_per_part`` rows. Sorting a
    conversation's rows by ``part`` gives its steps in order.

    Null texts are treated as empty, texts are never truncated, and a null role is reported as unknown.
    Null turns sort last, rows within a turn are ordered by content hash, and rows are deduplicated
    on all four columns. Rows with a null ``conv_id`` form one conversation. Other columns are ignored,
    and empty input gives an empty result.
    """
    for schema in tools.values():
        check_schema(schema)
    rows = log.select(
        col("conv_id").cast("long"),
        coalesce(col("turn").cast("long"), lit(MAX_TURN)).alias("turn"),
        col("role").cast("string"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    part_number = _part_number(col("turn"), turns_per_part)
    conv_stats = rows.groupBy("conv_id").agg(
        count("*").alias("n_rows"),
        (F.max(part_number) > F.min(part_number)).alias("spans"),
    )
    # Wrap the id in a struct to make the join null-safe.
    conv_key = struct("conv_id").alias("conversation")
    is_long = col("spans") | (col("n_rows") > turns_per_part)
    long_convs = materialize(conv_stats.filter(is_long).select(conv_key, "n_rows"))
    if long_convs.isEmpty():
        return format_within_tasks(rows, tools, turns_per_part)
    flagged = skew_aware_join(
        rows.select("*", conv_key),
        long_convs,
        ["conversation"],
        spread=["turn", "text"],
        weight="n_rows",
    )
    short_conv_rows = flagged.filter(col("n_rows").isNull()).select(*rows.columns)
    long_conv_rows = materialize(
        flagged.filter(col("n_rows").isNotNull()).select(*rows.columns)
    )
    short_transcripts = format_within_tasks(short_conv_rows, tools, turns_per_part)
    return short_transcripts.unionByName(
        format_across_tasks(long_conv_rows, tools, turns_per_part)
    )
