"""Minimum-cost repair of conversations so that user and assistant turns alternate.

A valid conversation is either empty, or an optional system turn followed by one or more
user/assistant pairs. Roles are identified by their first character. The edits are: Keep a turn,
Rerole it (change its role to user or assistant), Delete it, and Insert an empty user or assistant
turn.

The search is hierarchical, so no task has to hold an entire conversation. Turns are grouped into
blocks, and each block is solved for every pair of entry and exit states. If there are several
blocks, their results become the steps of the same search one level up, until one block covers the
conversation. Its best route then determines which route to use in each child block.
"""

import hashlib
import itertools
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    ifnull,
    isnull,
    left,
    lit,
    posexplode,
    replace,
    right,
    rtrim,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    try_subtract,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from evenkeel.llm.edit_search import Move, Step, cheapest_route
from evenkeel.operators.ordering import running_totals
from evenkeel.sources.folders import materialize

FAULTS = ("blank", "duplicate", "truncated")
STEPS_PER_BLOCK = 64

# States track the last turn emitted: none, system, user or assistant. _ENDED is the terminal state.
_EMPTY, _INSTRUCTED, _ASKED, _ANSWERED, _ENDED = range(5)
_NEXT_STATE = {
    (_EMPTY, "s"): _INSTRUCTED,
    (_EMPTY, "u"): _ASKED,
    (_INSTRUCTED, "u"): _ASKED,
    (_ASKED, "a"): _ANSWERED,
    (_ANSWERED, "u"): _ASKED,
}
# A step is either a turn, encoded as its role initial plus its fault, or the end marker.
_END = "end"
_KINDS = [_END, *(initial + fault for initial in "sua?" for fault in ("", *FAULTS))]

_MOVE_SCHEMA = "source int, target int, cost long, label string"
_ROUTES_SCHEMA = f"array<struct<{_MOVE_SCHEMA}, moves array<struct<{_MOVE_SCHEMA}>>>>"
_BLOCK_CACHE_SIZE = 10_000
_BLOCKS_PER_CHUNK = 256


class EditCosts(NamedTuple):
    """The cost of each edit. ``truncated`` is an extra penalty for retaining a truncated turn."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class RepairResult(NamedTuple):
    """The result of `repair_conversations`.

    ``turns`` holds the repaired conversations: ``conv_id``, an ascending ``position``, ``role``,
    ``text``, the ``edit`` applied, and the original ``turn`` number (null for inserted turns).

    ``report`` has one row per ``conv_id``: the ``gaps`` in its turn numbers, a count for each of
    the `FAULTS`, the number of ``illegal`` role transitions, and the repair's ``cost`` and
    ``audit``. The audit string lists the first letter of each edit, in order.
    """

    turns: DataFrame
    report: DataFrame


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    steps_per_block: int = STEPS_PER_BLOCK,
) -> RepairResult:
    """Repair the conversations in a DataFrame of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by number, role and text, nulls first. Each is flagged with the first fault
    that applies: *blank* if its text is null or only whitespace, *duplicate* if an earlier turn has
    the same role and text (including duplicate rows), or *truncated* if it does not end in one of
    ``.!?``. Blank and duplicate turns are always deleted. Ties on cost go to the repair whose audit
    string sorts first.

    Null roles are treated as unknown, and rows with a null ``conv_id`` form one conversation. Texts
    and conversations have no length limit. Other columns are ignored, and empty input gives empty
    results.
    """
    if steps_per_block < 2 or min(costs) < 0 or costs.insert == 0:
        raise ValueError(
            "blocks need two steps, inserts a price, and no cost may be negative"
        )
    turns = _index_turns(turns)
    flagged = materialize(_flag_faults(turns))
    end_steps = flagged.groupBy("chat").agg(
        count("*").alias("place"), lit(_END).alias("step")
    )
    kind = concat("initial", ifnull("fault", lit("")))
    steps = flagged.select("chat", "place", kind.alias("step")).unionByName(end_steps)
    edits_by_kind = {kind: _best_edits(kind, costs) for kind in _KINDS}
    blocks = _best_routes(steps, edits_by_kind.get, steps_per_block)
    return RepairResult(
        _apply_repairs(turns, blocks, steps_per_block), _build_report(flagged, blocks)
    )


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Compute the ``sha256`` of each repaired conversation, serialized as ``role:text`` lines.

    Hashing is sequential, so turns are streamed in order from a sort that can spill to disk instead
    of being collected in memory.
    """
    schema = StructType([turns.schema["conv_id"]]).add("sha256", "string")

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hash_lines(lines: Iterator[dict]) -> str:
            hasher = hashlib.sha256(next(lines)["line"])
            for row in lines:
                hasher.update(b"\n" + row["line"])
            return hasher.hexdigest()

        rows = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
        chats = itertools.groupby(rows, lambda row: row["conv_id"])
        digests = (
            {"conv_id": conv_id, "sha256": hash_lines(lines)}
            for conv_id, lines in chats
        )
        for chunk in itertools.batched(digests, 10_000):
            yield pa.RecordBatch.from_pylist(list(chunk), to_arrow_schema(schema))

    line = concat("role", lit(":"), "text").cast("binary").alias("line")
    lines = turns.select("conv_id", "position", line).repartition("conv_id")
    return lines.sortWithinPartitions("conv_id", "position").mapInArrow(
        hash_partition, schema
    )


def _index_turns(turns: DataFrame) -> DataFrame:
    """Materialize the turns with a zero-based index ``place`` and a non-null join key ``chat``."""
    chat = ifnull(concat(lit("#"), col("conv_id").cast("string")), lit("")).alias(
        "chat"
    )
    keyed = turns.select(chat, "conv_id", "turn", "role", "text")
    keyed = running_totals(keyed, ["chat"], ["turn", "role", "text"], {"place": lit(1)})
    return materialize(keyed.withColumn("place", col("place") - 1))


def _flag_faults(turns: DataFrame) -> DataFrame:
    """Replace each turn's role and text with its role ``initial`` and its ``fault``, if any."""
    last_char = right(rtrim("text", lit(" \t\n\v\f\r")), lit(1))
    initial = left("role", lit(1))
    annotated = turns.select(
        "chat",
        "place",
        "conv_id",
        "turn",
        when(initial.isin(*"sua"), initial).otherwise("?").alias("initial"),
        ifnull(last_char, lit("")).alias("last"),
    )
    first_occurrences = (
        turns.groupBy("chat", "role", unhex(sha2("text", 256)))
        .agg(F.min("place").alias("place"))
        .select("chat", "place", lit(True).alias("is_original"))
    )
    fault = (
        when(col("last") == "", "blank")
        .when(isnull("is_original"), "duplicate")
        .when(~col("last").isin(*".!?"), "truncated")
    )
    joined = annotated.join(first_occurrences.hint("merge"), ["chat", "place"], "left")
    return joined.withColumn("fault", fault).drop("last", "is_original")


def _best_edits(kind: str, costs: EditCosts) -> Step:
    """Return the cheapest edit of a step kind for each state pair, including preceding inserts."""
    initial, fault = kind[0], kind[1:]
    penalty = costs.truncated * (fault == "truncated")
    moves = []
    for source in range(_ENDED):
        state = source
        # Try at most two consecutive inserts, since three reach the same state as one.
        for num_inserts in range(3):
            next_state = _ANSWERED if state == _ASKED else _ASKED
            if kind == _END:
                edits = [(_ENDED, 0, ".")] if state in (_EMPTY, _ANSWERED) else []
            else:
                edits = [(state, costs.delete, "D")]
                if fault not in ("blank", "duplicate"):
                    edits.append((next_state, costs.rerole + penalty, "R"))
                    if (state, initial) in _NEXT_STATE:
                        edits.append((_NEXT_STATE[state, initial], penalty, "K"))
            moves += [
                Move(
                    source,
                    target,
                    num_inserts * costs.insert + cost,
                    "I" * num_inserts + label,
                )
                for target, cost, label in edits
            ]
            state = next_state
    return tuple(
        min(group) for _, group in itertools.groupby(sorted(moves), lambda m: m[:2])
    )


def _best_routes(
    steps: DataFrame, get_moves: Callable[..., Step], size: int
) -> DataFrame:
    """Find each ``chat``'s cheapest route, returning the segment in each ``block`` as ``route``."""
    step_list = sort_array(collect_list(struct("place", "step")))["step"].alias("steps")
    blocks = steps.groupBy("chat", expr(f"place div {size}").alias("block")).agg(
        step_list
    )
    blocks = materialize(blocks.withColumn("routes", _block_routes(get_moves)))
    is_complete = (col("block") == 0) & (col("routes")[0]["target"] == _ENDED)
    complete = blocks.where(is_complete)
    partial = blocks.where(~is_complete)
    complete = complete.select(
        "chat", "block", "steps", col("routes")[0].alias("route")
    )
    if partial.isEmpty():
        return complete

    summaries = transform("routes", lambda route: route.dropFields("moves")).alias(
        "step"
    )
    parent = partial.select("chat", col("block").alias("place"), summaries)
    parent = _best_routes(
        parent, lambda moves: tuple(Move(**move) for move in moves), size
    )
    chosen = _explode_moves(parent, size).withColumnRenamed("place", "block")
    routes = F.filter(
        "routes", lambda r: (r.source == chosen.source) & (r.target == chosen.target)
    )
    partial = partial.join(chosen.hint("merge"), ["chat", "block"])
    return complete.unionByName(
        partial.select("chat", "block", "steps", routes[0].alias("route"))
    )


def _block_routes(get_moves: Callable[..., Step]) -> Column:
    """Build a column with the cheapest route through a ``block`` of ``steps`` per state pair."""
    route_type = to_arrow_type(DataType.fromDDL(_ROUTES_SCHEMA))

    @arrow_udf(_ROUTES_SCHEMA)
    def search(blocks: pa.Array, step_lists: pa.Array) -> pa.Array:
        solve = lru_cache(_BLOCK_CACHE_SIZE)(_solve_block)
        results = []
        for start in range(0, len(blocks), _BLOCKS_PER_CHUNK):
            chunk = (
                column.slice(start, _BLOCKS_PER_CHUNK).to_pylist()
                for column in (blocks, step_lists)
            )
            routes = [
                solve(tuple(map(get_moves, steps)), block == 0)
                for block, steps in zip(*chunk)
            ]
            results.append(pa.array(routes, route_type))
        return pa.chunked_array(results, route_type).combine_chunks()

    return search("block", "steps")


def _solve_block(steps: Sequence[Step], is_first: bool) -> list[tuple]:
    """Return a block's cheapest routes, labelled with single letters that sort in audit order."""
    sources = [_EMPTY] if is_first else range(_ENDED)
    targets = {move.target for move in steps[-1]}
    routes = filter(
        None, (cheapest_route(steps, src, dst) for src in sources for dst in targets)
    )
    sorted_routes = sorted(routes, key=lambda moves: [move.label for move in moves])
    return [
        (
            moves[0].source,
            moves[-1].target,
            sum(move.cost for move in moves),
            chr(code),
            moves,
        )
        for code, moves in enumerate(sorted_routes, ord("a"))
    ]


def _explode_moves(blocks: DataFrame, size: int) -> DataFrame:
    """Explode each block's route into one row per move, indexed by ``place``."""
    moves = blocks.select(
        "chat", "block", posexplode("route.moves").alias("index", "move")
    )
    return moves.select(
        "chat", (col("block") * size + col("index")).alias("place"), "move.*"
    )


def _apply_repairs(turns: DataFrame, blocks: DataFrame, size: int) -> DataFrame:
    """Apply the chosen edits. Trailing inserts are joined to the conversation's last turn."""
    edit_codes = posexplode(split("label", "")).alias("index", "edit")
    edits = (
        _explode_moves(blocks, size)
        .select("*", edit_codes)
        .where(col("edit").isin(*"IKR"))
    )
    # Inserted roles alternate, so the source state and index parity determine the expected role.
    is_assistant = (col("source") == _ASKED) == (col("index") % 2 == 0)
    edits = edits.select(
        "chat",
        (col("place") - (col("target") == _ENDED).cast("long")).alias("place"),
        (3 * col("place") + col("index")).alias("position"),
        "edit",
        when(is_assistant, "assistant").otherwise("user").alias("due"),
    )
    return edits.join(turns.hint("merge"), ["chat", "place"]).selectExpr(
        "conv_id",
        "position",
        "if(edit = 'K', role, due) AS role",
        "if(edit = 'I', '', text) AS text",
        "edit",
        "if(edit = 'I', NULL, turn) AS turn",
    )


def _build_report(flagged: DataFrame, blocks: DataFrame) -> DataFrame:
    """Count each conversation's faults and concatenate its block audits (one byte per edit)."""
    previous = flagged.select(
        "chat", expr("place + 1 AS place"), expr("initial AS before")
    )
    turns = flagged.join(previous.hint("merge"), ["chat", "place"], "left")
    num_gaps = try_subtract(F.max("turn"), F.min("turn")) - (count_distinct("turn") - 1)
    fault_counts = turns.groupBy("chat", "conv_id").agg(
        when(count("turn") > 0, num_gaps).otherwise(0).cast("long").alias("gaps"),
        *(count_if(col("fault") == fault).alias(fault) for fault in FAULTS),
        count_if(~concat("before", "initial").isin("su", "ua", "au")).alias("illegal"),
    )
    audit = replace(array_join("route.moves.label", ""), lit(".")).alias("audit")
    audits = sort_array(collect_list(struct("block", audit)))["audit"]
    repairs = blocks.groupBy("chat").agg(
        F.sum("route.cost").alias("cost"), array_join(audits, "").alias("audit")
    )
    return fault_counts.join(repairs.hint("merge"), "chat").drop("chat")
