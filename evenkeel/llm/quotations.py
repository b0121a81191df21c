"""Turning threads of messages that quote each other into chats, with built-in functions only.

A message is a row of ``conv_id`` (its thread), ``turn`` (its place in time), ``role`` and ``text``.
Quoted lines start with one ``>`` for each level of nesting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    get,
    ifnull,
    inline,
    isnull,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from evenkeel.functions.columns import evaluate_once
from evenkeel.operators.joins import salted_join
from evenkeel.operators.ordering import predecessors
from evenkeel.operators.tiling import shuffle_partitions
from evenkeel.sources.folders import materialize

MAX_TURNS = 64

_QUOTE_MARKS = r"^[ \t]*>[> \t]*"
_ATTRIBUTION = r"(wrote|writes|said|schrieb|escribió|a écrit) ?:$"


def link_replies(messages: DataFrame) -> DataFrame:
    """Each message's ``id``, ``role`` and ``text`` without quotes, and the ``parent`` it answers.

    A quoted paragraph, or a single line of it, is traced to the first message of the thread that
    has it unquoted, whatever the case and the wrapping. ``quoted`` lists, level by level, the
    earlier message that most of the level's text comes from. The first of them is the parent, and
    ``link`` is ``quote``. Otherwise the parent is the previous message, with the link ``order``,
    and the first message of a thread has neither.

    Only traced passages are removed, each with the line that introduces it. What quotes a book or
    shows a shell prompt stays, and a message without a traced passage is not changed at all.

    An id has the message's ``conv_id`` and ``turn``. Null turns come last, and a hash of role and
    text breaks ties. Repeated rows are one message, a null text is empty, and all null threads are
    one. Texts of any length are read whole. Other columns are ignored, and no messages give no
    rows. Linking needs only hashes, so ``messages`` is read a second time for the texts.
    """
    keyed = _select_message_columns(messages)
    replies = _with_texts(_resolve_parents(keyed), keyed)
    return replies.select("id", "role", "text", "quoted", "parent", "link")


def build_conversations(messages: DataFrame, max_turns: int = MAX_TURNS) -> DataFrame:
    """Chats without quotes, in which every turn answers the one before it (see `link_replies`).

    The earliest reply to a message continues its chat. Any later one opens another ``branch`` of
    the thread, at its ``first_turn``. Such a branch begins by repeating the message that it
    answers, marked as ``context``; apart from that, each message is in exactly one row. A chat of
    more than ``max_turns`` goes on in further rows, numbered by ``part``. ``messages`` has the
    turns, and ``chat`` their rendering, in which a null role is ``unknown``.
    """
    keyed = _select_message_columns(messages)
    links = materialize(_resolve_parents(keyed))
    answered = (
        links.filter("parent IS NOT NULL").groupBy(col("parent").alias("id")).count()
    )
    forks = answered.filter("count > 1").select("id", lit(True).alias("forks"))
    placed = links.join(_chain_positions(links), "id").join(forks, "id", "left")
    replies = materialize(_with_texts(placed, keyed)).withColumn("context", lit(False))

    branches = replies.filter("id = head AND parent IS NOT NULL").selectExpr(
        "parent AS id", "head"
    )
    prompts = salted_join(branches, replies.filter("forks").drop("head"), ["id"])
    prompts = prompts.withColumns({"position": lit(0), "context": lit(True)})
    message = struct(
        "position",
        "id.turn",
        "role",
        "text",
        col("parent.turn").alias("reply_to"),
        "link",
        col("quoted.origin.turn").alias("quoted_turns"),
        "context",
    )
    parts = (
        replies.unionByName(prompts)
        .groupBy("head", floor(col("position") / max_turns).alias("part"))
        .agg(sort_array(collect_list(message)).alias("messages"))
    )

    def render(turn: Column) -> Column:
        role = ifnull(turn["role"], lit("unknown"))
        return concat(lit("<|"), role, lit("|>\n"), turn["text"], lit("\n<|end|>\n"))

    return parts.select(
        "head.conv_id",
        xxhash64("head").alias("branch"),
        col("head.turn").alias("first_turn"),
        "part",
        size("messages").alias("n_turns"),
        "messages",
        array_join(transform("messages", render), "").alias("chat"),
    )


def _select_message_columns(messages: DataFrame) -> DataFrame:
    """Each row's ``id``, ``role`` and ``text``."""
    text = ifnull("text", lit(""))
    identity = struct(
        "conv_id",
        isnull("turn").alias("late"),
        "turn",
        xxhash64("role", text).alias("tie"),
    )
    return messages.select(identity.alias("id"), "role", text.alias("text"))


def _resolve_parents(keyed: DataFrame) -> DataFrame:
    """Each ``id`` with its ``quoted`` origins, ``parent``, ``link`` and ``traced`` lines."""
    parsed = _with_lines(keyed, col("text")).select(
        "id", _passage_hashes().alias("passages")
    )
    parsed = materialize(parsed.dropDuplicates(["id"]))
    in_order = predecessors(parsed, "id").filter("id.conv_id <=> previous.conv_id")
    linked = (
        parsed.select("id")
        .join(_find_quote_origins(parsed), "id", "left")
        .join(in_order, "id", "left")
    )
    link = when(col("quoted").isNotNull(), "quote").when(
        col("previous").isNotNull(), "order"
    )
    return linked.select(
        "id",
        coalesce("quoted", array()).alias("quoted"),
        coalesce(get("quoted", 0)["origin"], "previous").alias("parent"),
        link.alias("link"),
        "traced",
    )


def _with_lines(messages: DataFrame, text: Column) -> DataFrame:
    """Add a text's ``lines``, and its ``content``: those that have words and introduce no quote."""

    def describe(line: Column, place: Column) -> Column:
        marks = regexp_extract(line, _QUOTE_MARKS, 0)
        words = regexp_replace(lower(line), rf"{_QUOTE_MARKS}|\s\s+|[^\S ]", " ")
        return struct(
            place.alias("place"),
            line.alias("raw"),
            regexp_count(marks, lit(">")).alias("level"),
            trim(words).alias("words"),
        )

    def is_content(line: Column, place: Column) -> Column:
        after = get("lines", place + 1)
        after_blank = get("lines", place + 2)
        following = when(after["words"] == "", after_blank).otherwise(after)
        introduces = (following["level"] > line["level"]) & line["words"].rlike(
            _ATTRIBUTION
        )
        return (line["words"] != "") & ~ifnull(introduces, lit(False))

    split = messages.withColumn(
        "lines", evaluate_once(transform(F.split(text, r"\r?\n"), describe))
    )
    return split.withColumn("content", evaluate_once(F.filter("lines", is_content)))


def _passage_hashes() -> Column:
    """The hash of each paragraph and line of ``content``, with its ``first`` and ``last`` line.

    All unquoted lines together are one more passage, because a quote may run paragraphs together.
    """

    def paragraph_edges(step: int) -> Column:
        def edge(line: Column, number: Column) -> Column:
            other = get("content", number + step)
            joined = (other["level"] == line["level"]) & (
                other["place"] == line["place"] + step
            )
            return when(~ifnull(joined, lit(False)), number)

        return array_compact(transform("content", edge))

    def passage(level: Column, words: Column, first: Column, last: Column) -> Column:
        return struct(
            level.alias("level"),
            xxhash64(words).alias("hash"),
            length(words).alias("chars"),
            first.alias("first"),
            last.alias("last"),
        )

    def paragraph(first: Column, last: Column) -> Column:
        lines = transform(sequence(first, last), lambda number: get("content", number))
        words = array_join(lines["words"], " ")
        return when(
            first < last, passage(get("content", first)["level"], words, first, last)
        )

    own = F.filter("content", lambda line: line["level"] == 0)["words"]
    whole = passage(lit(0), array_join(own, " "), lit(0), size("content") - 1)
    passages = concat(
        transform(
            "content", lambda line, n: passage(line["level"], line["words"], n, n)
        ),
        zip_with(paragraph_edges(-1), paragraph_edges(1), paragraph),
        array(when(size(own) > 1, whole)),
    )
    return array_compact(passages)


def _find_quote_origins(parsed: DataFrame) -> DataFrame:
    """Each ``id`` that quotes earlier messages, with the ``origin`` of each ``level``.

    ``traced`` has the numbers of its content lines that stand in those messages.
    """
    passages = parsed.select("id", inline("passages"))
    passages = passages.withColumn("passage", xxhash64("id.conv_id", "hash")).drop(
        "hash"
    )
    origins = (
        passages.filter("level = 0").groupBy("passage").agg(F.min("id").alias("origin"))
    )
    traced = flatten(collect_list("traced")).alias("traced")
    return (
        salted_join(passages.filter("level > 0"), origins, ["passage"])
        .filter("origin < id AND origin.conv_id <=> id.conv_id")
        .repartition("id")
        .withColumn("traced", sequence("first", "last"))
        .groupBy("id", "level", "origin")
        .agg(F.sum("chars").alias("chars"), traced)
        .groupBy("id", "level")
        .agg(F.max(struct("chars", "origin"))["origin"].alias("origin"), traced)
        .groupBy("id")
        .agg(
            sort_array(collect_list(struct("level", "origin"))).alias("quoted"), traced
        )
    )


def _with_texts(links: DataFrame, keyed: DataFrame) -> DataFrame:
    """Add each message's ``role``, and its ``text`` without the ``traced`` lines."""

    def goes_with(number: Column) -> Column:
        """The places of a content line, of its introduction and of bare quote marks around it."""
        before, own, after = (
            get("content", number + step)["place"] for step in (-1, 0, 1)
        )

        def goes(place: Column) -> Column:
            line = get("lines", place)
            return when(line["words"] == "", line["level"] > 0).otherwise(place <= own)

        around = sequence(zeroifnull(before + 1), ifnull(after, size("lines")) - 1)
        return F.filter(around, goes)

    joined = links.join(keyed.dropDuplicates(["id"]), "id")
    split = _with_lines(joined, when(col("traced").isNotNull(), col("text")))
    kept = array_except("lines.place", flatten(transform("traced", goes_with)))
    text = array_join(transform(kept, lambda place: get("lines", place)["raw"]), "\n")
    text = btrim(regexp_replace(text, r"\n{3,}", "\n\n"), lit("\n"))
    return split.withColumn("text", ifnull(text, "text")).drop(
        "lines", "content", "traced"
    )


def _chain_positions(replies: DataFrame) -> DataFrame:
    """Each ``id`` with the ``head`` of its chain of earliest replies and its ``position`` in it.

    A head that answers a message leaves position 0 to that message. Every round doubles how far
    back the messages look, so no task needs a whole chain.
    """
    earliest = (
        replies.filter("parent IS NOT NULL")
        .groupBy("parent")
        .agg(F.min("id").alias("id"))
    )
    chains = replies.selectExpr("id", "parent IS NOT NULL AS answers").join(
        earliest, "id", "left"
    )
    chains = chains.selectExpr(
        "id",
        "coalesce(parent, id) AS head",
        "bigint(answers) AS position",
        "parent IS NULL AS settled",
    )
    while True:
        chains = materialize(chains)
        unsettled = chains.filter("NOT settled")
        if unsettled.isEmpty():
            return chains.drop("settled")
        steps = unsettled.selectExpr(
            "id AS follower", "head AS id", "position AS distance"
        )
        advanced = steps.join(chains, "id").selectExpr(
            "follower AS id", "head", "position + distance AS position", "settled"
        )
        parts = shuffle_partitions(replies.sparkSession)
        chains = chains.filter("settled").unionByName(advanced).coalesce(parts)
