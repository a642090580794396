"""Format email and forum threads as chats by inferring each message's parent from the text it quotes.

Each line and paragraph is normalized, hashed and tagged with its quote depth. A quoted passage is matched to the latest
earlier message in the thread that contains it unquoted, and these matches are aggregated to choose the parent. The
resulting reply trees are split into linear conversations. Threads are never collected into a single task, and the texts
are shuffled only once, in the final join.
"""

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tapeline.llm.frames import map_texts, workspace
from tapeline.operators.running import RUNNING_MAX, with_running_aggregate
from tapeline.storage.scratch import materialize

MESSAGE_KEY = ["conv_id", "turn"]

QUOTE_MARKS = re.compile(r" {0,3}>[> \t]*")
ATTRIBUTION = re.compile(r"\b(wrote|writes|a écrit|schrieb|escribió) ?:\s*$")
FENCE = "```"
WORD = re.compile(r"\w+")

# Sentinel passage that every message both writes and quotes, at a depth that ranks below any real quote. This makes a
# message without a traceable quote fall back to the previous message as its parent.
ANYTHING, FAINTEST = 0, 2**30
# Maximum number of turns that one task sorts for a given thread and passage.
TURN_BLOCK = 2**16


def parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return each line's quote depth and its text without quote markers. ``>`` is literal inside fenced code blocks.

    Attribution lines that introduce a deeper quote, such as "Kim wrote:", are dropped.
    """
    lines = []
    in_code_fence = False
    last_nonblank = None
    for line in text.replace("\r\n", "\n").split("\n"):
        markers = None if in_code_fence else QUOTE_MARKS.match(line)
        level, body = (
            (markers[0].count(">"), line[markers.end() :]) if markers else (0, line)
        )
        if not markers and body.lstrip().startswith(FENCE) and body.count(FENCE) % 2:
            in_code_fence = not in_code_fence
        if body.strip():
            if (
                last_nonblank is not None
                and lines[last_nonblank][0] < level
                and ATTRIBUTION.search(lines[last_nonblank][1])
            ):
                del lines[last_nonblank:]
            last_nonblank = len(lines)
        lines.append((level, body))
    return lines


def own_words(text: str) -> str:
    """Strip quoted text from a message, separating the remaining parts with a blank line."""
    runs = groupby(parse_quote_levels(text), itemgetter(0))
    parts = (
        "\n".join(body for _, body in lines).strip("\n")
        for level, lines in runs
        if level == 0
    )
    return "\n\n".join(part for part in parts if part.strip())


def iter_passages(text: str) -> Iterator[tuple[int, str]]:
    """Yield the quote depth and normalized text of each line and paragraph.

    Lines still match when a quote is trimmed, and paragraphs still match when it is rewrapped.
    """
    lines = (
        (level, " ".join(WORD.findall(body.casefold())))
        for level, body in parse_quote_levels(text)
    )
    for (level, has_words), paragraph in groupby(
        lines, lambda line: (line[0], bool(line[1]))
    ):
        if has_words:
            bodies = [body for _, body in paragraph]
            yield from ((level, passage) for passage in {*bodies, " ".join(bodies)})


def link_replies(messages: DataFrame) -> DataFrame:
    """Return the ``parent_turn`` of each ``conv_id`` and ``turn``, and whether it came from a quote (``quoted``).

    The parent is the source of the shallowest traceable quotes, with ties broken by most quoted characters, then latest
    turn. Without a traceable quote, it is the previous message in the thread, or null for the first message.
    """

    def hash_passages(texts):
        def hash_message(raw: bytes) -> list[tuple[int, int, int]]:
            passages = set(iter_passages(raw.decode(errors="replace")))
            return [
                (xxhash.xxh3_64_intdigest(passage.encode()) >> 1, level, len(passage))
                for level, passage in passages
            ]

        return {
            "passages": [
                [(ANYTHING, 0, 0), (ANYTHING, FAINTEST, 0), *hash_message(raw)]
                for raw in texts
            ]
        }

    hashes = map_texts(
        hash_passages,
        "passages array<struct<passage long, level int, chars int>>",
        "text",
    )["passages"]
    level = col("level")
    occurrences = materialize(
        messages.dropna(subset=MESSAGE_KEY)
        .select(*MESSAGE_KEY, inline(hashes))
        .groupBy(*MESSAGE_KEY, "passage", "chars")
        .agg(
            bool_or(level == 0).alias("written"),
            F.min(when(level > 0, level)).alias("level"),
        )
    )
    with_sources = with_running_aggregate(
        occurrences,
        "source",
        RUNNING_MAX,
        when(col("written"), col("turn")),
        keys=["conv_id", "passage"],
        position=col("turn"),
        blocks=[TURN_BLOCK],
        exclusive=True,
    )
    candidates = (
        with_sources.filter(level.isNotNull())
        .groupBy(*MESSAGE_KEY, "source", "level")
        .agg(F.sum("chars").alias("chars"))
    )
    best_match = F.max(
        when(col("source").isNotNull(), struct(-level, "chars", "source"))
    )
    is_quoted = coalesce(best_match["chars"] > 0, lit(False))
    return candidates.groupBy(*MESSAGE_KEY).agg(
        best_match["source"].alias("parent_turn"), is_quoted.alias("quoted")
    )


def build_conversations(messages: DataFrame) -> DataFrame:
    """Build conversations from messages with ``conv_id`` (thread id), ``turn`` (posting order), ``role`` and ``text``.

    Returns every row with ``content`` (its text without quotes) and the columns from :func:`link_replies`. The first
    reply to a message continues its conversation, and each later reply starts a new one. ``conversation`` is the
    starting turn and ``position`` counts from there, so each message replies to the one at the previous position.

    Null text is treated as empty. Rows with the same thread and turn are parts of one message and get the same links.
    Rows with a null thread or turn have their quotes stripped but get null links. Other columns are ignored.
    """

    def strip_quotes(texts):
        return {"content": [own_words(raw.decode(errors="replace")) for raw in texts]}

    messages = messages.select("conv_id", col("turn").cast("long"), "role", "text")
    with workspace(messages.sparkSession) as persist_result:
        links = materialize(link_replies(messages))
        positions = persist_result(
            links.join(_resolve_reply_chains(links), MESSAGE_KEY)
        )
    content = map_texts(strip_quotes, "content string", "text")["content"]
    return messages.select(*MESSAGE_KEY, "role", content.alias("content")).join(
        positions, MESSAGE_KEY, "left"
    )


def render_chats(conversations: DataFrame, *, turns_per_part: int = 256) -> DataFrame:
    """Render :func:`build_conversations` output as ChatML ``text`` per ``conv_id``, ``conversation`` and ``part``.

    Long conversations are split into parts. Null roles become ``unknown``; rows without a conversation are dropped.
    """
    role = coalesce("role", lit("unknown"))
    turn = concat(
        lit("<|im_start|>"), role, lit("\n"), "content", lit("<|im_end|>\n")
    ).alias("text")
    part = expr(f"position div {turns_per_part:d}").alias("part")
    sorted_turns = array_sort(collect_list(struct("position", turn)))
    parts = conversations.dropna(subset="conversation").groupBy(
        "conv_id", "conversation", part
    )
    return parts.agg(array_join(sorted_turns["text"], "").alias("text"))


def _resolve_reply_chains(links: DataFrame) -> DataFrame:
    """Compute each message's ``conversation`` and ``position`` by pointer jumping, doubling the distance each pass."""
    first_replies = (
        links.dropna()
        .groupBy("conv_id", "parent_turn")
        .agg(F.min("turn").alias("turn"))
    )
    is_first_reply = col("parent_turn").isNotNull()
    chains = materialize(
        links.select(*MESSAGE_KEY)
        .join(first_replies, MESSAGE_KEY, "left")
        .select(
            *MESSAGE_KEY,
            coalesce("parent_turn", "turn").alias("conversation"),
            is_first_reply.cast("long").alias("position"),
            is_first_reply.alias("open"),
        )
    )
    while not chains.filter("open").isEmpty():
        ancestors = chains.toDF(
            "conv_id", "conversation", "further", "distance", "still_open"
        )
        with_ancestors = chains.filter("open").join(
            ancestors, ["conv_id", "conversation"]
        )
        advanced = with_ancestors.select(
            *MESSAGE_KEY, "further", col("position") + col("distance"), "still_open"
        )
        chains = materialize(chains.filter("not open").union(advanced))
    return chains.drop("open")
