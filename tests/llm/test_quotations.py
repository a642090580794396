"""All messages in this file are synthetic test data."""

from tapeline.llm.quotations import (
    TURN_BLOCK,
    build_conversations,
    own_words,
    parse_quote_levels,
    render_chats,
)
from tests.llm.samples import generate_text

THREAD = [
    (
        1,
        0,
        "user",
        "How do I boil an egg\nwithout cracking it?\n\nAnd how long for rice?",
    ),
    (
        1,
        1,
        "assistant",
        "On Monday, Kim wrote:\n> HOW do I boil\n> an egg without cracking it\n\nStart in cold water.",
    ),
    (1, 2, "assistant", "> And how long for rice?\nTwelve minutes."),
    (
        1,
        3,
        "user",
        "> > How do I boil an egg\n> > without cracking it?\n> Start in cold water.\n\nThat worked.",
    ),
    (1, 4, "assistant", "> Something that nobody here wrote\nGlad to hear it."),
    (2, 7, "user", "> Twelve minutes.\nAnother thread altogether."),
]
LINK_COLUMNS = ["conv_id", "turn", "parent_turn", "quoted", "conversation", "position"]


def make_messages_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).coalesce(2)
    return df.selectExpr(
        "*", "'mine' as content", "'mine' as position", "'mine' as level"
    )


def test_parses_quote_levels_and_strips_quoted_text():
    assert parse_quote_levels("a\r\n>> b\n > > > c\nx > y") == [
        (0, "a"),
        (2, "b"),
        (3, "c"),
        (0, "x > y"),
    ]
    assert own_words("Try:\n```\n>>> 1 + 1\n```") == "Try:\n```\n>>> 1 + 1\n```"
    assert (
        own_words("Sam wrote:\n\n> one\nYes.\n> two\nAs I wrote:\nno.")
        == "Yes.\n\nAs I wrote:\nno."
    )


def test_links_replies_to_quoted_messages(spark):
    conversations_df = build_conversations(make_messages_df(spark, THREAD))
    assert sorted(conversations_df.select(*LINK_COLUMNS, "content").collect()) == [
        (1, 0, None, False, 0, 0, THREAD[0][3]),
        (1, 1, 0, True, 0, 1, "Start in cold water."),
        (1, 2, 0, True, 2, 0, "Twelve minutes."),
        (1, 3, 1, True, 0, 2, "That worked."),
        (1, 4, 3, False, 0, 3, "Glad to hear it."),
        (2, 7, None, False, 7, 0, "Another thread altogether."),
    ]
    chats = {
        tuple(row[:3]): row.text
        for row in render_chats(conversations_df, turns_per_part=2).collect()
    }
    assert len(chats) == 4
    assert chats[1, 0, 1] == (
        "<|im_start|>user\nThat worked.<|im_end|>\n<|im_start|>assistant\nGlad to hear it.<|im_end|>\n"
    )


def test_reconstructs_interleaved_reply_chains_in_long_thread(spark):
    step = TURN_BLOCK // 7
    bodies = [f"{generate_text(n, 12)}\nKind regards" for n in range(90)]
    quotes = [""] * 3 + ["> " + body.replace("\n", "\n> ") + "\n" for body in bodies]
    rows = [(1, (n - 20) * step, "user", quotes[n] + bodies[n]) for n in range(90)]
    result = sorted(build_conversations(make_messages_df(spark, rows)).collect())
    assert [row.content for row in result] == bodies
    assert [row.parent_turn for row in result[3:]] == [row.turn for row in result[:-3]]
    # The first three messages have no quotes and are linked sequentially, so only the third is quoted by its first reply.
    assert [(row.conversation, row.position) for row in result[2::3]] == [
        (result[0].turn, n + 2) for n in range(30)
    ]
    assert [(row.conversation, row.position) for row in result[3::3]] == [
        (result[3].turn, n) for n in range(29)
    ]


def test_handles_nulls_duplicates_and_empty_input(spark):
    long_text = generate_text(1, 50_000)
    rows = [
        (1, 0, None, long_text),
        (1, 0, None, long_text),
        (1, 1, "a", None),
        (1, 2, "a", f"> {long_text}"),
        (1, None, "a", "> x"),
    ]
    links_df = build_conversations(
        make_messages_df(spark, [*rows, (None, 3, "a", "")])
    ).select(*LINK_COLUMNS)
    assert sorted(map(tuple, links_df.collect()), key=str) == [
        (1, 0, None, False, 0, 0),
        (1, 0, None, False, 0, 0),
        (1, 1, 0, False, 0, 1),
        (1, 2, 0, True, 2, 0),
        (1, None, None, None, None, None),
        (None, 3, None, None, None, None),
    ]
    assert build_conversations(make_messages_df(spark, [])).collect() == []
