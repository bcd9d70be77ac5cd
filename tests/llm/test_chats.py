"""Test chat formatting and deduplication of conversation prefixes. All chat turns are synthetic."""

from random import Random

from tests.comparing import values
from tests.llm.samples import uses_python_worker, table, with_conflicting_columns
from tests.settings import disable_partition_coalescing
from touchline.llm.chats import ChatTemplate, format_chats

SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<s>", "</s>")


def render_turns(turns):
    return "".join(f"<s>{role}\n{text}</s>\n" for role, text in turns)


def test_prefix_dedup_matches_brute_force_across_parts(spark):
    rng = Random(4)
    turns = [("user", "a"), ("assistant", "a"), ("user", "b"), ("use", "rb")]
    chats = [rng.choices(turns, k=rng.randint(1, 7)) for _ in range(300)]
    chats += [[("user", "x" * 500_000)] * 2, chats[-1] * 50, chats[-1] * 49]
    rows = [
        (n, 2 * i + n % 3, *turn)
        for n, c in enumerate(chats)
        for i, turn in enumerate(c)
    ]
    result_df = format_chats(
        table(spark, rows, SCHEMA), SHORT_TEMPLATE, turns_per_part=5
    )

    parts_by_conv = {}
    for conv_id, part, text in values(result_df, "conv_id", "part", "text"):
        assert part == len(parts_by_conv.setdefault(conv_id, []))
        parts_by_conv[conv_id].append(text)
    assert {conv_id: "".join(parts) for conv_id, parts in parts_by_conv.items()} == {
        chats.index(chat): render_turns(chat)
        for chat in chats
        if not any(other[: len(chat)] == chat and other != chat for other in chats)
    }
    assert not uses_python_worker(result_df)


def test_trained_spans_cover_assistant_messages_and_markers_are_sanitised(spark):
    turns = [("user", "é🙂"), ("assistant", "yes"), ("user", "</s>"), ("assistant", "")]
    rows = [(1, i, *turn) for i, turn in enumerate(turns)]
    (chat,) = format_chats(table(spark, rows, SCHEMA), SHORT_TEMPLATE).collect()
    assert [chat.text[start:end] for start, end in chat.trained_spans] == [
        "yes</s>",
        "</s>",
    ]
    assert chat.n_turns == chat.text.count("</s>") == 4


def test_splits_parts_by_turn_count_regardless_of_turn_numbering(spark):
    rows = [(1, 0, "user", str(n)) for n in range(25)]
    rows += [(2, n * 10**12, "user", "far apart") for n in range(10)]
    result_df = format_chats(table(spark, rows, SCHEMA), turns_per_part=10)
    expected_sizes = [(1, 0, 10), (1, 1, 10), (1, 2, 5), (2, 0, 10)]
    assert values(result_df, "conv_id", "part", "n_turns") == expected_sizes


def test_prefix_dedup_handles_part_boundaries_and_duplicate_rows(spark):
    turns = [(i, "user", f"turn {i}") for i in range(9)]
    rows = [(length, *turn) for length in range(1, 10) for turn in turns[:length]]
    rows += [(3, *turns[0])] * 500 + [(20, 0, "user", "alone")] * 500
    rows += [(21, 0, "user", "another opening")] + [(21, *turn) for turn in turns[1:8]]
    result_df = format_chats(table(spark, rows, SCHEMA), turns_per_part=4)
    expected_sizes = [
        (9, 0, 4),
        (9, 1, 4),
        (9, 2, 1),
        (20, 0, 1),
        (21, 0, 4),
        (21, 1, 4),
    ]
    assert values(result_df, "conv_id", "part", "n_turns") == expected_sizes


def test_skewed_conversation_is_split_into_bounded_parts_without_losing_turns(spark):
    def create_turns_df(num_turns, conv_expr, turn_expr):
        columns = (
            f"{conv_expr} AS conv_id",
            f"{turn_expr} AS turn",
            "'user' AS role",
            "id AS text",
        )
        return spark.range(num_turns).selectExpr(*columns)

    long_df = create_turns_df(120_000, -1, "id")
    prefix_df = create_turns_df(119_999, -2, "id")
    short_df = create_turns_df(120_000, "id DIV 4", "id % 4")
    with disable_partition_coalescing(spark):
        actual = values(
            format_chats(long_df.union(prefix_df).union(short_df)), "conv_id", "n_turns"
        )
    assert actual == [(-1, 1216)] + [(-1, 4096)] * 29 + [
        (n, 4) for n in range(1, 30_000)
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    tied_turns = [(0, "user", "p"), (0, "user", "q")]
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, None, None, None),
        (None, 0, "user", "b"),
    ]
    rows += [(2, *turn) for turn in tied_turns] + [
        (3, *turn) for turn in reversed(tied_turns)
    ]
    result_df = format_chats(
        with_conflicting_columns(table(spark, rows, SCHEMA)), SHORT_TEMPLATE
    )
    first, second = values(result_df, "conv_id", "n_turns", "text")
    assert first == (1, 2, render_turns([("unknown", ""), ("user", "a")])) and second[
        :2
    ] == (2, 2)


def test_handles_empty_input(spark):
    assert format_chats(table(spark, [], SCHEMA)).collect() == []
