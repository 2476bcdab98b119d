"""Test chat snapshot deduplication against brute force and SQL. All turns are synthetic."""

import random

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.llm.conftest import with_conflicting_columns
from worklens.llm.chat import ChatTemplate, render_maximal_chats
from worklens.llm.queries import maximal_chats, read
from worklens.llm.queries_sql import MAXIMAL_CHATS

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SIMPLE_TEMPLATE = ChatTemplate("[", "]", ";")


def render_simple_chat(chat: list[tuple[str, str]]) -> str:
    return "".join(f"[{role}]{text};" for role, text in chat)


@pytest.fixture(scope="module")
def turns(table):
    return lambda rows: with_conflicting_columns(table(TURNS_SCHEMA, rows))


@pytest.mark.parametrize("part_turns", [100, 2])
def test_drops_duplicate_and_prefix_conversations(turns, part_turns):
    rng = random.Random(1)
    messages = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = [rng.choices(messages, [5, 1, 1], k=rng.randint(1, 6)) for _ in range(300)]
    rows = [
        (n, n + 3 * pos, *turn)
        for n, chat in enumerate(chats)
        for pos, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    expected = [
        (
            n,
            part,
            len(chat),
            chats.count(chat),
            render_simple_chat(chat[start : start + part_turns]),
        )
        for n, chat in enumerate(chats)
        if chats.index(chat) == n
        and not any(chat == c[: len(chat)] != c for c in chats)
        for part, start in enumerate(range(0, len(chat), part_turns))
    ]
    assert_same_rows(
        render_maximal_chats(turns(rows), SIMPLE_TEMPLATE, part_turns), expected
    )


def test_handles_edge_case_turns(turns):
    long_text = "x" * 2_000_000
    rows = [
        (1, 0, "user", None),
        (2, 0, "user", ""),
        (2, 1, None, "b"),
        (2, 1, None, "b"),
    ]
    rows += [(None, 5, "user", "no id"), (None, None, "system", "first")]
    rows += [
        (3, 0, "us", "era"),
        (4, 0, "user", "a"),
        (5, 0, "u", long_text),
        (6, 0, "u", long_text + "y"),
    ]
    expected = [(2, 2, "[user];[unknown]b;"), (None, 2, "[system]first;[user]no id;")]
    expected += [(3, 1, "[us]era;"), (4, 1, "[user]a;")]
    expected += [(5, 1, f"[u]{long_text};"), (6, 1, f"[u]{long_text}y;")]
    rendered_df = render_maximal_chats(turns(rows), SIMPLE_TEMPLATE)
    assert_same_rows(rendered_df["conv_id", "n_turns", "text"], expected)
    assert not any(
        name in get_physical_plan(rendered_df) for name in ("Python", "Arrow", "Pandas")
    )
    assert render_maximal_chats(turns([])).count() == 0


def test_query_matches_sql_with_snapshots_and_ties(spark, tiny_tables, tmp_path):
    source_df = read(spark, tiny_tables, "conversations")
    snapshots_df = source_df.where("turn <= conv_id % 5").selectExpr(
        "-1 - conv_id", "turn", "role", "text"
    )
    ties_df = source_df.where("conv_id % 7 = 0").selectExpr(
        "conv_id", "turn", "NULL", "reverse(text)"
    )
    source_df.union(snapshots_df).union(ties_df).write.parquet(
        str(tmp_path / "conversations.parquet")
    )
    assert_matches_sql(
        maximal_chats(spark, str(tmp_path)), MAXIMAL_CHATS, str(tmp_path)
    )
