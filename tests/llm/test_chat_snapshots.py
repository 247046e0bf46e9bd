import random
from collections import defaultdict

import pytest

from tests.llm.corpora import read_sample_rows, with_colliding_columns
from tests.support import table
from tillmark.llm import jobs
from tillmark.llm.chat_snapshots import ChatTemplate, render_maximal

# All chat turns in this file are synthetic test data.
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate("[", ":", "]")


def brute_force_render(rows, template: ChatTemplate) -> dict:
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(set(rows)):
        conversations[conv_id].append((role, text))
    rendered = {}
    for conv_id, turns in conversations.items():
        prefix_matches = {
            other_id: other_turns
            for other_id, other_turns in conversations.items()
            if other_turns[: len(turns)] == turns
        }
        if conv_id == min(prefix_matches) and all(
            len(other_turns) == len(turns) for other_turns in prefix_matches.values()
        ):
            texts = [
                template.opening
                + role
                + template.separator
                + content
                + template.closing
                for role, content in turns
            ]
            rendered[conv_id] = (len(turns), len(prefix_matches), "".join(texts))
    return rendered


def concat_parts(parts) -> dict:
    rendered = {}
    for conv_id, _, n_turns, n_copies, text in sorted(parts):
        rendered[conv_id] = (
            n_turns,
            n_copies,
            rendered.get(conv_id, (0, 0, ""))[2] + text,
        )
    return rendered


@pytest.mark.parametrize("part_turns", [4096, 3])
def test_random_snapshots_match_brute_force(spark, as_on_a_cluster, part_turns):
    rng, rows = random.Random(0), []
    for conv_id in range(200):
        first_turn = rng.randint(-5, 5)
        stride = rng.choice([1, 2, 10_000])
        for i in range(rng.randint(1, 9)):
            rows.append(
                (
                    conv_id,
                    first_turn + i * stride,
                    ["user", "assistant"][i % 2],
                    rng.choice("aaab"),
                )
            )
    parts = render_maximal(
        table(spark, rows, TURNS_SCHEMA), SHORT_TEMPLATE, part_turns
    ).collect()
    assert concat_parts(parts) == brute_force_render(rows, SHORT_TEMPLATE)
    assert max(part.text.count("[") for part in parts) < 2 * part_turns
    assert all(part.part == 0 for part in parts if part.n_turns <= part_turns)


def test_handles_edge_case_rows(spark):
    long_text = "word " * 400_000
    rows = [
        *[(1, 0, "user", "hi")] * 3,
        *[(2, 0, "user", "hi"), (2, None, "user", "last"), (2, 1, None, None)],
        *[(3, 0, "user", "tie"), (3, 0, "system", "tie")],
        *[
            (4, 0, "system", "hi"),
            (5, 0, "user", long_text),
            (None, 0, "user", "stray"),
        ],
        *[(6, 0, "a", "x"), (6, 1, "b", "y"), (7, 0, "b", "y"), (7, 1, "a", "x")],
    ]
    actual = render_maximal(
        with_colliding_columns(table(spark, rows, TURNS_SCHEMA)), SHORT_TEMPLATE
    ).collect()
    assert {row.conv_id: row.text for row in actual} == {
        2: "[user:hi][unknown:][user:last]",
        3: "[system:tie][user:tie]",
        4: "[system:hi]",
        5: f"[user:{long_text}]",
        6: "[a:x][b:y]",
        7: "[b:y][a:x]",
    }


def test_empty_input_returns_no_conversations(spark):
    assert render_maximal(table(spark, [], TURNS_SCHEMA)).isEmpty()


def test_job_renders_chatml(spark, corpus):
    rows = [tuple(row.values()) for row in read_sample_rows(corpus, "conversations")]
    assert concat_parts(
        jobs.maximal_conversations(spark, corpus).collect()
    ) == brute_force_render(rows, ChatTemplate())
