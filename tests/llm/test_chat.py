"""Tests for reply trees and conversation formatting. All chat turns are synthetic."""

import hashlib
import random
import statistics
from itertools import batched

from pyspark.sql.functions import col, lit

from spotcast.llm.chat import format_conversations, parse_turns
from spotcast.llm.queries import conversation_digests
from spotcast.llm.reply_trees import select_best_paths, turns_to_messages
from spotcast.llm.tables import SCHEMAS
from spotcast.sources.tables import create_local_dataframe
from tests.llm.support import LONG_TEXT
from tests.support import collect_rows

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"


def digests(turns: list[tuple]) -> tuple:
    """Return the expected ``conversation_digests`` values for these turns, excluding total length."""
    normalized_turns = [(role or "", text or "") for role, text in turns]
    loss_text = "".join(text for role, text in normalized_turns if role == "assistant")
    full_text = "".join(f"{role}\n{text}\n" for role, text in normalized_turns)
    full_digest, loss_digest = (
        hashlib.sha256(t.encode()).hexdigest() for t in (full_text, loss_text)
    )
    return len(turns), full_digest, len(loss_text), loss_digest


def test_ranked_paths_match_leaf_to_root_traversal(spark):
    rng, rows, expected = random.Random(5), [], []
    for conv_id in range(4):
        parents = {
            n: rng.choice([n - 1] * 6 + [rng.randrange(n)]) for n in range(1, 25)
        }
        scores = [float(rng.randint(0, 2)) for _ in range(25)]
        rows += [
            (conv_id, n, parents.get(n), "user", str(n), scores[n]) for n in range(25)
        ]
        paths = [[leaf] for leaf in sorted(parents.keys() - parents.values())]
        for path in paths:
            while path[0] in parents:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (-statistics.fmean(scores[n] for n in path), -len(path))
        )
        for branch, path in enumerate(paths, start=1):
            expected += [
                (conv_id, branch, position, str(n)) for position, n in enumerate(path)
            ]
    actual = select_best_paths(
        create_local_dataframe(spark, rows, MESSAGES_SCHEMA), branches=None
    ).drop("path_score", "role")
    assert collect_rows(actual, "conv_id", "branch", "position") == expected


def test_formats_best_branch_despite_orphans_cycles_and_duplicates(spark):
    rows = [
        *[(1, 1, None, "user", "Hi", None), (1, 2, 1, "assistant", "Go away", 1.0)],
        *[(1, 3, 1, "assistant", "Hej 🙂", 4.0), (1, 3, 1, "assistant", "Draft", 0.0)],
        *[(1, 4, 1, "assistant", "Tie", 4.0), (1, None, 1, "assistant", "No id", 9.0)],
        *[
            (2, 1, 2, "user", "a", 9.0),
            (2, 2, 1, "user", "b", 9.0),
            (2, 3, 2, "user", "c", 9.0),
        ],
        (None, 5, 99, None, None, float("nan")),
    ]
    messages = create_local_dataframe(spark, rows, MESSAGES_SCHEMA).withColumns(
        {"tree": lit(0), "turn": lit(0)}
    )
    expected_text = (
        "<turn><role>user</role>Hi</turn>\n<turn><role>assistant</role>Hej 🙂</turn>\n"
    )
    assert collect_rows(format_conversations(messages), "conv_id") == [
        (1, 1, 2, expected_text, [{"start": 61, "end": 66}]),
        (None, 1, 0, "<turn><role></role></turn>\n", []),
    ]


def test_injected_delimiters_and_edge_case_turns_round_trip(spark):
    rng = random.Random(6)
    fragments = ["\\", "<", "/", "turn>", "role>", "\n", "$1", "é"]
    fragments += ["</turn>\n", "<turn><role>", "</role>"]
    adversarial_texts = ["".join(rng.choices(fragments, k=6)) for _ in range(400)]
    chats = [
        [(a, b), ("assistant", a), ("assistant", b)]
        for a, b in batched(adversarial_texts, 2)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]

    edge_case_turns = [
        (1, None, "x"),
        (1, "user", None),
        *[(5, "assistant", LONG_TEXT)] * 2,
    ]
    edge_case_turns.append((None, "user", ""))
    rows += [(len(chats), *turn) for turn in edge_case_turns]
    chats.append([turn[1:] for turn in edge_case_turns])
    turns = create_local_dataframe(spark, rows[::-1], SCHEMAS["conversations"])
    actual = collect_rows(
        conversation_digests(format_conversations(turns_to_messages(turns))), "conv_id"
    )
    assert [row[1:5] for row in actual] == list(map(digests, chats))


def test_empty_input_returns_no_conversations(spark):
    actual = format_conversations(create_local_dataframe(spark, [], MESSAGES_SCHEMA))
    assert not actual.select(parse_turns(col("formatted"))).collect()
