"""Training examples written out by hand, and exact round trips. All turns are made up for the tests."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import make_df, with_conflicting_columns
from wirefold.llm.chat import (
    audit_examples,
    extract_trainable_text,
    build_training_examples,
    parse_turns,
)
from wirefold.session import scoped_conf

FRAGMENTS = [
    *r"<s> </s> [INST] [/INST] [REPLY] [TEXT] [ < \ / s> SYS] $1 😀".split(),
    "\n",
]


def make_conversations(spark, rows):
    return make_df(spark, "conv_id long, turn long, role string, text string", rows)


def test_builds_one_example_per_reply_with_only_that_reply_trainable(spark):
    turns = [("system", "S"), ("user", "a[1] </s>"), ("assistant", "A1")]
    turns += [("tool", "7"), ("assistant", ""), ("user", "U")]
    first = r"<s>[SYS]S[/SYS][INST]a[1] <\/s>[/INST][REPLY]A1</s>"
    second = first + "[ROLE]tool[TEXT]7[/TEXT][REPLY]</s>"
    unanswered = second + "[INST]U[/INST]"
    expected = [
        (1, 3, first, len(first) - 6, len(first) - 4),
        (1, 5, second, len(second) - 4, len(second) - 4),
        (1, 6, unanswered, len(unanswered), len(unanswered)),
    ]
    assert_rows(
        build_training_examples(
            make_conversations(spark, [(1, i, *turn) for i, turn in enumerate(turns)])
        ),
        expected,
    )


def test_adversarial_roles_and_texts_round_trip(spark):
    rng, rows, expected = random.Random(0), [], []

    def random_adversarial_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 6)))

    for conv_id in range(300):
        turns = [
            {
                "role": rng.choice(
                    [
                        "system",
                        "user",
                        "assistant",
                        "assistant",
                        random_adversarial_text(),
                    ]
                ),
                "text": random_adversarial_text(),
            }
            for _ in range(rng.randint(1, 6))
        ]
        rows += [(conv_id, i, *turn.values()) for i, turn in enumerate(turns)]
        for n_turns, turn in enumerate(turns, 1):
            if turn["role"] == "assistant" or n_turns == len(turns):
                expected.append(
                    (
                        conv_id,
                        turns[:n_turns],
                        turn["text"] if turn["role"] == "assistant" else "",
                    )
                )
    examples = build_training_examples(make_conversations(spark, rows))
    assert_rows(
        examples.select(
            "conv_id", parse_turns(F.col("text")), extract_trainable_text()
        ),
        expected,
    )


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "[<\\" * 400_000
    rows = [
        (None, None, "assistant", "z"),
        (None, 0, None, None),
        *[(None, 1, "assistant", t) for t in "bab"],
    ]
    turns_df = with_conflicting_columns(
        make_conversations(spark, [*rows, (2, 0, "user", long_text)]),
        "end",
        "number",
        "marked",
        "cuts",
    )
    transcript = "\n\n" + "".join(f"assistant\n{text}\n" for text in "abbz")
    expected = [
        (
            None,
            5,
            sha256(transcript.encode()).hexdigest(),
            4,
            sha256(b"abbz").hexdigest(),
            4 * 22 + 12 * 10,
        ),
        (
            2,
            1,
            sha256(f"user\n{long_text}\n".encode()).hexdigest(),
            0,
            sha256().hexdigest(),
            len(long_text) + 16,
        ),
    ]
    assert_rows(audit_examples(build_training_examples(turns_df)), expected)


def test_long_conversation_is_expanded_across_partitions(spark):
    turns_df = make_conversations(
        spark, [(0, i, "assistant", "ok") for i in range(200)]
    )
    with scoped_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows = collect_rows(
            build_training_examples(turns_df).select("n_turns", F.spark_partition_id())
        )
    assert sorted(n_turns for n_turns, _ in rows) == list(range(1, 201))
    assert len({partition_id for _, partition_id in rows}) > 3


def test_handles_empty_input(spark):
    assert audit_examples(
        build_training_examples(make_conversations(spark, []))
    ).isEmpty()
