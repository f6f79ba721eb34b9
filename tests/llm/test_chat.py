"""Round-trip tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from foldsmith.batches import create_local_dataframe
from foldsmith.llm import chat
from tests.llm.corpora import to_multiset
from tests.support import get_physical_plan

EDGE_CASE_FRAGMENTS = [
    "<turn>",
    "<text>",
    "</turn>",
    "</turn>\n",
    "<\\turn>",
    "<\\\\/turn>",
    "<",
    "\\",
    "turn>",
    "\n",
    "$1",
    "😀",
]


def make_conversations():
    rng = random.Random(4)

    def generate_turns(n_turns):
        roles = rng.choices(
            ["user", "assistant", "system", None, "a<text>b"],
            [4, 4, 1, 1, 1],
            k=n_turns,
        )
        return [
            (
                role,
                "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(5))) or None,
            )
            for role in roles
        ]

    long_reply = [
        ("user", "go on"),
        ("assistant", "\\" * 100_000 + "<" + "\\" * 100_000 + "turn>"),
    ]
    return {
        **{n: generate_turns(1 + n % 6) for n in range(40)},
        50: generate_turns(150),
        None: generate_turns(3),
        51: long_reply,
    }


def make_turns_df(spark, rows):
    df = create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns({name: F.lit(0) for name in ("end", "rendered", "n_turns")})


def make_shuffled_turns_df(spark):
    rows = [
        (conv_id, 3 * n, *turn)
        for conv_id, turns in make_conversations().items()
        for n, turn in enumerate(turns)
    ]
    return make_turns_df(spark, random.Random(0).sample(rows, len(rows)))


def fill_null_turn_fields(turns):
    return [(role or "", text or "") for role, text in turns]


def test_each_reply_becomes_an_example_with_all_preceding_turns(spark):
    examples_df = chat.expand_replies(make_shuffled_turns_df(spark))
    parsed_rows = examples_df.select(
        "conv_id", chat.parse_turns(F.col("text")), chat.trainable_text(), "is_complete"
    ).collect()
    expected = [
        (
            conv_id,
            tuple(fill_null_turn_fields(turns[: n + 1])),
            text or "",
            n + 1 == len(turns),
        )
        for conv_id, turns in make_conversations().items()
        for n, (role, text) in enumerate(turns)
        if role == "assistant"
    ]
    assert to_multiset(
        (conv_id, tuple(map(tuple, turns)), *rest)
        for conv_id, turns, *rest in parsed_rows
    ) == to_multiset(expected)
    assert not re.search("Python|Arrow", get_physical_plan(examples_df))


def test_template_renders_tied_duplicate_and_null_index_turns_in_order(spark):
    rows = [
        (1, None, "assistant", "x </turn>"),
        *[(1, 0, "user", "a < b")] * 2,
        (1, 0, "system", "s"),
    ]
    [example] = chat.expand_replies(make_turns_df(spark, rows)).collect()
    context = (
        "<turn>system<text>s</turn>\n"
        + "<turn>user<text>a < b</turn>\n" * 2
        + "<turn>assistant<text>"
    )
    assert example.text == context + "x <\\/turn></turn>\n"
    assert (example.loss_start, example.loss_end) == (len(context), len(context) + 10)
