"""Small synthetic corpora with edge-case rows, and shared test helpers."""

import random
from collections import Counter

from pyspark.sql import functions as F

from foldsmith.batches import create_local_dataframe

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    "document",
    "kept",
    "spans",
    "size",
    "shard",
    "score",
    "words",
    "start",
    "row",
    "content",
    "a.b",
]


def words(seed, n_words, vocab_size=5000):
    rng = random.Random(seed)
    return [
        f"w{rng.randrange(vocab_size)}" + "é" * (rng.random() < 0.1)
        for _ in range(n_words)
    ]


def generate_text(seed, n_words):
    return " ".join(words(seed, n_words))


def make_edge_case_rows():
    """Return rows covering nulls, blanks, duplicate ids and rows, unusual whitespace, Unicode and repetitive text."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n"),
        (None, None),
        (None, generate_text("unnamed", 70)),
        (None, generate_text("also unnamed", 70)),
        (9003, generate_text("unnamed", 70)),
        (9004, generate_text("twice", 70)),
        (9004, generate_text("twice", 70)),
        (9005, generate_text("one id", 70)),
        (9005, generate_text("two texts", 70)),
        (-3, "\x0b\x0c" + " \r\n\t".join(words("spaced", 70)) + "  "),
        (9006, generate_text("spaced", 70)),
        (9007, generate_text("spaced", 70).upper()),
        (9008, "no break \x00 😀 中文 İ \x1c"),
        (9009, "a" * 700),
        (9010, "ab " * 400),
        (9011, "x" * 200),
        (9012, "y" * 201),
        (2**62, "Just Two"),
        (9013, "just  two"),
    ]


def make_overlapping_passage_rows():
    """Return rows sliced from shared source texts at varying offsets, so passages repeat in many contexts."""
    rng = random.Random(1)
    sources = [words(f"source {n}", 120) for n in range(4)]

    def sample_passage():
        start = rng.randrange(80)
        return rng.choice(sources)[start : start + rng.randrange(5, 60)] + words(
            rng.random(), rng.randrange(4)
        )

    mixed = [
        (
            n,
            " ".join(
                word for _ in range(rng.randrange(1, 5)) for word in sample_passage()
            ),
        )
        for n in range(60)
    ]
    paired = [
        (100 + n, " ".join(words(n, n % 13) + words(f"pair {n // 2}", 15 + n // 2)))
        for n in range(60)
    ]
    duplicates = [(200 + n, generate_text("copied", 90)) for n in range(40)]
    small_vocab = [
        (300 + n, " ".join(rng.choices(["tick", "tock"], [9, 1], k=150)))
        for n in range(5)
    ]
    return [
        *mixed,
        *paired,
        *duplicates,
        *small_vocab,
        (400, generate_text("long", 40_000) + " " + generate_text("long", 50)),
        *make_edge_case_rows(),
    ]


def documents(spark, rows):
    """Create a multi-partition DataFrame of ids and texts, plus columns with conflicting names."""
    df = create_local_dataframe(spark, rows, "doc_id long, text string")
    return df.select(
        "*", *(F.lit("other").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(
        tuple(row) for row in (rows.collect() if hasattr(rows, "collect") else rows)
    )


def by_id(row):
    return row[0] is None, row[0]


def find_true_runs(flags):
    """Return the half-open (start, end) range of each maximal run of true flags."""
    boundaries = [
        i
        for i, (left, right) in enumerate(zip([False, *flags], [*flags, False]))
        if left != right
    ]
    return tuple(zip(boundaries[::2], boundaries[1::2]))
