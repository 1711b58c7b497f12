"""Synthetic documents for tests."""

import random
import string

from pyspark.sql.functions import lit

from tenderlake.sources.scratch import create_local_df

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "id",
    "ids",
    "row",
    "score",
    "label",
    "document",
    "lines",
    "kept",
    "start",
    "weight",
)


def words(seed, count):
    rng = random.Random(seed)
    letters = string.ascii_lowercase
    return ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(count)]


def generate_text(seed, num_words):
    return " ".join(words(seed, num_words))


def replace_words(text, seed, num_words):
    """Return the text with `num_words` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index, word in zip(
        rng.sample(range(len(tokens)), num_words), words(f"new {seed}", num_words)
    ):
        tokens[index] = word
    return " ".join(tokens)


EDGE_CASE_ROWS = [
    (1, "A plain text, with two sentences. It's short."),
    (2, None),
    (3, ""),
    (4, " \t\n  　"),
    (5, "Twice the same row."),
    (5, "Twice the same row."),
    (6, "One id,"),
    (6, "two texts."),
    (None, "A row without an id."),
    (
        7,
        "ΟΔΟΣ İstanbul é 漢字かな 🙂🙂 \x00 a<|endoftext|>b <|ENDOFTEXT|> 12345\r\n\r\n  end ",
    ),
    (8, generate_text(8, 30_000)),
    (9, "a" * 20_000),
    (-(2**63), "The lowest id."),
]


def documents(spark, rows):
    """Create a (doc_id, text) DataFrame with up to three partitions and `CONFLICTING_COLUMNS`."""
    df = create_local_df(spark, rows, "doc_id long, text string").coalesce(3)
    return df.withColumns({name: lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, label int").coalesce(1)
