"""Documents that are made up for the tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ka lo mi ne su ta ri vo pe du ba ché ño ßu".split()
_STOP_WORDS = "the of and to in a is".split()

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "arc count cuts digest group groups hash ids item kept key Key_ node rank rejected root row "
    "rows score seed size text_hash vector word words"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "...",
    "a",
    "  two  spaces   and a tab\t\tend ",
    "It's 2024, isn't it?\r\nWe'll see\u00a0soon\u2003now\x1c\x85 ok",
    "before <|endoftext|> after\n <|endoftext|><s></s><unk>",
    "日本語のテキスト、句読点。 😀👩\u200d👩\u200d👧 \U0010fffd İǅẞ",
    "a \x00 null byte, a ▁ mark ▁▁twice and \ufffd",
    "x" * 3000,
    " " * 500 + "indented",
]


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words. Different seeds share almost no n-grams."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def apply_random_edits(words: Sequence[str], num_edits: int, seed: int) -> list[str]:
    """Return a copy of `words` with random insertions, deletions and substitutions."""
    rng, words = random.Random(seed), list(words)
    for edit_index in range(num_edits):
        position = rng.randrange(len(words))
        num_removed, num_added = rng.choice([(0, 1), (1, 0), (1, 1)])
        words[position : position + num_removed] = [
            f"new{seed}x{edit_index}"
        ] * num_added
    return words


def documents(spark: SparkSession, rows: Iterable, partitions: int = 3) -> DataFrame:
    """Create a DataFrame from texts, word lists or (id, text or words[, lang, source]) tuples."""
    records = []
    for index, row in enumerate(rows):
        doc_id, text, *metadata = row if isinstance(row, tuple) else (index, row)
        text = " ".join(text) if isinstance(text, list) else text
        records.append(
            dict(zip(SCHEMA.names, (doc_id, text, *(metadata or ("en", "web")))))
        )
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(
        partitions
    )


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names, each filled with its own name."""
    return docs_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def preserves_input_columns(result_df: DataFrame, docs_df: DataFrame) -> bool:
    """Check that `result_df` has the schema of `docs_df` and unchanged conflicting columns."""
    extra_values = {
        tuple(row) for row in result_df.select(CONFLICTING_COLUMN_NAMES).collect()
    }
    return result_df.dtypes == docs_df.dtypes and extra_values <= {
        tuple(CONFLICTING_COLUMN_NAMES)
    }


def edit_distance(left: Sequence, right: Sequence) -> int:
    """Compute the Levenshtein distance with full (unbanded) dynamic programming."""
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev, row = row, [i]
        for j, right_item in enumerate(right, 1):
            row.append(
                min(prev[j] + 1, row[-1] + 1, prev[j - 1] + (left_item != right_item))
            )
    return row[-1]
