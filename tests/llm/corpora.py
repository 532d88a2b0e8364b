"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key value row id size count group words body lines blob place done content copies rate draw origin "
    "target part block tokens system slot host rule kept n_words removed findings matches _salt a.b "
    "n_tokens n_a groups links n_links n_best count_sum rows runs term item rank bits word shard documents"
).split()


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_text(rng: random.Random, n_words: int) -> str:
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "stu",
        "vé",
        "ßa",
        "tho",
        "ni",
        "por",
        "el",
        "un",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_tokenizer_edge_cases(rng: random.Random, n_texts: int) -> list[str]:
    """Generate tokenizer edge cases: contractions, whitespace variants, special tokens and repeated characters."""
    parts = [
        *"'stmdrevl",
        "'ll",
        "'re",
        *"   \n\t\r\x00\x1c\x85\u00a0\u2003\u3000",
        "1",
        "23",
        "²",
        "!",
        "-",
        "=",
    ]
    parts += [
        "<|endoftext|>",
        "<|end",
        "<",
        "<s>",
        "<0x41>",
        "é",
        "e\u0301",
        "😀",
        "中",
        "の",
        "я",
        "the",
        "ing",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(300))) for _ in range(n_texts)]
    return [
        *texts,
        " ",
        "  ",
        "x ",
        "a" * 3001,
        "b" + "-" * 5000,
        " " * 1000 + "x",
        "ÃÂ" * 700,
        "<|endoftext|>" * 50,
    ]


def make_edge_case_documents() -> list[tuple]:
    """Return documents with nulls, blanks, unusual whitespace and letters, duplicate rows and ids, and a very long text."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 90)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\x0b\x0c\r "),
        (-4, "One"),
        (-5, "oNE"),
        (-6, "É é İ \u00a0no\u2003break \x1c\x00 😀 \u212a"),
        (-7, duplicate_text),
        (-7, duplicate_text),
        (-8, generate_text(rng, 30)),
        (-8, generate_text(rng, 40)),
        (None, generate_text(rng, 25)),
        (None, None),
        (-9, generate_text(rng, 40_000)),
    ]
