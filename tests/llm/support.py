"""Synthetic documents for testing the training text operators."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfstats.llm.model_files import Model, load_model, save_model
from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row words lines windows host kept failed score spans sketch bucket group tile other root repeat first count "
    "length lane lot draw position shard wide clean blocks labels seed item features toxic hex assign total"
).split()


def make_random_text(
    seed: int, n_words: int, alphabet: str = "bdfgklmnprstvaeiou"
) -> str:
    """Generate random words. Texts from different seeds have no phrases in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str = "x") -> str:
    """Replace the word at each of ``positions`` with ``prefix`` followed by that position."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a DataFrame of ``texts`` with sequential ``doc_id`` values starting at 0."""
    return make_df(spark, "doc_id bigint, text string", list(enumerate(texts)))


PLAIN = make_random_text(1, 80)
LONG = make_random_text(2, 60_000)
EDGE_CASE_ROWS = [
    (None, make_random_text(3, 70), "en", "a", None),
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \t\n", "en", "b", 3),
    (4, PLAIN, None, None, len(PLAIN)),
    (4, PLAIN, None, None, len(PLAIN)),
    (5, LONG, "en", "b", len(LONG)),
]
EDGE_CASE_IDS = [doc_id for doc_id, *_ in EDGE_CASE_ROWS]


def make_edge_case_documents(
    spark: SparkSession, rows: Sequence[tuple] = tuple(EDGE_CASE_ROWS)
) -> DataFrame:
    """Create documents with nulls in each field, empty and long texts, a duplicate row and conflicting column names."""
    return make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def make_empty_documents(spark: SparkSession) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, [])


def round_trip_model(spark: SparkSession, model: Model, folder: object) -> Model:
    save_model(spark, model, f"{folder}/model.json")
    return load_model(spark, f"{folder}/model.json")
