"""DataFrame helpers and synthetic text generators for the corpus operator tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fraudspark.runtime import create_local_dataframe

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
# Names that collide with the operators' intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc row_key salt n_rows n_salts shard size digest node start end anchor content hash window words "
    "lines removed site result verdict strength fingerprint a.b"
).split()


def generate_text(seed: object, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def make_near_duplicate(text: str, seed: object, n_edits: int) -> str:
    """Return a near-duplicate of ``text`` with up to ``n_edits`` words replaced."""
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(40)}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with sequential IDs from 0, in up to three partitions."""
    return make_documents_df_with_ids(spark, enumerate(texts))


def make_documents_df_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, in up to three partitions."""
    return create_local_dataframe(spark, rows, "doc_id bigint, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return ordered(map(tuple, (df.select(*columns) if columns else df).collect()))


def ordered(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
