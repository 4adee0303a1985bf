"""Building small corpora. All their words, names and numbers are made up for the tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a two-partition DataFrame from a DDL schema string and rows."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema).repartition(2)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus one whose name requires quoting, all set to 'extra'."""
    return df.withColumns(dict.fromkeys([*names, "a.b c"], F.lit("extra")))


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect values ordered by ``doc_id``, as a flat list for one column or as tuples for several."""
    table = df.select("doc_id", *columns).toArrow().sort_by("doc_id")
    values = [column.to_pylist() for column in table.columns[1:]]
    return values[0] if len(columns) == 1 else list(zip(*values))


def random_words(
    rng: random.Random, n_words: int, syllables: str = "ba de fi go ku la me ni po ru"
) -> list[str]:
    """Generate random words of one to three syllables."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int, *syllables: str) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(random_words(rng, n_words, *syllables))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
