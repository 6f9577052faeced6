"""Builders for small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "x",
    "ñandú 𝒵 梦\x0bÉ\r\n",
    "the the the the the the",
]
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    anchor checksum content copy digest fingerprint group host identity kept key matches n_words row rule seed spans
    token verdict votes word
""".split()


def make_prose(seed: int, word_count: int) -> str:
    """Generate text that passes the quality rules and shares no passage with text from another seed."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(3, 8)))
        for _ in range(word_count)
    )
    return " ".join(
        rng.choice(("the", "of", "and")) if i % 4 == 1 else word
        for i, word in enumerate(random_words)
    )


def make_cjk_text(seed: int, count: int) -> str:
    """Generate random CJK text with no whitespace."""
    return "".join(
        map(chr, random.Random(seed).choices(range(0x4E00, 0x5E00), k=count))
    )


def perturb_text(text: str, interval: int) -> str:
    """Edit the text every ``interval`` words, cycling through word substitution, deletion and insertion."""
    words = text.split()
    for i, position in enumerate(range(interval, len(words) - interval, interval)):
        words[position] = ("changed", "", f"{words[position]} added")[i % 3]
    return " ".join(filter(None, words))


def table(
    spark: SparkSession, rows: list[tuple], id_col: str, *text_cols: str
) -> DataFrame:
    """Build a DataFrame of ID and text columns, plus extra columns whose names collide with the operators' own."""
    schema = pa.schema({id_col: pa.int64(), **dict.fromkeys(text_cols, pa.string())})
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.select(
        "*",
        *(lit(name).alias(name) for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]),
    )


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id", "text")


def make_pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, "page_id", "url", "html")


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Assign IDs to the texts and append null, empty and unusual texts, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (1, make_prose(901, 60)), (None, make_prose(902, 60))]


def sample(data_dir: str, name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def get_executed_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()
