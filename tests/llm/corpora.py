"""Small synthetic test corpora that cover common edge cases."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stopclock.llm.queries import DOCUMENTS_SCHEMA, PAGES_SCHEMA

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "two words",
    "\x00 nul \x00\x00 and \x1c controls\x0b\x0c",
    "É é e\u0301 ß İ ΣΑΣ \u00a0 \u2003 \u3000 \u0085 spaces",
    "日本語の文章には空白がありません。" * 30,
    "🙂" * 120 + " 🙃 " + "🙂" * 70,
    "a" * 700,
    "ab " * 300,
    "it's <|endoftext|> we'll <|startoftext|>x  \n\n y 123456",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block count start size anchor content spans ids kept n_words label rank offset original "
    "signature key hash best digest first_id"
).split()


def prose(rng: random.Random, word_count: int, vocab_size: int = 3000) -> str:
    """Generate text from synthetic words, where more frequent words are shorter."""
    syllables = ["ka", "lo", "mi", "ré", "su", "ten", "or", "ba", "ne", "di"]
    ranks = (int(vocab_size ** rng.random()) for _ in range(word_count))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks
    )


def mutate_text(rng: random.Random, text: str, edit_count: int) -> str:
    """Randomly replace, insert or delete words."""
    words = text.split(" ")
    for _ in range(edit_count):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"z{rng.randrange(50)}"] * rng.randrange(
            2
        )
    return " ".join(words)


def make_texts_with_duplicates(seed: int) -> list[str | None]:
    """Generate texts with exact and near duplicates, shared passages, repetition and edge cases."""
    rng = random.Random(seed)
    originals = [prose(rng, rng.randrange(20, 300)) for _ in range(25)]
    passage = prose(rng, 90).split()
    texts = originals + originals[:3] + EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[3:9]
    texts += [
        mutate_text(rng, rng.choice(originals[:6]), rng.randrange(1, 6))
        for _ in range(30)
    ]
    for _ in range(30):
        excerpt = " ".join(passage[rng.randrange(30) : rng.randrange(50, 91)])
        texts.append(
            f"{prose(rng, rng.randrange(30))} {excerpt}\n{prose(rng, rng.randrange(30))}"
        )
    texts.append(" ".join([originals[10], prose(rng, 30), originals[10][100:]]))
    texts.append(f"{prose(rng, 70)} " * 3)
    rng.shuffle(texts)
    return texts


def assign_ids(texts: list[str | None]) -> dict[int, str | None]:
    """Assign sparse ascending ids to the texts, including negative and very large values."""
    return {(index - 3) ** 7 + index: text for index, text in enumerate(texts)}


def documents(
    spark: SparkSession, texts: dict[int, str | None] | list[tuple]
) -> DataFrame:
    """Build a documents DataFrame with null metadata and extra columns with conflicting names."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    rows = [(doc_id, text, None, None, None) for doc_id, text in pairs]
    return _add_conflicting_columns(frame(spark, rows, DOCUMENTS_SCHEMA))


def pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a pages DataFrame that has extra columns with conflicting names."""
    return _add_conflicting_columns(frame(spark, rows, PAGES_SCHEMA))


def frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a DataFrame of long and string columns via Arrow."""
    return spark.createDataFrame(_table(rows, schema), schema)


def write_documents(data_dir: Path, texts: dict[int, str | None]) -> str:
    """Write the texts as a documents table and return the directory path."""
    rows = [
        (doc_id, text, "xx", "made-up", len(text or ""))
        for doc_id, text in texts.items()
    ]
    pq.write_table(_table(rows, DOCUMENTS_SCHEMA), data_dir / "documents.parquet")
    return str(data_dir)


def stored(data_dir: str, table_name: str, key_col: str, value_col: str) -> dict:
    """Read a Parquet table into a dict that maps ``key_col`` to ``value_col``."""
    columns = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=[key_col, value_col]
    ).to_pydict()
    return dict(zip(columns[key_col], columns[value_col]))


def index_by_id(df: DataFrame) -> dict[int, tuple]:
    """Collect a dict that maps the first column, which must be unique, to the other columns."""
    rows = df.collect()
    rows_by_id = {row[0]: tuple(row[1:]) for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def _table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_types = {"long": pa.int64(), "string": pa.string()}
    fields = [
        (name, arrow_types[dtype]) for name, dtype in map(str.split, schema.split(", "))
    ]
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(fields)))


def _add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in CONFLICTING_COLUMNS))
