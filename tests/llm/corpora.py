"""Small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use themselves, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    rank variant document words line group fingerprint spans kept size copies length ids point
    host owner count before row payload address a.b
""".split()


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, num_words: int, vocab_size: int = 5000) -> str:
    """Generate synthetic words, some with accents, deterministically from ``seed``."""
    rng = random.Random(str(seed))
    char_map = str.maketrans("0123456789", "aébcdoßnst")
    return " ".join(
        f"w{rng.randrange(vocab_size)}".translate(char_map) for _ in range(num_words)
    )


def make_document_rows(texts: Iterable[str | None], source: str = "web") -> list[tuple]:
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def make_arrow_table(
    rows: Iterable[Sequence], schema: pa.Schema = DOCUMENT_SCHEMA
) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a three-partition DataFrame with an extra column for each conflicting name."""
    table = make_arrow_table(rows, schema)
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(
            name, pa.array([f"own {name}"] * len(table), pa.string())
        )
    return spark.createDataFrame(table).repartition(3)


def write_dataset(
    data_dir: Path,
    rows: Iterable[Sequence],
    name: str = "documents",
    schema: pa.Schema = DOCUMENT_SCHEMA,
) -> str:
    pq.write_table(make_arrow_table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_stored_rows(
    data_dir: str, name: str = "documents", schema: pa.Schema = DOCUMENT_SCHEMA
) -> list:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=schema.names)
    return list(zip(*table.to_pydict().values(), strict=True))


def collect_multiset(result: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    if isinstance(result, DataFrame):
        result = result.select(*columns or ["*"]).collect()
    return Counter(map(tuple, result))


def assert_passed_through(
    result: DataFrame, input_df: DataFrame, struct: str = "document"
) -> None:
    output_df = result.select(f"{struct}.*")
    assert output_df.dtypes == input_df.dtypes
    assert sorted(map(repr, output_df.collect())) == sorted(
        map(repr, input_df.collect())
    )


def distinct_sorted_by_id(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the distinct (doc_id, text) pairs sorted by ID, nulls last."""
    pairs = dict.fromkeys((doc_id, text or "") for doc_id, text, *_ in rows)
    return sorted(pairs, key=lambda pair: (pair[0] is None, pair[0]))


def edge_case_documents() -> list[tuple]:
    """Return rows with nulls in each column, duplicates, and blank, repetitive and long texts."""
    passage = generate_text("passage", 60)
    footer = generate_text("footer", 9)
    base_text = f"{generate_text(1, 40)}\n{passage}\n{footer}"
    return [
        (1, base_text, "web"),
        (1, base_text, "web"),
        (2, base_text, "books"),
        (3, base_text.upper().replace(" ", " \t "), "books"),
        (
            4,
            f"{generate_text(4, 30)} {passage} {generate_text(44, 30)}\n\n{footer}\n{footer}",
            None,
        ),
        (None, f"{generate_text(5, 25)}\r\n{passage}", "web"),
        (-7, f"  {footer}\x0b{generate_text(7, 20)}\x0c", "Ärchiv"),
        (8, None, "web"),
        (9, "", None),
        (10, " \n\t\n ", "blank"),
        (11, "one", "books"),
        (12, "la " * 5000, "songs"),
        (13, "la li lu " * 80 + "la " * 20, "songs"),
        (14, "語 😀 x\xa0y\u2028 \x00 naïve " * 3 + generate_text(14, 12), "Ärchiv"),
        (15, generate_text(15, 30_000) + " " + passage, "books"),
        (16, generate_text("first under this id", 30), "web"),
        (16, generate_text("second under this id", 30), "web"),
        (2**63 - 2, generate_text(17, 14), "web"),
    ]
