"""Small test corpora with edge cases. All text, labels and PII are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.builders import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
VOCABULARY = [
    a + b + c for a in "bdfgklmnprst" for b in "aeiouéä" for c in ("ra", "len", "stu")
]
INSULTS = ["grobnik", "snarfle", "dulgar", "wretchon", "plonkus", "zibbit"]

# Names that operators use for output or temporary columns.
CLASHING_NAMES = """row doc key size lot slice before kind shard position length offset score spans
kept n_words fingerprint log_weight sampling_key notices licenses evidence verdict a.b""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two Words",
    "ÉCOLE İstanbul ß\xa0joined too 😀 emoji\x00nul\x1cfs\x85nel",
    "line\r\nline\r\nline\n\n \n \nline\n",
    "a a a a a a a a",
    "x" * 70_000,
]


def words_in(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase only the ASCII letters in the text."""
    return (text or "").encode().lower().decode()


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate lines of text from a Markov chain in which each word has a few likely successors."""
    word_index = rng.randrange(len(VOCABULARY))
    words = []
    for _ in range(n_words):
        words.append(VOCABULARY[word_index] + rng.choice([" "] * 14 + [", ", ".\n"]))
        successor_index = (7 * word_index + rng.randrange(4)) % len(VOCABULARY)
        word_index = (
            successor_index if rng.random() < 0.7 else rng.randrange(len(VOCABULARY))
        )
    return "".join(words).strip()


def append_insults(rng: random.Random, text: str) -> str:
    """Append three random insults to the text."""
    return " ".join([text, *rng.sample(INSULTS, 3)])


def documents(
    spark: SparkSession, texts: Iterable[str | None], source: str = "web"
) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    rows = [
        (doc_id, text, "en", source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, rows, SCHEMAS["documents"])


def make_edge_case_documents(spark: SparkSession, text: str) -> DataFrame:
    """Build five documents: two duplicates with ID 1, a null ID, a null text and an all-null row.

    Each row also has a column for every name in ``CLASHING_NAMES``, set to the sentinel ``mine``.
    """
    row = (1, text, "en", "web", len(text))
    rows = [row, row, (None, *row[1:]), (2, None, None, None, None), (None,) * 5]
    sentinel_cols = [F.lit("mine").alias(name) for name in CLASHING_NAMES]
    return make_df(spark, rows, SCHEMAS["documents"]).select("*", *sentinel_cols)


def assert_columns_preserved(rows: list, *output_cols: str) -> None:
    """Assert that column names are unique and exactly ``output_cols`` lost their sentinel value."""
    for row in rows:
        assert len(set(row.__fields__)) == len(row)
        assert {name for name in CLASHING_NAMES if row[name] != "mine"} == {
            *output_cols
        }


def write_corpus(out_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables as Parquet and return their directory. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), out_dir / f"{name}.parquet"
        )
    return str(out_dir)


def generate_messy_corpus() -> tuple[list[tuple], list[tuple]]:
    """Generate documents and labels: prose, spam, toxic text, duplicates, PII and edge cases."""
    rng = random.Random(1)
    texts, labels = [*EDGE_CASE_TEXTS, generate_prose(rng, 30_000)], []
    for _ in range(400):
        text, draw = generate_prose(rng, rng.randint(60, 500)), rng.random()
        if draw < 0.15:
            text = append_insults(rng, text)
        elif draw < 0.3:
            text = rng.choice(
                [text.upper(), text.replace(" ", "$$$ "), "buy now " * 90]
            )
        elif draw < 0.36:
            text += rng.choice(
                [" ann@mail.example", " 10.1.2.3", " 4111 1111 1111 1111"]
            )
        labels.append((len(texts), int(not 0.15 <= draw < 0.3), int(draw < 0.15)))
        texts.append(text)
    base_words = generate_prose(rng, 1500).split(" ")
    for index in range(0, 1200, 30):
        texts += [
            " ".join([*base_words[:index], "changed", *base_words[index + 1 :]])
        ] * 2
    sources = ["web"] * 8 + ["Books", "books", "écrits", "", "forum", None]
    rows = [
        (i, text, "en", rng.choice(sources), len(text or ""))
        for i, text in enumerate(texts)
    ]
    return rows, [*labels, (0, None, None), (10**9, 1, 1)]
