"""Synthetic test documents."""

import random

import duckdb
import pyarrow as pa

from tests.helpers import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Syllables for each synthetic language.
SYLLABLES = {
    "ka": ["ka", "ri", "to", "mu", "na", "shi", "ko", "te"],
    "vo": ["vor", "ung", "ßt", "ein", "ach", "lü", "ber", "gen"],
    "ру": ["по", "ра", "ст", "ен", "ко", "ли", "на", "ть"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "a",
    "12 345 !?",
    "  two  spaces   and a tail  ",
    "nul\x00byte, no\u00a0break \u00a0 and\u2003wide\x0bspace\x85.",
    "İstanbul ǅ ß e\u0301 😀\U0010ffff 日本語のテキスト。",
    "▁marks▁ <s></s> <unk> it's <|endoftext|> \n <|endoftext|>",
]


def generate_text(seed, num_words, language="ka"):
    """Generate sentences of random words in a synthetic language."""
    rng = random.Random(f"{seed} {language}")
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(
        word + "." * (i % 9 == 8 or i == num_words - 1) for i, word in enumerate(words)
    )


def documents(spark, texts, *extra_columns):
    """Build a DataFrame of texts with zero-based IDs, plus extra string columns for testing name collisions."""
    rows = [(i, text, *["extra"] * len(extra_columns)) for i, text in enumerate(texts)]
    return make_df(
        spark,
        rows,
        ", ".join([DOCS_SCHEMA, *(f"{name} string" for name in extra_columns)]),
    )


def collect_sorted_dicts(df, key="doc_id"):
    """Collect the rows as dictionaries, sorted by ``key``."""
    return df.toArrow().sort_by(key).to_pylist()


def run_sql(folder, statement) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings"):
            connection.execute(f"create view {name} as from '{folder}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
