"""Small test corpora. All texts are synthetic."""

import random
from functools import cache

import duckdb
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from orderloom.llm.tokenizer import read_definition
from tests.support import create_df, physical_plan

# Nulls, blanks, unusual whitespace, non-Latin scripts, a literal special token, and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    " leading and trailing  \t",
    "line\r\nbreaks\x0b\x0c\n \n\n  indented\x1c \x1f",
    "no  break  em　 wide\u0085 next    end",
    "they're sure we'll say it's 'really' 'verbose' I'LL",
    "日本語のテキスト 😀😀 Ünïcödé İstanbul é",
    "before <|endoftext|> after  <|endoftext|><|endoftext|>!<|endof",
    "nul\x00inside 12345 3.14 #*$%&|<>",
    "x" * 3000,
]

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "words",
    "lines",
    "line",
    "host",
    "salt",
    "node",
    "cell",
    "rank",
    "before",
    "_key",
    "a.b",
)


def random_text(rng, num_words):
    """Generate random words, so that two texts do not share a multi-word sequence by chance."""
    return " ".join(
        "".join(rng.choices("abcdeéfghiklmnoprstu", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def random_texts(seed, count, max_words):
    rng = random.Random(seed)
    return [random_text(rng, rng.randint(1, max_words)) for _ in range(count)]


def fuzz_texts(seed, count):
    """Generate short random strings from snippets that affect token boundaries."""
    rng = random.Random(seed)
    snippets = [
        *"  \n\n\t'.,é語1  \x1c",
        "re",
        "ll",
        "ve",
        "s",
        "the",
        "ing",
        "😀",
        "<|endoftext|>",
        "<|",
    ]
    return ["".join(rng.choices(snippets, k=rng.randint(1, 14))) for _ in range(count)]


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_df(spark, list(rows), "doc_id long, text string")


def with_conflicting_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


@cache
def library_tokenizer():
    return Tokenizer.from_str(read_definition())


def reference_token_ids(text):
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def run_corpus_sql(folder, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def uses_python_udf(df):
    return any(
        keyword in physical_plan(df) for keyword in ("Python", "Pandas", "InArrow")
    )
