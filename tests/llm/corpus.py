"""Helpers for building small test corpora. All texts are synthetic."""

import random

from tests.support.rows import create_df

DOCUMENT_TYPES = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "document",
    "version",
    "size",
    "node",
    "kept",
    "copies",
    "words",
    "stratum",
    "a.b c",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    " Leading  and trailing spaces ",
    "tabs\tand\r\nline\n\nbreaks \n here\n",
    "no-break space   wide　space   x\x85y \x1c z\x00",
    "ÉCOLE école ́ ΟΔΟΣ İi 中文 文本 \U0001f600 \U0001f600x",
    "it's they 'll 12 345 a▁ b ▁c ▁ d",
    "special <|endoftext|> x<|startoftext|>y <s> </s> <unk>",
    "x" * 70 + "a " + "x" * 70 + "b " + "y" * 5000,
]


def generate_words(seed, length: int, vocabulary: int = 100_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def documents(spark, rows):
    """Build a DataFrame of ``(doc_id, text[, lang[, source]])`` rows plus conflicting columns."""
    full_rows = []
    for row in rows:
        doc_id, text, lang, source = (*row, *("en", "web")[len(row) - 2 :])
        n_chars = None if text is None else len(text)
        full_rows.append(
            (doc_id, text, lang, source, n_chars, *["extra"] * len(CONFLICTING_COLUMNS))
        )
    return create_df(
        spark, DOCUMENT_TYPES | dict.fromkeys(CONFLICTING_COLUMNS, "string"), full_rows
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
