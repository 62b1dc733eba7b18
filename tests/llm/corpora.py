"""Small test corpora. All texts, names and numbers in this directory are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators.frames import create_literal_df

SYLLABLES = "ba ko mi ru ten sol ña gé vor li dau pex".split()
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "No break ÉCOLE İstanbul ΟΔΟΣ é ́x 🙂🙂 日本語 \x00 \x1c \x85 it's <|endoftext|> 'll",
    "\n\nline\r\nline\r\n\nline\n line\nline",
    "a" * 20_000,
    "same " * 3_000,
]


class Writer:
    """Generate synthetic text with a skewed word frequency distribution resembling natural language."""

    def __init__(self, seed: int = 0):
        self.random = random.Random(seed)
        self.vocabulary = [
            "".join(self.random.choices(SYLLABLES, k=2 + rank % 3))
            for rank in range(2_000)
        ]

    def words(self, word_count: int) -> list[str]:
        return [
            self.vocabulary[int(len(self.vocabulary) * self.random.random() ** 2.5)]
            for _ in range(word_count)
        ]

    def line(self, word_count: int = 12) -> str:
        return " ".join(self.words(word_count)).capitalize() + "."

    def text(self, line_count: int = 8) -> str:
        return "\n".join(
            self.line(self.random.randint(8, 20)) for _ in range(line_count)
        )

    def edited(self, text: str, edit_count: int) -> str:
        words = text.split(" ")
        for position in self.random.sample(range(len(words)), edit_count):
            words[position] = f"new{self.random.randrange(10**9)}"
        return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text)` or `(doc_id, text, lang, source)` tuples."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    return create_literal_df(
        spark,
        [(*row, None if row[1] is None else len(row[1])) for row in padded_rows],
        DOCUMENTS_SCHEMA,
    ).coalesce(3)


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple]:
    """Assign ids to `texts` and `EDGE_CASE_TEXTS`, then append a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "Another text under an id that is taken already."),
        (None, "A text without any id."),
    ]
