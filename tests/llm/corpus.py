"""Small test corpora. All texts, including any personal data in them, are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "north": "ka ri to mu ne sha lo vi".split(),
    "south": "bé ud ang ez ör ull iñ af".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  Spaces ,  and\n\n\nbreaks \n",
    "it's we'll 'sure' l'été",
    "ระดับน้ำ 水位 🌧️ É\u00a0é\u2003x \u00a0 y\u0085 z",
    "a\n\n<|endoftext|> <|endoftext|>b.",
    "\ufeffmark \x00 nul ▁low▁ line",
    "x" * 5000,
    "7" * 5000,
]
# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = "row ids score shard slot serial count word component group start turn spans".split()


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    """Generate sentences of synthetic words, with shorter words occurring more often."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    parts, starts_sentence = [], True
    for _ in range(num_words):
        word = "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 2, 3, 4])))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 4, 3, 1])[0]
        parts.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(parts).rstrip()


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, source) rows with edge-case text, nulls, duplicates and source skew."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(seed % 50, seed % 50 * 7) for seed in range(60)),
    ]
    sources = ["web", "web", "books", "web", None, "code"]
    rows = [(3 * i - 20, text, sources[i % 6]) for i, text in enumerate(texts)]
    rows += [(2**62 + 1, "far away", "web"), (None, "no id", "web"), rows[30], rows[30]]
    random.Random(1).shuffle(rows)
    return rows


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame, defaulting source to "web" and adding CONFLICTING_COLUMNS."""
    rows = [(*row, "web")[:3] for row in rows]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return docs_df.coalesce(3).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def split_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
