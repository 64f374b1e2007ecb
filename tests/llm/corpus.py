"""Synthetic test documents with generated words, duplicates, shared passages and edge-case rows."""

import random
import re
import string

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "de": "ein sch ung ver ich zu ß ü keit pf".split(),
    "en": "th ing the wh ly ed ea sh ou ble".split(),
    "fr": "eau é ment que oi ç aux ier è elle".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "12 34 --",
    "no\xa0break\u2003here",
    "😀 \x00 İZMIR Éa",
    "x" * 70_000,
]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "block",
    "bucket",
    "cell",
    "class_id",
    "content",
    "copies",
    "count",
    "document",
    "host",
    "kept",
    "key",
    "node",
    "n_words",
    "origin",
    "rate",
    "row_id",
    "row_no",
    "score",
    "size",
    "target",
    "text_key",
    "words",
    "odd.name",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(seed, count, lang="en"):
    """Return a reproducible list of synthetic words built from the syllables of ``lang``."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def apply_random_edits(words, seed, n_edits):
    """Return a copy of ``words`` with ``n_edits`` random insertions, deletions or substitutions."""
    rng, words = random.Random(seed), list(words)
    for n in range(n_edits):
        pos, (n_removed, n_added) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[pos : pos + n_removed] = [f"edit{seed}x{n}"] * n_added
    return words


def make_document_rows(texts):
    """Build rows from texts or word lists, appending edge-case texts, a duplicate row, a duplicate ID and null IDs."""
    texts = [
        " ".join(text) if isinstance(text, list) else text
        for text in (*texts, *EDGE_CASE_TEXTS)
    ]
    rows = [
        (n - 2, text, "en", f"site{n % 3}" if n % 7 else None)
        for n, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[0],
        (0, " ".join(generate_words("twin", 40)), None, "site1"),
        (None, texts[1], "en", "site2"),
        (None,),
    ]


def create_documents_df(spark, rows):
    """Create a documents DataFrame, filling omitted trailing columns with nulls."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(2)


def with_clashing_columns(docs):
    return docs.selectExpr("*", *(f"'{name}' AS `{name}`" for name in CLASHING_COLUMNS))


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def ngrams(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]
