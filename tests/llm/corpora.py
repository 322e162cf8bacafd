"""Small test corpora. All texts are synthetic."""

import random
import re

DOCUMENT_DDL = "doc_id long, text string, lang string, source string"
# Extra columns that collide with the operators' intermediate and output columns, plus one that needs escaping.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "_key",
    "copies",
    "spans",
    "size",
    "group",
    "count",
    "fingerprint",
    "score",
    "language",
    "a.b`c",
]
SYLLABLES = {
    "ka": ["ka", "ki", "mo", "ru", "shi", "ta", "no"],
    "ol": ["ol", "str", "ung", "ö", "ch", "ver", "ß"],
    "ру": ["ру", "ко", "ми", "на", "ст", "вё"],
}


def generate_text(seed: int, num_words: int, lang: str = "ka") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (1, generate_text(1, 80), "ka", "web"),
    (2, None, "ka", "web"),
    (3, "", None, None),
    (4, " \t\n\x0b\x0c\r", "ol", "books"),
    (5, "Two\u00a0WORDS Only", None, None),
    (6, generate_text(6, 60, "ol"), "ol", "books"),
    (6, generate_text(6, 60, "ol"), "ol", "books"),
    (7, generate_text(1, 80), "ka", None),
    (7, generate_text(7, 40, "ру"), "ру", "web"),
    (None, generate_text(8, 50, "ру"), "ру", "web"),
    (None, None, None, None),
    (-(2**63), "12 34 !?", "ka", "web"),
    (
        2**63 - 1,
        generate_text(9, 30_000) + " " + generate_text(6, 60, "ol"),
        "ka",
        "books",
    ),
]


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, adding all conflicting columns."""
    padded_rows = [
        (*row, *[None] * (4 - len(row)), *CONFLICTING_COLUMN_NAMES) for row in rows
    ]
    extra_ddl = ", ".join(
        f"`{name.replace('`', '``')}` string" for name in CONFLICTING_COLUMN_NAMES
    )
    return spark.createDataFrame(padded_rows, f"{DOCUMENT_DDL}, {extra_ddl}").coalesce(
        2
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows deterministically, for comparing results that may contain nulls and duplicates."""
    return sorted(map(tuple, rows), key=repr)
