"""Helpers for building small test corpora. All texts are synthetic, including edge cases and malformed ones."""

import random

from fraudsieve.session import create_small_dataframe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, added to inputs to test for name collisions.
COLLIDING_COLUMNS = """
    row rank count key node fingerprint component_id digest winner kept shard salt _salt _key size start total
    stream target taken cut cuts copies draw part matches counts measures found score failure_bits odd.name""".split()

SYLLABLES = {
    "en": "th he in er an ing ed ly tion st wh".split(),
    "fr": "eau ou que é è ment ai oi elle ç aux".split(),
    "ru": "ст но то на ен ов ни ра во ко жд".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two words",
    "a\xa0b c\x1cd",
    "ÉÀ İ ß 日本語 😀",
    "\x00",
    "12 + 3",
]


def generate_text(seed, num_words=120, lang="en"):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def documents(spark, rows):
    """Build a documents DataFrame with COLLIDING_COLUMNS from texts (ID = list index) or (doc_id, text, ...) tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    padded_rows = [
        (*(*row, None, None)[:4], row[1] and len(row[1]) or 0) for row in rows
    ]
    return create_small_dataframe(spark, padded_rows, SCHEMA).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in COLLIDING_COLUMNS)
    )


def collect_by_id(df):
    rows = df.collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: row for row in rows}


def reference_components(nodes, edges):
    """Map each node to the minimum node in its connected component using brute-force label propagation."""
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
