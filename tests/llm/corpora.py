"""Builders for small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words",
    "\n\nblank lines around\n\n",
    "ÄÖÜ İstanbul ΣΑΣ no\u00a0break 漢字 🙂 e\u0301",
    "nul\0inside and <|endoftext|> too",
    "a" * 700,
    "ab " * 300,
]


def generate_random_text(rng: random.Random, num_words: int) -> str:
    """Generate random words, varied enough that two texts share no long passage by chance."""
    return " ".join(
        "".join(rng.choices("abdegiklmnoprstuvé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_random_text(rng, 1)
    return " ".join(words)


def build_rows_with_edge_cases(texts: list[str]) -> list[tuple]:
    """Assign ids to `texts` and the edge-case texts, then add a duplicate row and duplicate, negative and null ids."""
    rows = list(enumerate(texts + EDGE_CASE_TEXTS + EDGE_CASE_TEXTS))
    return rows + [
        rows[0],
        (1, texts[-1] + " and more"),
        (-5, texts[2]),
        (None, texts[0]),
        (None, None),
    ]


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, without Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
