"""Small test corpora with edge-case rows. All text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi ter un es vo dri pa né zu ß ño".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "block digest row score spans label count size group ids _salt _right_doc_id".split()


def random_text(rng: random.Random, num_words: int) -> str:
    def random_word():
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))

    return "".join(
        random_word() + rng.choice([" "] * 12 + [", ", ". ", ".\n"])
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows(seed: int = 1) -> list[tuple]:
    """Generate exact and near duplicates, shared passages, and null/blank/long/repetitive texts."""
    rng = random.Random(seed)
    base = random_text(rng, 150)
    passage = random_text(rng, 60)
    texts = [random_text(rng, rng.randint(1, 120)) for _ in range(40)]
    texts += (
        [base] * 4
        + [base.upper()]
        + [apply_random_edits(rng, base, n % 7) for n in range(30)]
    )
    texts += [random_text(rng, 20) + passage + random_text(rng, 30) for _ in range(12)]
    texts += [None, None, "", "", " \t\n", "one", "ONE", "one two", "one  two ", "\x00"]
    texts += ["▁ ▁▁x", "a" * 3000, "a" * 70, "ab " * 500]
    texts += ["漢字かな🙂" * 40, "x漢字かな🙂" * 40, random_text(rng, 30_000)]
    doc_ids = rng.sample(range(-20, 500), len(texts))
    return list(zip(doc_ids, texts))


def with_edge_case_ids(rows: list[tuple]) -> list[tuple]:
    """Add duplicate rows, an id with two different texts, and null ids."""
    duplicates = [rows[0], rows[0], rows[41]]
    return [
        *rows,
        *duplicates,
        (rows[1][0], rows[2][1]),
        (None, rows[3][1]),
        (None, None),
    ]


def documents(spark, rows):
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def read_table_rows(folder, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))
