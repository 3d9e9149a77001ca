"""Small synthetic corpora for tests."""

import os
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id",
    "tag",
    "row",
    "key",
    "size",
    "hash",
    "spans",
    "first",
    "group",
    "n",
    "a.b",
)


def generate_text(seed: int, num_words: int, vocabulary: int = 3000) -> str:
    rng = random.Random(seed)
    return " ".join(
        make_word(int(vocabulary ** rng.random())) for _ in range(num_words)
    )


def make_word(number: int) -> str:
    syllables = ("ta", "ri", "mo", "ne", "su", "ka", "lé", "vo", "di", "pu")
    return "".join(syllables[int(digit)] for digit in str(number))


def mutate(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = make_word(rng.randrange(50))
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return edge cases: nulls, blanks, duplicate texts and rows, extreme IDs, and very long
    texts and words."""
    passage = generate_text(1, 80)
    long_text = generate_text(2, 60_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "alone"),
        (5, "ALONE"),
        (6, passage),
        (7, passage.replace(" ", " \n", 5)),
        (8, f"{generate_text(3, 30)} {passage} {generate_text(4, 30)}"),
        *[(9, generate_text(5, 70))] * 3,
        (None, generate_text(5, 70)),
        (10, long_text),
        (11, mutate(long_text, 1, 20)),
        (12, "x" * 50_000),
        (13, "again and " * 3000),
        (14, "naïve café 漢字　かな 🙂 nul\x00inside " * 9),
        (-(2**63), generate_text(6, 60)),
        (2**62, generate_text(6, 60)),
    ]


def make_documents_df(spark, rows, extra_names=CONFLICTING_COLUMNS):
    """Build a three-partition (doc_id, text) DataFrame. Each extra column holds its own name."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_cols = [F.lit(name).alias(name) for name in extra_names]
    null_lang = F.lit(None).cast("string").alias("lang")
    return (
        spark.createDataFrame(table).repartition(3).select("*", null_lang, *extra_cols)
    )


def collect(df, *columns) -> Counter:
    """Assert that the extra columns are preserved, then count rows by the given columns."""
    rows = df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return Counter(tuple(_to_hashable(row[name]) for name in columns) for row in rows)


def read_table_rows(folder: str, table_name: str, *columns) -> list[tuple]:
    table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def nulls_last_key(doc_id) -> float:
    return float("inf") if doc_id is None else doc_id


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name: str = "word_bpe_49k.json") -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value
