"""Small synthetic corpora for the tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import create_arrow_table, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    version document row counts spans names kept fingerprint identity start end size group rank bin offset length
    piece ids term contaminated n_words score label ranges removed _hash _slice _first
""".split()


def generate_text(seed, word_count, separator=" "):
    """Generate a reproducible sequence of random words that is distinct for each seed."""
    rng = random.Random(seed)
    return separator.join(
        "".join(rng.choices("ghijklmnoprstuvwé", k=rng.randint(2, 9)))
        for _ in range(word_count)
    )


def replace_word(text, index, replacement):
    words = text.split(" ")
    return " ".join([*words[:index], replacement, *words[index + 1 :]])


def create_documents_df(spark, texts):
    """Create a DataFrame from a list of texts (assigned IDs from 0) or ``(doc_id, text)`` pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(docs):
    return docs.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def write_table(data_dir, table_name, schema, records):
    pq.write_table(
        create_arrow_table(StructType.fromDDL(schema), records),
        data_dir / f"{table_name}.parquet",
    )
    return str(data_dir)


def read_texts(data_dir, table_name="documents", key_column="doc_id"):
    return {
        row[key_column]: row["text"]
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    }


def collect_by_id(df):
    records = df.toArrow().to_pylist()
    records_by_id = {record.pop("doc_id"): record for record in records}
    assert len(records_by_id) == len(records)
    return records_by_id


def edge_case_texts():
    """Return null, empty, very long, duplicate, near-duplicate and periodic texts, with 1- to 4-byte characters."""
    shared_text = generate_text("shared", 80)
    long_text = generate_text("long", 60_000)
    return [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "Two WORDS",
        None,
        f"{generate_text(1, 30)} {shared_text} {generate_text(2, 30)}",
        f"{generate_text(3, 10)}\n{shared_text}\n{generate_text(4, 5)}\n{shared_text}",
        shared_text,
        shared_text,
        replace_word(shared_text, 40, "changed"),
        long_text,
        replace_word(long_text, 30_000, "changed"),
        "a" * 3000,
        "ha " * 2000,
        "line one\nline two\n\n\nline one\n line one\nline one",
        f"😀 Ünï code İ ΟΔΟΣ 漢字 \x00\x1c é <|endoftext|> <|ENDOFTEXT|> it's a.b,c #*$%& {generate_text(5, 25)}",
        "1" * 20_000,
    ]
