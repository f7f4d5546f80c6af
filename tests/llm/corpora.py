"""Small test corpora. All text is synthetic."""

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from segmentkit.sources.tables import local_rows

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "key finding evaluated measured words at count document rest node digest candidate_for prefix leaf "
    "features odd.name"
).split()


def random_text(seed, length, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(number_to_word(rng.randrange(vocabulary)) for _ in range(length))


def number_to_word(number):
    return "w" + "".join("aeioukmnrs"[int(digit)] for digit in str(number))


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = number_to_word(rng.randrange(10**6, 10**7))
    return " ".join(words)


def edge_case_rows():
    """Return rows covering nulls, blank text, Unicode whitespace, exact duplicates and ID collisions."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\r\x0b\x0c\n"),
        (None, random_text("no id", 60)),
        (None, None),
        (903, random_text("twice", 60)),
        (903, random_text("twice", 60)),
        (904, random_text("tie a", 60)),
        (904, random_text("tie b", 60)),
        (905, "Ünï\u00a0cödé İK 𝒳😀 \u2028 \x1c\x00 x"),
        (906, "one"),
    ]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def document_order(row):
    doc_id, text = row
    key = hashlib.sha256(
        f"{'' if doc_id is None else doc_id}:{text or ''}".encode()
    ).digest()
    return doc_id is None, doc_id or 0, key


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a three-partition DataFrame with an extra column for each name in CONFLICTING_COLUMNS."""
    return (
        local_rows(spark, schema, rows)
        .repartition(3)
        .withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
    )


def preserves_extra_columns(rows):
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def to_multiset(rows):
    """Count rows for order-independent comparison, converting lists to hashable tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(map(to_hashable, rows))


def write_table(data_dir, name, schema, rows):
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(schema.items())),
        data_dir / f"{name}.parquet",
    )
