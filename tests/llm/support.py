"""Small test corpora and shared test helpers. All texts are synthetic."""

import os
import random
import re
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa

from caskwork.llm import settings

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "doc digest row size hash line lines words kept reason count node fingerprint start spans block shard copies "
    "target length offset lot n_words a.b"
).split()
COMMON_WORDS = "the of and to a in is that it for was on with as be".split()
SYLLABLES = "ka lo mi ren tu vash el or pin dré sü bo".split()


def make_documents_df(spark, rows, add_colliding_columns=True):
    """Build a DataFrame from (doc_id, text[, lang[, source]]) tuples, adding ``COLLIDING_COLUMNS`` by default."""
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, (*row, *("en", "web")[len(row) - 2 :])))
        for row in rows
    ]
    table = pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    for name in COLLIDING_COLUMNS if add_colliding_columns else ():
        table = table.append_column(
            name, pa.array([f"own {name}"] * len(table), pa.string())
        )
    return spark.createDataFrame(table).coalesce(2)


def collect_records(df):
    return df.toArrow().to_pylist()


def run_concurrently(check, cases):
    """Call ``check`` with each case's arguments. Cases run concurrently because small Spark jobs mostly wait."""
    with ThreadPoolExecutor(4) as pool:
        for name, future in {
            name: pool.submit(check, *case) for name, case in cases.items()
        }.items():
            if error := future.exception():
                error.add_note(f"in the case: {name}")
                raise error


def assert_extra_columns_preserved(rows):
    assert all(row[name] == f"own {name}" for row in rows for name in COLLIDING_COLUMNS)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def doc_id_sort_key(doc_id):
    return 2**63 - 1 if doc_id is None else doc_id


def generate_prose(seed, word_count):
    """Generate synthetic sentences with a stable proportion of stop words."""
    rng, words = random.Random(seed), []
    for i in range(word_count):
        word = (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        words.append(word.capitalize() if i % 12 == 0 else word + "." * (i % 12 == 11))
    return " ".join(words)


def make_edge_case_rows():
    """Return rows with nulls in each column, empty/blank/long texts, duplicate rows, and duplicate or negative ids."""
    return [
        (901, None, None, None),
        (902, ""),
        (903, " \t\n\x0b\x0c\r "),
        (904, "one"),
        (905, "É ß 𝔘 x \x00 \x1c two\r\nLINES  here\n"),
        (906, generate_prose("long", 20_000)),
        (907, generate_prose("twice", 70)),
        (907, generate_prose("twice", 70)),
        (908, generate_prose("same id", 70)),
        (908, generate_prose("same id, other text", 70)),
        (None, generate_prose("twice", 70), None, None),
        (-5, generate_prose("negative", 70), "xx", "rare"),
    ]


def generate_overlapping_texts(seed, count):
    """Generate (doc_id, text) rows with varied overlaps by concatenating random slices of a few passages."""
    rng = random.Random(seed)
    passages = [generate_prose(i, 40).split() for i in range(4)] + [["la"] * 30]
    texts = []
    for _ in range(count):
        parts = [
            passage[rng.randrange(20) : rng.randrange(15, 41)]
            for passage in rng.choices(passages, k=3)
        ]
        words = [
            word if rng.random() < 0.97 else "é" for part in parts for word in part
        ]
        texts.append(
            "".join(
                word + rng.choices([" ", "\n", "  "], [30, 1, 1])[0] for word in words
            )
        )
    return list(enumerate(texts + texts[:3]))


def tokenizer_file(name=settings.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
