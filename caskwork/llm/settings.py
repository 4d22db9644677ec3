"""Operator settings used by the named queries and the corpus pipeline."""

import os

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
TOKENIZER_FILE = "byte_bpe_50k.json"

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
MAX_COPIES = 3

LINE_MAX_EDITS = 2

VECTOR_SCALE = 256
QUERY_ID_STEP = 50
NUM_NEIGHBOURS = 5

NGRAM_ORDER = 2
FOLDS, HELD_OUT_FOLD = 7, 2

MIN_DUPLICATE_BYTES = 50
MIN_PASSAGE_WORDS = 50

NUM_SHARDS = 8

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2


def tokenizer_path(directory: str | None = None) -> str:
    """Return the path to the tokenizer file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
