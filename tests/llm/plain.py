"""Brute-force reference implementations of the corpus operators, over lists of (doc_id, text, ...) tuples."""

import math
import re
from collections import Counter

import xxhash

from tests.llm.support import ascii_lower, doc_id_sort_key, split


def find_covered_units(rows, tokenize, window_size):
    """Yield each row's id, units, and the unit indexes covered by a window that occurs in an earlier document."""
    sequences = [tokenize(row[1] or "") for row in rows]
    first_seen = {}
    windows = [
        [tuple(units[i : i + window_size]) for i in range(len(units) - window_size + 1)]
        for units in sequences
    ]
    for row, doc_windows in zip(rows, windows):
        for window in doc_windows:
            first_seen[window] = min(
                first_seen.get(window, math.inf), doc_id_sort_key(row[0])
            )
    for row, units, doc_windows in zip(rows, sequences, windows):
        starts = [
            i
            for i, window in enumerate(doc_windows)
            if first_seen[window] < doc_id_sort_key(row[0])
        ]
        yield row[0], units, {
            start + offset for start in starts for offset in range(window_size)
        }


def edit_distance(left, right):
    previous = range(len(right) + 1)
    for row, a in enumerate(left, 1):
        current = [row]
        for column, b in enumerate(right, 1):
            current.append(
                min(
                    previous[column] + 1,
                    current[-1] + 1,
                    previous[column - 1] + (a != b),
                )
            )
        previous = current
    return previous[-1]


def find_repeated_lines(rows, max_edits, min_chars):
    """Map each doc_id to the indexes of lines that exactly or nearly duplicate an earlier one. Ids must be unique."""

    def is_near_duplicate(a, b):
        comparable = (
            min(len(a), len(b)) >= min_chars and abs(len(a) - len(b)) <= max_edits
        )
        return (
            comparable
            and len(set(a) ^ set(b)) <= 2 * max_edits
            and edit_distance(a, b) <= max_edits
        )

    seen, removed = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: doc_id_sort_key(row[0])):
        removed[doc_id] = []
        for line_index, line in enumerate((text or "").split("\n")):
            if split(line):
                if line in seen or any(
                    is_near_duplicate(line, other) for other in seen
                ):
                    removed[doc_id].append(line_index)
                seen.add(line)
    return removed


def compute_simhash(text, shingle_words):
    words = split(ascii_lower(text))
    starts = range(max(1, len(words) - shingle_words + 1)) if words else ()
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_words]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(ids, hashes, max_distance):
    labels = [doc_id_sort_key(doc_id) for doc_id in ids]
    edges = [
        (a, b)
        for a, x in enumerate(hashes)
        for b, y in enumerate(hashes)
        if (x ^ y).bit_count() <= max_distance
    ]
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def compute_quality_counts(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def tokens(text):
    return [*split(ascii_lower(text)), None]


def compute_laplace_scores(training_texts, texts):
    counts = Counter(token for text in training_texts for token in tokens(text))
    total = counts.total() + len(counts) + 1
    for doc_tokens in map(tokens, texts):
        yield len(doc_tokens), sum(token in counts for token in doc_tokens), sum(
            math.log10((counts[t] + 1) / total) for t in doc_tokens
        )
