"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter

import numpy as np
import tiktoken
import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def text_counts(text):
    """Count words, characters in words, symbols, duplicate lines, and words in repeated 5-grams."""
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_indices = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def build_tiktoken_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def fingerprint(text, shingle_words=3):
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(1, len(words) - shingle_words + 1) if words else 0)
    hashes = [
        xxhash.xxh64(
            " ".join(words[i : i + shingle_words]).encode(), seed=42
        ).intdigest()
        for i in starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_components(fingerprints, radius):
    """Label each fingerprint with the lowest index in its connected component, comparing all pairs."""
    values = np.array(fingerprints, np.uint64)
    labels = np.arange(len(fingerprints))
    for value in values:
        neighbour_labels = np.unique(labels[np.bitwise_count(values ^ value) <= radius])
        if len(neighbour_labels) > 1:
            labels[np.isin(labels, neighbour_labels)] = neighbour_labels[0]
    return labels.tolist()


def remove_repeated_spans(texts, window_size):
    """Return the removed spans and remaining bytes of each text, counting every window to find duplicates."""
    texts = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(text[i : i + window_size]) for i in range(len(text) - window_size + 1)]
        for text in texts
    ]
    hash_counts = Counter(key for keys in window_hashes for key in keys)
    results = []
    for text, keys in zip(texts, window_hashes):
        removal_mask = bytearray(len(text))
        for start in (start for start, key in enumerate(keys) if hash_counts[key] > 1):
            removal_mask[start : start + window_size] = b"x" * window_size
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                remaining_bytes,
            )
        )
    return results


def find_pii_spans(text):
    """Return (kind, start, end) for each well-formed PII value, ordered by start and then by kind."""

    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card(value):
        luhn_terms = (
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return 12 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0

    def is_valid_ipv4(value):
        return all(float(octet) <= 255 for octet in value.split("."))

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_valid_ipv4),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_nearest_neighbours(ids, vectors, query_index, k):
    """Return the top-k vector ids by inner product, excluding the query and breaking ties by lowest id."""
    scores = (vectors * vectors[query_index]).sum(axis=1)
    return [ids[index] for index in np.lexsort((ids, -scores)) if index != query_index][
        :k
    ]
