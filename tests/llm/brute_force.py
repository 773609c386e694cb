"""Naive single-machine reference implementations of the corpus operators, for small inputs."""

import hashlib
import math
import re
import string
from collections import Counter, defaultdict

import numpy as np
import xxhash

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WHITESPACE_TOKEN_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
NORMALIZED_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def ngrams(items, n):
    return [tuple(items[start : start + n]) for start in range(len(items) - n + 1)]


def compute_text_stats(text):
    text = text or ""
    words = WHITESPACE_TOKEN_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WHITESPACE_TOKEN_PATTERN.search(line)]
    trigram_counts = Counter(ngrams(words, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(ngrams(words, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text)
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def fit_kneser_ney(texts, order, min_count):
    """Fit a byte-level Kneser-Ney model and return a function giving P(last byte | context) for an n-gram."""
    padded = [b"\xff" * (order - 1) + text.encode() for text in texts]
    counts = {
        order: Counter(
            text[start : start + order]
            for text in padded
            for start in range(len(text) - order + 1)
        )
    }
    frequencies = Counter()
    ngrams_by_context = defaultdict(list)
    discounts = {}
    for n in range(order, 0, -1):
        counts[n - 1] = Counter(ngram[1:] for ngram in counts[n])
        for ngram, count in counts[order].items():
            frequencies[ngram[-n:]] += count
        for ngram in counts[n]:
            ngrams_by_context[ngram[:-1]].append(ngram)
        count_of_counts = Counter(counts[n].values())
        for k in (1, 2, 3):
            divisor = (count_of_counts[1] + 2 * count_of_counts[2]) * count_of_counts[k]
            estimate = (
                k - (k + 1) * count_of_counts[1] * count_of_counts[k + 1] / divisor
                if divisor
                else 0
            )
            discounts[n, k] = estimate if 0 < estimate < k else k / 2

    def discounted_count(ngram):
        count = counts[len(ngram)][ngram]
        return (
            count - discounts[len(ngram), min(count, 3)]
            if count and frequencies[ngram] >= min_count
            else 0
        )

    def probability(ngram):
        if not ngram:
            return 1 / 256
        total = sum(
            counts[len(ngram)][other] for other in ngrams_by_context[ngram[:-1]]
        )
        backoff_mass = total - sum(map(discounted_count, ngrams_by_context[ngram[:-1]]))
        return (
            (discounted_count(ngram) + backoff_mass * probability(ngram[1:])) / total
            if total
            else probability(ngram[1:])
        )

    return probability


def log_likelihood(probability, text, order):
    padded = b"\xff" * (order - 1) + text.encode()
    return sum(
        math.log(probability(padded[start : start + order]))
        for start in range(len(text.encode()))
    )


def remove_repeated_spans(texts, window_size):
    """Return the remaining bytes and the removed byte ranges for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    hashes_by_text = [
        [
            hash(encoded[start : start + window_size])
            for start in range(len(encoded) - window_size + 1)
        ]
        for encoded in encoded_texts
    ]
    hash_counts = Counter(
        window_hash for hashes in hashes_by_text for window_hash in hashes
    )
    results = []
    for encoded, hashes in zip(encoded_texts, hashes_by_text):
        is_removed = np.zeros(len(encoded), bool)
        for start, window_hash in enumerate(hashes):
            if hash_counts[window_hash] > 1:
                is_removed[start : start + window_size] = True
        ranges = [match.span() for match in re.finditer(b"\x01+", is_removed.tobytes())]
        results.append(
            (np.frombuffer(encoded, np.uint8)[~is_removed].tobytes(), ranges)
        )
    return results


def repeated_passages(texts, ngram_size):
    """For each text, return the byte range and word count of every span covered by repeated word n-grams."""
    words_by_text = [
        list(
            re.finditer(
                WHITESPACE_TOKEN_PATTERN.pattern.encode(), (text or "").encode()
            )
        )
        for text in texts
    ]
    ngrams_by_text = [
        ngrams([word[0] for word in words], ngram_size) for words in words_by_text
    ]
    ngram_counts = Counter(
        ngram for text_ngrams in ngrams_by_text for ngram in text_ngrams
    )
    results = []
    for words, text_ngrams in zip(words_by_text, ngrams_by_text):
        is_repeated = np.zeros(len(words), bool)
        for start, ngram in enumerate(text_ngrams):
            if ngram_counts[ngram] > 1:
                is_repeated[start : start + ngram_size] = True
        ranges = [
            match.span() for match in re.finditer(b"\x01+", is_repeated.tobytes())
        ]
        results.append(
            [
                (words[first].start(), words[end - 1].end(), end - first)
                for first, end in ranges
            ]
        )
    return results


def find_contamination(texts, items, ngram_size=10):
    """For each text, return its word count, the matched word positions and the matching benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := NORMALIZED_WORD_PATTERN.findall(
            (text or "").translate(ASCII_LOWER)
        ):
            for ngram in ngrams(words, min(ngram_size, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    sizes = set(map(len, item_ids_by_ngram))
    results = []
    for text in texts:
        words = NORMALIZED_WORD_PATTERN.findall((text or "").translate(ASCII_LOWER))
        hit_positions = set()
        item_ids = set()
        for size in sizes:
            for start, ngram in enumerate(ngrams(words, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    item_ids.update(
                        str(item_id)
                        for item_id in item_ids_by_ngram[ngram]
                        if item_id is not None
                    )
        results.append((len(words), sorted(hit_positions), sorted(item_ids)))
    return results


def fingerprint(text, shingle_size=4):
    words = WHITESPACE_TOKEN_PATTERN.findall((text or "").translate(ASCII_LOWER))
    shingles = ngrams(words, min(shingle_size, len(words))) if words else []
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def smallest_reachable(nodes, edges):
    neighbours, roots = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def fingerprint_groups(fingerprints, max_distance):
    """Cluster a key-to-fingerprint mapping by Hamming distance and map each key to its cluster's smallest key."""
    keys = list(fingerprints)
    values = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    neighbour_indices = (
        np.flatnonzero(np.bitwise_count(values ^ value) <= max_distance)
        for value in values
    )
    return smallest_reachable(
        keys,
        (
            (key, keys[i])
            for key, indices in zip(keys, neighbour_indices)
            for i in indices
        ),
    )


def passes_luhn(digits):
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def find_high_confidence_spans(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda v: max(map(int, v.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda v: 14 <= len(extract_digits(v)) <= 19
            and passes_luhn(extract_digits(v)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda v: 10 <= len(extract_digits(v)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
