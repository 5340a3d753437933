"""Brute-force reference implementations that define the operators' expected results."""

from __future__ import annotations

import hashlib
import re
import string
from itertools import combinations

import numpy as np
from xxhash import xxh64_intdigest

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def deduplicate_substrings(
    texts: dict[int, str | None], window_size: int
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words, duplicate_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                duplicate_positions.update(range(start, start + window_size))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
    return deduplicated


def compute_simhash(text: str | None, shingle_size: int = 3) -> int:
    words = split_words((text or "").translate(_LOWER))
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + shingle_size]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def cluster_by_simhash(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


HIGH_CONFIDENCE_PII = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 12 <= len(_extract_digits(match)) <= 19
        and is_luhn_valid(_extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
GENERIC_SECRETS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def summarize_spans(text: str | None, detectors: dict) -> tuple:
    """Return the match count for each detector, followed by the SHA-256 digest of the serialized spans."""
    spans = sorted(
        (match.start(), detector_index, kind, match.end())
        for detector_index, (kind, (pattern, is_valid)) in enumerate(detectors.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    )
    counts = [sum(span[2] == kind for span in spans) for kind in detectors]
    return (
        *counts,
        sha256(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)),
    )


def find_license_mentions(text: str | None) -> tuple:
    """Return the word count, license phrase match count, first and last match positions, and matched labels."""
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    labels_by_position = {
        start: label
        for label, phrase in phrases.items()
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    }
    labels = ",".join(sorted(set(labels_by_position.values())))
    return (
        len(words),
        len(labels_by_position),
        min(labels_by_position, default=None),
        max(labels_by_position, default=None),
        labels,
    )


def is_valid_vector(vector: list | None) -> bool:
    return (
        vector is not None
        and None not in vector
        and bool(np.isfinite(vector).all())
        and any(vector)
    )


def cluster_by_cosine(rows: list[tuple], threshold: float) -> list[tuple]:
    """Cluster ``(vec_id, vector, label)`` rows by cosine similarity; return ``(vec_id, n_links, component_id, kept)``."""
    valid_rows = [row for row in rows if is_valid_vector(row[1]) and row[2] is not None]
    edges = []
    for blocking_key in {(label, len(vector)) for _, vector, label in valid_rows}:
        ids, vectors = zip(
            *(
                (vec_id, vector)
                for vec_id, vector, label in valid_rows
                if (label, len(vector)) == blocking_key
            )
        )
        unit_vectors = np.array(vectors) / np.linalg.norm(
            vectors, axis=1, keepdims=True
        )
        edges += [
            (ids[a], ids[b])
            for a, b in np.argwhere(
                np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
            )
        ]
    degrees = dict(zip(*np.unique(edges, return_counts=True)))
    roots = find_connected_components([row[0] for row in rows], edges)
    return sorted(
        (vec_id, int(degrees.get(vec_id, 0)), root, vec_id == root)
        for vec_id, root in roots.items()
    )


def top_k_by_inner_product(
    vectors: dict[int, list | None], query_ids: list[int], k: int
) -> list[tuple]:
    """Return the top ``k`` neighbors of each valid query vector as ``(query_id, rank, vec_id, score)`` rows."""
    ids = [vec_id for vec_id, vector in vectors.items() if is_valid_vector(vector)]
    matrix = np.array([vectors[vec_id] for vec_id in ids], float)
    rows = []
    for query_id in sorted(set(query_ids) & set(ids)):
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1].tolist()
        top_k = sorted(
            (-score, vec_id) for score, vec_id in zip(scores, ids) if vec_id != query_id
        )[:k]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return rows
