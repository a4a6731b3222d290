"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
from collections import Counter
from itertools import combinations

import numpy as np

STRICT_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None, width: int) -> set[tuple]:
    tokens = [word.encode().lower() for word in words(text)]
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return {tuple(tokens[start : start + width]) for start in starts}


def find_connected_components(ids, edges) -> dict[int, int]:
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in ids}


def near_duplicates(texts: dict[int, str | None], width: int) -> list[tuple]:
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}

    def meets_jaccard_threshold(a: set, b: set) -> bool:
        sizes = sorted([len(a), len(b)])
        return 5 * sizes[0] >= 4 * sizes[1] > 0 and 5 * len(a & b) >= 4 * len(a | b)

    edges = [
        pair
        for pair in combinations(shingles, 2)
        if meets_jaccard_threshold(*map(shingles.get, pair))
    ]
    roots = find_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in sorted(shingles)
    ]


def find_strict_pii_spans(text: str | None) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in value if char in "0123456789"]
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits[::-1])
        )
        if kind == "ip":
            return all(float(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in STRICT_PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_pairwise_cosines(
    vectors: dict[int, list | None],
) -> dict[int, dict[int, float]]:
    """Return the cosine similarities between all finite, non-zero vectors of the same dimension."""
    arrays = {
        vec_id: np.array(vector or [0], np.float32)
        for vec_id, vector in vectors.items()
    }
    valid = {
        vec_id: x.astype(float)
        for vec_id, x in arrays.items()
        if np.isfinite(x).all() and x.any()
    }
    cosines = {}
    for dim in {len(x) for x in valid.values()}:
        ids = [vec_id for vec_id, x in valid.items() if len(x) == dim]
        matrix = np.array([valid[vec_id] for vec_id in ids])
        norms = np.sqrt((matrix * matrix).sum(axis=1))
        for vec_id, row, norm in zip(ids, matrix, norms):
            cosines[vec_id] = dict(
                zip(ids, ((matrix * row).sum(axis=1) / (norms * norm)).tolist())
            )
            del cosines[vec_id][vec_id]
    return cosines


def find_nearest_neighbours(vectors: dict, query_ids, k: int) -> list[tuple]:
    cosines = compute_pairwise_cosines(vectors)
    return [
        (query_id, rank, neighbour_id, score)
        for query_id in sorted(cosines.keys() & set(query_ids))
        for rank, (neighbour_id, score) in enumerate(
            sorted(cosines[query_id].items(), key=lambda pair: (-pair[1], pair[0]))[:k],
            1,
        )
    ]


def find_vector_duplicates(vectors: dict, cosine: float) -> list[tuple]:
    cosines = compute_pairwise_cosines(vectors)
    edges = [
        (src, dst)
        for src in cosines
        for dst in cosines[src]
        if cosines[src][dst] >= cosine
    ]
    degrees = Counter(src for src, _ in edges)
    roots = find_connected_components(vectors, edges)
    return [
        (vec_id, degrees[vec_id], roots[vec_id], roots[vec_id] == vec_id)
        for vec_id in sorted(vectors)
    ]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def solve_tilted_rates(
    sizes: list[int], target: float, max_copies: int = 3
) -> list[float]:
    """Bisect for the rates ``exp(tilt * size)``, capped at ``max_copies``, that meet ``target``."""
    low, high = -50.0, 50.0
    for _ in range(100):
        tilt = (low + high) / 2
        rates = [
            math.exp(min(tilt * size, math.log(max_copies))) * (size > 0)
            for size in sizes
        ]
        low, high = (tilt, high) if np.dot(rates, sizes) < target else (low, tilt)
    return rates


def compute_whitening(vectors: list[tuple], n_components: int) -> list[tuple]:
    """Compute PCA whitening from exact integer products of the centred rows.

    Returns ``(id, component, n, deviation, whitened, explained)`` tuples.
    """
    quantized = [
        (vec_id, tuple(math.floor(256 * value) for value in vector))
        for vec_id, vector in vectors
        if vector is not None
        and all(value is not None and math.isfinite(value) for value in vector)
    ]
    distinct = np.array(sorted({x for _, x in quantized}), object)
    n, sums = len(distinct), distinct.sum(axis=0)
    covariance = ((n * distinct - sums).T @ (n * distinct - sums) / n**3).astype(float)
    variances, axes = np.linalg.eigh(covariance)
    results = []
    for component in range(1, n_components + 1):
        variance = variances[-component]
        axis = axes[:, -component]
        axis = axis * np.sign(max(axis, key=abs)) / math.sqrt(variance)
        for vec_id, x in quantized:
            centred = n * np.array(x, object) - sums
            whitened = (centred / n).astype(float) @ axis
            explained_ratio = variance / covariance.trace()
            results.append(
                (vec_id, component, n, centred @ centred, whitened, explained_ratio)
            )
    return results


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(document: dict) -> str:
    values = [
        document.get(name) for name in ("doc_id", "source", "lang", "n_chars", "text")
    ]
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[list[tuple]]]:
    """Return the root hash and each node's proof: its left and right siblings at every level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
    root, parent_proofs = build_merkle_tree([sha256(*group) for group in groups], arity)
    return root, [
        [("".join(group[:i]), "".join(group[i + 1 :])), *parent_proof]
        for group, parent_proof in zip(groups, parent_proofs)
        for i in range(len(group))
    ]


def build_merkle_proofs(documents: list[dict], arity: int = 2) -> list[tuple]:
    """Return ``(doc_id, leaf, subroot, root, proof)`` for each document."""
    langs = sorted(
        {doc["lang"] for doc in documents},
        key=lambda lang: [] if lang is None else [lang],
    )
    subtrees = []
    for lang in langs:
        leaves = [
            (doc["doc_id"], hash_leaf(doc)) for doc in documents if doc["lang"] == lang
        ]
        leaves.sort(
            key=lambda leaf: (-math.inf if leaf[0] is None else leaf[0], leaf[1])
        )
        subtrees.append(
            (leaves, *build_merkle_tree([digest for _, digest in leaves], arity))
        )
    root, subroot_proofs = build_merkle_tree(
        [subroot for _, subroot, _ in subtrees], arity
    )
    return [
        (*leaf, subroot, root, leaf_proof + subroot_proof)
        for (leaves, subroot, leaf_proofs), subroot_proof in zip(
            subtrees, subroot_proofs
        )
        for leaf, leaf_proof in zip(leaves, leaf_proofs)
    ]
