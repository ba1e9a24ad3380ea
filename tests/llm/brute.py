"""Brute-force reference implementations of the corpus operators, written directly from their definitions."""

import re
from collections import Counter
from itertools import combinations, groupby

import numpy as np
from xxhash import xxh64_intdigest


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def text_counts(text):
    tokens = words(text)
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + j
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for j in range(3)
            }
        ),
    }


def simhash(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node[a] |= component_by_node[b]
            component_by_node.update(
                dict.fromkeys(component_by_node[b], component_by_node[a])
            )
    return component_by_node


def fingerprint_groups(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return components(
        fingerprints, ((a, b) for a, b in pairs if (a ^ b).bit_count() <= max_distance)
    )


def repeated_spans(texts, length):
    """Return each text's maximal byte spans covered by ``length``-byte substrings that occur more than once."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length]
        for data in encoded_texts
        for i in range(len(data) - length + 1)
    )
    spans = []
    for data in encoded_texts:
        mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                mask[i : i + length] = b"\1" * length
        runs = (
            list(run)
            for is_repeated, run in groupby(range(len(data)), mask.__getitem__)
            if is_repeated
        )
        spans.append([(run[0], run[-1] + 1) for run in runs])
    return spans


def remove_spans(text, spans):
    data = bytearray((text or "").encode())
    for start, stop in reversed(spans):
        del data[start:stop]
    return bytes(data)


def best_fit_fills(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in bin_loads if load + length <= capacity]
        if candidates:
            bin_loads[bin_loads.index(max(candidates))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def nearest_neighbours(vectors, query_ids, k):
    """Return the IDs and cosine similarities of each query's ``k`` nearest neighbours, excluding itself."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    neighbours = {}
    for query_id in query_ids:
        similarities = (unit_vectors * unit_vectors[ids == query_id]).sum(axis=1)
        order = np.lexsort((ids, -similarities))
        neighbours[query_id] = [
            (ids[i], similarities[i]) for i in order[ids[order] != query_id][:k]
        ]
    return neighbours
