"""Pure-Python reference implementations of the corpus operators, without hashing, pruning or partitioning."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations


def split(text):
    return re.findall("[^ \t-\r]+", text or "")


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def shingles(text, width=5):
    words = split(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def jaccard_edges(shingle_sets, threshold):
    """Return the intersection size of each pair that meets the Jaccard similarity threshold."""
    exact_threshold = Fraction(str(threshold))
    pairs = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    return {
        (a, b): n
        for a, b, n in pairs
        if n
        and n >= exact_threshold * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    }


def jaccard_groups(texts, width=5, threshold=0.75):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    labels = connected_components(shingle_sets, jaccard_edges(shingle_sets, threshold))
    return [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in sorted(texts)
    ]


def deduplicate_words(texts, width=50):
    """Return each document's words after removing the windows that occur in an earlier document."""
    seen_windows, words_by_doc = set(), {}
    for doc_id in sorted(texts):
        words = split(texts[doc_id])
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen_windows
            for offset in range(width)
        }
        words_by_doc[doc_id] = [
            word for position, word in enumerate(words) if position not in removed
        ]
        seen_windows.update(windows)
    return words_by_doc


def base_signals(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def mix_targets(sizes, weights, total_ratio, max_epochs):
    """Allocate the budget by weight, capping sources at their epoch limit and redistributing the remainder."""
    targets, remaining = {}, Fraction(total_ratio) * sum(sizes.values())
    while pending_sources := [
        source for source in sizes if source not in targets and weights[source]
    ]:
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, pending_sources))
            for source in pending_sources
        }
        limits = {
            source: Fraction(max_epochs) * sizes[source] for source in pending_sources
        }
        allocated = {
            source: limit for source, limit in limits.items() if shares[source] > limit
        } or shares
        targets |= allocated
        remaining -= sum(allocated.values())
    return {source: float(targets.get(source, 0)) for source in sizes}


def cosine_groups(vectors, threshold=0.95):
    unit_vectors = {
        vec_id: [x / math.hypot(*vector) for x in vector]
        for vec_id, vector in vectors.items()
        if vector
        and all(x is not None and math.isfinite(x) for x in vector)
        and any(vector)
    }
    edges = [
        (a, b)
        for (a, u), (b, v) in combinations(unit_vectors.items(), 2)
        if len(u) == len(v) and math.fsum(x * y for x, y in zip(u, v)) >= threshold
    ]
    labels = connected_components(vectors, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (vec_id, degrees[vec_id], labels[vec_id], labels[vec_id] == vec_id)
        for vec_id in sorted(vectors)
    ]
