"""Brute-force reference implementations of the library's algorithms, and random test inputs."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def components(edges):
    """Map each node to the smallest ID in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def average_linkage(ids, edge_weights):
    """Run average-linkage clustering and return the clusters as sorted lists.

    Each step merges the best-scoring pair of clusters with no negative edge between them.
    Edge weights are in millionths.
    """
    clusters = [[node] for node in sorted(ids)]

    def linkage_score(pair):
        weights = [
            edge_weights.get((min(a, b), max(a, b)), 0)
            for a in pair[0]
            for b in pair[1]
        ]
        return Fraction(sum(weights), len(weights)) if min(weights) >= 0 else 0

    while len(clusters) > 1:
        left, right = best_pair = max(combinations(clusters, 2), key=linkage_score)
        if linkage_score(best_pair) <= 500_000:
            break
        clusters.remove(right)
        left[:] = sorted(left + right)
    return clusters


def tfidf_cosine_similarities(values):
    """Return the TF-IDF cosine similarity of each pair of distinct values, keyed by sorted pair."""
    term_counts = {value: Counter(filter(None, value.split(" "))) for value in values}
    doc_freq = Counter(word for words in term_counts.values() for word in words)
    vectors = {
        value: {
            word: tf * math.log(1 + len(term_counts) / doc_freq[word])
            for word, tf in words.items()
        }
        for value, words in term_counts.items()
    }

    def dot(a, b):
        return sum(
            weight * vectors[b].get(word, 0) for word, weight in vectors[a].items()
        )

    return {
        (a, b): round(dot(a, b) / math.sqrt(dot(a, a) * dot(b, b)), 6)
        for a, b in combinations(sorted(term_counts), 2)
    }


def trigram_set(text):
    return {text[start : start + 3] for start in range(len(text) - 2)}


def jaccard(a, b):
    return len(a & b) / len(a | b)


def generate_overlapping_records(count, seed):
    """Generate low-cardinality records with many duplicates, ties and transitive matches."""
    rng = random.Random(seed)
    first_names = ["zulara", "zulira", "zelira", "zeliro", "xeliro"]
    last_names = ["bretelo", "bretelo", "brutelo", "brutela"]
    return [
        (
            rec_no,
            (
                f"{rng.choice(first_names)} {rng.choice(last_names)}"
                if rng.random() < 0.95
                else None
            ),
            rng.choice(["3/4/2011", "03/04/2011", "4/3/2011", "", "1/1/2005"]),
            rng.choice(["fem", "fem", "fem", ""]),
            rng.choice(["florusa", "florusa", None]),
            rng.choice(["1", "2", None]),
        )
        for rec_no in rng.sample(range(-50, 1000), count)
    ]
