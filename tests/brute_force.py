"""Brute-force reference implementations of the graph and overlap algorithms."""

from collections import Counter, defaultdict
from itertools import combinations


def page_rank(edges, iterations: int, damping: float) -> dict:
    """Compute each node's PageRank score from (source, target, weight) edges."""
    nodes = {node for source, target, _ in edges for node in (source, target)}
    out_weights = defaultdict(int)
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        contribs = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target, weight in edges:
            contribs[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: (1 - damping) / len(nodes) + damping * contribs[node]
            for node in nodes
        }
    return scores


def shared_counts(groups: dict, sizes) -> Counter:
    """Count the groups that contain each sorted subset of the given sizes."""
    return Counter(
        subset
        for members in groups.values()
        for size in sizes
        for subset in combinations(sorted(members), size)
    )


def nearest(pair_counts: dict, groups: dict, k: int) -> dict:
    """Return each member's top ``k`` neighbours by Jaccard similarity, from co-occurrence counts."""
    group_counts = Counter(member for members in groups.values() for member in members)
    neighbours = defaultdict(list)
    for (a, b), overlap in pair_counts.items():
        distance = -overlap / (group_counts[a] + group_counts[b] - overlap)
        neighbours[a].append((distance, b))
        neighbours[b].append((distance, a))
    return {member: sorted(candidates)[:k] for member, candidates in neighbours.items()}


def connected_components(edges) -> set[frozenset]:
    """Return the connected components of an undirected edge list."""
    components = set()
    for edge in edges:
        overlapping = {component for component in components if component & set(edge)}
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components
