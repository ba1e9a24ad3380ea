"""Brute-force reference implementations used to verify the library's results."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

_GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def geohash(lon, lat):
    ranges, bits = [[-180.0, 180.0], [-90.0, 90.0]], ""
    for bit_index in range(30):
        bounds = ranges[bit_index % 2]
        upper_half = (lon, lat)[bit_index % 2] >= sum(bounds) / 2
        bounds[not upper_half] = sum(bounds) / 2
        bits += str(int(upper_half))
    return "".join(_GEOHASH_ALPHABET[int(bits[i : i + 5], 2)] for i in range(0, 30, 5))


def cell_center(cell):
    ranges = [[-180.0, 180.0], [-90.0, 90.0]]
    for bit_index, bit in enumerate(
        "".join(f"{_GEOHASH_ALPHABET.index(digit):05b}" for digit in cell)
    ):
        ranges[bit_index % 2][bit == "0"] = sum(ranges[bit_index % 2]) / 2
    return sum(ranges[0]) / 2, sum(ranges[1]) / 2


def metres(a, b):
    lon_a, lat_a, lon_b, lat_b = map(math.radians, (*a, *b))
    h = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6_371_008.8 * math.asin(min(1, math.sqrt(h)))


def percentile(values, percent):
    return sorted(values)[math.ceil(percent * len(values) / 100) - 1]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def components(edges):
    """Return the graph's connected components as sets of nodes."""
    neighbours = group_by_key(pair for a, b in edges for pair in ((a, b), (b, a)))
    result, unvisited = set(), set(neighbours)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            new_nodes = unvisited.intersection(neighbours[node])
            unvisited -= new_nodes
            component += new_nodes
        result.add(frozenset(component))
    return result


def page_rank(edges, damping=0.85):
    """Compute exact PageRank scores by solving a linear system for the random walk's stationary distribution."""
    cells = {
        cell: i for i, cell in enumerate({cell for edge in edges for cell in edge})
    }
    transitions = np.zeros((len(cells), len(cells)))
    for origin, destination in edges:
        transitions[cells[origin], cells[destination]] += 1
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(cells)) - damping * transitions.T,
        np.full(len(cells), (1 - damping) / len(cells)),
    )
    return dict(zip(cells, scores.tolist(), strict=True))


def modularity(edges, zone_by_cell):
    zone_degrees = Counter(zone_by_cell[cell] for edge in edges for cell in edge)
    internal_edges = sum(zone_by_cell[a] == zone_by_cell[b] for a, b in edges)
    return internal_edges / len(edges) - sum(
        (degree / 2 / len(edges)) ** 2 for degree in zone_degrees.values()
    )


def greedy_modularity(edges):
    """Return the modularity reached by repeatedly merging the two zones with the largest gain."""
    cells = {
        cell: i for i, cell in enumerate({cell for edge in edges for cell in edge})
    }
    edge_fractions = np.zeros((len(cells), len(cells)))
    for a, b in edges:
        edge_fractions[[cells[a], cells[b]], [cells[b], cells[a]]] += 0.5 / len(edges)
    modularity_matrix = edge_fractions - np.outer(
        edge_fractions.sum(axis=0), edge_fractions.sum(axis=0)
    )
    while (gains := np.triu(modularity_matrix, 1)).max() > 0:
        target, source = np.unravel_index(gains.argmax(), gains.shape)
        modularity_matrix[target] += modularity_matrix[source]
        modularity_matrix[:, target] += modularity_matrix[:, source]
        modularity_matrix[source] = modularity_matrix[:, source] = 0
    return modularity_matrix.trace()


def trip_pairs(trips):
    """Yield each same-region trip pair with its time gap in seconds and its origin and destination distances."""

    def parse_point(wkt):
        return tuple(map(float, wkt[7:-1].split()))

    for a, b in combinations(sorted(trips, key=lambda trip: trip["trip_id"]), 2):
        if a["region"] == b["region"]:
            distances = [
                metres(parse_point(a[col]), parse_point(b[col]))
                for col in ("origin_wkt", "destination_wkt")
            ]
            yield a, b, int(
                abs((a["trip_ts"] - b["trip_ts"]).total_seconds())
            ), *distances
