"""Brute-force reference implementation of collaborative filtering on ``(id, feature, stars)`` rows."""

import math
import random
from collections import defaultdict
from fractions import Fraction


def make_random_ratings(seed, ids=90, features=40, hot=3):
    """Generate skewed ratings: ``hot`` features rated by most ids, one id that rates everything, and tied ids."""
    rng = random.Random(seed)
    ratings = {
        (f"i{i:03}", f"f{f:02}"): float(rng.randint(1, 5))
        for i in range(ids)
        for f in range(features)
        if i == 0 or rng.random() < (0.75 if f < hot else 0.05)
    }
    for i in range(ids // 3):
        ratings.update(
            {(f"twin{i:02}", f"f{f:02}"): 5.0 - f % 2 * 3 for f in range(hot)}
        )
        ratings[f"twin{i:02}", f"own{i}"] = 3.0
    ratings.update({("flat", f"f{f:02}"): 0.1 for f in range(7)})
    return [(*key, stars) for key, stars in ratings.items()]


def make_clustered_ratings(seed=0, towns=4, users=40):
    """Generate ratings where each user rates 6 of the 10 businesses in their town."""
    rng = random.Random(seed)
    return [
        (
            f"town{town}-user{user:02}",
            f"town{town}-place{business}",
            float(rng.randint(1, 5)),
        )
        for town in range(towns)
        for user in range(users)
        for business in rng.sample(range(10), 6)
    ]


def vectors(rows):
    vectors_by_id = defaultdict(dict)
    for key, feature, stars in rows:
        vectors_by_id[key][feature] = stars
    return vectors_by_id


def compute_similarities(rows, min_overlap):
    """Return ``{(id, other): (overlap, similarity)}``, using exact arithmetic until the final square root."""
    centered = {}
    for key, vector in vectors(rows).items():
        mean = sum(map(Fraction, vector.values())) / len(vector)
        centered[key] = {
            feature: Fraction(stars) - mean for feature, stars in vector.items()
        }
    squared_norms = {
        key: sum(x * x for x in vector.values()) for key, vector in centered.items()
    }
    similarities = {}
    for a, x in centered.items():
        for b, y in centered.items():
            shared_features = x.keys() & y.keys()
            if (
                a != b
                and len(shared_features) >= min_overlap
                and squared_norms[a]
                and squared_norms[b]
            ):
                cosine = sum(x[f] * y[f] for f in shared_features) / math.sqrt(
                    squared_norms[a] * squared_norms[b]
                )
                similarities[a, b] = len(shared_features), round(cosine, 12)
    return similarities


def neighbors(rows, k, min_overlap, sources=None, candidates=None):
    """Return each id's top-k neighbors as ``(id, other_id, overlap, similarity, rank)`` rows."""
    neighbors_by_id = defaultdict(list)
    for (a, b), (overlap, similarity) in compute_similarities(
        rows, min_overlap
    ).items():
        if similarity > 0 and a in (sources or [a]) and b in (candidates or [b]):
            neighbors_by_id[a].append((-similarity, b, overlap))
    return [
        (a, b, overlap, -neg_similarity, rank)
        for a, scored_neighbors in neighbors_by_id.items()
        for rank, (neg_similarity, b, overlap) in enumerate(
            sorted(scored_neighbors)[:k], start=1
        )
    ]


def compute_predictions(rows, graph, min_support):
    """Return similarity-weighted rating predictions as ``(id, feature, prediction, support)`` rows."""
    ratings_by_id = vectors(rows)
    neighbor_ratings = defaultdict(list)
    for a, b, _, similarity, _ in graph:
        for feature in ratings_by_id[b].keys() - ratings_by_id[a].keys():
            neighbor_ratings[a, feature].append((similarity, ratings_by_id[b][feature]))
    return [
        (
            *pair,
            sum(w * stars for w, stars in ratings) / sum(w for w, _ in ratings),
            len(ratings),
        )
        for pair, ratings in neighbor_ratings.items()
        if len(ratings) >= min_support
    ]
