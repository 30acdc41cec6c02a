"""Single-machine reference implementations for validating the distributed models on small inputs."""

import math
from collections import Counter

import numpy as np


def standardise(features, by=None):
    reference = np.asarray(features if by is None else by)
    has_variance = np.ptp(reference, axis=0) > 0
    return (np.asarray(features) - reference.mean(axis=0)) / np.where(
        has_variance, reference.std(axis=0), np.inf
    )


def euclidean_matrix(vectors):
    return np.array([np.linalg.norm(vectors - vector, axis=1) for vector in vectors])


def manhattan_matrix(vectors):
    return np.array([np.abs(vectors - vector).sum(axis=1) for vector in vectors])


def cosine_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.array(
        [1 - (unit_vectors * vector).sum(axis=1) for vector in unit_vectors]
    )


def neighbor_order(distances):
    """Return, for each point, the indices of all other points sorted by distance, breaking ties by index."""
    rounded = np.round(distances, 12)
    np.fill_diagonal(rounded, np.inf)
    return np.argsort(rounded, axis=1, kind="stable")[:, :-1]


def trustworthiness(original_distances, embedding, k=15):
    n = len(embedding)
    ranks = np.zeros((n, n), int)
    np.put_along_axis(
        ranks, neighbor_order(original_distances), np.arange(1, n), axis=1
    )
    embedded_neighbors = neighbor_order(euclidean_matrix(embedding))[:, :k]
    rank_penalty = np.maximum(
        np.take_along_axis(ranks, embedded_neighbors, axis=1) - k, 0
    ).sum()
    return 1 - 2 * rank_penalty / (n * k * (2 * n - 3 * k - 1))


def silhouette_components(distances, labels):
    """Return ``a``, ``b``, the nearest other cluster and the silhouette score for each point."""
    clusters, cluster_indices, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    sums = distances @ np.eye(len(clusters))[cluster_indices]
    rows = np.arange(len(labels))
    a = sums[rows, cluster_indices] / np.maximum(sizes[cluster_indices] - 1, 1)
    means = sums / sizes
    means[rows, cluster_indices] = np.inf
    b = means.min(axis=1)
    scores = np.where(
        sizes[cluster_indices] > 1, (b - a) / np.maximum(np.maximum(a, b), 1e-300), 0
    )
    return a, b, clusters[np.round(means, 11).argmin(axis=1)], scores


def mean_silhouette(distances, labels):
    return silhouette_components(distances, labels)[3].mean()


def adjusted_rand_index(left, right):
    def count_pairs(labels):
        return sum(math.comb(count, 2) for count in Counter(labels).values())

    joint_pairs = count_pairs(zip(left, right))
    left_pairs = count_pairs(left)
    right_pairs = count_pairs(right)
    if joint_pairs == left_pairs == right_pairs:
        return 1.0
    expected = left_pairs * right_pairs / math.comb(len(left), 2)
    return (joint_pairs - expected) / ((left_pairs + right_pairs) / 2 - expected)


def normalised_mutual_information(left, right):
    def entropy(labels):
        return -sum(
            count / len(left) * math.log(count / len(left))
            for count in Counter(labels).values()
        )

    entropy_sum = entropy(left) + entropy(right)
    return (
        2 * (entropy_sum - entropy(zip(left, right))) / entropy_sum
        if entropy_sum
        else 1.0
    )


def nearest_centres(vectors, centres):
    squared_distances = np.array(
        [((vectors - centre) ** 2).sum(axis=1) for centre in centres]
    )
    return squared_distances.argmin(axis=0), squared_distances.min(axis=0)


def cluster_means(vectors, labels):
    return np.array(
        [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def lloyd_kmeans(vectors, centres):
    labels = None
    for _ in range(600):
        previous_labels, (labels, squared_distances) = labels, nearest_centres(
            vectors, centres
        )
        if np.array_equal(previous_labels, labels):
            break
        centres = np.array(
            [
                vectors[labels == i].mean(axis=0) if i in labels else c
                for i, c in enumerate(centres)
            ]
        )
    return squared_distances.sum(), labels, centres


def kmeans(vectors, k, n_init=20):
    """Return the sum of squared errors and the labels from the best of ``n_init`` k-means++ runs."""
    rng = np.random.default_rng(k)

    def fit_once():
        centres = [rng.choice(vectors)]
        while len(centres) < k:
            squared_distances = nearest_centres(vectors, centres)[1]
            centres.append(
                rng.choice(vectors, p=squared_distances / squared_distances.sum())
            )
        return lloyd_kmeans(vectors, centres)[:2]

    return min((fit_once() for _ in range(n_init)), key=lambda fit: fit[0])


def assert_good_kmeans(
    vectors, labels, k, min_stable_fraction=0.99, max_sse_ratio=1.05
):
    """Assert no cluster is empty, nearly all points are nearest their own centre, and SSE is near a reference fit's."""
    assert sorted(set(labels)) == list(range(k))
    means = cluster_means(vectors, labels)
    assert (nearest_centres(vectors, means)[0] == labels).mean() >= min_stable_fraction
    assert ((vectors - means[labels]) ** 2).sum() <= max_sse_ratio * kmeans(vectors, k)[
        0
    ]


def spectral_coordinates(distances, gamma, n_components):
    """Compute the spectral embedding of the RBF affinity matrix.

    Dividing by the square root of a tiny degree amplifies rounding error, so the eigenvector equation is reapplied.
    """
    affinities = np.exp(-gamma * distances**2)
    np.fill_diagonal(affinities, 0)
    sqrt_degrees = np.sqrt(affinities.sum(axis=1))[:, None]
    eigvals, eigvecs = np.linalg.eigh(affinities / sqrt_degrees / sqrt_degrees.T)
    return (
        affinities
        @ (eigvecs[:, -n_components:] / sqrt_degrees)
        / sqrt_degrees**2
        / eigvals[-n_components:]
    )[:, ::-1]


def spectral_labels(distances, gamma, k):
    return kmeans(spectral_coordinates(distances, gamma, k), k)[1]


def compute_mixture_posteriors(vectors, weights, means, covariances):
    """Return each point's posterior probabilities and the total log-likelihood."""
    log_joint = np.array(
        [
            math.log(weight)
            - np.linalg.slogdet(math.tau * np.array(covariance))[1] / 2
            - (
                np.linalg.solve(covariance, (vectors - mean).T).T * (vectors - mean)
            ).sum(axis=1)
            / 2
            for weight, mean, covariance in zip(weights, means, covariances)
        ]
    )
    log_densities = np.logaddexp.reduce(log_joint)
    return np.exp(log_joint - log_densities).T, log_densities.sum()


def estimate_mixture_parameters(vectors, posteriors, diagonal=False):
    identity = np.eye(vectors.shape[1])
    mask = identity if diagonal else 1
    covariances = [
        np.cov(vectors.T, aweights=weights, bias=True) * mask + 1e-6 * identity
        for weights in posteriors.T
    ]
    return (
        posteriors.mean(axis=0),
        [np.average(vectors, 0, weights) for weights in posteriors.T],
        covariances,
    )


def assert_converged_mixture(vectors, weights, means, covariances, diagonal=False):
    """Assert that the mixture fits better than a single Gaussian and barely improves with another EM iteration.

    Returns the result of ``compute_mixture_posteriors``.
    """
    posteriors, log_likelihood = compute_mixture_posteriors(
        vectors, weights, means, covariances
    )
    baseline_log_likelihood = compute_mixture_posteriors(
        vectors,
        *estimate_mixture_parameters(vectors, np.ones((len(vectors), 1)), diagonal)
    )[1]
    next_log_likelihood = compute_mixture_posteriors(
        vectors, *estimate_mixture_parameters(vectors, posteriors, diagonal)
    )[1]
    assert math.isclose(sum(weights), 1)
    assert (
        baseline_log_likelihood < log_likelihood
        and next_log_likelihood - log_likelihood < 0.05 * len(vectors)
    )
    return posteriors, log_likelihood


def mutual_reachability_matrix(distances, min_samples):
    core_distances = np.sort(distances, axis=1)[:, min(min_samples, len(distances) - 1)]
    return np.maximum(distances, np.maximum.outer(core_distances, core_distances))


def minimum_spanning_tree(weights):
    """Run Prim's algorithm and return the edges as (weight, source, target) in ascending order of weight."""
    unvisited = np.arange(len(weights)) > 0
    min_weights = weights[0].copy()
    source = np.zeros(len(weights), int)
    edges = []
    while unvisited.any():
        point = int(np.where(unvisited, min_weights, np.inf).argmin())
        edges.append((min_weights[point], int(source[point]), point))
        unvisited[point] = False
        source[weights[point] < min_weights] = point
        min_weights = np.minimum(min_weights, weights[point])
    return sorted(edges)


def hdbscan(edges, min_cluster_size):
    """Compute labels and membership strengths from a spanning tree by traversing its dendrogram top-down."""
    n_points = len(edges) + 1
    nodes = [([point], None, ()) for point in range(n_points)]
    root_indices = np.arange(n_points)
    for weight, *endpoints in edges:
        children = [nodes[root_indices[endpoint]] for endpoint in endpoints]
        nodes.append(
            (children[0][0] + children[1][0], 1 / max(weight, 1e-150), children)
        )
        root_indices[nodes[-1][0]] = len(nodes) - 1
    exit_densities = np.zeros(n_points)

    def select_clusters(node, birth_density):
        """Return this subtree's maximum total stability and the clusters achieving it, as (members, max density)."""
        members, stability, large_nodes = node[0], 0.0, [node]
        while len(large_nodes) == 1:
            remaining, density, children = large_nodes[0]
            large_nodes = [
                child for child in children if len(child[0]) >= min_cluster_size
            ]
            exit_densities[remaining] = density
            stability += (
                len(remaining)
                - (len(large_nodes[0][0]) if len(large_nodes) == 1 else 0)
            ) * (density - birth_density)
        child_results = [select_clusters(child, density) for child in large_nodes]
        if node is not nodes[-1] and stability >= sum(
            total for total, _ in child_results
        ):
            return stability, [(members, density)]
        return sum(total for total, _ in child_results), [
            cluster for _, clusters in child_results for cluster in clusters
        ]

    labels = np.full(n_points, -1)
    strengths = np.zeros(n_points)
    for label, (members, max_density) in enumerate(select_clusters(nodes[-1], 0.0)[1]):
        labels[members], strengths[members] = label, np.minimum(
            exit_densities[members] / max_density, 1
        )
    return labels, strengths


def density_labels(distances, min_cluster_size, min_samples):
    return hdbscan(
        minimum_spanning_tree(mutual_reachability_matrix(distances, min_samples)),
        min_cluster_size,
    )[0]
