"""Dense, single-process reference implementations of the models, short enough to verify by eye."""

from collections import Counter, defaultdict

import numpy as np


class DenseMatrix:
    """A binary user-article matrix and its exact singular value decomposition."""

    def __init__(self, pairs):
        self.users = {
            user: i for i, user in enumerate(sorted({user for user, _ in pairs}))
        }
        self.articles = {
            article: i
            for i, article in enumerate(sorted({article for _, article in pairs}))
        }
        self.x = np.zeros((len(self.users), len(self.articles)))
        for user, article in pairs:
            self.x[self.users[user], self.articles[article]] = 1
        eigenvalues, eigenvectors = np.linalg.eigh(self.x.T @ self.x)
        nonzero_indices = np.flatnonzero(eigenvalues > 1e-8)[::-1]
        self.sigma = np.sqrt(eigenvalues[nonzero_indices])
        self.v = eigenvectors[:, nonzero_indices]
        self.components = min(50, len(self.articles) - 1)
        self.large_enough = len(self.users) >= 2 and len(self.articles) >= 3

    def cum_evr(self) -> np.ndarray:
        """Return the cumulative explained variance ratio of the leading components."""
        if len(self.articles) < 3:
            return np.array([])
        ratios = (self.x @ self.v[:, :50]).var(axis=0) / (
            self.x.var(axis=0).sum() or np.inf
        )
        return np.pad(ratios, (0, 50))[: self.components].cumsum()

    def chosen_k(self) -> int:
        """Return the smallest number of components that explains 90% of the variance."""
        cumulative_evr = self.cum_evr()
        return max(2, min(int((cumulative_evr < 0.9).sum()) + 1, len(cumulative_evr)))

    def scores(self, user_vector: np.ndarray, k: int) -> np.ndarray:
        """Return rank-k scores for a binary user vector, masking viewed articles with -inf."""
        return np.where(
            user_vector > 0, -np.inf, self.v[:, :k] @ (user_vector @ self.v[:, :k])
        )

    def top_ten(self, user: int, k: int) -> list[str]:
        """Return the top ten recommendations, falling back to popularity for unknown users."""
        is_known = user in self.users
        scores = (
            self.scores(self.x[self.users[user]], k) if is_known else self.x.sum(axis=0)
        )
        article_ids = list(self.articles)
        return [
            article_ids[i]
            for i in argsort_descending(scores)[:10]
            if scores[i] > -np.inf
        ]


def argsort_descending(scores: np.ndarray) -> np.ndarray:
    """Return indices by descending score rounded to nine decimals, lowest index first on ties."""
    return np.argsort(-scores.round(9), kind="stable")


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, setting near-zero rows to zero."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms < 1e-9, np.inf, norms)


def group_by_key(pairs) -> dict:
    """Group `(key, value)` pairs into a set of values per key."""
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return dict(groups)


def pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distances between the rows of `a` and `b`."""
    squared = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.where(squared < 1e-13, 0, squared))


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the centroid of each cluster, ordered by label."""
    membership = labels == np.unique(labels)[:, None]
    return membership @ points / membership.sum(axis=1, keepdims=True)


def inertia(gram: np.ndarray, labels: np.ndarray) -> float:
    """Compute the within-cluster sum of squares from a Gram matrix."""
    membership = labels == np.unique(labels)[:, None]
    return (
        gram.trace()
        - (
            ((membership @ gram) * membership).sum(axis=1) / membership.sum(axis=1)
        ).sum()
    )


def kmeans(gram: np.ndarray, k: int, n_init: int = 10) -> np.ndarray:
    """Run k-means++ `n_init` times on a Gram matrix and return the lowest-inertia labels."""
    rng = np.random.default_rng(0)
    squared_norms = gram.diagonal()
    fits = []
    for _ in range(n_init):
        distances = np.full((len(gram), 1), 4.0)
        for _ in range(k):
            sampling_weights = distances.min(axis=1).clip(1e-30)
            center = rng.choice(len(gram), p=sampling_weights / sampling_weights.sum())
            distances = np.column_stack(
                [distances, squared_norms + squared_norms[center] - 2 * gram[center]]
            )
        labels = None
        for _ in range(100):
            previous_labels, labels = labels, distances.round(12).argmin(axis=1)
            if np.array_equal(previous_labels, labels):
                break
            membership = labels[:, None] == np.unique(labels)
            centroid_weights = membership / membership.sum(axis=0)
            dot_products = gram @ centroid_weights
            distances = (centroid_weights * dot_products).sum(axis=0) - 2 * dot_products
        fits.append(labels)
    return min(fits, key=lambda labels: inertia(gram, labels))


def silhouettes(distances: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette coefficient from a pairwise distance matrix."""
    membership = labels[:, None] == np.unique(labels)
    distance_sums = distances @ membership
    sizes = membership.sum(axis=0)
    scores = []
    for cluster_mask, row in zip(membership, distance_sums):
        a = row[cluster_mask][0] / max(sizes[cluster_mask][0] - 1, 1)
        b = (row / sizes)[~cluster_mask].min()
        scores.append(
            (b - a) / max(a, b) if sizes[cluster_mask][0] > 1 and a + b > 0 else 0.0
        )
    return np.array(scores)


def components(pairs) -> list[tuple]:
    """Find connected components, returning `(user, min user, user count, article count)` rows."""
    articles_by_user = group_by_key(pairs)
    users_by_article = group_by_key((article, user) for user, article in pairs)
    rows, visited = [], set()
    for root in sorted(articles_by_user):
        users, articles, stack = set(), set(), [] if root in visited else [root]
        while stack:
            user = stack.pop()
            users.add(user)
            for article in articles_by_user[user] - articles:
                articles.add(article)
                stack.extend(users_by_article[article] - users)
        visited |= users
        rows += [(user, root, len(users), len(articles)) for user in users]
    return sorted(rows)


def two_core(pairs) -> list[tuple]:
    """Prune the graph to its 2-core, returning `(user, article, user degree, article degree)`."""
    while True:
        user_degrees, article_degrees = Counter(u for u, _ in pairs), Counter(
            a for _, a in pairs
        )
        remaining = [
            (u, a) for u, a in pairs if user_degrees[u] > 1 and article_degrees[a] > 1
        ]
        if len(remaining) == len(pairs):
            return sorted(
                (u, a, user_degrees[u], article_degrees[a]) for u, a in remaining
            )
        pairs = remaining


def implicit_loss(
    views: np.ndarray, user_factors: np.ndarray, article_factors: np.ndarray
) -> float:
    """Compute the confidence-weighted squared error plus an L2 penalty per observed pair."""
    observed = views > 0
    l2_penalty = (observed.T @ user_factors**2).sum() + (
        observed @ article_factors**2
    ).sum()
    return (
        (1 + 10 * views) * (observed - user_factors @ article_factors.T) ** 2
    ).sum() + 0.1 * l2_penalty


def implicit_factors(
    views: np.ndarray, n_iter: int = 60
) -> tuple[np.ndarray, np.ndarray]:
    """Fit rank-50 user and article factors by alternating least squares on `implicit_loss`."""

    def solve_factors(counts: np.ndarray, fixed_factors: np.ndarray) -> np.ndarray:
        gram = fixed_factors.T @ fixed_factors
        factors = []
        for row in counts:
            observed = fixed_factors[row > 0]
            lhs = (
                gram
                + observed.T * 10 * row[row > 0] @ observed
                + 0.1 * len(observed) * np.eye(50)
            )
            factors.append(np.linalg.solve(lhs, (1 + 10 * row[row > 0]) @ observed))
        return np.array(factors)

    article_factors = np.random.default_rng(0).normal(0, 0.1, (views.shape[1], 50))
    for _ in range(n_iter):
        user_factors = solve_factors(views, article_factors)
        article_factors = solve_factors(views.T, user_factors)
    return user_factors, article_factors
