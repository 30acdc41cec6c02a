"""Configuration options and preset recipes for segmentation runs."""

from __future__ import annotations

from dataclasses import dataclass, field, fields
from typing import Any

METRICS = ("euclidean", "manhattan", "chebyshev", "cosine", "correlation")
TARGETS = ("monetary_recent_ratio", "recent_90d_monetary")
OUTPUT_FORMATS = ("parquet", "csv")


def _option(
    default: object,
    help: str,
    choices: tuple = (),
    least: float | None = None,
    most: float | None = None,
    flag: str | None = None,
) -> Any:
    """Create a dataclass field with help text, validation rules and an optional override for its CLI flag name."""
    return field(
        default=default,
        metadata=dict(help=help, choices=choices, least=least, most=most, flag=flag),
    )


class _ValidatedOptions:
    def __post_init__(self) -> None:
        for option in fields(self):
            value = getattr(self, option.name)
            rules = option.metadata
            if value is option.default or not rules:
                continue
            if rules["choices"] and value not in rules["choices"]:
                raise ValueError(
                    f"{option.name} must be one of {rules['choices']}, not {value!r}"
                )
            if rules["least"] is not None and not value >= rules["least"]:
                raise ValueError(
                    f"{option.name} must be at least {rules['least']}, not {value}"
                )
            if rules["most"] is not None and not value <= rules["most"]:
                raise ValueError(
                    f"{option.name} must be at most {rules['most']}, not {value}"
                )


@dataclass(frozen=True)
class FeatureOptions(_ValidatedOptions):
    """Feature engineering options: the retailer's taxonomy, time windows and price bins.

    An unlisted mall, category or payment method is excluded from both the numerator and denominator of a share.
    """

    malls: tuple[str, ...] = _option(
        ("MK", "TKO", "ST", "CYB"), "the malls that get a share"
    )
    categories: tuple[str, ...] = _option(
        ("Electronics", "Clothing", "Groceries", "Books", "Toys"),
        "the categories that count; earlier ones win ties",
    )
    payment_methods: tuple[str, ...] = _option(
        ("Mobile Payment", "Credit Card", "Cash"), "the methods that count"
    )
    durable_categories: tuple[str, ...] = _option(
        ("Electronics", "Toys"), "the categories of durable_share"
    )
    fmcg_categories: tuple[str, ...] = _option(
        ("Groceries", "Books"), "the categories of fmcg_share"
    )
    clothing_categories: tuple[str, ...] = _option(
        ("Clothing",), "the categories of clothing_share"
    )
    cash_method: str = _option("Cash", "the method of pay_cash_share")
    credit_method: str = _option("Credit Card", "the method of pay_credit_share")
    payment_per_sale: bool = _option(
        False, "take the payment method from each sale instead of from the customer"
    )
    recent_days: int = _option(90, "the greatest age of a recent invoice", least=0)
    price_bins: int = _option(4, "the number of price bands", least=1)
    flagged_categories: int = _option(
        3, "how many favourite categories get a flag of their own", least=0
    )

    def __post_init__(self) -> None:
        super().__post_init__()
        if not (self.malls and self.categories):
            raise ValueError("list at least one mall and one category")


@dataclass(frozen=True)
class PreparationOptions(_ValidatedOptions):
    """Options for filtering customers and for capping, log-transforming, weighting and scaling features."""

    min_frequency: int = _option(1, "above 1, leave out customers with fewer visits")
    drop_bottom_monetary_quantile: float = _option(
        0.0, "leave out those below this spend quantile", least=0, most=1
    )
    log_monetary: bool = _option(False, "put total spend on a log scale")
    log_avg_ticket: bool = _option(
        False, "cap the average ticket and put it on a log scale"
    )
    cap_percentile: float = _option(
        99.5, "where spend is capped on the plain scale", least=0, most=100
    )
    log_cap_percentile: float = _option(
        98.5, "where values are capped before a log scale", least=0, most=100
    )
    target: str | None = _option(
        None, "boost the features most correlated with this one", TARGETS
    )
    target_weight: float = _option(
        0.0, "boosted features are multiplied by 1 plus this"
    )
    target_topk: int = _option(6, "how many features are boosted")
    robust_scale: bool = _option(
        False, "scale by median and interquartile range instead of mean and deviation"
    )


@dataclass(frozen=True)
class EmbeddingOptions(_ValidatedOptions):
    """Options for the embedding space in which customers are clustered."""

    method: str = _option(
        "none",
        "the space to cluster in",
        ("none", "pca", "neighbors"),
        flag="embedding",
    )
    pca_variance: float = _option(
        0.9, "pca: keep more than this share of the variance", least=0, most=1
    )
    dimensions: int = _option(10, "neighbors: the number of coordinates", least=1)
    neighbors: int = _option(
        50, "neighbors: the size of a neighbourhood, the customer included", least=2
    )
    min_dist: float = _option(
        0.1, "neighbors: how tightly neighbours are packed", least=0, most=1
    )
    metric: str = _option(
        "cosine",
        "neighbors: the distance between customers",
        METRICS,
        flag="neighbor_metric",
    )
    search: str = _option(
        "exact",
        "neighbors: find all of them or nearly all",
        ("exact", "approximate"),
        flag="neighbor_search",
    )
    seed: int = _option(42, "neighbors: the seed of the layout", flag="embedding_seed")


@dataclass(frozen=True)
class ClusterOptions(_ValidatedOptions):
    """The clustering algorithm, its hyperparameters and the range of K to search."""

    algorithm: str = _option(
        "kmeans",
        "the algorithm",
        ("kmeans", "minibatch", "mixture", "spectral", "density"),
        flag="clusterer",
    )
    kmin: int = _option(3, "the fewest segments to try", least=1)
    kmax: int = _option(8, "the most segments to try", least=1)
    seed: int = _option(42, "the seed of the starts and samples")
    silhouette: str = _option(
        "estimate",
        "score random customers against everyone, or all",
        ("estimate", "exact"),
    )
    starts: int = _option(50, "kmeans, minibatch: starts per K", least=1)
    max_iterations: int = _option(
        600, "kmeans, minibatch: the most passes per start", least=1
    )
    tolerance: float = _option(
        1e-5,
        "kmeans: a start ends when a pass saves at most this share of its error",
        least=0,
    )
    batch_size: int = _option(2048, "minibatch: customers per batch", least=1)
    mixture_covariance: str = _option(
        "full", "mixture: the shape of a component", ("full", "diag")
    )
    mixture_starts: int = _option(5, "mixture: starts per K", least=1)
    mixture_ridge: float = _option(1e-6, "mixture: added to every variance", least=0)
    mixture_criterion: str = _option(
        "bic", "mixture: what chooses K", ("bic", "silhouette")
    )
    spectral_gamma: float | None = _option(
        None, "spectral: the affinity's decay; else 1 / median distance", least=0
    )
    spectral_kmin: int | None = _option(
        None, "spectral: the fewest segments to try; else kmin", least=1
    )
    spectral_kmax: int | None = _option(
        None, "spectral: the most segments to try; else kmax", least=1
    )
    spectral_solver: str = _option(
        "exact", "spectral: use all affinities, or approximate", ("exact", "landmarks")
    )
    spectral_starts: int = _option(20, "spectral: k-means starts per K", least=1)
    min_cluster_size: int = _option(30, "density: the smallest segment", least=2)
    min_samples: int = _option(
        10, "density: the neighbour that measures a customer's isolation", least=1
    )
    density_metric: str = _option(
        "euclidean", "density: the distance between customers", METRICS
    )
    keep_noise: bool = _option(
        False,
        "density: keep outliers as cluster -1 instead of giving them to the nearest",
    )

    def __post_init__(self) -> None:
        super().__post_init__()
        if not self.ks:
            raise ValueError("kmin must not exceed kmax")

    @property
    def ks(self) -> range:
        if self.algorithm == "spectral":
            return range(
                self.spectral_kmin or self.kmin, (self.spectral_kmax or self.kmax) + 1
            )
        return range(self.kmin, self.kmax + 1)


@dataclass(frozen=True)
class RunOptions(_ValidatedOptions):
    """The full configuration of a run, including which optional reports it writes."""

    features: FeatureOptions = FeatureOptions()
    preparation: PreparationOptions = PreparationOptions()
    embedding: EmbeddingOptions = EmbeddingOptions()
    clustering: ClusterOptions = ClusterOptions()
    stability_seeds: int = _option(
        0, "repeat the search under this many other seeds and compare", least=0
    )
    neighbor_view: bool = _option(
        False, "also write a plane that keeps neighbours together"
    )
    explore_density: bool = _option(
        False, "also write a finer density clustering on the principal plane"
    )
    output_format: str = _option(
        "parquet", "the format of the result tables", OUTPUT_FORMATS
    )


RECIPES = {
    "neighbor_minibatch": RunOptions(
        preparation=PreparationOptions(
            min_frequency=2,
            drop_bottom_monetary_quantile=0.1,
            log_monetary=True,
            log_avg_ticket=True,
        ),
        embedding=EmbeddingOptions("neighbors"),
        clustering=ClusterOptions("minibatch"),
    ),
    "neighbor_spectral": RunOptions(
        preparation=PreparationOptions(
            min_frequency=2, drop_bottom_monetary_quantile=0.1, log_monetary=True
        ),
        embedding=EmbeddingOptions("neighbors"),
        clustering=ClusterOptions("spectral"),
    ),
    "pca_mixture": RunOptions(
        preparation=PreparationOptions(log_monetary=True),
        embedding=EmbeddingOptions("pca"),
        clustering=ClusterOptions("mixture"),
    ),
    "neighbor_density": RunOptions(
        preparation=PreparationOptions(log_monetary=True),
        embedding=EmbeddingOptions("neighbors"),
        clustering=ClusterOptions("density", min_cluster_size=40, keep_noise=True),
    ),
    "target_weighted": RunOptions(
        preparation=PreparationOptions(
            log_monetary=True, target="monetary_recent_ratio", target_weight=0.3
        ),
        embedding=EmbeddingOptions("neighbors"),
    ),
}
