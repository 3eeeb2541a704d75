"""Job configuration: inputs, targets, thresholds and output."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    """The parameters of a job.

    Attributes:
        inputs: Paths by table name, overriding ``<data_dir>/<name>.parquet``. A path that does
            not end in ``.parquet`` is read as raw text. ``None`` means an empty table.
        output_dir: Directory for output tables. By default each run gets a new directory
            under ``spark.checkpoint.dir``.
        matrix_table: A precomputed ``rating_matrix`` table to reuse instead of rebuilding it.
            Backtests and jobs that ingest deliveries build their own.
        neighbor_table: A precomputed ``user_neighbors`` or ``business_neighbors`` table, or its
            ``live_`` counterpart, used by ``predict_user_based`` or ``predict_item_based``
            to skip the neighbor search.
        target_users: Users to generate recommendations for, overriding the ``target_users`` table.
        target_zips: Zip codes to report on, overriding the ``target_zips`` table.
        min_raters: Minimum raters for a business to be included in the rating matrix.
        min_businesses: Minimum eligible businesses a user must rate to be included in the rating matrix.
        neighbors: Number of nearest neighbors kept per user or business.
        min_user_overlap: Minimum co-rated businesses required to compare two users.
        min_business_overlap: Minimum common raters required to compare two businesses.
        min_support: Minimum neighbors that must contribute to a prediction.
        list_length: Number of businesses listed per user.
        min_beds: Minimum beds in a hospital report for its usage ratio to be considered reliable.
        horizon_days: Bed usage forecast horizon, in days.
        min_chars: Minimum length, in code points, for a review to count as a document.
        mixed_case: Match whole-word terms case-sensitively. Prefix terms always ignore case.
        top_terms: Number of terms listed per zip code.
        top_correlated: Number of terms listed per direction of correlation.
        resamples: Number of resamples for permutation tests and bootstrapping.
        seed: Seed for all random operations.
        replay_batches: Minimum number of micro-batches in which a stream reads the available files.
        batch_bytes: Maximum input bytes per micro-batch, unless a single file is larger.
    """

    inputs: Mapping[str, str | None] = field(default_factory=dict)
    output_dir: str | None = None
    matrix_table: str | None = None
    neighbor_table: str | None = None
    target_users: Sequence[str] | None = None
    target_zips: Sequence[str] | None = None

    min_raters: int = 30
    min_businesses: int = 5
    neighbors: int = 50
    min_user_overlap: int = 2
    min_business_overlap: int = 1
    min_support: int = 3
    list_length: int = 10

    min_beds: float = 30.0
    horizon_days: int = 28
    min_chars: int = 256
    mixed_case: bool = False
    top_terms: int = 5
    top_correlated: int = 20

    resamples: int = 2000
    seed: int = 17
    replay_batches: int = 3
    batch_bytes: int = 64 << 30

    def __post_init__(self) -> None:
        for name in _POSITIVE_SETTINGS:
            if getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must be at least 1, not {getattr(self, name)}"
                )


_POSITIVE_SETTINGS = (
    "neighbors",
    "min_user_overlap",
    "min_business_overlap",
    "min_support",
    "list_length",
    "horizon_days",
    "top_terms",
    "top_correlated",
    "resamples",
    "replay_batches",
    "batch_bytes",
)

DEFAULTS = Settings()
