"""Context for a single job run: inputs, output directory and shared preprocessing steps."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dinelens.functions.dates import extract_month
from dinelens.operators.codes import IdEncoding
from dinelens.operators.corpus import Corpus
from dinelens.operators.correlation import join_bed_usage
from dinelens.operators.evaluation import Split, hold_out_latest
from dinelens.operators.hospitals import usable_reports, zip_bed_usage
from dinelens.operators.lexicon import Lexicon
from dinelens.operators.ratings import Axis, latest_ratings, rating_matrix
from dinelens.operators.recommender import Recommender
from dinelens.operators.usage import with_scores
from dinelens.outputs import BUCKET_KEYS, open_table
from dinelens.settings import Settings
from dinelens.sources.deliveries import PARSERS, select_accepted, select_rejected
from dinelens.sources.inputs import create_ids_df, read_input
from dinelens.sources.storage import new_temp_path, materialize
from dinelens.sources.tables import Table


class Run:
    """Reads from ``data_dir`` and writes to the output directory, as configured by ``settings``."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.settings = settings

    def path(self, name: str) -> str | None:
        """Resolve the path of the named input."""
        return self.settings.inputs.get(name, f"{self.data_dir}/{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read the named input with its declared schema."""
        ledger = (
            self.table(f"delivered_files/{name}") if self.settings.output_dir else None
        )
        return read_input(self.spark, name, self.path(name), ledger)

    def delivered(self, name: str, quarantine: bool = True) -> DataFrame:
        """Return a delivery's accepted records, optionally quarantining the rest in ``rejected_<name>``."""
        parsed_df = PARSERS[name](self.read(name))
        if quarantine:
            self.save(f"rejected_{name}", select_rejected(parsed_df))
        return select_accepted(parsed_df)

    @cached_property
    def output_dir(self) -> str:
        """The directory for this run's output tables."""
        return self.settings.output_dir or new_temp_path(self.spark, "output")

    def table(self, name: str) -> Table:
        """Open a table in the output directory."""
        return open_table(self.spark, self.output_dir, name)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table in the output directory and return the written rows."""
        return self.table(name).replace(df)

    @cached_property
    def target_users(self) -> DataFrame:
        """The users to generate recommendations for."""
        ids = self.settings.target_users
        return (
            self.read("target_users")
            if ids is None
            else create_ids_df(self.spark, "user_id", ids)
        )

    @cached_property
    def target_zips(self) -> DataFrame:
        """The zip codes to report on."""
        ids = self.settings.target_zips
        return (
            self.read("target_zips")
            if ids is None
            else create_ids_df(self.spark, "zip_code", ids)
        )

    def supported(self, latest_df: DataFrame) -> DataFrame:
        """Filter the latest ratings by minimum business and user support."""
        return rating_matrix(
            latest_df, self.settings.min_raters, self.settings.min_businesses
        )

    def matrix_of(self, reviews_df: DataFrame) -> DataFrame:
        """Build the rating matrix from the given reviews."""
        return self.supported(latest_ratings(reviews_df).drop("review_date"))

    @cached_property
    def matrix(self) -> DataFrame:
        """The rating matrix, read from ``matrix_table`` if set, otherwise materialized from archived reviews."""
        if self.settings.matrix_table:
            return Table(
                self.spark,
                self.settings.matrix_table,
                keys=BUCKET_KEYS["rating_matrix"],
            ).read()
        return materialize(self.matrix_of(self.read("reviews")))

    @cached_property
    def recommender(self) -> Recommender:
        """The user-based and item-based recommender for the rating matrix."""
        return Recommender(self.matrix, self.settings)

    @cached_property
    def codes(self) -> IdEncoding:
        """The ID encoding for the rating matrix."""
        return IdEncoding(self.matrix)

    @cached_property
    def coded_recommender(self) -> Recommender:
        """The recommender over encoded IDs, for jobs that process all users or all businesses."""
        return Recommender(self.codes.encode(self.matrix), self.settings)

    def stored_graph(self, axis: Axis, ids_df: DataFrame) -> DataFrame:
        """Load the edges ``(id, other_id, similarity, rank)`` needed for predictions from a stored graph.

        Returns outgoing edges for users in ``ids_df``, or incoming edges for businesses in ``ids_df``.
        If the table is bucketed, only the matching buckets are scanned.
        """
        bucket_keys = BUCKET_KEYS[f"live_{axis.name}_neighbors"]
        table = Table(self.spark, self.settings.neighbor_table, keys=bucket_keys)
        if axis.id not in table.columns():
            raise ValueError(
                f"{self.settings.neighbor_table} does not list the neighbors of each {axis.name}"
            )
        edges_df = table.lookup(ids_df.toDF(*bucket_keys))
        return edges_df.selectExpr(
            f"{axis.id} as id", "neighbor_id as other_id", "similarity", "rank"
        )

    @cached_property
    def split(self) -> Split:
        """The train/test split of the rating matrix, with each user's latest rating held out."""
        return hold_out_latest(self.supported(latest_ratings(self.read("reviews"))))

    @cached_property
    def usable_reports(self) -> DataFrame:
        """The archived hospital reports eligible for the bed usage calculation."""
        return usable_reports(self.read("hospital_reports"), self.settings.min_beds)

    @cached_property
    def bed_usage(self) -> DataFrame:
        """Bed usage per zip code, from the archived reports."""
        return zip_bed_usage(self.read("hospital_reports"), self.settings.min_beds)

    @cached_property
    def lexicon(self) -> Lexicon:
        """The terms to match in review text."""
        return Lexicon(self.read("lexicon"), self.settings.mixed_case)

    def corpus_of(self, reviews_df: DataFrame) -> Corpus:
        """Build a corpus from the given reviews."""
        return Corpus(reviews_df, self.read("businesses"), self.settings.min_chars)

    @cached_property
    def corpus(self) -> Corpus:
        """The corpus of archived reviews."""
        return self.corpus_of(self.read("reviews"))

    @cached_property
    def term_counts(self) -> DataFrame:
        """Term counts per zip code for the archived reviews, including total rows."""
        return self.corpus.term_counts(self.lexicon)

    @cached_property
    def monthly_scores(self) -> DataFrame:
        """Term scores per zip code and ``review_month`` for the archived reviews, including total rows."""
        group_cols = ["zip_code", "review_month"]
        reviews_df = self.read("reviews").withColumn(
            "review_month", extract_month("review_date")
        )
        dated_corpus = self.corpus_of(reviews_df.where("review_month is not null"))
        return with_scores(
            dated_corpus.term_counts(self.lexicon, group_cols), group_cols
        )

    @cached_property
    def samples(self) -> DataFrame:
        """Term scores for the archived reviews joined with bed usage, including total rows."""
        return join_bed_usage(with_scores(self.term_counts), self.bed_usage)
