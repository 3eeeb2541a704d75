"""Document frequencies of lexicon terms and words.

A *document* is a review of at least the minimum length, paired with one zip code listing of its
business. Duplicate reviews and duplicate listings are each counted.

Count tables have one row per group and ``term``, with the document count in ``hits``. Each group also
has a *total row*, with a null term and the group's total document count. This lets a single
pass over the text produce both the numerators and the denominators.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinelens.functions.text import words
from dinelens.operators.lexicon import Lexicon
from dinelens.operators.skew import join_lookup, repartition_small_input
from dinelens.sources.storage import has_known_size, input_bytes, materialize

# Target bytes of stored reviews per word count task.
BYTES_PER_WORD_COUNT = 16 << 20

_SKETCH_BITS = 14


def filter_long_reviews(reviews: DataFrame, min_chars: int) -> DataFrame:
    """Keep reviews with at least ``min_chars`` code points of text."""
    return reviews.where(f"length(text) >= {int(min_chars)}")


def listings(businesses: DataFrame) -> DataFrame:
    """Count the listings per ``business_id`` and ``zip_code`` as ``copies``."""
    return (
        businesses.where("postal_code is not null")
        .groupBy("business_id", F.expr("postal_code as zip_code"))
        .agg(F.expr("count(*) as copies"))
    )


def count_listings(zip_listings: DataFrame) -> DataFrame:
    """Sum each business's ``copies`` across all of its zip codes."""
    return zip_listings.groupBy("business_id").agg(F.expr("sum(copies) as copies"))


def attach_zip(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Join each review to every zip code of its business, with the listing count in ``copies``."""
    return join_lookup(reviews, listings(businesses), ["business_id"])


def explode_mentions_with_total(matches: Column | str = "matches") -> Column:
    """Explode a document's matches into one row per distinct ``term``, plus a null-term row for the total."""
    return F.explode(F.array_append(F.array_distinct(matches), F.lit(None))).alias(
        "term"
    )


class Corpus:
    """Document-level term statistics for a DataFrame of reviews.

    Text is reduced to its matches map-side, and counts are pre-aggregated per business before the join
    with listings. Counting terms therefore shuffles no text, and a popular business contributes only a few rows.
    """

    def __init__(
        self, reviews: DataFrame, businesses: DataFrame, min_chars: int
    ) -> None:
        self.reviews = filter_long_reviews(reviews, min_chars)
        self.listings = listings(businesses)

    def term_counts(
        self,
        lexicon: Lexicon,
        by: Sequence[str] = ("zip_code",),
        sums: Sequence[str] = (),
    ) -> DataFrame:
        """Count documents per group and term, including total rows.

        ``by`` names ``zip_code`` or review columns to group by. ``sums`` names numeric review
        columns to sum over the counted documents.
        """
        matched = lexicon.find(self.reviews)
        return self.tally(
            matched.select("*", explode_mentions_with_total()), [*by, "term"], sums
        )

    def word_counts(self) -> DataFrame:
        """Count documents per zip code, treating every word as a term and including total rows.

        Per-business counts of all words would be larger than the text itself. The text is instead range-partitioned
        by zip code into partitions of bounded size before aggregating. A large zip code spans several partitions.
        """
        texts = self.reviews.select("business_id", "text")
        if not has_known_size(texts):
            texts = materialize(texts)
        num_partitions = max(
            texts.sparkSession.sparkContext.defaultParallelism,
            input_bytes(texts) // BYTES_PER_WORD_COUNT,
        )
        return (
            join_lookup(texts, materialize(self.listings), ["business_id"])
            .repartitionByRange(num_partitions, "zip_code", F.xxhash64("text"))
            .select("zip_code", "copies", explode_mentions_with_total(words("text")))
            .groupBy("zip_code", "term")
            .agg(F.expr("sum(copies) as hits"))
        )

    def document_counts(self) -> DataFrame:
        """Count the ``documents`` per zip code."""
        return self.tally(self.reviews, ["zip_code"]).withColumnRenamed(
            "hits", "documents"
        )

    def matched_words(self, lexicon: Lexicon) -> DataFrame:
        """Count documents as ``hits`` per prefix term and matched ``word``."""
        matched = lexicon.find(self.reviews, with_words=True)
        word_matches = matched.selectExpr(
            "business_id", "inline(array_distinct(matches))"
        )
        return self.tally(word_matches.where("endswith(term, '*')"), ["term", "word"])

    def match_index(self, lexicon: Lexicon) -> DataFrame:
        """Return one row per distinct review, zip code and mentioned term."""
        review_terms = lexicon.find(self.reviews).selectExpr(
            "review_id", "business_id", "array_distinct(matches) as terms"
        )
        return join_lookup(
            materialize(review_terms.distinct()), self.listings, ["business_id"]
        ).selectExpr("review_id", "zip_code", "explode(terms) as term")

    def term_authors(self, lexicon: Lexicon) -> DataFrame:
        """Return exact ``hits`` and a HyperLogLog estimate of distinct authors per zip code and term."""
        author_hash = "nvl2(user_id, xxhash64(user_id), null)"
        return (
            lexicon.find(self.reviews)
            .selectExpr(
                "business_id", "user_id", "explode(array_distinct(matches)) as term"
            )
            .groupBy("business_id", "term")
            .agg(
                F.expr("count(*) as hits"),
                F.expr(f"hll_sketch_agg({author_hash}, {_SKETCH_BITS}) as sketch"),
            )
            .join(self.listings, "business_id")
            .groupBy("zip_code", "term")
            .agg(
                F.expr("sum(hits * copies) as hits"),
                F.expr("hll_sketch_estimate(hll_union_agg(sketch)) as authors"),
            )
        )

    def cooccurrence(self, lexicon: Lexicon) -> DataFrame:
        """Count the documents in which each term pair co-occurs as ``together``, and compute its ``lift``.

        The pairs per document are bounded by the lexicon size and are aggregated map-side.
        A null is appended to every term array, so the same pass also counts single terms and documents.
        """
        review_terms = lexicon.find(self.reviews).selectExpr(
            "business_id",
            "sort_array(array_append(array_distinct(matches), null)) as terms",
        )
        term_set_counts = materialize(
            review_terms.groupBy("business_id", "terms").count()
        )
        pair_counts = materialize(
            join_lookup(term_set_counts, count_listings(self.listings), ["business_id"])
            .selectExpr(
                "count * copies as copies", "terms", "posexplode(terms) as (i, term_b)"
            )
            .selectExpr(
                "copies", "explode(slice(terms, 1, greatest(i, 1))) as term_a", "term_b"
            )
            .groupBy("term_a", "term_b")
            .agg(F.expr("sum(copies) as together"))
        )
        marginal_counts = pair_counts.where("term_a is null").drop("term_a")
        total_documents = (
            marginal_counts.where("term_b is null").select("together").scalar()
        )
        return (
            pair_counts.join(marginal_counts.toDF("term_a", "a"), "term_a")
            .join(marginal_counts.toDF("term_b", "b"), "term_b")
            .withColumn("documents", total_documents)
            .selectExpr(
                "term_a", "term_b", "together", "together / a * documents / b as lift"
            )
        )

    def tally(
        self, df: DataFrame, keys: Sequence[str], sums: Sequence[str] = ()
    ) -> DataFrame:
        """Count review rows as ``hits`` and sum the ``sums`` columns by ``keys``, weighted by listing count."""
        per_business = df.groupBy(
            "business_id", *(key for key in keys if key != "zip_code")
        ).agg(
            F.expr("count(*) as hits"),
            *(F.expr(f"sum({name}) as {name}") for name in sums),
        )
        return (
            per_business.join(self.listings, "business_id")
            .groupBy(*keys)
            .agg(
                *(F.expr(f"sum({name} * copies) as {name}") for name in ("hits", *sums))
            )
        )


def count_term_occurrences(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count term ``occurrences`` and ``distinct_terms`` per distinct review, regardless of its length."""
    matched = lexicon.find(reviews.select("review_id", "text"))
    return matched.selectExpr(
        "review_id",
        "bigint(size(matches)) as occurrences",
        "bigint(size(array_distinct(matches))) as distinct_terms",
    ).distinct()


def find_frequent_words(
    reviews: DataFrame, lexicon: Lexicon, one_in: int = 10_000
) -> DataFrame:
    """Return words with a relative frequency of at least ``1 / one_in``, flagging those the lexicon matches.

    Words are aggregated map-side before the shuffle, so exact counts cost no more than a sketch would.
    """
    occurrences = repartition_small_input(reviews).select(
        F.explode(words("text")).alias("word")
    )
    counts = materialize(
        occurrences.groupBy("word").agg(F.expr("count(*) as occurrences"))
    )
    frequent_words = counts.where(
        F.col("occurrences") >= counts.agg(F.sum("occurrences") / one_in).scalar()
    )
    return lexicon.find(frequent_words.selectExpr("*", "word as text")).selectExpr(
        "word", "occurrences", "size(matches) > 0 as in_lexicon"
    )
