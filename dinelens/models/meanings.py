"""Word vectors built from co-occurrence counts.

A word's vector holds its positive pointwise mutual information (PPMI) with each frequent adjacent
word, treating left and right contexts separately (Levy, Goldberg and Dagan, 2015). The method is
count-based, so it uses the full corpus, scales to any number of tasks and is deterministic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dinelens.functions.block_sums import word_cosines
from dinelens.functions.numbers import round_coefficient
from dinelens.functions.text import words
from dinelens.operators.lexicon import Lexicon
from dinelens.operators.locality import join_in_blocks, compute_locality_keys
from dinelens.operators.ranking import top_k_per_group
from dinelens.operators.skew import join_and_group, join_lookup, repartition_small_input
from dinelens.sources.storage import materialize

# Smoothing the context distribution keeps rare contexts from dominating the vectors.
_SMOOTHING = 0.75


def word_vectors(reviews: DataFrame, min_count: int = 10) -> DataFrame:
    """Return L2-normalized PPMI vectors as ``(word, occurrences, context, weight)``.

    Words and contexts with fewer than ``min_count`` occurrences are dropped.
    """
    padded = repartition_small_input(reviews).select(
        F.concat(F.lit(["^"]), words("text"), F.lit(["$"])).alias("words")
    )
    bigram_expr = (
        "arrays_zip(slice(words, 1, size(words) - 1), slice(words, 2, size(words)))"
    )
    bigrams = padded.selectExpr(f"inline({bigram_expr}) as (first, second)")
    cooccurrences = (
        materialize(bigrams.groupBy("first", "second").count())
        .selectExpr(
            "stack(2, first, '>' || second, second, '<' || first) as (word, context)",
            "count",
        )
        .where("word not in ('^', '$')")
    )
    vocabulary = cooccurrences.groupBy("word").agg(
        F.expr("sum(count) div 2 as occurrences")
    )
    context_counts = materialize(
        cooccurrences.groupBy("context").agg(
            F.expr("sum(count) as uses"),
            F.expr(f"pow(sum(count), {_SMOOTHING}) as pull"),
        )
    )
    smoothed_total = context_counts.selectExpr("sum(pull)").scalar()
    context_probs = context_counts.where(f"uses >= {min_count}").select(
        "context", (F.col("pull") / smoothed_total).alias("share")
    )
    in_vocabulary = join_lookup(
        cooccurrences,
        materialize(vocabulary.where(f"occurrences >= {min_count}")),
        ["word"],
    )
    pmi = join_lookup(in_vocabulary, context_probs, ["context"]).selectExpr(
        "word",
        "occurrences",
        "context",
        "ln(count / occurrences / 2 / share) as weight",
    )
    return _l2_normalize(pmi.where("weight > 0"), "word")


def suggest_words(vectors: DataFrame, lexicon: Lexicon, k: int = 5) -> DataFrame:
    """For each term, find the ``k`` most similar words that the lexicon does not already cover.

    A term's vector is the frequency-weighted sum of the vectors of the words it matches. A phrase is
    represented by its last word. Returns ``(term, rank, word, similarity, occurrences)``.
    """
    vocabulary = vectors.selectExpr("word", "occurrences", "word as text").distinct()
    vocabulary = materialize(lexicon.find(vocabulary))
    phrases = lexicon.terms.select("term", words("stem").alias("parts")).where(
        "size(parts) > 1"
    )
    term_words = vocabulary.selectExpr("explode(matches) as term", "word").union(
        phrases.selectExpr("term", "element_at(parts, -1)")
    )
    term_vectors = (
        term_words.join(vectors, "word")
        .groupBy("term", "context")
        .agg(F.expr("sum(weight * occurrences) as weight"))
    )
    unmatched_words = vocabulary.join(term_words, "word", "anti").select(
        "word", "occurrences"
    )
    similarities = _cosines(
        materialize(
            vectors.join(unmatched_words, "word", "semi").selectExpr(
                "word", "context", "weight as y"
            )
        ),
        materialize(
            _l2_normalize(term_vectors, "term").selectExpr(
                "term", "context", "weight as x"
            )
        ),
    ).select("term", "word", round_coefficient("cosine").alias("similarity"))
    top_matches = top_k_per_group(
        similarities.where("similarity > 0"),
        ["term"],
        [F.desc("similarity"), "word"],
        k,
    )
    return top_matches.join(unmatched_words, "word").select(
        "term", "rank", "word", "similarity", "occurrences"
    )


def _cosines(candidates: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute the ``cosine`` of each word and term that share a context, in the task holding the word's full vector."""

    def join_and_aggregate(df: DataFrame) -> DataFrame:
        dot_products = join_and_group(df, terms, ["context"], group_keys).agg(
            F.expr("sum(x * y) as cosine")
        )
        return dot_products.select(*group_keys, "cosine")

    group_keys = ("word", "term")
    locality_keys = compute_locality_keys(candidates, "word", "context")
    schema = StructType.fromDDL("cosine double")
    return join_in_blocks(
        candidates,
        terms,
        ["context"],
        group_keys,
        locality_keys,
        word_cosines,
        join_and_aggregate,
        schema,
    )


def _l2_normalize(weights: DataFrame, key: str) -> DataFrame:
    weights = materialize(weights)
    norms = weights.groupBy(key).agg(F.expr("sqrt(sum(weight * weight)) as length"))
    return (
        join_lookup(weights, norms, [key])
        .withColumn("weight", F.expr("weight / length"))
        .drop("length")
    )
