"""Convert mention counts to scores: the fraction of a group's documents that mention a term."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinelens.operators.lexicon import Lexicon
from dinelens.operators.ranking import top_k_per_group
from dinelens.operators.skew import join_lookup
from dinelens.sources.storage import materialize


def with_scores(
    counts: DataFrame, group_cols: Sequence[str] = ("zip_code",)
) -> DataFrame:
    """Add the group's ``documents`` count and the ``score`` to each row. Total rows are kept."""
    # Window partitions stay bounded: a group has at most one row per term, regardless of document count.
    total = F.max(F.expr("if(term is null, hits, null)")).over(
        Window.partitionBy(*group_cols)
    )
    return counts.withColumn("documents", total).selectExpr(
        "*", "hits / documents as score"
    )


def compute_term_usage(
    counts: DataFrame, group_cols: Sequence[str] = ("zip_code",)
) -> DataFrame:
    """Return the scores of the terms mentioned in each group."""
    return with_scores(counts, group_cols).where("term is not null")


def fill_zeros(
    scored: DataFrame, lexicon: Lexicon, *passthrough_cols: str
) -> DataFrame:
    """Return a ``score`` for every zip code and term, filling in 0 for unmentioned terms.

    ``scored`` must include total rows, which supply the ``passthrough_cols``.
    """
    grid = lexicon.for_each_term(
        scored.where("term is null").select("zip_code", *passthrough_cols)
    )
    sparse_scores = scored.select("zip_code", "term", "score")
    return grid.join(sparse_scores, ["zip_code", "term"], "left").fillna({"score": 0.0})


def top_terms(usage: DataFrame, lexicon: Lexicon, k: int) -> DataFrame:
    """Return the top ``k`` terms by score per zip code. Ties favor prefixes, then follow lexicon order."""
    order = [F.desc("score"), F.desc("is_prefix"), "first_line_id"]
    ranked = top_k_per_group(
        join_lookup(usage, lexicon.terms, ["term"]), ["zip_code"], order, k
    )
    return ranked.select("zip_code", "rank", "term", "score")


def compute_term_coverage(counts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count the documents and zip codes that mention each lexicon term."""
    coverage = counts.groupBy("term").agg(
        F.expr("sum(hits) as hits"), F.expr("count(*) as zips")
    )
    return lexicon.terms.join(coverage, "term", "left").fillna({"hits": 0, "zips": 0})


def find_distinctive_terms(counts: DataFrame, k: int) -> DataFrame:
    """Return each zip code's top ``k`` terms by two-proportion z-score against all other zip codes."""
    scored = materialize(with_scores(counts))
    totals = scored.groupBy("term").agg(F.expr("sum(hits) as all_hits"))
    z_scores = (
        join_lookup(scored, totals, ["term"])
        .withColumn(
            "all_documents", totals.where("term is null").select("all_hits").scalar()
        )
        .selectExpr(
            "zip_code",
            "term",
            "score",
            "try_divide(all_hits - hits, all_documents - documents) as score_elsewhere",
            "all_hits / all_documents as pooled",
            "1 / documents + try_divide(1, all_documents - documents) as spread",
        )
        .selectExpr(
            "*",
            "try_divide(score - score_elsewhere, sqrt(pooled * (1 - pooled) * spread)) as z",
        )
    )
    order = [F.expr("rint(z * 1e9)").desc(), "term"]
    return top_k_per_group(z_scores.where("z > 0"), ["zip_code"], order, k).select(
        "zip_code", "rank", "term", "score", "score_elsewhere", "z"
    )
