"""Jobs that compute user-user and business-business similarities and nearest neighbors."""

from pyspark.sql import DataFrame, SparkSession

from dinelens.operators import graphs, similarity
from dinelens.operators.live_graph import IncrementalKnnGraph
from dinelens.operators.neighbors import NeighborSearch, filter_positive_pairs
from dinelens.operators.ratings import BUSINESSES, USERS, Axis, latest_ratings
from dinelens.plans.run import Run
from dinelens.settings import DEFAULTS, Settings
from dinelens.sources.storage import materialize, scratch

COMMUNITY_NEIGHBORS = 3
CLEARLY_SIMILAR = 0.1
# The standard error of an estimated similarity is at most the square root of this value, about 0.014.
SIMILARITY_GRAIN = 2e-4


def user_similarity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each target user's overlap and similarity with all comparable users, with neighbor ranks."""
    run = Run(spark, data_dir, settings)
    similarities = run.recommender.comparable_users(run.target_users)
    return similarities.withColumnsRenamed({"id": "user_id", "rank": "neighbor_rank"})


def item_neighbors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each business's nearest neighbors among the businesses rated by target users."""
    run = Run(spark, data_dir, settings)
    return _select_graph_edges(
        run.recommender.business_neighbors(run.target_users), BUSINESSES
    )


def all_user_neighbors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the nearest neighbors of every user."""
    run = Run(spark, data_dir, settings)
    graph = _select_graph_edges(run.coded_recommender.user_neighbors(), USERS)
    return run.save("user_neighbors", run.codes.decode(graph, neighbor_id=USERS))


def similar_businesses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the nearest neighbors of every business."""
    run = Run(spark, data_dir, settings)
    graph = _select_graph_edges(run.coded_recommender.business_neighbors(), BUSINESSES)
    return run.save(
        "business_neighbors", run.codes.decode(graph, neighbor_id=BUSINESSES)
    )


def refresh_user_neighbors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the stored user k-NN graph from delivered reviews, recomputing only the affected neighbors."""
    return _refresh_graph(
        Run(spark, data_dir, settings),
        IncrementalKnnGraph(USERS, settings.min_user_overlap, settings.neighbors),
    )


def refresh_similar_businesses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the stored business k-NN graph from delivered reviews, recomputing only the affected neighbors."""
    graph = IncrementalKnnGraph(
        BUSINESSES, settings.min_business_overlap, settings.neighbors
    )
    return _refresh_graph(Run(spark, data_dir, settings), graph)


def approx_user_neighbors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find every user's approximate nearest neighbors, limiting candidates when many businesses are hot keys."""
    run = Run(spark, data_dir, settings)
    graph = _select_graph_edges(
        run.coded_recommender.user_neighbors(exhaustive=False), USERS
    )
    return run.codes.decode(graph.drop("overlap"), neighbor_id=USERS)


def approx_similar_businesses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all business pairs above the ``CLEARLY_SIMILAR`` threshold, with their estimated similarity."""
    search = NeighborSearch(
        Run(spark, data_dir, settings).matrix, BUSINESSES, min_overlap=1
    )
    pairs = search.above(CLEARLY_SIMILAR, SIMILARITY_GRAIN)
    return pairs.selectExpr(
        "id as business_a",
        "other_id as business_b",
        "least(similarity, 1d) as similarity",
    )


def lookup_pair_similarity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Look up the similarity of each requested user or business pair, regardless of ID order."""
    run = Run(spark, data_dir, settings)
    return similarity.lookup_similarities(
        run.read("pair_requests"),
        run.matrix,
        settings.min_user_overlap,
        settings.min_business_overlap,
    )


def business_communities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group businesses into the connected components of their mutual k-NN graph."""
    run = Run(spark, data_dir, settings)
    matrix = run.codes.encode(run.matrix)
    search = NeighborSearch(matrix, BUSINESSES, settings.min_business_overlap)
    edges = graphs.find_mutual_edges(search.nearest(COMMUNITY_NEIGHBORS))
    businesses = matrix.selectExpr("business_id as id").distinct()
    communities = graphs.label_components(businesses, edges).toDF(
        "business_id", "community_id", "members"
    )
    return run.codes.decode(communities, community_id=BUSINESSES)


def user_co_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: return each business co-rated by a target user and another user, with both centered ratings."""
    return _normalize_co_ratings(
        _get_user_co_ratings(Run(spark, data_dir, settings)), USERS
    )


def user_overlaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: count co-rated businesses for users who meet the minimum overlap with a target user."""
    return user_cosines(spark, data_dir, settings).drop("similarity")


def user_cosines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: compute each target's cosine similarity with overlapping users; null if either has constant ratings."""
    pairs = _get_user_co_ratings(Run(spark, data_dir, settings))
    return similarity.compute_similarities(pairs, settings.min_user_overlap)


def neighbor_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: keep the users who have a positive similarity with a target user."""
    return filter_positive_pairs(user_cosines(spark, data_dir, settings))


def target_neighbors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: find the nearest neighbors of each target user."""
    run = Run(spark, data_dir, settings)
    return _select_graph_edges(run.recommender.user_neighbors(run.target_users), USERS)


def candidate_businesses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: select the businesses rated by any target user as item-based neighbor candidates."""
    run = Run(spark, data_dir, settings)
    return run.recommender.businesses_of(run.target_users)


def business_co_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: return each user who rated both a business and a candidate, with both centered ratings."""
    return _normalize_co_ratings(
        _get_business_co_ratings(Run(spark, data_dir, settings)), BUSINESSES
    )


def business_cosines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: compute the cosine similarity of every business with its co-rated candidates."""
    pairs = _get_business_co_ratings(Run(spark, data_dir, settings))
    return similarity.compute_similarities(pairs, settings.min_business_overlap)


def _refresh_graph(run: Run, graph: IncrementalKnnGraph) -> DataFrame:
    """Upsert delivered reviews into the latest ratings, then write the rating matrix and its k-NN graph.

    The first run in an output directory is seeded from the archive. Each step is idempotent, so an
    interrupted run is completed by the next one.
    """
    column_mapping = {"id": graph.axis.id, "other_id": "neighbor_id"}
    ratings_table = run.table("latest_ratings")
    graph_table = run.table(f"live_{graph.axis.name}_neighbors")
    archived = ratings_table.seed(latest_ratings(run.read("reviews")))
    with scratch():
        if not graph_table.folders():
            initial_state = graph.build(
                materialize(run.supported(archived.drop("review_date")))
            )
            graph_table.replace(initial_state.withColumnsRenamed(column_mapping))
        ratings_table.upsert(latest_ratings(run.delivered("review_lines")))
        matrix = run.save(
            "live_matrix", run.supported(ratings_table.read().drop("review_date"))
        )
        state = graph_table.read().withColumnsRenamed(
            {public: internal for internal, public in column_mapping.items()}
        )
        state = graph_table.replace(
            graph.refresh(state, matrix).withColumnsRenamed(column_mapping)
        )
    return state.where("rank is not null").select(
        *column_mapping.values(), "rank", "overlap", "similarity"
    )


def _get_user_co_ratings(run: Run) -> DataFrame:
    return similarity.get_co_ratings_for_ids(
        run.matrix, USERS, sources=run.target_users
    )


def _get_business_co_ratings(run: Run) -> DataFrame:
    candidates = run.recommender.businesses_of(run.target_users)
    return similarity.get_co_ratings_for_ids(
        run.matrix, BUSINESSES, candidates=candidates
    )


def _normalize_co_ratings(pairs: DataFrame, axis: Axis) -> DataFrame:
    """Scale co-ratings by each vector's L2 norm so that their products sum to the cosine similarity."""
    return pairs.selectExpr(
        "id",
        "other_id",
        f"feature as {axis.feature}",
        "try_divide(deviation, sqrt(squares)) as weight",
        "try_divide(other_deviation, sqrt(other_squares)) as other_weight",
    )


def _select_graph_edges(neighbors: DataFrame, axis: Axis) -> DataFrame:
    return neighbors.selectExpr(
        f"id as {axis.id}", "other_id as neighbor_id", "rank", "overlap", "similarity"
    )
