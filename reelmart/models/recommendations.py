"""Top-k film recommendations for each customer.

Customers mostly rent similar films from a single store. They are therefore clustered by taste, learned from their
rental history, and recommended the films at their home store that are most popular in their cluster. The chain's most
popular films backfill any shortfall.

Customers with the same cluster and store share one ranking, keyed by the ``shelf`` column. This avoids scoring every
customer against every film: a customer's best unseen films are within the first ``films_seen + top_k`` ranks, so the
cost scales with the size of the history and no top candidate is missed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.operators.clustering import with_cluster
from reelmart.operators.frames import union_by_name
from reelmart.operators.lookup import lookup
from reelmart.operators.ranking import with_group_rank
from reelmart.operators.sizes import get_shuffle_partitions
from reelmart.storage.scratch import materialize

NUM_TASTE_CLUSTERS = 32
TASTE_AXES = tuple(f"axis_{index}" for index in range(16))
TASTE_TOLERANCE = 0.005

# Embedding coordinates are integers up to this value, so their sums don't depend on row order.
CUBE_SIDE = 2**24

CHAIN_RANKING = "chain"
RANKS_PER_CHUNK = 1024


def recommend_films(
    history: DataFrame, top_k: int = 10, smoothing_passes: int = 2
) -> DataFrame:
    """Recommend the ``top_k`` unseen films per customer from a history of ``customer_id``, ``film_id``, ``store_id``.

    Returns a 1-based ``pick_rank``, ``film_id``, and a ``score`` that exceeds 1 for films from the customer's
    cluster-store ranking. The more films a taste spans, the weaker its initial signal, so catalogs with tens of
    thousands of films benefit from more ``smoothing_passes``. The result doesn't depend on partitioning.
    """
    seen = materialize(
        history.groupBy("customer_id", "film_id").agg(
            F.min("store_id").alias("store_id")
        ),
        "seen",
    )
    customers = materialize(
        _home_stores(seen).join(
            _cluster_by_taste(seen, smoothing_passes), "customer_id"
        ),
        "customers",
    )
    rankings = materialize(_shelves(seen, customers), "shelves")

    matches = lookup(
        _candidate_ranks(customers, rankings, top_k),
        rankings,
        "place",
        "inner",
        spread_by="customer_id",
    )
    candidates = matches.groupBy("customer_id", "film_id").agg(
        F.max("score").alias("score")
    )
    # Spark pushes down the rank limit, so each task keeps only the top-k rows per customer before the shuffle.
    rank_window = Window.partitionBy("customer_id").orderBy(F.desc("score"), "film_id")
    return (
        candidates.join(seen, ["customer_id", "film_id"], "left_anti")
        .select(
            "customer_id",
            F.row_number().over(rank_window).alias("pick_rank"),
            "film_id",
            "score",
        )
        .filter(F.col("pick_rank") <= top_k)
    )


def _home_stores(seen: DataFrame) -> DataFrame:
    top_store = F.max(F.struct("count", "store_id"))["store_id"].alias("store_id")
    return (
        seen.groupBy("customer_id", "store_id")
        .count()
        .groupBy("customer_id")
        .agg(top_store)
    )


def _cluster_by_taste(seen: DataFrame, smoothing_passes: int) -> DataFrame:
    """Return each customer's ``taste`` cluster and ``films_seen`` count.

    Film embeddings are initialized to random hypercube vertices. Alternately setting each customer to the mean of
    their films, and each film to the mean of its customers, moves related embeddings closer together. The customer
    embeddings are then clustered by direction.
    """

    def average_by(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
        mean_exprs = (
            F.expr(f"sum({axis}) DIV count(*) AS {axis}") for axis in TASTE_AXES
        )
        return materialize(df.groupBy(key).agg(*mean_exprs, *extra_aggs), "taste-space")

    init_exprs = (
        f"getbit(xxhash64(film_id), {bit}) * {CUBE_SIDE}L AS {axis}"
        for bit, axis in enumerate(TASTE_AXES)
    )
    vectors = seen.selectExpr("customer_id", *init_exprs)
    for _ in range(smoothing_passes):
        vectors = lookup(
            seen,
            average_by(vectors, "customer_id"),
            "customer_id",
            "inner",
            spread_by="film_id",
            origin=seen,
        )
        vectors = lookup(
            seen,
            average_by(vectors, "film_id"),
            "film_id",
            "inner",
            spread_by="customer_id",
            origin=seen,
        )
    customers = average_by(vectors, "customer_id", F.count("*").alias("films_seen"))

    clustered = with_cluster(
        _centre_and_normalize(customers),
        TASTE_AXES,
        NUM_TASTE_CLUSTERS,
        TASTE_TOLERANCE,
    )
    return clustered.select(
        "customer_id", "films_seen", F.col("cluster").alias("taste")
    )


def _centre_and_normalize(customers: DataFrame) -> DataFrame:
    """Subtract the mean customer embedding, which reflects overall popularity, and scale each vector to unit length."""
    mean_exprs = (
        f"coalesce(try_divide(sum({axis}), count(*)), 0) AS {axis}"
        for axis in TASTE_AXES
    )
    centroid = customers.selectExpr(*mean_exprs).first()
    centred = customers.withColumns(
        {axis: F.col(axis) - centroid[axis] for axis in TASTE_AXES}
    )
    with_norm = centred.withColumn(
        "length", F.sqrt(F.expr(" + ".join(f"{axis} * {axis}" for axis in TASTE_AXES)))
    )
    return with_norm.withColumns(
        {
            axis: F.expr(f"coalesce(try_divide({axis}, length), 0)")
            for axis in TASTE_AXES
        }
    )


def _shelves(seen: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank films by popularity for each cluster-store pair and for the whole chain.

    A film appears in at most ``NUM_TASTE_CLUSTERS`` rankings per store that stocks it.
    """
    clusters = customers.select("customer_id", "taste")
    counts = (
        lookup(seen, clusters, "customer_id", "inner", spread_by="film_id", origin=seen)
        .groupBy("film_id", "taste")
        .agg(F.count("*").alias("renters"))
    )
    store_films = seen.select("film_id", "store_id").distinct()
    local = counts.join(store_films, "film_id").select(
        _customer_ranking_key().alias("shelf"), "film_id", "renters"
    )
    chain = counts.groupBy(F.lit(CHAIN_RANKING).alias("shelf"), "film_id").agg(
        F.sum("renters").alias("renters")
    )
    ranked = with_group_rank(
        materialize(union_by_name([local, chain]), "unranked-shelves"),
        "shelf",
        "renters",
        "film_id",
    )
    score = (F.col("shelf") != CHAIN_RANKING).cast("int") + F.col("renters") / (
        F.col("renters") + 1
    )
    return ranked.select(_place(), "shelf", "film_id", score.alias("score"))


def _candidate_ranks(
    customers: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Generate ``place`` join keys for the first ``films_seen + top_k`` ranks of each customer's ranking.

    If that ranking is too short, the same ranks of the chain-wide ranking are included. Ranks are repartitioned in
    chunks so that a customer with a very large history does not skew a single task.
    """
    depth = F.col("films_seen") + top_k
    start = F.col("start")
    ranking = F.col("shelf")
    lengths = rankings.groupBy("shelf").agg(F.count("*").alias("length"))
    keyed_customers = customers.withColumn("shelf", _customer_ranking_key())
    ranking_keys = F.when(F.col("length") >= depth, F.array(ranking)).otherwise(
        F.array(ranking, F.lit(CHAIN_RANKING))
    )
    return (
        lookup(
            keyed_customers,
            lengths,
            "shelf",
            "left",
            spread_by="customer_id",
            origin=keyed_customers,
        )
        .withColumn("shelf", F.explode(ranking_keys))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), depth, F.lit(RANKS_PER_CHUNK)))
        )
        .repartition(get_shuffle_partitions(customers), "customer_id", "start")
        .withColumn(
            "position",
            F.explode(F.sequence(start, F.least(depth, start + RANKS_PER_CHUNK - 1))),
        )
        .select("customer_id", _place())
    )


def _customer_ranking_key() -> Column:
    return F.concat_ws("@", "taste", "store_id")


def _place() -> Column:
    return F.concat_ws("/", "shelf", "position").alias("place")
