"""Scoring with saved factors and serving recommendations.

A prediction is the dot product of a user's and a listing's factor vectors, summed in
double and returned as float, exactly as the factor model scores. Missing factors give
NaN, and NaN never passes a threshold (Spark orders NaN above every number, so it is
filtered explicitly).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestrec import schemas as S
from nestrec.functions import catalog as C
from nestrec.functions import ratings as R
from nestrec.functions import vectors as V
from nestrec.operators import catalog as cat
from nestrec.operators import ratings as RT
from nestrec.operators.blocked import BLOCK_ROWS, top_k_pairs
from nestrec.operators.common import keep_rows, measured_parts, salted_join, top_per_group
from nestrec.operators.fold_in import fold_in

NAN = float("nan")


def _user_vectors(user_factors: DataFrame) -> DataFrame:
    return user_factors.select(F.col("user_num"), F.col("features").alias("user_features"))


def _item_vectors(item_factors: DataFrame) -> DataFrame:
    return item_factors.select(F.col("product_id"), F.col("features").alias("item_features"))


def prediction(user_features: str = "user_features", item_features: str = "item_features"):
    return V.dot(F.col(user_features), F.col(item_features)).cast("float")


def score_pairs(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """(user_id, product_id, prediction) for pairs with user_num; NaN when a side has no factors."""
    scored = (pairs.join(_user_vectors(user_factors), "user_num", "left")
              .join(_item_vectors(item_factors), "product_id", "left"))
    missing = F.col("user_features").isNull() | F.col("item_features").isNull()
    return scored.select("user_id", "product_id",
                         F.when(missing, F.lit(NAN).cast("float")).otherwise(prediction()).alias("prediction"))


def drop_cold_start(scored: DataFrame) -> DataFrame:
    # keep_rows, not a filter: a filter on the prediction would be pushed into the join
    # below and compute each dot product again wherever the filter reads it.
    return keep_rows(scored, ~F.isnan("prediction"), scored.columns)


def above_threshold(scored: DataFrame, threshold: float = S.SERVING_THRESHOLD, strict: bool = False) -> DataFrame:
    p = F.col("prediction")
    passes = p > threshold if strict else p >= threshold
    return keep_rows(scored, ~F.isnan(p) & passes, scored.columns)


def top_scores(scored: DataFrame, k: int | None = 10) -> DataFrame:
    ranked = top_per_group(drop_cold_start(scored), ["user_id"],
                           [F.col("prediction").desc(), F.col("product_id").asc()], k)
    return ranked.select("user_id", "product_id", "prediction", F.col("rank").cast("int"))


def with_listing_details(scored: DataFrame, listings: DataFrame) -> DataFrame:
    details = listings.select("product_id", "district", "municipality", "parish", "operation", "typology",
                              "latitude", "longitude")
    return scored.join(details, "product_id").select(
        "user_id", "product_id", "prediction", "district", "municipality", "parish", "operation", "typology",
        "latitude", "longitude")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Requests with their normalised zone level, numeric user and a problem note (null when servable)."""
    level = C.zone_level(F.col("zone_level"))
    num = R.user_number(F.col("user_id"))
    problem = (F.when(level.isNull(), F.lit("unreadable zone level"))
               .when(~R.is_trainable(F.col("user_id")), F.lit("user id does not start with U"))
               .when(num.isNull(), F.lit("unreadable user number")))
    return requests.select("request_id", "user_id", "zone_level", level.alias("level"),
                           num.alias("user_num"), problem.alias("problem"))


def request_problems(requests: DataFrame) -> DataFrame:
    """Requests that cannot be served, with the reason."""
    return parse_requests(requests).where(F.col("problem").isNotNull()).select(
        "request_id", "user_id", "zone_level", "problem")


def _level_keys(level, district, municipality, parish):
    """Zone key columns for a level: finer parts are blanked so coarser zones compare equal."""
    m = F.when(level.isin("municipality", "parish"), municipality).otherwise(F.lit(""))
    p = F.when(level == F.lit("parish"), parish).otherwise(F.lit(""))
    return [district.alias("k_district"), m.alias("k_municipality"), p.alias("k_parish")]


ZONE_KEY = ["level", "k_district", "k_municipality", "k_parish", "operation"]


def recommend_in_zone(requests: DataFrame, actions: DataFrame, listings: DataFrame,
                      user_factors: DataFrame, item_factors: DataFrame,
                      threshold: float = S.SERVING_THRESHOLD, k: int | None = None) -> DataFrame:
    """Per request: unseen listings in the user's zones at the asked level scoring at least ``threshold``.

    All three levels share one zone join keyed by (level, zone path, operation): each
    request's zones are keyed at its own level and each scorable listing appears once per
    level. Listings without factors are dropped before the join and the request's user
    vector travels with its zone rows, so the join emits fully scorable rows. Rank 1 is
    the best score, ties by listing id.
    """
    reqs = parse_requests(requests).where(F.col("problem").isNull()).join(_user_vectors(user_factors), "user_num")
    return _recommend(reqs, actions, listings, item_factors, threshold, k)


def recommend_new_users(requests: DataFrame, actions: DataFrame, listings: DataFrame, user_factors: DataFrame,
                        item_factors: DataFrame, threshold: float = S.SERVING_THRESHOLD, k: int | None = None) -> DataFrame:
    """``recommend_in_zone`` for requesting users who have no factors, from their own ratings (see ``fold_in``).

    The saved factors stay as they are. Users who rated no listing with factors get no rows.
    """
    new = parse_requests(requests).where(F.col("problem").isNull()).join(user_factors.select("user_num"), "user_num", "left_anti")
    rated = RT.ratings(actions.join(new.select("user_id").distinct(), "user_id", "left_semi"))
    return _recommend(new.join(fold_in(rated, item_factors), "user_id"), actions, listings, item_factors, threshold, k)


def _recommend(reqs: DataFrame, actions: DataFrame, listings: DataFrame, item_factors: DataFrame, threshold: float,
               k: int | None) -> DataFrame:
    """Recommendations for servable requests that carry their user's vector."""
    reqs = reqs.select("request_id", "user_id", "level", "user_features")
    seen = cat.seen_by(actions, reqs)
    zone_cols = ["district", "municipality", "parish", "operation"]
    zones = seen.join(listings.select("product_id", *zone_cols), "product_id").select("user_id", *zone_cols).distinct()
    req_zones = reqs.join(zones, "user_id").select(
        "request_id", "user_id", "user_features", "level",
        *_level_keys(F.col("level"), F.col("district"), F.col("municipality"), F.col("parish")),
        "operation").distinct()
    scorable = listings.select("product_id", *zone_cols).join(_item_vectors(item_factors), "product_id")

    def at_every_level(rows: DataFrame, *columns: str) -> DataFrame:
        level = F.explode(F.array(*[F.lit(x) for x in S.ZONE_LEVELS])).alias("level")
        return rows.select(*columns, *zone_cols, level).select(
            *columns, "level", *_level_keys(F.col("level"), F.col("district"), F.col("municipality"), F.col("parish")), "operation")
    keyed = at_every_level(scorable, "product_id", "item_features")
    cands = salted_join(req_zones, keyed, ZONE_KEY, F.col("product_id"), measured_parts(at_every_level(listings), ZONE_KEY))
    # Score and apply the threshold before removing seen listings, so only passing rows
    # reach the anti-join (a shuffle when the seen set is too large to broadcast).
    scored = cands.select("request_id", "user_id", "product_id", prediction().alias("prediction"))
    passed = above_threshold(scored, threshold).join(seen, ["user_id", "product_id"], "left_anti")
    ranked = top_per_group(passed, ["request_id"], [F.col("prediction").desc(), F.col("product_id").asc()], k)
    return ranked.select("request_id", "user_id", "product_id", "prediction", F.col("rank").cast("int"))


def liked_and_recommended(requests: DataFrame, events: DataFrame, recommended: DataFrame,
                          listings: DataFrame) -> DataFrame:
    liked = cat.liked_products(events, listings, requests).select("user_id", "product_id")
    liked_rows = requests.select("request_id", "user_id").join(liked, "user_id").select(
        "request_id", F.lit("liked").alias("kind"), "product_id",
        F.lit(None).cast("float").alias("prediction"), F.lit(None).cast("int").alias("rank"))
    rec_rows = recommended.select("request_id", F.lit("recommended").alias("kind"), "product_id",
                                  "prediction", "rank")
    return liked_rows.unionByName(rec_rows)


def served_json(recommended: DataFrame, listings: DataFrame) -> DataFrame:
    """Each recommendation with the object clients receive, a struct under wire field names that becomes JSON when written."""
    served = cat.product_listing(listings)
    obj = F.struct(
        F.col("product_id").alias("productId"), F.col("district").alias("districto"),
        F.col("municipality").alias("concelho"), F.col("parish").alias("freguesia"),
        "latitude", "longitude", "typology", "operation", F.col("listing_condition").alias("condiction"),
        "bedrooms", "bathrooms", F.col("constructed_area").alias("contructedArea"),
        F.col("plot_area").alias("plotArea"), "elevator", "parking", "prediction", "rank")
    return recommended.join(served, "product_id").select(
        "request_id", "product_id", obj.alias("json"))


def recommend_users(user_factors: DataFrame, item_factors: DataFrame, k: int = 10,
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Best ``k`` positive-scoring listings for every user of the model, seen listings included."""
    users = user_factors.select(F.col("user_num").alias("id"), "features")
    items = item_factors.select(F.col("product_id").alias("id"), "features")
    top = top_k_pairs(users, items, k, min_score=0.0, round_float=True, block_rows=block_rows)
    return top.select(F.col("left_id").alias("user_num"), F.col("right_id").alias("product_id"),
                      F.col("score").cast("float").alias("prediction"), F.col("rank").cast("int"))


def most_viewed(events: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` listings with the most view events, ties by the smaller id.

    A hash aggregate with map-side partial counts, then Spark's distributed top-n (each
    task keeps its best ``n``, one task merges them), so at most ``n`` rows per task move.
    """
    views = (events.where((F.col("action") == F.lit(S.ACTION_VIEWED)) & F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.count(F.lit(1)).alias("views")))
    return views.orderBy(F.col("views").desc(), F.col("product_id").asc()).limit(n)


def user_product_grid(requests: DataFrame, events: DataFrame, user_factors: DataFrame,
                      item_factors: DataFrame, n: int = 100) -> DataFrame:
    """Every requesting trainable user scored against each of the ``n`` most viewed listings.

    The ``n`` listing ids are gathered into one array by a scalar subquery, evaluated once
    and shipped to every task; a second subquery filters the factor table on that array
    (no join, no shuffle) into a map from id to vector. Both hold at most ``n`` entries,
    whatever the size of the tables. Each user row then explodes that array, so
    the output is ``n`` rows per user with no join between users and listings. NaN when
    either side has no factors.
    """
    ids = most_viewed(events, n).agg(F.collect_list("product_id").alias("ids")).select("ids").scalar()
    found = (item_factors.where(F.array_contains(ids, F.col("product_id")))
             .agg(F.map_from_entries(F.collect_list(F.struct("product_id", "features"))).alias("vectors"))
             .select("vectors").scalar())
    # The text after the leading 'U' must itself be a decimal number ('U1C2' does not qualify).
    rest = F.substring(F.col("user_id"), 2, 1 << 30)
    number = F.when(rest.rlike(r"^-?[0-9]+$"), rest.try_cast("bigint"))
    users = (requests.where(R.is_trainable(F.col("user_id")))
             .select("user_id", number.alias("user_num"))
             .where(F.col("user_num").isNotNull()).distinct()
             .join(_user_vectors(user_factors), "user_num", "left"))
    rows = users.select("user_id", "user_features", F.explode(ids).alias("product_id")).select(
        "user_id", "product_id", "user_features", F.try_element_at(found, F.col("product_id")).alias("item_features"))
    missing = F.col("user_features").isNull() | F.col("item_features").isNull()
    return rows.select("user_id", "product_id",
                       F.when(missing, F.lit(NAN).cast("float")).otherwise(prediction()).alias("prediction"))


def rmse(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Root mean squared error over the ratings whose user and listing both have factors."""
    scored = (ratings.join(_user_vectors(user_factors), "user_num")
              .join(_item_vectors(item_factors), "product_id")
              .select((F.col("rating").cast("double")
                       - V.dot(F.col("user_features"), F.col("item_features"))).alias("err")))
    return scored.agg(F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse"),
                      F.count(F.lit(1)).cast("bigint").alias("n"))

