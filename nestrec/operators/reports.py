"""Reports over clicks, listings and the model: co-views, log audits, zone activity, ranking quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nestrec import schemas as S
from nestrec.operators import actions as A
from nestrec.operators.blocked import top_k_pairs
from nestrec.operators.common import top_per_group
from nestrec.sources import event_log as EL

ZONE = ["district", "municipality", "parish"]
PLACE = [*ZONE, "operation"]
LIKES = [S.ACTION_SAVED, S.ACTION_CONTACTED, S.ACTION_SHARED]


def also_viewed(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` listings most often viewed in the same session as each listing, ties by the smaller id.

    Each pair is counted once, smaller id first, and turned around after counting. The work
    grows with the square of the listings viewed in one session.
    """
    viewed = (events.where((F.col("action") == S.ACTION_VIEWED) & F.col("product_id").isNotNull())
              .select("session_id", "product_id").distinct())
    other = viewed.select("session_id", F.col("product_id").alias("also_viewed_id"))
    pairs = (viewed.join(other, "session_id").where("product_id < also_viewed_id")
             .groupBy("product_id", "also_viewed_id").agg(F.count(F.lit(1)).alias("sessions")))
    turned = pairs.select(F.col("also_viewed_id").alias("product_id"), F.col("product_id").alias("also_viewed_id"),
                          "sessions")
    return top_per_group(pairs.unionByName(turned), ["product_id"],
                         [F.col("sessions").desc(), F.col("also_viewed_id").asc()], k)


def log_day_audit(log: DataFrame, stored: DataFrame) -> DataFrame:
    """Per log day: lines read, rejected, without a user or listing, repeated, and changed when repeated.

    A decoded line is repeated if an earlier line or a stored event has its key, and changed if
    its user, listing or action differs from the latest of those; stored events count as the earliest.
    """
    version = F.struct("user_id", "product_id", "action").alias("version")
    lines = EL.parse_lines(log).select("log_day", "line_id", F.lit(None).cast("bigint").alias("arrival_seq"),
                                       *S.EVENT_KEY, F.col("reason").isNotNull().alias("rejected"), version)
    known = stored.select(F.lit(None).cast("date").alias("log_day"), F.lit(None).cast("bigint").alias("line_id"),
                          "arrival_seq", *S.EVENT_KEY, F.lit(False).alias("rejected"), version)
    # Rejected lines have no key; their own ids keep them from meeting in one partition.
    same_key = Window.partitionBy(*S.EVENT_KEY, F.when(F.col("rejected"), F.col("line_id")))
    before = F.lag("version").over(same_key.orderBy(F.col("line_id").asc_nulls_first(), "arrival_seq"))
    repeated = F.col("before").isNotNull()
    unpaired = F.col("version.user_id").isNull() | F.col("version.product_id").isNull()
    return (lines.unionByName(known).withColumn("before", before).where(F.col("log_day").isNotNull())
            .groupBy("log_day").agg(
                F.count(F.lit(1)).alias("lines"),
                F.count_if("rejected").alias("rejected"),
                F.count_if(~F.col("rejected") & unpaired).alias("unpaired"),
                F.count_if(repeated).alias("repeated"),
                F.count_if(repeated & ~F.col("version").eqNullSafe(F.col("before"))).alias("changed")))


def new_listing_matches(delivered: DataFrame, listings: DataFrame, actions: DataFrame) -> DataFrame:
    """Users with actions in the parish and operation of a delivered listing that the catalogue lacks.

    ``acted`` counts the user's catalogue listings there. Pairs with an action already are left out.
    """
    new = delivered.join(listings, "product_id", "left_anti").select("product_id", *PLACE)
    near = listings.join(new, PLACE, "left_semi").select("product_id", *PLACE)
    acted = actions.select(*S.PAIR_KEY).distinct()
    active = acted.join(near, "product_id").groupBy("user_id", *PLACE).agg(F.count(F.lit(1)).alias("acted"))
    return (active.join(new, PLACE).join(acted, S.PAIR_KEY, "left_anti")
            .select("user_id", "product_id", "acted"))


def zone_activity(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Listings, events and active users per zone of each level and operation; zones without events have zeros.

    Events are first counted per listing and user. A zone then adds up one row per user, so its
    users are counted without keeping a set of them.
    """
    kinds = {"views": S.ACTION_VIEWED, "contacts": S.ACTION_CONTACTED, "shares": S.ACTION_SHARED,
             "saves": S.ACTION_SAVED}
    counts = ["listings", "events", *kinds]
    clicks = (events.where(F.col("product_id").isNotNull()).groupBy("product_id", "user_id")
              .agg(F.count(F.lit(1)).alias("events"),
                   *[F.count_if(F.col("action") == action).alias(name) for name, action in kinds.items()])
              .join(listings.select("product_id", *PLACE), "product_id")
              .withColumn("listings", F.lit(0).cast("bigint")))
    supply = listings.select(*PLACE, F.lit(None).cast("string").alias("user_id"), *[
        F.lit(int(name == "listings")).cast("bigint").alias(name) for name in counts])

    def zone(level: str, parts: list[str]) -> Column:
        return F.struct(F.lit(level).alias("level"), *[
            (F.col(c) if c in parts else F.lit(None).cast("string")).alias(c) for c in ZONE])
    zones = F.explode(F.array(*[zone(level, parts) for level, parts in S.ZONE_LEVELS.items()])).alias("zone")
    key = ["zone", "operation"]
    per_user = (clicks.select(*PLACE, "user_id", *counts).unionByName(supply)
                .select(zones, "operation", "user_id", *counts)
                .groupBy(*key, "user_id").agg(*[F.sum(c).alias(c) for c in counts]))
    return (per_user.groupBy(*key).agg(F.count("user_id").alias("users"), *[F.sum(c).alias(c) for c in counts])
            .select("zone.*", "operation", "listings", "events", "users", *kinds))


def ranking_backtest(user_factors: DataFrame, item_factors: DataFrame, actions: DataFrame, events: DataFrame,
                     k: int = 10) -> DataFrame:
    """Precision and recall at 1 to ``k`` of the model's ranking and of one by popularity.

    Each user of the model ranks the listings of the model without an action of theirs. Hits are
    those they saved, contacted or shared according to ``events``. Users without such a listing are not tested.
    """
    acted = actions.select(*S.PAIR_KEY)
    users = user_factors.select(F.concat(F.lit("U"), "user_num").alias("user_id"), "user_num", "features")
    likes = (events.where(F.col("action").isin(LIKES)).select(*S.PAIR_KEY).distinct()
             .join(acted, S.PAIR_KEY, "left_anti").join(item_factors, "product_id", "left_semi")
             .join(users.select("user_id", "user_num"), "user_id")
             .select(F.col("user_num").alias("left_id"), F.col("product_id").alias("right_id")))
    tested = users.join(likes, users["user_num"] == likes["left_id"], "left_semi")
    seen = acted.join(tested, "user_id").select(F.col("user_num").alias("left_id"),
                                                F.col("product_id").alias("right_id"))
    popular = item_factors.select("product_id").join(
        acted.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")), "product_id", "left")
    one, n = F.array(F.lit(1.0)), F.array(F.coalesce("n", F.lit(0)).cast("double"))
    sides = {"model": (tested.select(F.col("user_num").alias("id"), "features"),
                       item_factors.select(F.col("product_id").alias("id"), "features")),
             "popular": (tested.select(F.col("user_num").alias("id"), one.alias("features")),
                         popular.select(F.col("product_id").alias("id"), n.alias("features")))}
    hits = None
    for name, (left, right) in sides.items():
        found = (top_k_pairs(left, right, k, without=seen).join(likes, ["left_id", "right_id"], "left_semi")
                 .select(F.lit(name).alias("ranking"), F.explode(F.sequence("rank", F.lit(k))).alias("k")))
        hits = found if hits is None else hits.unionByName(found)
    totals = likes.agg(F.struct(F.count_distinct("left_id").alias("users"), F.count(F.lit(1)).alias("likes")).alias("t"))
    cutoffs = likes.sparkSession.range(1, k + 1).select(
        F.explode(F.array(*map(F.lit, sides))).alias("ranking"), F.col("id").cast("int").alias("k"))
    return (cutoffs.join(hits.groupBy("ranking", "k").agg(F.count(F.lit(1)).alias("hits")), ["ranking", "k"], "left")
            .select("ranking", "k", totals.scalar().alias("t"), F.coalesce("hits", F.lit(0)).alias("hits"))
            .select("ranking", "k", "t.users", "t.likes", "hits",
                    F.try_divide(F.col("hits"), F.col("k") * F.col("t.users")).alias("precision"),
                    F.try_divide(F.col("hits"), F.col("t.likes")).alias("recall")))


def saved_listing_changes(delivered: DataFrame, listings: DataFrame, events: DataFrame) -> DataFrame:
    """(user_id, product_id, changed): what a delivery changes about the listings that users have saved.

    A listing counts as saved if the newest reaction of the user to it is a save. ``changed`` names the columns that
    differ, two nulls being equal. New listings and those that the delivery does not mention give no rows.
    """
    columns = [c for c in S.LISTING_COLUMNS if c != "product_id"]
    names = F.array_compact(F.array(*[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), c) for c in columns]))
    changed = delivered.alias("new").join(listings.alias("old"), "product_id").select("product_id", names.alias("changed")).where(
        F.size("changed") > 0)
    saved = A.user_actions(events, reaction="latest").where(F.col("reaction") == S.REACTION_POSITIVE)
    return saved.select("user_id", "product_id").join(changed, "product_id").select("user_id", "product_id", "changed")


def recommendation_outcomes(requests: DataFrame, recommended: DataFrame, events: DataFrame) -> DataFrame:
    """Per request, how many of its recommended listings the user later viewed, liked or discarded.

    An event counts for the newest earlier request of its user that recommended its listing (the greater id of two of one
    time). The requests that recommended a listing to a user travel as one short array, so events are not repeated for each of them.
    """
    asked = recommended.join(requests.select("request_id", "requested_at"), "request_id")
    offers = asked.groupBy("user_id", "product_id").agg(F.collect_list(F.struct("requested_at", "request_id")).alias("offers"))
    kinds = {"viewed": [S.ACTION_VIEWED], "liked": [S.ACTION_SAVED, S.ACTION_CONTACTED, S.ACTION_SHARED], "discarded": [S.ACTION_DISCARTED]}
    told = events.where(F.col("action").isin([a for actions in kinds.values() for a in actions])).select(
        "user_id", "product_id", "event_time", "action")
    newest = F.array_max(F.filter("offers", lambda o: o["requested_at"] < F.col("event_time")))
    outcomes = told.join(offers, ["user_id", "product_id"]).select(newest["request_id"].alias("request_id"), "product_id", "action").groupBy(
        "request_id", "product_id").agg(*[F.max(F.col("action").isin(actions).cast("int")).alias(kind) for kind, actions in kinds.items()])
    by_listing = recommended.join(outcomes, ["request_id", "product_id"], "left")
    return by_listing.groupBy("request_id", "user_id").agg(
        F.count("*").alias("recommended"), *[F.coalesce(F.sum(kind), F.lit(0)).cast("long").alias(kind) for kind in kinds],
        F.min(F.when((F.col("viewed") == 1) | (F.col("liked") == 1), F.col("rank"))).alias("best_rank"))
