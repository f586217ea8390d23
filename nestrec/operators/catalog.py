"""Catalogue queries: the served listing, zones a user acted in and unseen in-zone candidates.

A zone is the whole path down to its level (district; district > municipality;
district > municipality > parish) together with the operation (sale or rent), compared
as exact text. Zones have few distinct values and hold many listings, so the
zone-to-listing join is salted (see ``salted_join``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestrec import schemas as S
from nestrec.functions import catalog as C
from nestrec.operators.common import measured_parts, salted_join, with_position

LIKED_ACTIONS = [S.ACTION_SAVED, S.ACTION_CONTACTED, S.ACTION_SHARED]


def product_listing(listings: DataFrame) -> DataFrame:
    """The whole catalogue as served: null plot area reads 0 and null flags read false."""
    return listings.select(*[
        F.coalesce(F.col(c), F.lit(0)).alias(c) if c == "plot_area"
        else F.coalesce(F.col(c), F.lit(False)).alias(c) if c in ("elevator", "parking")
        else F.col(c)
        for c in S.LISTING_COLUMNS
    ])


def districts(listings: DataFrame) -> DataFrame:
    """Distinct districts numbered in code-point order (a small dimension)."""
    distinct = listings.select("district").distinct()
    return with_position(distinct, [F.col("district").asc()]).select(
        "district", F.col("position").cast("int"))


def product_labels(listings: DataFrame) -> DataFrame:
    return listings.select("product_id", C.product_label(
        F.col("product_id"), F.col("typology"), F.col("operation"), F.col("bedrooms"),
        F.col("constructed_area"), F.col("bathrooms")).alias("label"))


def map_clusters(listings: DataFrame, cells_per_degree: int = 20) -> DataFrame:
    """Listings grouped on a grid of 1/cells_per_degree-degree cells.

    Coordinates are taken as the decimals they print as, so a point on a cell edge falls
    in the cell whose lower edge it is.
    """
    def cell(c: str):
        exact = F.col(c).cast("string").cast("decimal(24,12)") * F.lit(cells_per_degree)
        return F.floor(exact).cast("bigint")

    return (listings.select(cell("latitude").alias("cell_lat"), cell("longitude").alias("cell_lon"),
                            "latitude", "longitude")
            .groupBy("cell_lat", "cell_lon")
            .agg(F.count(F.lit(1)).alias("listings"), F.avg("latitude").alias("mean_latitude"),
                 F.avg("longitude").alias("mean_longitude")))


def user_zones(actions: DataFrame, listings: DataFrame) -> DataFrame:
    """Zone path and operation of every catalogued listing a user has an action row for."""
    zone = listings.select("product_id", "district", "municipality", "parish", "operation")
    return actions.select("user_id", "product_id").join(zone, "product_id").select(
        "user_id", "product_id", "district", "municipality", "parish", "operation")


def zone_keys(level: str) -> list[str]:
    if level not in S.ZONE_LEVELS:
        raise ValueError(f"unknown zone level: {level}")
    return S.ZONE_LEVELS[level] + ["operation"]


def seen_by(actions: DataFrame, users: DataFrame) -> DataFrame:
    """(user_id, product_id) of the action rows of the given users."""
    return actions.select("user_id", "product_id").join(users.select("user_id").distinct(), "user_id", "left_semi")


def zones_of(seen: DataFrame, listings: DataFrame, level: str) -> DataFrame:
    """Distinct zones (at ``level``) and operations of each user's catalogued seen listings."""
    keys = zone_keys(level)
    return seen.join(listings.select("product_id", *keys), "product_id").select("user_id", *keys).distinct()


def zone_products(users: DataFrame, actions: DataFrame, listings: DataFrame, level: str = "municipality") -> DataFrame:
    """All listings in a zone and operation each user acted in, seen listings included."""
    keys = zone_keys(level)
    zones = zones_of(seen_by(actions, users), listings, level)
    return salted_join(zones, listings.select("product_id", *keys), keys, F.col("product_id"),
                       measured_parts(listings, keys)).select("user_id", "product_id")


def candidates(users: DataFrame, actions: DataFrame, listings: DataFrame, level: str,
               listing_columns: list[str] | None = None, zone_columns: list[str] | None = None, targets: DataFrame | None = None) -> DataFrame:
    """Unseen listings in the zones (at ``level``) and operations each user acted in.

    A discarded listing still opens its zone; a user with no catalogued action rows gets
    nothing. ``listing_columns`` carries extra listing columns (such as factors) through
    the zone join; ``zone_columns`` carries extra per-user columns of ``users``.
    ``targets`` restricts the listings that may be returned (zones still come from the
    whole catalogue), e.g. to listings that have factors.
    """
    keys = zone_keys(level)
    # A listing can only be met in its own zones, so each zone carries the seen listings that lie in it.
    zones = (seen_by(actions, users).join(listings.select("product_id", *keys), "product_id")
             .groupBy("user_id", *keys).agg(F.collect_set("product_id").alias("_seen")))
    if zone_columns:
        zones = zones.join(users.select("user_id", *zone_columns), "user_id")
    right = (listings if targets is None else targets).select("product_id", *keys, *(listing_columns or []))
    return salted_join(zones, right, keys, F.col("product_id"), measured_parts(listings, keys), without="_seen").drop(*keys)


def liked_products(events: DataFrame, listings: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Catalogued listings each user (of ``users``, if given) ever saved, contacted or shared (later discards change nothing)."""
    if users is not None:
        events = events.join(users.select("user_id").distinct(), "user_id", "left_semi")
    liked = (events.where(F.col("user_id").isNotNull() & F.col("action").isin(LIKED_ACTIONS))
             .select("user_id", "product_id").distinct())
    details = listings.select("product_id", "district", "municipality", "parish", "operation", "typology")
    return liked.join(details, "product_id").select(
        "user_id", "product_id", "district", "municipality", "parish", "operation", "typology")
