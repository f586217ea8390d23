"""Serving jobs: scores from saved factors, in-zone recommendations and listing similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestrec.operators import ratings as RT
from nestrec.operators import scoring as SC
from nestrec.operators import similarity as SIM
from nestrec.session import new_work_dir
from nestrec.tables import load, write_json_lines

# Listing whose neighbours the cosine job lists.
COSINE_REFERENCE_LISTING = 3000000017


def _factors(spark: SparkSession, data_dir: str):
    return load(spark, data_dir, "user_factors"), load(spark, data_dir, "item_factors")


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    rated = RT.ratings(load(spark, data_dir, "property_actions"))
    return SC.score_pairs(rated, *_factors(spark, data_dir))


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir)


def drop_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.drop_cold_start(_scored(spark, data_dir))


def score_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.above_threshold(_scored(spark, data_dir))


def top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.top_scores(_scored(spark, data_dir), 10)


def scored_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.with_listing_details(SC.above_threshold(_scored(spark, data_dir)), load(spark, data_dir, "listings"))


def recommend_in_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: unseen in-zone listings predicted at 3 or more, ranked best first."""
    uf, itf = _factors(spark, data_dir)
    return SC.recommend_in_zone(load(spark, data_dir, "predict_requests"), load(spark, data_dir, "property_actions"),
                                load(spark, data_dir, "listings"), uf, itf)


def new_user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone recommendations for requesting users the saved model does not know, from their own ratings."""
    return SC.recommend_new_users(load(spark, data_dir, "predict_requests"), load(spark, data_dir, "property_actions"),
                                  load(spark, data_dir, "listings"), *_factors(spark, data_dir))


def request_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that cannot be served (unreadable zone level or user id), with the reason."""
    return SC.request_problems(load(spark, data_dir, "predict_requests"))


def liked_and_recommended(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.liked_and_recommended(load(spark, data_dir, "predict_requests"),
                                    load(spark, data_dir, "property_events"),
                                    recommend_in_zone(spark, data_dir), load(spark, data_dir, "listings"))


def user_product_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requesting trainable user scored against the 100 most viewed listings."""
    return SC.user_product_grid(load(spark, data_dir, "predict_requests"), load(spark, data_dir, "property_events"),
                                *_factors(spark, data_dir), n=100)


def results_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each recommendation as a JSON object on a line of its own and return the objects with their keys."""
    served = SC.served_json(recommend_in_zone(spark, data_dir), load(spark, data_dir, "listings"))
    return write_json_lines(served, new_work_dir(spark, "recommendations-json"), null_fields=True)


def recommend_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.recommend_users(*_factors(spark, data_dir), k=10)


def factor_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    return SIM.factor_cosine(load(spark, data_dir, "item_factors"), COSINE_REFERENCE_LISTING)


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return SIM.similar_products(load(spark, data_dir, "item_factors"), 10)


def similar_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most similar listings per listing by hashing; a pair of cosine 0.4 or more is found with p >= 0.95."""
    return SIM.similar_products_approx(load(spark, data_dir, "item_factors"), 10)


def top_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    return SIM.top_similar(load(spark, data_dir, "item_factors"), 3)


_DOT = "list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[]))"
_RATINGS_CTE = """
WITH merged AS (
  SELECT user_id, product_id, max(reaction) AS reaction, sum(views) AS views, sum(contacts) AS contacts,
         sum(shares) AS shares
  FROM property_actions WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY user_id, product_id
), r AS (
  SELECT user_id, product_id,
         CASE WHEN regexp_full_match(replace(replace(user_id, 'U', ''), 'C', ''), '-?[0-9]+')
              THEN TRY_CAST(replace(replace(user_id, 'U', ''), 'C', '') AS BIGINT) END AS user_num
  FROM merged WHERE starts_with(user_id, 'U')
)"""
SCORE_PAIRS_SQL = f"""{_RATINGS_CTE}
SELECT r.user_id, r.product_id,
       CAST(CASE WHEN u.features IS NULL OR i.features IS NULL THEN 'NaN'::DOUBLE ELSE {_DOT} END AS FLOAT) AS prediction
FROM r LEFT JOIN user_factors u ON u.user_num = r.user_num LEFT JOIN item_factors i ON i.product_id = r.product_id
WHERE r.user_num IS NOT NULL
"""
DROP_COLD_START_SQL = f"SELECT * FROM ({SCORE_PAIRS_SQL}) WHERE NOT isnan(prediction)"
SCORE_THRESHOLD_SQL = f"SELECT * FROM ({SCORE_PAIRS_SQL}) WHERE NOT isnan(prediction) AND prediction >= 3"
TOP_SCORES_SQL = f"""
SELECT * FROM (
  SELECT user_id, product_id, prediction,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, product_id) AS INTEGER) AS rank
  FROM ({DROP_COLD_START_SQL})) WHERE rank <= 10
"""
SCORED_PRODUCTS_SQL = f"""
SELECT s.user_id, s.product_id, s.prediction, l.district, l.municipality, l.parish, l.operation, l.typology,
       l.latitude, l.longitude
FROM ({SCORE_THRESHOLD_SQL}) s JOIN listings l ON s.product_id = l.product_id
"""
USER_PRODUCT_GRID_SQL = f"""
WITH users AS (
  SELECT DISTINCT user_id,
         CASE WHEN regexp_full_match(substr(user_id, 2), '-?[0-9]+')
              THEN TRY_CAST(substr(user_id, 2) AS BIGINT) END AS user_num
  FROM predict_requests WHERE starts_with(user_id, 'U')
), top AS (
  SELECT product_id FROM property_events
  WHERE action = 'PROPERTY_VIEWED' AND product_id IS NOT NULL
  GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 100
)
SELECT r.user_id, t.product_id,
       CAST(CASE WHEN u.features IS NULL OR i.features IS NULL THEN 'NaN'::DOUBLE ELSE {_DOT} END AS FLOAT) AS prediction
FROM users r CROSS JOIN top t
LEFT JOIN user_factors u ON u.user_num = r.user_num LEFT JOIN item_factors i ON i.product_id = t.product_id
WHERE r.user_num IS NOT NULL
"""
FACTOR_COSINE_SQL = f"""
WITH ref AS (SELECT features FROM item_factors WHERE product_id = {COSINE_REFERENCE_LISTING})
SELECT i.product_id,
       CASE WHEN list_dot_product(CAST(i.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) > 0
             AND list_dot_product(CAST(ref.features AS DOUBLE[]), CAST(ref.features AS DOUBLE[])) > 0
            THEN list_dot_product(CAST(i.features AS DOUBLE[]), CAST(ref.features AS DOUBLE[]))
                 / (sqrt(list_dot_product(CAST(i.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])))
                    * sqrt(list_dot_product(CAST(ref.features AS DOUBLE[]), CAST(ref.features AS DOUBLE[]))))
       END AS cosine
FROM item_factors i, ref WHERE i.product_id <> {COSINE_REFERENCE_LISTING}
"""
RECOMMEND_IN_ZONE_SQL = """
WITH req AS (
  SELECT request_id, user_id,
         CASE WHEN zone_level IS NULL THEN 'parish'
              WHEN lower(trim(zone_level)) IN ('freguesia', 'parish') THEN 'parish'
              WHEN lower(trim(zone_level)) IN ('concelho', 'municipality') THEN 'municipality'
              WHEN lower(trim(zone_level)) IN ('districto', 'district') THEN 'district' END AS level,
         CASE WHEN regexp_full_match(replace(replace(user_id, 'U', ''), 'C', ''), '-?[0-9]+')
              THEN TRY_CAST(replace(replace(user_id, 'U', ''), 'C', '') AS BIGINT) END AS user_num
  FROM predict_requests WHERE starts_with(user_id, 'U')
), seen AS (
  SELECT DISTINCT a.user_id, a.product_id FROM property_actions a WHERE a.user_id IN (SELECT user_id FROM req)
), zones AS (
  SELECT DISTINCT s.user_id, l.district, l.municipality, l.parish, l.operation
  FROM seen s JOIN listings l ON s.product_id = l.product_id
), cand AS (
  SELECT DISTINCT q.request_id, q.user_id, q.user_num, l.product_id
  FROM req q JOIN zones z ON z.user_id = q.user_id
  JOIN listings l ON l.district = z.district AND l.operation = z.operation
   AND (q.level = 'district' OR l.municipality = z.municipality)
   AND (q.level <> 'parish' OR l.parish = z.parish)
  WHERE q.level IS NOT NULL AND q.user_num IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = q.user_id AND s.product_id = l.product_id)
), scored AS (
  SELECT c.request_id, c.user_id, c.product_id, CAST(""" + _DOT + """ AS FLOAT) AS prediction
  FROM cand c JOIN user_factors u ON u.user_num = c.user_num JOIN item_factors i ON i.product_id = c.product_id
)
SELECT request_id, user_id, product_id, prediction,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY prediction DESC, product_id) AS INTEGER) AS rank
FROM scored WHERE NOT isnan(prediction) AND prediction >= 3
"""
