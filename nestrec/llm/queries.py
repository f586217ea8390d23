"""The operators applied to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestrec.llm import (
    decontaminate,
    licences,
    mixing,
    ngram_quality,
    page_text,
    repeated_passages,
    secret_scan,
    simhash,
    top_products,
    whitening,
)
from nestrec.tables import load

#: The documents name no domain, so their sources are dealt to four domains by a checksum of the name.
MIXTURE_LEVELS = {"domain": "concat('domain', crc32(coalesce(source, '')) % 4)", "lang": "lang", "source": "source"}
#: Target weights among siblings; nodes that are not named weigh 1.
MIXTURE_WEIGHTS = {("domain0",): 4.0, ("domain1",): 3.0, ("domain2",): 2.0, ("domain3",): 1.0,
                   **{(f"domain{i}", "en"): 3.0 for i in range(4)}}


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of documents labelled good and not toxic."""
    return load(spark, data_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def toxic_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of documents labelled toxic."""
    return load(spark, data_dir, "labels").where("toxic = 1").select("doc_id")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the trusted ones, and whether it is kept."""
    return ngram_quality.judge(load(spark, data_dir, "documents"), trusted_ids(spark, data_dir),
                               toxic=toxic_ids(spark, data_dir)).drop("content")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(load(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the score of the aligned copy."""
    return decontaminate.leaks(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, and the spans with a digest of the known formats."""
    found = secret_scan.scan(load(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("secrets", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select(
        "doc_id", number(secret_scan.ASSIGN).alias("n_assign"), number(secret_scan.ACCESS).alias("n_access"),
        number(secret_scan.HEX).alias("n_hex"), F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"), number(secret_scan.RANDOM).alias("n_random"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is used in a mixture of the corpus's own size that meets the target weights."""
    docs = load(spark, data_dir, "documents")
    return mixing.mix(docs, MIXTURE_LEVELS, MIXTURE_WEIGHTS, mixing.words("text")).select(
        "doc_id", F.expr(MIXTURE_LEVELS["domain"]).alias("domain"), "lang", "source", "repeats")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every twentieth embedding, among all."""
    return top_products.top_products(load(spark, data_dir, "embeddings"), "vec_id % 20 = 0", k=20, scale=64)


def licence_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements of every document, by paragraph."""
    return licences.find_licences(load(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = load(spark, data_dir, "pages").select("page_id", "url", "html")
    return page_text.extract(pages).withColumn("n_chars", F.length("text").cast("long"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 16 strongest components of all, scaled to variance one."""
    return whitening.whiten(load(spark, data_dir, "embeddings"), most=16, scale=64, shift=1_000_000)


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 or more words that occurred earlier, as counts and a digest."""
    left = repeated_passages.drop_repeated(load(spark, data_dir, "documents"), window=20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
