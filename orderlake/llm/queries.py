"""The corpus operators over whole landed tables, with production settings.

Each function takes a session and the folder of the tables and returns one
DataFrame; longer outputs are summed up as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (
    bpe, lexical, mixing, nearest, page_text, personal, quality, sharding, simhash, url_templates, whitening,
)
from orderlake.llm.tables import read

#: Score from which a document counts as good.
GOOD = 0.3


#: Number of shards that the corpus is written to.
SHARDS = 24

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and place of every document, by equal bytes in order of id."""
    text = F.coalesce("text", F.lit(""))
    sizes = read(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shard_by_bytes(sizes, SHARDS, "size", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"))


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's url."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url")
    return url_templates.judge_urls(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "template")


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    model = page_text.fit_extractor()
    return (read(spark, tables_dir, "pages")
            .select("page_id", "url", page_text.main_text(F.col("html"), model).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def find_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = read(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest.nearest(vectors, vectors.where("id % 50 = 0"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is one of the fifth that no label is learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> dict:
    """The classifier learned from the labels outside the held-out fifth."""
    labels = read(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    return quality.fit_quality(docs, labels)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document."""
    docs = read(spark, tables_dir, "documents")
    model = quality_model(spark, docs, tables_dir)
    return (docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                        quality.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents sampled to the target shares, with the rate of each."""
    return mixing.mix(read(spark, tables_dir, "documents")).select(
        "doc_id", "source", "lang", F.col("mix_topic").alias("topic"),
        F.col("mix_tokens").alias("tokens"), F.col("mix_rate").alias("rate"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens and the digests of its ids and of the
    text they decode to."""
    codec = bpe.BytePairCodec(spark, bpe.read_ranks())
    return (read(spark, tables_dir, "documents").select("doc_id", codec.round_trip(F.col("text")).alias("coded"))
            .select("doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("coded.ids", 256).alias("ids_sha256"),
                    F.sha2("coded.decoded", 256).alias("decoded_sha256")))


#: Components that whitened embeddings keep.
COMPONENTS = 16


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on its first principal components, one row each, with
    its squared distance from the mean (times the square of ``n``).

    Entries are taken as whole 64ths, shifted so that all are positive."""
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    rows = (read(spark, tables_dir, "embeddings").where(whitening.finite(F.col("embedding")))
            .select("vec_id", whole.alias("vector")))
    model = whitening.fit_whitening(rows, "vector", COMPONENTS)
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if model is None:
        return spark.createDataFrame([], schema)
    sums = F.array(*[F.lit(s) for s in model.sums])
    explained = F.array(*[F.lit(float(e)) for e in model.explained[:COMPONENTS]]).cast("array<double>")
    # In decimals, since the squares pass 64 bits on the way in large tables.
    deviation = F.aggregate(
        F.zip_with("vector", sums, lambda x, s: (x * model.n - s).cast("decimal(19,0)")),
        F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    return (rows.select("vec_id", deviation.cast("long").alias("deviation"),
                        F.posexplode(model.whiten(F.col("vector"), COMPONENTS)).alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = read(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    items = read(spark, tables_dir, "benchmark").select(F.col("item_id").alias("id"), "text")
    return lexical.rank_texts(docs, items).withColumnRenamed("query_id", "item_id")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document: how much of each known format, a
    digest of these places, and the places of all that was found."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal.personal_spans(F.col("text"), personal.learn_cues(docs)).alias("spans"))
    known = F.filter("spans", lambda s: s["known"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(known, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal.KINDS), F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
