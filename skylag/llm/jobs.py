"""Ready-to-run corpus jobs: one function of (spark, data_dir) each.

``data_dir`` holds the tables ``documents`` (doc_id, text, lang, source, n_chars),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm import (
    filter_audit,
    inner_products,
    language_id,
    mixing,
    packing,
    rans,
    repeated_passages,
    secret_scan,
    sharding,
    simhash,
    url_filters,
    vector_codes,
)
from skylag.session import scratch_path

SEQUENCE_TOKENS = 4096
SHARDS = 16
WORDS_PER_SHINGLE = 4
MAX_BITS = 4
NEIGHBOURS = 10
URL_RULES = (
    url_filters.Rule("block", "net", "/"),
    url_filters.Rule("allow", "example.net", "/en/"),
    url_filters.Rule("block", "example.com", "/de/"),
    url_filters.Rule("allow", "org", "/fr/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as compressed files and list each document's place and checksum, as read back."""
    path = scratch_path(spark, "token-files")
    rans.write_tokens(rans.tokens_in_id_order(_table(spark, data_dir, "documents")), path)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return rans.read_tokens(spark, path).select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: about one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model that has not seen the held-out ones."""
    docs = _table(spark, data_dir, "documents")
    model = language_id.train(docs.filter(~held_out()), "doc_id", "text", "lang")
    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return language_id.classify(rows, "text", model, keep=["doc_id", "held_out"])


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and list where each piece went."""
    pieces = packing.cut_documents(_table(spark, data_dir, "documents"), SEQUENCE_TOKENS)
    listed = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "part", "nth")
    return packing.pack_pieces(listed, SEQUENCE_TOKENS)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into shards by id, and show where they would go with one shard more."""
    tree = sharding.even_tree(SHARDS)
    text = F.col("text").cast("binary")
    rows = _table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rows = sharding.assign_shards(rows, "doc_id", sharding.with_new_region(tree, SHARDS), "grown_shard")
    placed = sharding.place_in_shards(rows, "doc_id", tree)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents and give those within a few bits of each other one class id."""
    found = simhash.near_duplicate_classes(_table(spark, data_dir, "documents"), WORDS_PER_SHINGLE, MAX_BITS)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by URL rules that also reach the addresses it is linked with as the same page."""
    pages = _table(spark, data_dir, "pages")
    links = url_filters.page_links(pages, "url", "html")
    judged = url_filters.judge_pages(pages.select("page_id", "url"), links, URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return vector_codes.nearest_neighbours(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", 100, NEIGHBOURS)


def best_embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding, in whole numbers of 1/1024."""
    vectors = _table(spark, data_dir, "embeddings")
    return inner_products.best_products_of(vectors, "vec_id", "embedding", 100, NEIGHBOURS, 1024)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights and show how many words of each document the mix takes."""
    docs = _table(spark, data_dir, "documents")
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    planned = mixing.plan_copies(sized, "doc_id", "source", "size")
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return planned.select("doc_id", "size", "source_size", "target", taken)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the secrets in every document: counts of the fixed kinds, a digest of their places, and all places."""
    spans = secret_scan.with_secret_spans(_table(spark, data_dir, "documents").select("doc_id", "text"), "text")
    found = F.col("secret_spans")
    counts = [F.size(secret_scan.of_kinds(found, k)).cast("long").alias(f"n_{k}") for k in secret_scan.BASE_KINDS]
    base = secret_scan.as_text(secret_scan.of_kinds(found, *secret_scan.BASE_KINDS))
    digest = F.sha2(base.cast("binary"), 256).alias("base_sha256")
    return spans.select("doc_id", *counts, digest, secret_scan.as_text(found).alias("spans"))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every passage of 50 bytes or more that a document with a smaller id holds, and digest what is left."""
    left = repeated_passages.without_repeats(_table(spark, data_dir, "documents"))
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order of the filters."""
    return filter_audit.filter_interactions(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
