"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, data_dir) that works on everything its
predecessor kept.  ``run`` writes every stage's result to the shared checkpoint
folder and starts the next one from there, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm import jobs, language_id, mixing, packing, secret_scan, simhash
from skylag.session import write_and_reread


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in any language; a missing ``lang`` is filled with the predicted one.

    If no document names its language there is nothing to learn from, and all
    documents with a letter stay as they are.
    """
    model = language_id.train(docs, "doc_id", "text", "lang")
    if model is None:
        return docs.filter(language_id.has_letter(F.col("text")))
    known = language_id.classify(docs.select(F.struct("*").alias("_doc"), "text"), "text", model, keep=["_doc"])
    known = known.filter(F.col("lang_pred") != language_id.UNDETERMINED)
    lang = F.coalesce(F.col("_doc.lang"), "lang_pred").alias("lang")
    return known.select(*(lang if c == "lang" else F.col("_doc").getField(c).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates, the one with the smallest id.

    Different texts may share an id; each is judged on its own.
    """
    # Together these name a text; rows that agree in both are repeats.
    last = F.lit(2**63 - 1)
    names = {"_id": F.coalesce("doc_id", last), "_text": F.xxhash64("text")}
    named = docs.select(F.struct("*").alias("_doc"), "doc_id", "text").withColumns(names)
    classes = simhash.near_duplicate_classes(named, jobs.WORDS_PER_SHINGLE, jobs.MAX_BITS, keep=list(names))
    first = classes.groupBy("class").agg(F.min(F.struct(*names)).alias("first")).select("first.*")
    return named.join(first, list(names), "left_semi").dropDuplicates(list(names)).select("_doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret with a mask; all documents stay."""
    clean = secret_scan.mask_secrets(docs, "text")
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mixing.mix_sources(docs, "doc_id", "source", "text")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in pieces, each with its place in a training sequence."""
    return packing.pack_pieces(packing.cut_documents(docs, jobs.SEQUENCE_TOKENS), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs, _ = write_and_reread(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
