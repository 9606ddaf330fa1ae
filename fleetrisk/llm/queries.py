"""The corpus operators applied to whole tables: one function per job, each
taking the session and the folder that holds the tables as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.llm import (
    bpe,
    embeddings,
    language,
    nearest,
    ngrams,
    packing,
    passages,
    resampling,
    simhash,
    spelling,
    substrings,
    wrappers,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """The third of all documents that language identification never learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 100-byte strings that occur earlier."""
    clean = substrings.remove_repeats(_table(spark, folder, "documents"))
    return clean.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate class of each document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learned from two thirds of the labels."""
    docs = _table(spark, folder, "documents")
    machines = language.fit(docs.filter(~held_out()).select("doc_id", "text", "lang"))
    found = language.identify(docs, machines)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    texts = bpe.decode(bpe.encode(_table(spark, folder, "documents"), ranks), ranks)
    return texts.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate class of each embedding."""
    return embeddings.near_duplicates(_table(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    whole = F.expr("transform(embedding, x -> cast(floor(1024 * cast(x as double)) as long))")
    sound = F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < float('infinity'))")
    rows = _table(spark, folder, "embeddings").filter(sound).select("vec_id", whole.alias("vector"))
    return nearest.top_products(rows, rows.filter("vec_id % 100 = 0"), 10)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page."""
    return wrappers.main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under an n-gram model of all of them."""
    return ngrams.score(_table(spark, folder, "documents"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn for their likeness to the benchmark's texts, with every document's weight."""
    drawn = resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The frequent words of all documents, each with the word it is probably a variant of."""
    return spelling.variants(_table(spark, folder, "documents"))


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without runs of 20 words that occur earlier."""
    clean = passages.remove_repeats(_table(spark, folder, "documents"))
    removed = F.expr("aggregate(removed, 0L, (n, run) -> n + run.end - run.start)")
    return clean.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
