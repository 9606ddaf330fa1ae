"""From raw documents to training sequences.

Each stage takes the documents that the one before it kept, and all but the
last return rows with the columns of ``documents`` and the row's number.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.llm import language, packing, simhash, substrings
from fleetrisk.llm.common import shared_folder
from fleetrisk.llm.queries import held_out, tokenizer_file


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a letter, labelled with their language.

    Only texts that are null or have no letter go.  A missing label is filled
    in; it is ``und`` when there are no labels to learn from.  Ids may be
    missing or shared by different texts, so every row gets a number of its
    own, ``row``, that follows the order of the ids.
    """
    machines = language.fit(docs.filter(~held_out()).select("doc_id", "text", "lang"))
    rows = docs.filter(language.has_letter(F.col("text"))).orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    found = language.identify(rows.select(F.struct(*rows.columns).alias("doc"), "text"), machines, id_col="doc")
    return found.select("doc_id.*", "lang_pred").withColumn("lang", F.coalesce("lang", "lang_pred")).select(*rows.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first row of each group of near-duplicates; rows without id come last."""
    first = simhash.near_duplicates(docs, id_col="row").filter("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return docs.join(first, "row").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All rows, without long passages that an earlier one has."""
    clean = substrings.remove_repeats(docs, id_col="row", whole_characters=True)
    clean = clean.select(F.col("doc_id").alias("row"), F.col("kept").cast("string").alias("text"))
    rest = docs.drop("text", "n_chars").join(clean, "row")
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, packed into training sequences; each piece names its document's id and row."""
    named = docs.select(F.struct("doc_id", "row").alias("doc"), "text")
    pieces = packing.pack(named, tokenizer_file("byte_bpe_50k.tiktoken"), id_col="doc")
    return pieces.select("doc_id.*", *pieces.columns[1:])


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeats),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; each writes its table."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    root = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (name, stage) in enumerate(STAGES):
        path = f"{root}/{i}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
