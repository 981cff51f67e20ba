"""From raw documents to packed training sequences, in five stages.

Every stage reads what the one before it kept, as Parquet, and all but the last
return the columns of ``documents``. ``run`` applies them to a folder of tables.

A null text counts as an empty one: it is too short for the quality rules, and later stages pass it on.
Repeated rows are documents of their own until only one of each group of near duplicates is kept.
An empty table stays empty, and further columns, whatever their names, are passed on unchanged until
the texts are packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockscope.llm import credentials, line_labels, mixing, packing, simhash_dedup
from flockscope.llm.queries import line_model, tokenizer_json
from flockscope.llm.rows import free_name
from flockscope.session import fresh_dir, read_table


def _with_text(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """The given columns, with another column as the text and ``n_chars``, if there, counted anew."""
    changed = {"text": F.col(text), "n_chars": F.char_length(F.col(text)).cast("bigint")}
    return docs.select(*[changed[c].alias(c) if c in changed else F.col(f"`{c}`") for c in columns])


def keep_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves, or consist mostly of boilerplate lines."""
    model = line_model(docs, read_table(spark, sf_dir, "labels"))
    verdict = free_name(docs, "verdict")
    judged = docs.withColumn(verdict, line_labels.judge(F.col("text"), model))
    return judged.where(F.col(verdict)["kept"]).drop(verdict)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return simhash_dedup.drop_near_duplicates(docs, "text")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    clean = free_name(docs, "clean")
    return _with_text(docs.withColumn(clean, credentials.without_secrets(F.col("text"))), clean, docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its target share of words."""
    return _with_text(mixing.mixed_documents(docs, "text", "source"), "text", docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them in sequences of 2048 tokens."""
    return packing.pack(docs, "doc_id", "text", tokenizer_json())


STAGES = [
    ("quality rules", keep_content),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences made from a folder's documents; each stage's result is stored in the shared work folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"stage-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
