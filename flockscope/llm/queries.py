"""Ready-made runs of this package's operators over a folder of Parquet tables.

Each function takes ``(spark, folder)`` and reads whole tables: ``documents``
(``doc_id, text, lang, source``), ``labels`` (``doc_id, quality``) or ``embeddings``
(``vec_id, embedding, label``). Tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names on the driver's machine.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flockscope.llm import (
    credentials,
    fill_middle,
    language,
    line_labels,
    minhash,
    mixing,
    packing,
    phrases,
    quality_score,
    sharding,
    simhash_dedup,
    vector_dedup,
)
from flockscope.llm.rows import with_next
from flockscope.session import fresh_dir, read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer that documents are packed with."""
    return Path(tokenizer_file("word_bpe_49k.json", folder)).read_text(encoding="utf-8")


def _part(row_id: str, parts: int) -> Column:
    """A fixed part from 0 for each id, by the CRC-32 of the id as text; null for a null id."""
    return F.crc32(F.col(row_id).cast("string").cast("binary")) % parts


def _known_quality(labels: DataFrame) -> DataFrame:
    """One quality label per document; contradicting ones are left out."""
    known = labels.where("quality IN (0, 1)").groupBy(F.col("doc_id").alias("labelled_id"))
    return known.agg(F.min("quality").alias("good"), F.max("quality").alias("most")).where("good = most").drop("most")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels, by document id, is held out for evaluation."""
    path = fresh_dir(spark, "text-features")
    documents = read_table(spark, folder, "documents")
    documents.select("doc_id", quality_score.features_of(F.col("text")).alias("features")).write.parquet(path)
    described = spark.read.parquet(path)
    labels = _known_quality(read_table(spark, folder, "labels")).where(_part("labelled_id", 4) != 2)
    model = quality_score.fit_quality_model(described.join(labels, F.col("doc_id") == F.col("labelled_id")), "features", "good")
    scored = described.withColumn("score", quality_score.score_of(F.col("features"), model))
    return scored.select(
        "doc_id",
        F.coalesce(_part("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in every document: counts by pattern, a digest of the pattern matches, and all spans."""
    found = read_table(spark, folder, "documents").select("doc_id", credentials.secret_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        count("novel").alias("n_novel"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of every document lies in sequences of 2048 tokens, with a checksum of each piece."""
    pieces = packing.pack(read_table(spark, folder, "documents"), "doc_id", "text", tokenizer_json())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), F.col("document_tokens").alias("doc_tokens"), "sequence_id", "offset"
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.98 or more."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding", "label")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in three bits at most."""
    near = simhash_dedup.near_duplicates(read_table(spark, folder, "documents"), "doc_id", "text")
    return near.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def line_model(documents: DataFrame, labels: DataFrame) -> line_labels.LineModel:
    """The model of content and boilerplate lines, trained on up to 1000 labelled documents."""
    # Choosing the ids first means that only these documents' texts take part in the join.
    some = _known_quality(labels).orderBy(F.xxhash64("labelled_id")).limit(1000)
    labelled = documents.select("doc_id", "text").join(F.broadcast(some), F.col("doc_id") == F.col("labelled_id"))
    return line_labels.fit_line_model(labelled, "text", "good", 1000)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, line and repetition counts of every document, and whether it is kept as content."""
    documents = read_table(spark, folder, "documents")
    judged = line_labels.judge(F.col("text"), line_model(documents, read_table(spark, folder, "labels")))
    return documents.select("doc_id", judged.alias("verdict")).select("doc_id", "verdict.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by target weight takes of every document."""
    mixed = mixing.mix(read_table(spark, folder, "documents"), "doc_id", "text", "source")
    taken = F.col("passes") * F.col("size") + F.col("extra")
    return mixed.select("doc_id", "size", "source_size", "target", taken.cast("bigint").alias("taken"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    placed = sharding.shard_documents(read_table(spark, folder, "documents"), "doc_id", "text", 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the documents, by id, is held out for evaluation."""
    documents = read_table(spark, folder, "documents")
    pieces = language.vocabulary_pieces(tokenizer_file("piece_bpe_32k.model"))
    model = language.fit_language_model(documents.where(_part("doc_id", 3) != 1), "doc_id", "text", "lang", pieces)
    return documents.select("doc_id", language.language_of(F.col("text"), model).alias("found")).select(
        "doc_id",
        F.coalesce(_part("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
        F.col("found.language").alias("lang_pred"),
        F.col("found.score").alias("score"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and how alike it is to those of an edited copy and of the next document.

    In the edited copy, the last quarter of the text gives way to the start of the next document.
    """
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, folder, "documents").select("doc_id", text.alias("text"))
    printed = documents.withColumn("print", minhash.fingerprint(F.col("text")))
    paired = with_next(printed, "doc_id", ["text", "print"]).withColumn("n_chars", F.char_length("text"))
    replaced = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - replaced), F.substring("next_text", F.lit(1), replaced))
    described = paired.select("doc_id", "n_chars", edited.alias("edited"), "print", "next_print").withColumn("edited_print", minhash.fingerprint(F.col("edited")))
    return described.select(
        "doc_id",
        F.col("n_chars").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.lower(F.hex("print")).alias("fingerprint"),
        F.lower(F.hex("edited_print")).alias("edited_fingerprint"),
        minhash.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        minhash.likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return minhash.near_duplicates(read_table(spark, folder, "documents"), "doc_id", "text")


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Half of the documents with their middle moved to the end, and whether the text can be restored, by digests."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    moved = documents.select("doc_id", fill_middle.fill_in_middle(F.col("text"), F.col("doc_id")).alias("made")).select("doc_id", "made.*")
    return moved.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words are most drawn to each other."""
    return phrases.collocations(read_table(spark, folder, "documents"), "text", "lang")
