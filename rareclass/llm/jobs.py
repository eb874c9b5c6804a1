"""Corpus jobs over whole tables: each takes (spark, data_dir) and returns one row per record."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.llm import alignment, benchmarks, bpe, mixing, packing, pages, quality, simhash, substrings, suffixes, toxicity, vectors
from rareclass.llm.spreading import stored
from rareclass.operators.ranking import number_rows
from rareclass.workspace import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    return bpe.count_tokens(_table(spark, data_dir, "documents"), vocabulary(), limit=1024)


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, near-duplicate group and survival of every embedding."""
    return vectors.near_vectors(_table(spark, data_dir, "embeddings"), least=0.9)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many stand in passages of earlier documents, and a digest of the others."""
    kept = substrings.remove_passages(_table(spark, data_dir, "documents"), width=13)
    return kept.select("doc_id", F.col("kept.units").alias("n_words"), F.col("kept.removed").alias("n_removed"),
                       F.sha2("kept.text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and class of every document; ``held_out`` marks those whose labels weren't learnt from."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(~toxicity.held_out("doc_id"))
    model = quality.fit_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return (docs.select("doc_id", toxicity.held_out("doc_id").alias("held_out"), model.score(docs).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, with the share of each item's shingles found there."""
    return benchmarks.leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), size=5, least=0.8)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document, how many stand in strings that occur earlier, and a digest of the others."""
    kept = suffixes.remove_repeated_bytes(_table(spark, data_dir, "documents"), width=100)
    return kept.select("doc_id", F.col("kept.units").alias("n_bytes"), F.col("kept.removed").alias("n_removed"),
                       F.col("kept.spans").alias("n_spans"), F.sha2("kept.text", 256).alias("kept_sha256"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model learnt from the labels that aren't held out."""
    labels = _table(spark, data_dir, "labels").where(~toxicity.held_out("doc_id"))
    return toxicity.fit_toxicity(_table(spark, data_dir, "documents"),
                                 labels.select("doc_id", F.col("toxic").alias("label")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and class of every document; ``held_out`` marks those whose labels weren't learnt from."""
    docs = _table(spark, data_dir, "documents")
    return (docs.select("doc_id", toxicity.held_out("doc_id").alias("held_out"),
                        toxicity_model(spark, data_dir).score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract_text(_table(spark, data_dir, "pages"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 1024 tokens."""
    return pack(spark, _table(spark, data_dir, "documents"), data_dir)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    return alignment.align_tokenizers(_table(spark, data_dir, "documents"), vocabulary(), pieces)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix of all documents whose sources, in order of name, weigh 1, 2, 3 and so on again."""
    docs = _table(spark, data_dir, "documents")
    names = number_rows(docs.select("source").distinct(), [F.col("source").asc_nulls_last()])
    return mixing.mix_sources(docs, names.select("source", ((F.col("position") - 1) % 3 + 1).alias("weight")), most_copies=3)


def keep_civil(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't predict to be toxic.

    Null and empty texts are judged by the score of a text without words. Repeated rows are
    judged alike; an empty table stays empty.
    """
    return docs.where(toxicity_model(spark, data_dir).score("text") < 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every near-duplicate group: the one with the smallest id, or any if none has an id.

    Rows are compared by their text alone, so that of a row given twice one stays, also if it
    has no id. Null and empty texts are alike.
    """
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    groups = stored(simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), shingle_words=3, max_bits=3)
                    .select(F.col("doc_id").alias("row"), "component_id"))
    shared = groups.where("row <> component_id").select("component_id").distinct()
    members = groups.join(shared, "component_id").join(rows.select("row", "doc.doc_id"), "row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    others = members.select("row").join(first.select("first.row"), "row", "left_anti")
    return rows.join(others, "row", "left_anti").select("doc.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that documents with smaller ids hold.

    A text that loses nothing stays as it is, also a null or empty one; documents of which
    nothing is left go. Rows of one id are not compared with each other, and those without
    an id count as the last. Columns may have any names.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    kept = substrings.remove_passages(docs.select("doc_id", "text", F.struct(F.lit(0), *others).alias("others")), width=13)
    changed = F.col("kept.removed") > 0
    columns = {"doc_id": F.col("doc_id"), "text": F.when(changed, F.decode("kept.text", "UTF-8")).otherwise(F.col("text"))}
    columns |= {c: F.col("others")[c] for c in others}
    if "n_chars" in others:
        length = F.char_length(columns["text"]).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(changed, length).otherwise(columns["n_chars"])
    return (kept.where(~changed | (F.col("kept.removed") < F.col("kept.units")))
            .select(*[columns[c].alias(c) for c in docs.columns]))


def keep_free_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item.

    Null and empty texts contain none. Repeated rows are judged alike, and an empty
    benchmark table removes nothing.
    """
    return benchmarks.without_leaks(docs, _table(spark, data_dir, "benchmark"), size=5, least=0.8)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 1024 tokens; each document ends with token 2.

    A null or empty text is that token alone. Repeated rows are packed each; other columns
    than id and text are not read.
    """
    return packing.pack_documents(docs, vocabulary(), end_id=2, capacity=1024)
