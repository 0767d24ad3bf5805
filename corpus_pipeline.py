"""From raw documents to a tokenised training mix, one stage after the other.

Each stage takes ``(spark, docs, root)`` and returns the documents that it
leaves; ``root`` holds the tables that a stage may need beside them.  Between
stages the documents are written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.mixing import mix_sources
from candlewick.llm.pseudonyms import pseudonymise_documents
from candlewick.llm.quality import fit_quality_model, score_quality
from candlewick.llm.queries import pseudonym_key
from candlewick.llm.sentencepiece_codec import encode_texts, read_model
from candlewick.llm.simhash_dedup import near_duplicate_groups
from candlewick.llm.tables import read_documents, stored
from candlewick.sources.lake import load


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that are likelier bad than good."""
    model = fit_quality_model(docs, load(spark, root, "labels"))
    return score_quality(docs, model, "_score").filter("_score >= 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-identical ones."""
    groups = near_duplicate_groups(docs, words=3, radius=2)
    return docs.join(groups.filter("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi")


def hide_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by pseudonyms; ``n_chars`` follows the new text."""
    hidden = pseudonymise_documents(docs, pseudonym_key(), "_found")
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return hidden.select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or drop documents so that each source comes near its share of the mix."""
    copies = mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    taken = docs.join(copies.filter("_copies > 0"), "doc_id")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """SentencePiece ids of each document of the mix."""
    ids = encode_texts(docs.select("doc_id", "source", "lang", "text"), read_model())
    return ids.select("doc_id", "source", "lang", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("SimHash near-dedup", drop_near_duplicates),
    ("PII", hide_personal_data),
    ("mixing sources to target weights", mix_to_targets),
    ("SentencePiece encoding and decoding", tokenise),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_documents(spark, root)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), f"pipeline/{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, root)
