"""One entry point of ``(spark, root)`` for each text job over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.binary_search import sign_codes, top_k
from candlewick.llm.language_model import score_texts, train_language_model, units_of_texts, untrained_model
from candlewick.llm.main_text import extract_main_text, fit_main_text_model
from candlewick.llm.mixing import mix_sources
from candlewick.llm.phrase_search import find_passages
from candlewick.llm.pseudonyms import pseudonymise_documents
from candlewick.llm.quality import fit_quality_model, score_quality
from candlewick.llm.sentencepiece_codec import decode_ids, encode_texts, read_model
from candlewick.llm.simhash_dedup import near_duplicate_groups
from candlewick.llm.source_divergence import source_divergence
from candlewick.llm.tables import read_documents, stored, whole_text
from candlewick.llm.text_fingerprints import compare_edited, near_fingerprints
from candlewick.llm.token_alignment import align_texts, pair_counts, piece_bytes, read_byte_tokenizer, with_link_counts
from candlewick.sources.lake import load


def id_remainder(modulus: int) -> Column:
    """CRC-32 of ``doc_id`` as text, modulo ``modulus``: a fixed split of the documents."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; a third of the ids (``held_out``) never lends its labels to the model."""
    docs = read_documents(spark, root)
    labels = load(spark, root, "labels").filter(id_remainder(3) != 1)
    scored = score_quality(docs.select("doc_id", "text"), fit_quality_model(docs, labels))
    return scored.select(
        "doc_id", (id_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def sentencepiece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document; return the number of ids and digests of ids and decoded text."""
    model = read_model()
    docs = read_documents(spark, root).select("doc_id", whole_text().alias("text"))
    encoded = encode_texts(docs, model).select("doc_id", "ids")
    return decode_ids(encoded, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose fingerprints over three-word shingles differ in at most two bits."""
    groups = near_duplicate_groups(read_documents(spark, root), words=3, radius=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; a seventh of the ids (``held_out``) never trains the model."""
    docs = read_documents(spark, root)
    start = untrained_model(docs.filter(id_remainder(7) != 2))
    encoded = units_of_texts(docs, start[0])
    model, counts = train_language_model(encoded.filter(id_remainder(7) != 2), start=start)
    return score_texts(encoded, model, counts).select(
        "doc_id", (id_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents to one and a half times their words, with source weights 5, 2 and 1 in turn."""
    mix = mix_sources(read_documents(spark, root), weights=(5, 2, 1), share=1.5, cap=2)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "rate")


def text_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and an edited version; every hundredth id also counts its near documents.

    ``near_documents`` is the number of other documents within three bits (null
    where ``doc_id`` isn't divisible by 100).
    """
    prints = stored(compare_edited(read_documents(spark, root)), "text-fingerprints")
    near = near_fingerprints(prints.filter(F.col("doc_id") % 100 == 0), prints, radius=3)
    return prints.join(near.select(F.col("query").alias("doc_id"), F.col("near").alias("near_documents")), "doc_id", "left")


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with personal data replaced, and the kinds of what was found in it.

    The key comes from the environment variable PSEUDONYM_KEY; without it a
    public default makes runs comparable but protects nothing.
    """
    docs = read_documents(spark, root).select("doc_id", "text")
    return pseudonymise_documents(docs, pseudonym_key())


def pseudonym_key() -> bytes:
    """The secret behind the pseudonyms."""
    return os.environ.get("PSEUDONYM_KEY", "not a secret").encode()


def nearest_codes(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest binary codes of every hundredth embedding, among all embeddings."""
    codes = stored(sign_codes(load(spark, root, "embeddings")), "binary-search")
    return top_k(codes, codes.filter(F.col("vec_id") % 100 == 0), k=10)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_main_text(load(spark, root, "pages"), fit_main_text_model())
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Align the tokens of two tokenizers over every document; count how usual its links are in all documents."""
    pieces = read_model()
    aligned = align_texts(read_documents(spark, root).select("doc_id", "text"), read_byte_tokenizer(), pieces)
    digest = F.when(F.col("n_links") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "token-alignment")
    found = with_link_counts(aligned, pair_counts(aligned, len(piece_bytes(pieces))))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Count each document's words that lie in ten-word passages of benchmark items, and name the items by digest."""
    docs = read_documents(spark, root).select("doc_id", "text")
    found = find_passages(docs, load(spark, root, "benchmark"), words=10)
    stretches = F.zip_with("hit_to", "hit_from", lambda end, start: end - start)
    n_hit = F.aggregate(stretches, F.lit(0).cast("long"), lambda total, n: total + n)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and each source's ten most typical words."""
    return source_divergence(read_documents(spark, root), min_docs=10, top=10)
