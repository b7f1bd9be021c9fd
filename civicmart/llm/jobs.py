"""The text operations applied to whole tables: one function of (session, folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.llm import (
    chat_format,
    decontaminate,
    html_blocks,
    language_id,
    merkle_manifest,
    quality_classifier,
    quality_rules,
    repeated_bytes,
    repeated_passages,
    sentencepiece_codec,
    simhash,
    source_divergence,
)
from civicmart.llm import personal_data as pii
from civicmart.session import fresh_folder, work_root
from civicmart.sources.tables import read_table


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether the rule cascade keeps it."""
    docs = read_table(spark, folder, "documents")
    rules = quality_rules.order_rules(quality_rules.DEFAULT_RULES, quality_rules.sample_texts(docs))
    judged = docs.select("doc_id", quality_rules.judge_and_measure(rules)(docs["text"]).alias("v"))
    return judged.select("doc_id", "v.*")


def token_ids(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    docs = read_table(spark, folder, "documents")
    encode = sentencepiece_codec.encode(sentencepiece_codec.read_model(model_path))
    return docs.select("doc_id", encode(docs["text"]).alias("t")).select("doc_id", "t.*")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of test items, and of which items."""
    docs = read_table(spark, folder, "documents")
    found = decontaminate.find_contamination(docs.select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.item_ids", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the least id of its near-duplicate group."""
    work_root(spark)
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from labelled documents outside the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    identify = language_id.identify_language(language_id.learn_lexicons(docs.filter(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), identify(docs["text"]).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once for each of its participants."""
    return chat_format.rotate_perspectives(read_table(spark, folder, "conversations"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages")
    extract = html_blocks.main_text(html_blocks.train_tree(*html_blocks.read_labelled_blocks()))
    return pages.select("page_id", "url", extract(pages["html"]).alias("found")).select("page_id", "url", "found.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of junk and of abuse in every document, and whether both are below one half."""
    docs = read_table(spark, folder, "documents")
    aspects = {"junk": quality_classifier.JUNK_LABELLERS, "abuse": quality_classifier.ABUSE_LABELLERS}
    score = quality_classifier.classify(quality_classifier.train_scorers(docs, aspects))
    return docs.select("doc_id", score(docs["text"]).alias("bad")).select(
        "doc_id", "bad.junk", "bad.abuse", ((F.col("bad.junk") < 0.5) & (F.col("bad.abuse") < 0.5)).alias("kept")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, and how many identifiers of each kind."""
    found = pii.find_personal_data(read_table(spark, folder, "documents"), fresh_folder(spark, "personal-data"))
    return found.select(
        F.col("id").alias("doc_id"),
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in pii.KINDS),
        F.sha2(pii.listed_spans(pii.KINDS), 256).alias("base_sha256"),
        pii.listed_spans((*pii.KINDS, pii.TERM)).alias("spans"),
    )


def first_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat an earlier passage, and a digest of the others."""
    kept = repeated_passages.remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of every document occur elsewhere too, in strings of 200 or more, and a digest of the others."""
    kept = repeated_bytes.remove_repeated_bytes(read_table(spark, folder, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs that every document is in the manifest of them all, checked on texts of which some lost their line breaks.

    Documents whose id has an even CRC-32 are altered, which the check must find unless they had no line break.
    """
    docs = read_table(spark, folder, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaf = merkle_manifest.row_digest(*fields, F.col("text"))
    altered = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.contains("text", F.lit("\n"))
    changed = merkle_manifest.row_digest(*fields, F.translate("text", "\n", ""))
    rows = docs.select(
        F.col("source").alias("group"), F.col("doc_id").alias("id"), leaf.alias("leaf"), F.when(altered, changed).alias("claimed")
    ).withColumn("claimed", F.coalesce("claimed", "leaf"))
    proofs = merkle_manifest.prove(merkle_manifest.build_manifest(rows, fresh_folder(spark, "manifest")))
    return proofs.select(
        F.col("id").cast("long").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"),
        F.col("folded").alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )


def divergent_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the word use of each source departs from the others of its language, and the terms typical of it."""
    return source_divergence.source_divergence(read_table(spark, folder, "documents"), fresh_folder(spark, "term-counts"))
