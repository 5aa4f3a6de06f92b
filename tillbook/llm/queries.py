"""Queries that run each corpus operator with production settings on a full table from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.documents import in_fold
from tillbook.llm.embedding_dedup import group_similar_embeddings
from tillbook.llm.exact_dedup import exact_duplicates
from tillbook.llm.html_extraction import extract_articles, fit_extractor
from tillbook.llm.language_id import fit_language_model, identify_languages
from tillbook.llm.line_dedup import drop_repeated_lines
from tillbook.llm.mixing import plan_mix, round_robin_weights
from tillbook.llm.packing import pack_documents
from tillbook.llm.simhash import simhash_groups
from tillbook.llm.toxicity import fit_toxicity_model, score_toxicity
from tillbook.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    fit_url_model,
    classify_urls,
    match_rules,
)
from tillbook.sources.tables import read_table

SOURCE_WEIGHTS = round_robin_weights((1, 2, 3))
URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by five or more documents, and return line counts and a SHA-256 of each cleaned text."""
    cleaned = drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with source weights 1, 2, 3 assigned round-robin."""
    return plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).takes()


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, n_folds=5)
    model = fit_language_model(docs.where(F.col("doc_id").isNotNull() & ~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by rule, falling back to a tree model trained on the rule-labelled URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, URL_RULES, fit_url_model(match_rules(pages, URL_RULES))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in 1024-token sequences that match the corpus source proportions."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95 and its resulting near-duplicate group."""
    return group_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalization and identify the document to retain in each group."""
    return exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "document_key"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of four folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, n_folds=4)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component, linking fingerprints within Hamming distance 3."""
    return simhash_groups(read_table(spark, data_dir, "documents")).drop("document_key")


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_articles(pages, fit_extractor(pages)).select(
        "page_id", "url", "text", "n_chars"
    )
