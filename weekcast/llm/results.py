"""One function per corpus result, each taking ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm import (decontamination, language_id, mixing, repeated_text, shingle_join, simhash, token_arrays,
                          token_counts, url_filter, vector_codes, warc)
from weekcast.llm.common import table
from weekcast.operators.joins import join_back
from weekcast.session import materialize, run_dir


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    return simhash.near_duplicate_groups(table(spark, data_dir, "documents"), width=4, max_distance=4)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in a 10-word window of a benchmark item, and the items concerned."""
    hits = decontamination.benchmark_hits(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return decontamination.hit_report(hits)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096; starts with an empty count store."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"),
                                     run_dir(spark, "token-counts"), limit=4096)


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to files and report what the files hold, document by document."""
    folder = run_dir(spark, "token-ids")
    token_arrays.write_token_files(table(spark, data_dir, "documents"), folder,
                                   tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_arrays.token_file_report(spark, folder)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones; ``held_out`` marks the rest."""
    docs, vocabulary = table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model")
    model = language_id.fit(docs.where(~language_id.held_out()), vocabulary)
    return language_id.predict_language(docs, vocabulary, model).select(
        "doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score")


PAGE_RECORD = "urn:page:"


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record and report, page by page, what the archives hold.

    Payloads of 100 bytes or more are stored once; repeats become revisits.
    """
    warc.register(spark)
    pages = table(spark, data_dir, "pages").select("page_id", "url", F.col("html").cast("binary").alias("payload"))
    record = F.concat(F.lit(PAGE_RECORD), F.col("page_id").cast("string"))
    refers = F.concat(F.lit(PAGE_RECORD), F.col("first").cast("string"))
    folder = run_dir(spark, "page-archive")
    (warc.with_revisits(pages, "page_id")
     .select("record_type", record.alias("record_id"), refers.alias("refers_to"), F.col("url").alias("target_uri"),
             F.lit(None).cast("string").alias("date"), F.concat(F.lit("sha256:"), "payload_digest").alias("payload_digest"),
             "payload_bytes", F.when(F.col("record_type") == warc.RESPONSE, F.col("payload")).alias("payload"))
     .write.format("warc").mode("append").save(folder))
    read = spark.read.format("warc").load(folder)
    return read.select(
        _page_number("record_id").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", _page_number("refers_to").alias("refers_to"), "target_uri")


def _page_number(record: str) -> Column:
    return F.col(record).substr(F.lit(len(PAGE_RECORD) + 1), F.length(record)).cast("long")


# Host and path rules of the page filter; the longest one that fits decides.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
             "net/fr/": "block"}


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked: by a rule, or else by trees trained on rule-judged URLs."""
    return url_filter.judge(table(spark, data_dir, "pages"), URL_RULES)


MIX_LEVELS = ["domain", "lang", "source"]
# Domains by the last digit of a source's name; sources without one are in "other".
DOMAINS = ["web", "books", "news", "reference"]
# Target weights of the domains. Languages and sources within one are weighted by the square root of their tokens.
MIX_WEIGHTS = {("web",): 4, ("books",): 3, ("news",): 2, ("reference",): 1, ("other",): 1}


def with_mix(docs: DataFrame, budget_share: float, max_epochs: int) -> DataFrame:
    """How often each document enters a mix by domain, language and source.

    The domains share the budget by ``MIX_WEIGHTS``; what one cannot fill goes to the others.
    """
    digit = F.regexp_extract("source", r"([0-9])$", 1)
    domain = F.coalesce(F.get(F.array(*map(F.lit, DOMAINS)), digit.try_cast("int") % len(DOMAINS)), F.lit("other"))
    sized = materialize(docs.select(
        "doc_id", domain.alias("domain"), "lang", "source",
        mixing.token_length(F.col("text"), tokenizer_file("piece_bpe_32k.model")).alias("n_tokens")))
    return mixing.mix(sized, MIX_LEVELS, "n_tokens", MIX_WEIGHTS, budget_share=budget_share, max_epochs=max_epochs)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of each document in a mix as large as the corpus with weighted domains, which favours small languages and sources."""
    return with_mix(table(spark, data_dir, "documents"), budget_share=1.0, max_epochs=4)


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that also occur elsewhere."""
    kept = repeated_text.without_repeated_text(table(spark, data_dir, "documents"), length=400)
    return kept.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
                       "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's code of 16 bytes, how far the code is off, and how far those of its label are off together."""
    codes = vector_codes.compress(table(spark, data_dir, "embeddings"), run_dir(spark, "vector-codes"))
    if codes is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    rows = materialize(codes.rows.select("row.vec_id", F.coalesce(F.col("row.label").cast("string"), F.lit("none")).alias(
        "label"), F.lower(F.hex("code")).alias("code"), "error"))
    by_label = rows.groupBy("label").agg(F.sum("error").alias("label_error"))
    return join_back(rows, by_label, ["label"]).select(
        "vec_id", "code", "error", "label_error", F.lit(codes.digest()).alias("codebooks_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with four fifths of their 5-word shingles in common, directly or through others."""
    return shingle_join.similar_documents(table(spark, data_dir, "documents"), width=5, percent=80)
