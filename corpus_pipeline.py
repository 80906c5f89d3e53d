"""From raw documents to token-id files: a corpus pipeline in five stages.

Each stage takes the documents that the one before it kept.  The first four
return whole rows of the documents table; the last one writes the token ids and
reports what the files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm import decontamination, language_id, simhash, token_arrays
from weekcast.llm.common import table, without_ids
from weekcast.llm.results import tokenizer_file, with_mix
from weekcast.session import run_dir

LEAST_SCORE = 0.5
# Share of all tokens that the mix takes, each document once at most.
MIX_SHARE = 0.9
# Words remembered by each worker while writing token ids; the earlier stages' models share its memory.
CACHED_WORDS = 130_000


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those that no one language explains better than all others together."""
    vocabulary = tokenizer_file("piece_bpe_32k.model")
    model = language_id.fit(docs.where(~language_id.held_out()), vocabulary)
    judged = language_id.predict_language(docs, vocabulary, model)
    return without_ids(docs, judged.where((F.col("lang_pred") == language_id.UNKNOWN) | (F.col("score") < LEAST_SCORE)))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Of rows that share an id one stays; rows without an id all stay.
    """
    groups = simhash.near_duplicate_groups(docs, width=4, max_distance=4)
    kept = without_ids(docs, groups.where("doc_id <> component_id"))
    if docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).union(kept.where("doc_id is null"))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    return decontamination.without_contaminated(docs, table(spark, data_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take nine tenths of the tokens, trimming the domains, languages and sources that have more than their share."""
    return without_ids(docs, with_mix(docs, MIX_SHARE, max_epochs=1).where("copies = 0"))


def token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token ids of what is left and report each document's place in the files."""
    folder = run_dir(spark, "corpus-token-ids")
    token_arrays.write_token_files(docs, folder, tokenizer_file("word_bpe_49k.json"), end_id=1,
                                   cached=CACHED_WORDS)
    return token_arrays.token_file_report(spark, folder)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("mix", mixed),
    ("token files", token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents table, each one's result written before the next one reads it."""
    docs, folder = table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
