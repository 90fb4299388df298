"""Ready-made corpus jobs, each a function of ``(spark, tables_dir)``.

They apply the operators of this package to whole tables with production settings and reduce
bulky outputs (texts, ids) to digests that are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.alignment import align_tokens
from stationflow.llm.chat import format_conversations
from stationflow.llm.common import table, tokenizer_path
from stationflow.llm.decontaminate import contaminated
from stationflow.llm.html_text import extract_text
from stationflow.llm.line_dedup import add_documents, drop_repeated_lines
from stationflow.llm.packing import pack_documents
from stationflow.llm.passages import remove_repeated_passages
from stationflow.llm.quality import judge_quality
from stationflow.llm.simhash_dedup import near_duplicates
from stationflow.llm.token_counts import count_tokens
from stationflow.llm.token_files import read_documents, write_token_files
from stationflow.llm.toxicity import learn_terms, score_toxicity, training_sample
from stationflow.session import new_run_dir

CONTEXT_TOKENS = 1024
TOXIC_SCORE = 0.7


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents, by id, is held out from learning."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    terms, prior = learn_terms(training_sample(docs, labels.where(~held_out)))
    scores = score_toxicity(docs, terms, prior)
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "n_clauses")


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(table(spark, tables_dir, "documents"), shingle=4, radius=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged conversations, each once at its full length, rendered for training."""
    return format_conversations(table(spark, tables_dir, "conversations"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract_text(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many repeat an earlier one, and a digest of those kept."""
    cut = remove_repeated_passages(table(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and whether the rules keep it."""
    judged = judge_quality(table(spark, tables_dir, "documents").select("doc_id", "text"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc.doc_id", *counts, "base_failed", "kept", "rejected_by")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    pieces = pack_documents(table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=2)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source"
    )


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files, read the files back and tell where each document lies."""
    docs = table(spark, tables_dir, "documents")
    segments = write_token_files(docs, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return read_documents(segments).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    docs = table(spark, tables_dir, "documents")
    counts = count_tokens(docs, tokenizer_path("byte_bpe_50k.json"), new_run_dir(spark, "token-count-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    docs = table(spark, tables_dir, "documents")
    files = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    aligned = align_tokens(docs, *files, hash_groups=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, how many an earlier document has, and a digest of the rest."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    index = new_run_dir(spark, "line-index")
    add_documents(docs, index)
    kept = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return drop_repeated_lines(docs, index).select("doc_id", "n_lines", "n_dropped", kept)
