"""Jobs of ``(spark, folder)`` that run a corpus operator over a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mailsift.config import new_run_dir
from mailsift.llm.byte_bpe import encode_documents, read_ranks
from mailsift.llm.decontamination import leak_summary
from mailsift.llm.divergence import source_divergence
from mailsift.llm.exact_dedup import exact_duplicates
from mailsift.llm.filter_audit import audit_filters
from mailsift.llm.html_text import extract_pages
from mailsift.llm.id_store import read_documents, write_ids
from mailsift.llm.mixing import mix_documents
from mailsift.llm.near_dedup import near_duplicates
from mailsift.llm.toxicity import fit_on_labels, score_documents
from mailsift.llm.vector_dedup import near_duplicate_vectors
from mailsift.llm.warc import read_archives, write_archives
from mailsift.sources.tables import table_path


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each distinct text of ``documents``."""
    return exact_duplicates(corpus_table(spark, folder, "documents"))


def byte_bpe_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every encoded and decoded document."""
    ranks = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    return encode_documents(corpus_table(spark, folder, "documents"), ranks)


def near_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(corpus_table(spark, folder, "documents"))


def toxic_document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    docs = corpus_table(spark, folder, "documents")
    return score_documents(docs, fit_on_labels(docs, corpus_table(spark, folder, "labels")))


def mixed_document_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of staying in the flattened mix, and whether it does."""
    mixed = mix_documents(corpus_table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "lang", "mix.*")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return extract_pages(corpus_table(spark, folder, "pages"))


def near_vector_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(corpus_table(spark, folder, "embeddings"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page as read back from the WARC archives that it was written to."""
    path = f"{new_run_dir(spark, 'warc')}/archives"
    write_archives(corpus_table(spark, folder, "pages"), path)
    return read_archives(spark, path)


def stored_document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from binary files."""
    path = f"{new_run_dir(spark, 'token-ids')}/store"
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        write_ids(corpus_table(spark, folder, "documents"), file.read(), path)
    return read_documents(spark, path)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is passages of the ``benchmark`` items."""
    return leak_summary(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language in ``documents`` differ in their words."""
    return source_divergence(corpus_table(spark, folder, "documents"))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What quality filters would remove from each source of ``documents``, in every order."""
    return audit_filters(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))
