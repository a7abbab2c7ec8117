"""Named queries over the corpus tables of one folder: documents, labels, pages and embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import (
    collocations,
    embedding_links,
    lexical_search,
    license_scan,
    ngram_join,
    page_text,
    quality_rules,
    source_mixing,
    suffix_dedup,
    token_tables,
    toxicity,
    web_archive,
    word_bpe,
)
from shopstream.llm.shared import new_folder
from shopstream.llm.tokenizer_files import tokenizer_json
from shopstream.sources.tables import read_table

#: Documents with this remainder of crc32(doc_id) by 4 are never trained on.
HELD_OUT = 2
#: Score from which a document counts as toxic.
TOXIC = 0.3


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == HELD_OUT, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted and the offending sentences."""
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    weights = toxicity.fit(documents, labels.where(~_held_out(labels["doc_id"])))
    return toxicity.score(documents, weights).select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "sentences"
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return quality_rules.judged(documents, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by"
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.9."""
    return embedding_links.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), 0.9)


def shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles with a Jaccard similarity of 0.9."""
    return ngram_join.near_duplicates(read_table(spark, tables_dir, "documents"), words=3, percent=90)


def token_file_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids and read the files back: place, size and checksum of each document."""
    tokenizer = tokenizer_json("byte_bpe_50k.json")
    return token_tables.token_checksums(token_tables.token_table(read_table(spark, tables_dir, "documents"), tokenizer))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_text.main_text(read_table(spark, tables_dir, "pages"))


def licence_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return license_scan.licence_labels(read_table(spark, tables_dir, "documents"))


def mixing_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order in which documents come when sources are mixed with at most two repetitions."""
    return source_mixing.schedule(read_table(spark, tables_dir, "documents"), max_repeats=2.0)


def encoding_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids and decoded text of every document under the word tokenizer, as checksums."""
    return word_bpe.encoding_digests(read_table(spark, tables_dir, "documents"), tokenizer_json("word_bpe_49k.json"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share passages of 50 words or more, with the passages."""
    return suffix_dedup.repeated_passages(read_table(spark, tables_dir, "documents"), min_words=50)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by its terms."""
    return lexical_search.ranked_documents(*(read_table(spark, tables_dir, t) for t in ("documents", "benchmark")), top=20)


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 closest word pairs and triples of each language."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"), min_count=10, top=2000)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and read the records back: size and digest of each payload, and which records revisit another."""
    folder = new_folder(spark, "web-archive")
    web_archive.write_archive(read_table(spark, tables_dir, "pages"), folder)
    records = web_archive.parsed_records(web_archive.read_records(spark, folder))
    # The digest and size of a response are taken from its payload as read.
    read = F.col("payload").isNotNull()
    return records.select(
        "page_id",
        F.when(read, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(read, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
