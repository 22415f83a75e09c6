"""Queries that run each operator on a full table and return a summary row per input record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from spotcast.llm import bpe
from spotcast.llm.chat import parse_turns, with_loss_text
from spotcast.llm.decontamination import mark_contamination
from spotcast.llm.html_extraction import extract_main_text
from spotcast.llm.jaccard_join import near_duplicate_classes
from spotcast.llm.licenses import fit_license_model, scan_licenses
from spotcast.llm.quality import assess_quality, fit_line_model
from spotcast.llm.tables import read_corpus_table
from spotcast.llm.token_records import read_token_records, write_token_records
from spotcast.llm.vocabulary import word_vocabulary
from spotcast.llm.warc import scan_archives, write_archives
from spotcast.storage import resolve_output_dir

END_OF_DOCUMENT_ID = 1


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top-ranked license notice and all detected license families.

    Confirmed notices rank first, then by confidence. ``family`` is ``none`` if there is no notice.
    """
    docs = _read_document_texts(spark, data_dir)
    sortable_notices = transform(
        "notices", lambda n: struct(n["confirmed"], n["confidence"], n.alias("notice"))
    )
    top_notice = array_max(sortable_notices)["notice"]
    return scan_licenses(docs, fit_license_model(docs)).select(
        "doc_id",
        coalesce(top_notice["family"], lit("none")).alias("family"),
        *[
            top_notice[name].alias(name)
            for name in ("license", "confidence", "template_share")
        ],
        size("notices").cast("long").alias("n_notices"),
        array_join("license_families", ",").alias("families"),
    )


def token_record_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token records, read them back and return a summary of each."""
    records_dir = resolve_output_dir(spark, "token_records", output_dir)
    write_token_records(
        _read_document_texts(spark, data_dir),
        records_dir,
        word_vocabulary(),
        END_OF_DOCUMENT_ID,
    )
    return read_token_records(spark, records_dir, packed=True).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return near_duplicate_classes(_read_document_texts(spark, data_dir))


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC records, read them back and return a summary of each.

    A corrupt byte range produces its own row.
    """
    archive_dir = resolve_output_dir(spark, "warc", output_dir)
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return scan_archives(spark, archive_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "gap_reason",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded text."""
    return bpe.round_trip(
        _read_document_texts(spark, data_dir), word_vocabulary(), packed=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Return counts and digests of each formatted conversation's turns and loss-masked text."""
    turns = col("turns")
    lines = transform(turns, lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    parsed = with_loss_text(conversations).withColumn(
        "turns", parse_turns(col("formatted"))
    )
    return parsed.select(
        "conv_id",
        size(turns).cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the items they match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return mark_contamination(_read_document_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the line classifier on ``labels`` and return each document's quality assessment."""
    docs = _read_document_texts(spark, data_dir)
    model = fit_line_model(docs, read_corpus_table(spark, data_dir, "labels"))
    return assess_quality(docs, model).drop("text", "boilerplate_lines")


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
