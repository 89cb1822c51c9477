"""Queries that run each operator over the full tables in a data directory.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding, label) and
``conversations`` (conv_id, turn, role, text).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm.decontamination import contamination_report, search_benchmark
from moodmill.llm.embedding_dedup import cluster_embeddings
from moodmill.llm.html_extraction import extract_main_text, fit_token_weights
from moodmill.llm.licenses import scan_licenses
from moodmill.llm.lm_scoring import fit_language_model
from moodmill.llm.packing import pack_pieces, tokenize_pieces
from moodmill.llm.postings import PositionalIndex
from moodmill.llm.simhash import cluster_by_simhash
from moodmill.llm.tokenizing import resolve_tokenizer_path
from moodmill.llm.toxicity import ToxicityChain, fit_toxicity_chain
from moodmill.llm.warc_reader import header_field, read_warc, resolve_revisits
from moodmill.llm.warc_writer import PAGE_ID_FIELD, write_warc
from moodmill.sources.tables import repartition_for_parsing, table_path
from moodmill.workspace import new_scratch_path

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 0


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table and repartition it for text processing."""
    return repartition_for_parsing(
        read_input(spark, data_dir, table_name), table_path(data_dir, table_name)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    write_warc(read_input(spark, data_dir, "pages"), archive_dir)
    records = read_warc(spark, archive_dir).select(
        header_field(PAGE_ID_FIELD).cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    payload_columns = ["payload_bytes", "payload_digest"]
    return resolve_revisits(records, "page_id", *payload_columns).select(
        "page_id",
        *(F.coalesce(f"original.{name}", name).alias(name) for name in payload_columns),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), firsts AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM firsts
"""


def fit_on_labels(docs: DataFrame, data_dir: str) -> ToxicityChain:
    """Fit a classifier chain on the ``labels`` table: ``junk`` (quality 0), then ``toxic``."""
    labels = read_input(docs.sparkSession, data_dir, "labels")
    labels = labels.select("doc_id", (F.col("quality") == 0).alias("junk"), "toxic")
    return fit_toxicity_chain(docs, labels, ["junk", "toxic"])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and toxicity probabilities, with a ``toxic`` flag."""
    docs = read_corpus(spark, data_dir)
    return (
        fit_on_labels(docs, data_dir)
        .score(docs)
        .withColumn("toxic", F.col("p_toxic") > 0.5)
    )


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = tokenize_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence layout for all documents."""
    return sequence_layout(read_corpus(spark, data_dir))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and cluster within its label, at a cosine threshold of 0.98."""
    return cluster_embeddings(read_input(spark, data_dir, "embeddings"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document."""
    return scan_licenses(read_corpus(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using weights learned from pages with article markup."""
    pages = read_corpus(spark, data_dir, "pages")
    texts = extract_main_text(pages, fit_token_weights(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_by_simhash(read_corpus(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability, with one in seven held out from training."""
    docs = read_corpus(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = fit_language_model(docs, held_out=held_out)
    return model.score().select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark 10-grams, and from which items."""
    index = PositionalIndex.build(
        read_corpus(spark, data_dir), new_scratch_path(spark, "index")
    )
    passages = search_benchmark(index, read_input(spark, data_dir, "benchmark"))
    return contamination_report(index, passages).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, item_id, text FROM benchmark
), cut AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i : i + 9], ' ')
                   FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM cut WHERE doc_id IS NULL AND len(words) > 0
), phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[i : i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM cut, (SELECT DISTINCT width FROM windows) WHERE doc_id IS NOT NULL
), hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
    FROM phrases JOIN windows USING (phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n, list_sort(list(DISTINCT item)) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n IS NOT NULL AS contaminated
FROM cut LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""
