"""Jobs that run each operator on its full table with production settings, given a Spark session and a data folder.

Jobs return compact metrics and checksums for auditing a run. Use the operators directly for the texts, ids and files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from takthouse.llm import boilerplate, chat, curriculum, packing, warc
from takthouse.llm.embedding_dedup import embedding_components
from takthouse.llm.neighbours import nearest_neighbours
from takthouse.llm.simhash import simhash_components
from takthouse.llm.tables import read_table, tokenizer_file
from takthouse.llm.token_counts import token_count
from takthouse.llm.toxicity import ToxicityModel, train_toxicity_model
from takthouse.session import materialize, new_scratch_path

CONTEXT_TOKENS = 4096
END_OF_DOCUMENT = 2
PACKING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
MIN_COSINE = 0.9
NEIGHBOURS, ROWS_PER_QUERY = 5, 50
# Weights at the start, the middle and the end of training. Over the whole run they average 5, 2 and 1.
SCHEDULES = ((6, 5.5, 3), (2, 2, 2), (0, 0.5, 3))
FOLDS = 5


def archive_pages(
    spark: SparkSession, folder: str, *, archive_folder: str | None = None
) -> DataFrame:
    """Write `pages` to deduplicated WARC archives, then read them back and return each page's record metadata."""
    archive_folder = archive_folder or new_scratch_path(spark, "archives")
    captures = read_table(spark, folder, "pages").select(
        col("page_id").alias("capture_id"),
        "url",
        lit(warc.UNKNOWN_TIME).alias("captured_at"),
        lit(warc.PLAIN_HTTP_HEAD).alias("http_head"),
        col("html").cast("binary").alias("payload"),
    )
    warc.write_deduplicated(captures, archive_folder)
    audit_cols = {
        "bytes_read": length("payload").cast("long"),
        "digest_read": warc.sha1_base32("payload"),
    }
    records = warc.read_records(spark, archive_folder).withColumns(audit_cols)
    headers = materialize(
        records.select("capture_id", "record_type", "payload_digest", *audit_cols),
        "record-headers",
    )
    resolved = warc.resolve_revisits(headers, list(audit_cols))
    pages = resolved.select("capture_id", *audit_cols, "record_type", "original_id")
    return pages.toDF(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def pack_documents(
    spark: SparkSession, folder: str, *, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack `documents` into training sequences and return each chunk's location and the CRC-32 of its token ids."""
    return build_packing_manifest(
        read_table(spark, folder, "documents"), tokenizer_folder=tokenizer_folder
    )


def build_packing_manifest(
    documents: DataFrame,
    *,
    shard: Column | None = None,
    tokenizer_folder: str | None = None
) -> DataFrame:
    """Build the same manifest as `pack_documents` for any DataFrame of documents."""
    vocabulary = tokenizer_file(PACKING_VOCABULARY, tokenizer_folder)
    chunks = packing.chunk_documents(
        documents,
        vocabulary,
        window=CONTEXT_TOKENS,
        end_id=END_OF_DOCUMENT,
        by_word=True,
        shard=shard,
    )
    packed = packing.pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), window=CONTEXT_TOKENS
    )
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest document id in its near-duplicate cluster."""
    documents = read_table(spark, folder, "documents")
    components = simhash_components(
        documents, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return components.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's text without the boilerplate lines repeated across its host, and the dropped line count."""
    pages = read_table(spark, folder, "pages").select(
        "page_id",
        boilerplate.host_of("url").alias("host"),
        boilerplate.visible_lines("html").alias("text"),
    )
    return boilerplate.drop_boilerplate(pages, "host", count_as="lines_dropped")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours in `embeddings` for each vector whose id is divisible by 50."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % ROWS_PER_QUERY == 0), NEIGHBOURS
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count and first position in the curriculum, ordered by that position."""
    documents = read_table(spark, folder, "documents")
    sizes = materialize(
        documents.select(
            "doc_id", "source", curriculum.word_count("text").alias("words")
        ),
        "sizes",
    )
    plan = curriculum.plan_mix(
        sizes,
        curriculum.assign_schedules_round_robin(sizes, SCHEDULES),
        size=col("words"),
    )
    usage_cols = {
        "taken": col("size") * size("positions"),
        "first_position": get("positions", 0),
    }
    mix = plan.withColumns(usage_cols).select(
        "document.doc_id", "size", "source_size", "target", *usage_cols
    )
    return mix.orderBy(asc_nulls_last("first_position"), "doc_id")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's link count, the smallest id in its cluster, and whether that id is its own (`kept`)."""
    components = embedding_components(
        read_table(spark, folder, "embeddings"), min_cosine=MIN_COSINE
    )
    return components.withColumn("kept", col("vec_id") == col("component_id"))


def count_tokens(
    spark: SparkSession, folder: str, *, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed the context window."""
    n_tokens = token_count(
        spark, "text", tokenizer_file(COUNTING_VOCABULARY, tokenizer_folder)
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    counts = read_table(spark, folder, "documents").select(
        "doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens")
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def audit_chat_examples(turns: DataFrame) -> DataFrame:
    """Round-trip conversations through the chat format, returning counts and hashes of their turns and trained text."""
    examples = chat.expand_replies(turns, keep_unanswered=True)
    examples = examples.withColumn(
        "turns", when(col("is_whole"), chat.parse_turns("text"))
    )
    transcript = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    parsed = examples.select(
        "conv_id",
        array_size("turns").cast("long").alias("turns_read"),
        sha2(array_join(transcript, ""), 256).alias("turns_sha256"),
        struct("n_turns", chat.extract_trained_text().alias("text")).alias("reply"),
        length("text").alias("chars"),
    )
    trained_text = concat_ws("", sort_array(collect_list("reply")).text)
    return parsed.groupBy("conv_id").agg(
        F.max("turns_read").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        length(trained_text).cast("long").alias("loss_chars"),
        sha2(trained_text, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, its offending spans, and whether it was held out from training."""
    prediction = build_toxicity_model(spark, folder).judge(spark, "text")
    scored = read_table(spark, folder, "documents").select(
        "doc_id", prediction.alias("verdict")
    )
    spans = transform(
        "verdict.spans", lambda span: concat_ws("-", span.start, span.end)
    )
    return scored.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "verdict.score",
        (col("verdict.score") >= 0.5).cast("int").alias("predicted"),
        array_join(spans, " ").alias("offending_offsets"),
    )


def build_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity model on the folder's `labels`, holding out one fifth for evaluation."""
    labels = read_table(spark, folder, "labels").filter(~_is_holdout())
    return train_toxicity_model(read_table(spark, folder, "documents"), labels)


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0
