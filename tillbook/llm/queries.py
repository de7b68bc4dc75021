"""Run the corpus operators with production parameters on the tables in an input directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from tillbook.functions.evaluation import evaluate_once
from tillbook.llm.chat import (
    SEGMENT_BYTES,
    ChatTemplate,
    format_conversations,
    extract_loss_text,
)
from tillbook.llm.decontamination import find_contamination
from tillbook.llm.digests import sha256_of_parts
from tillbook.llm.execution import store
from tillbook.llm.language import train_language_model
from tillbook.llm.neighbours import find_nearest_neighbours
from tillbook.llm.packing import pack_by_retrieval
from tillbook.llm.quality import QualitySettings, train_quality_model
from tillbook.llm.repeats import remove_repeats
from tillbook.llm.sampling import in_fold
from tillbook.llm.simhash import near_duplicate_groups
from tillbook.llm.toxicity import train_toxicity_model
from tillbook.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    match_rules,
    train_url_model,
)
from tillbook.sources.inputs import Inputs

DOCUMENTS = "documents"
LABELS = "labels"
BENCHMARK = "benchmark"
EMBEDDINGS = "embeddings"
PAGES = "pages"
CONVERSATIONS = "conversations"

TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen substrings of at least 100 bytes and return per-document stats."""
    deduplicated = remove_repeats(
        Inputs(spark, data_dir).table(DOCUMENTS), min_length=100
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the documents from training."""
    inputs = Inputs(spark, data_dir)
    documents = inputs.table(DOCUMENTS)
    model = train_toxicity_model(documents, _get_training_labels(inputs, "toxic"))
    return _predict(documents, model.score("text"), threshold=0.5)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 10 nearest neighbours of each whose ID is divisible by 100."""
    vectors = Inputs(spark, data_dir).table(EMBEDDINGS)
    neighbours = find_nearest_neighbours(
        vectors, vectors.where(col("vec_id") % 100 == 0), k=10
    )
    return neighbours.withColumnRenamed("distance", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the documents from training."""
    inputs = Inputs(spark, data_dir)
    documents = inputs.table(DOCUMENTS)
    settings = QualitySettings(metadata={"declared_size": "floor(log2(n_chars))"})
    model = train_quality_model(
        documents, _get_training_labels(inputs, "quality"), settings
    )
    return _predict(documents, model.score("text"), threshold=0.3)


def retrieval_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return one row per document chunk."""
    return packed_pieces(Inputs(spark, data_dir).table(DOCUMENTS), tokenizer_dir).drop(
        "token_ids"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. A model trained on rule-matched URLs classifies unmatched ones."""
    pages = Inputs(spark, data_dir).table(PAGES)
    label = (col("verdict") == BLOCK).cast("int").alias("label")
    model = train_url_model(match_rules(pages, URL_RULES).select("url", label))
    return classify_urls(pages, URL_RULES, model).drop("url")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    documents = Inputs(spark, data_dir).table(DOCUMENTS)
    is_holdout = in_fold("doc_id", 4, 2)
    prediction = train_language_model(documents.where(~is_holdout)).identify("text")
    scored = documents.select(
        "doc_id", is_holdout.alias("held_out"), prediction.alias("guess")
    )
    return scored.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SimHash fingerprints of 3-word shingles and group them by Hamming distance <= 3."""
    documents = Inputs(spark, data_dir).table(DOCUMENTS)
    groups = near_duplicate_groups(documents, shingle_words=3, max_distance=3)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    inputs = Inputs(spark, data_dir)
    contamination = find_contamination(
        inputs.table(DOCUMENTS), inputs.table(BENCHMARK), window=10
    )
    items_csv = array_join(sort_array(col("items").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(items_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def chat_digests(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output.

    Spark's ``sha2`` takes a single value, so segmented conversations are hashed incrementally.
    """
    parsed = _parse_conversations(
        format_conversations(turns, template, segment_bytes), template
    )
    unsegmented = parsed.where("segment IS NULL").drop("segment")
    digests = unsegmented.withColumns(
        {name: sha2(name, 256) for name in ("lines", "loss")}
    )
    segments = store(parsed.where("segment IS NOT NULL"), "chat-segments")
    if not segments.isEmpty():
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("n_turns", "loss_chars", "formatted_chars")
        )
        hashed = sha256_of_parts(segments, "conv_id", "segment", "lines", "loss")
        totals = segments.groupBy("conv_id").agg(*sum_exprs)
        digests = digests.unionByName(totals.join(hashed, "conv_id"))
    return digests.select(
        "conv_id",
        "n_turns",
        col("lines").alias("turns_sha256"),
        "loss_chars",
        col("loss").alias("loss_sha256"),
        "formatted_chars",
    )


def packed_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and add a CRC32 checksum of each chunk's token IDs.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_by_retrieval(documents, tokenizer_file).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "relevance",
        "token_ids",
    )


def _parse_conversations(conversations: DataFrame, template: ChatTemplate) -> DataFrame:
    """Parse formatted conversations into turns (``lines``), loss text (``loss``) and sizes."""
    formatted = col("formatted")
    parsed = conversations.select(
        "conv_id",
        "segment",
        evaluate_once(
            template.parse(formatted).alias("turns"),
            extract_loss_text(formatted, col("loss_spans"), template).alias("loss"),
            length(formatted).cast("long").alias("formatted_chars"),
        ),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        *parsed.drop("turns").columns,
        array_join(lines, "").alias("lines"),
        size("turns").cast("long").alias("n_turns"),
        length("loss").cast("long").alias("loss_chars"),
    )


def _is_holdout() -> Column:
    return in_fold("doc_id", 5, 0)


def _get_training_labels(inputs: Inputs, label_col: str) -> DataFrame:
    labels = inputs.table(LABELS).where(~_is_holdout())
    return labels.select("doc_id", col(label_col).alias("label"))


def _predict(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = documents.select(
        "doc_id", _is_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
