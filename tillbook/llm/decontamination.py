"""Detect benchmark contamination in documents using a positional index.

Uses only the DataFrame API, so no Python runs on the executors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    transform,
)

from tillbook.functions.evaluation import evaluate_once
from tillbook.llm.corpus import deduplicate_documents
from tillbook.llm.phrase_index import PhraseIndex, extract_terms
from tillbook.sources.scratch import materialize


def build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Build the distinct sliding windows of ``window`` words over the benchmark items.

    Returns ``terms``, ``phrase_id`` and the ``items`` containing each window. An item shorter than
    ``window`` produces a single window, and an item with no words is skipped.
    """
    items = benchmark.select(
        "item_id", evaluate_once(extract_terms("text").alias("words"))
    )
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("words", start, window))
    phrases = (
        items.where(size("words") > 0)
        .select("item_id", explode(windows).alias("terms"))
        .groupBy("terms")
        .agg(collect_set("item_id").alias("items"))
    )
    return materialize(
        phrases.withColumn("phrase_id", monotonically_increasing_id()), "windows"
    )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Measure each document's overlap with windows of the ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any matching window), their
    ``hit_positions`` and the sorted, distinct matching ``items``. ``slop`` allows a window's words
    to be offset by up to that many positions, which catches lightly edited text.

    Null text has no words. Items with a null id count toward hits but are not listed, and duplicate
    item ids are listed once. Documents with a null id are dropped, duplicate ids keep the maximum
    text, and other columns are ignored. Empty ``documents`` produces no rows; an empty
    ``benchmark`` produces no hits.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive, and slop must not be negative")
    texts = deduplicate_documents(documents)
    index = PhraseIndex.build(texts)
    windows = build_benchmark_windows(benchmark, window)
    matches = index.search(windows, slop).join(
        windows.select("phrase_id", "items"), "phrase_id"
    )

    # The sets collected per document are bounded by document length and benchmark size.
    def collect_sorted_union(array_col):
        return sort_array(array_distinct(flatten(collect_set(array_col))))

    hits = matches.groupBy("doc_id").agg(
        collect_sorted_union(sequence("first", "last")).alias("hit_positions"),
        collect_sorted_union("items").alias("items"),
    )
    word_counts = index.postings.groupBy("doc_id").count()
    hit_positions = coalesce("hit_positions", array())
    return (
        texts.select("doc_id")
        .join(word_counts, "doc_id", "left")
        .join(hits, "doc_id", "left")
        .select(
            "doc_id",
            coalesce("count", lit(0)).alias("n_words"),
            size(hit_positions).cast("long").alias("n_hit"),
            hit_positions.alias("hit_positions"),
            coalesce("items", array()).alias("items"),
        )
    )
