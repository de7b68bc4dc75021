"""A positional inverted index over a corpus, and phrase and proximity search in it.

Everything here is DataFrame code; no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.corpus import lower_ascii
from tillbook.sources.scratch import materialize

# The ranges are tried in turn, so the commonest come first.
_WORD_PATTERN = r"[a-z\x{80}-\x{10FFFF}A-Z0-9]+"
# Query terms are broadcast up to this estimated size. Beyond it they are joined by a shuffle.
BROADCAST_BYTES = 64 << 20
# The filter on candidate documents has this many 64-bit cells, whatever the size of the corpus.
_BITMAP_SIZE = 1 << 21


def extract_terms(text: Column | str) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased; none for null."""
    return transform(_extract_raw_words(text), _normalize_term)


@dataclass(frozen=True)
class PhraseIndex:
    """Stored ``postings``: the ``term``, ``doc_id`` and ``position`` (from 0) of every word."""

    postings: DataFrame

    @classmethod
    def build(cls, texts: DataFrame, path: str | None = None) -> "PhraseIndex":
        """Index rows of unique ``doc_id`` and ``text``, into a new folder or into scratch space.

        The index is partitioned by document: each task writes the posting lists of the documents
        that it read. So building needs no shuffle, and the list of the commonest word is spread
        over all files. Sorting by 32 bits of a term's hash groups its postings with a radix sort.
        """
        words = posexplode_outer(_extract_raw_words("text")).alias("position", "term")
        postings = (
            texts.select("doc_id", words)
            .where(col("term").isNotNull())
            .withColumn("term", _normalize_term(col("term")))
            .sortWithinPartitions(shiftrightunsigned(xxhash64("term"), 32))
        )
        if path is None:
            return cls(materialize(postings, "postings"))
        postings.write.parquet(path)
        return cls(texts.sparkSession.read.schema(postings.schema).parquet(path))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """All occurrences of ``phrases``, which have a unique ``phrase_id`` and their ``terms``.

        A phrase occurs at each posting of its rarest term from which all its other terms stand at
        most ``slop`` words off their place; with 0, that is an exact phrase match. Returns
        ``phrase_id``, ``doc_id``, the ``first`` and ``last`` position of the matched words, and
        ``distance``: how far off the worst of them is.

        The rarest list proposes where a phrase starts, and the second rarest weeds nearly all of
        those out. The long lists of the other terms are read for the surviving documents only.
        """
        terms = materialize(
            phrases.select(
                "phrase_id",
                size("terms").alias("size"),
                posexplode("terms").alias("offset", "term"),
            ),
            "phrase-terms",
        )
        estimated_bytes = terms.agg(F.sum(octet_length("term") + 64)).first()[0] or 0
        side = broadcast if estimated_bytes <= BROADCAST_BYTES else lambda rows: rows

        def lists_of(wanted: DataFrame) -> DataFrame:
            return self.postings.join(
                side(wanted.select("term").distinct()), "term", "left_semi"
            )

        frequencies = lists_of(terms).groupBy("term").count()
        rarity = row_number().over(
            Window.partitionBy("phrase_id").orderBy("count", "offset")
        )
        ranked = terms.join(side(frequencies), "term", "left").withColumn(
            "rarity", rarity
        )
        ranked = materialize(ranked.drop("count"), "ranked-terms")
        rarest = ranked.where("rarity = 1")
        second = ranked.where("rarity = least(size, 2)")

        proposed = self.postings.join(side(rarest), "term").selectExpr(
            "phrase_id", "doc_id", "position - offset AS start"
        )
        paired = _intersect_postings(
            proposed.join(side(second), "phrase_id"), lists_of(second), slop
        )
        survivors = materialize(
            paired.select(*proposed.columns).distinct(), "phrase-starts"
        )
        remaining = _prefilter_postings(lists_of(terms), survivors)
        return _find_complete_matches(
            _intersect_postings(
                survivors.join(side(terms), "phrase_id"), remaining, slop
            )
        )


def _extract_raw_words(text: Column | str) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(_WORD_PATTERN), 0)


def _normalize_term(word: Column) -> Column:
    """Lower-case A to Z. For an ASCII word ``lower`` does that without a lookup per character."""
    is_ascii = octet_length(word) == length(word)
    return when(is_ascii, lower(word)).otherwise(lower_ascii(word))


def _intersect_postings(
    expected: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """The postings within ``slop`` of where a term is ``expected`` from its phrase's start.

    The join is on a word's place in the corpus, so no term makes a hot key.
    """
    shifted = expected.withColumn("shift", explode(sequence(lit(-slop), lit(slop))))
    placed = shifted.withColumn("position", expr("start + offset + shift"))
    return placed.join(postings, ["doc_id", "position", "term"])


def _prefilter_postings(postings: DataFrame, candidates: DataFrame) -> DataFrame:
    """Drop, before any shuffle, nearly all postings of documents that have no candidate.

    The documents are hashed into a bitmap of fixed size. It may let others through, but loses none.
    """
    hashed = xxhash64("doc_id")
    cell = pmod(shiftright(hashed, 6), lit(_BITMAP_SIZE)).alias("cell")
    bit = call_function(
        "shiftleft", lit(1).cast("long"), hashed.bitwiseAND(63).cast("int")
    )
    bitmap = candidates.groupBy(cell).agg(bit_or(bit).alias("bits"))
    marked = postings.select("*", cell).join(broadcast(bitmap), "cell")
    return marked.where(col("bits").bitwiseAND(bit) != 0).select(*postings.columns)


def _find_complete_matches(found: DataFrame) -> DataFrame:
    """The starts at which every term of the phrase was found, each taken at its nearest posting."""
    start = ["phrase_id", "doc_id", "start", "size"]
    # Doubling leaves the low bit to say that the posting lies after its place, which loses a tie.
    nearest = F.min(expr("2 * abs(shift) + int(shift > 0)")).alias("nearest")
    distance = shiftright("nearest", 1)
    position = expr("start + offset") + distance * expr("2 * (nearest % 2) - 1")
    return (
        found.groupBy(*start, "offset")
        .agg(nearest)
        .groupBy(*start)
        .agg(
            count("*").alias("found"),
            F.min(position).alias("first"),
            F.max(position).alias("last"),
            F.max(distance).alias("distance"),
        )
        .where("found = size")
        .select("phrase_id", "doc_id", "first", "last", "distance")
    )
