"""Allow or block URLs with explicit rules, falling back to boosted trees on lexical features.

Uses only the DataFrame API; no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    when,
    xxhash64,
)

from tillbook.functions.evaluation import evaluate_once
from tillbook.llm.boosting import BoostedTrees, BoostingSettings, train_boosted_trees
from tillbook.llm.corpus import lower_ascii
from tillbook.llm.sampling import bounded_sample
from tillbook.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# URL suffixes to target-encode. The first path directory is treated as a suffix too.
_SUFFIXES = {
    "top_level": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "extension": "regexp_extract(path, '[.]([^./]*)$')",
    "section": "regexp_extract(path, '^/([^/]*)/')",
}
# Suffixes with fewer URLs get no statistics of their own, to avoid target leakage.
_MIN_SUFFIX_URLS = 10


@dataclass(frozen=True)
class Rule:
    """A ``verdict`` for a host and all its subdomains, on the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        """The rule's display name, e.g. ``example.com/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees, with per-suffix URL counts and block rates from the training data."""

    trees: BoostedTrees
    suffixes: DataFrame
    blocked_share: float

    def with_risk(self, urls: DataFrame) -> DataFrame:
        """Add ``risk``, the probability of a block, to rows of ``url``, ``host`` and ``path``."""
        features_df = _extract_features(urls, self.suffixes, self.blocked_share)
        return features_df.select("row.*", self.trees.probability().alias("risk"))


def match_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Match each page's URL to the longest applicable rule. Block rules win ties.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``. The last two are
    null if no rule matches.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    best_match = coalesce(
        *rule_matches, lit(None).cast("struct<rule:string,verdict:string>")
    )
    urls = _with_host_and_path(pages.select("page_id", "url"))
    return urls.withColumn("fitting", best_match).select(*urls.columns, "fitting.*")


def train_url_model(
    labelled: DataFrame,
    rows_per_label: int = 1_000_000,
    settings: BoostingSettings = BoostingSettings(),
) -> UrlModel:
    """Train on ``url`` and ``label`` (1 = block), using up to ``rows_per_label`` URLs per label.

    Rows are deduplicated. Rows with a null URL or a label other than 0 or 1 are ignored, as are
    extra columns. With no training examples, every URL gets risk 0.5 and is allowed.
    """
    valid = labelled.where(col("url").isNotNull() & col("label").isin(0, 1))
    deduped = valid.select("url", col("label").cast("int")).distinct()
    sample = materialize(
        _with_host_and_path(bounded_sample(deduped, "url", rows_per_label)), "urls"
    )
    blocked_share = sample.agg(coalesce(avg("label"), lit(0.5))).first()[0]
    suffix_stats = materialize(
        sample.select(
            explode(array(*map(_suffix_key, _SUFFIXES))).alias("suffix"), "label"
        )
        .groupBy("suffix")
        .agg(count("*").alias("urls"), avg("label").alias("blocked"))
        .where(col("urls") >= _MIN_SUFFIX_URLS),
        "url-suffixes",
    )
    features_df = _extract_features(sample, suffix_stats, blocked_share)
    feature_cols = features_df.drop("row").columns
    train_df = materialize(
        features_df.select("row.label", *feature_cols), "url-features"
    )
    return UrlModel(
        train_boosted_trees(train_df, feature_cols, settings),
        suffix_stats,
        blocked_share,
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, max_risk: float = 0.5
) -> DataFrame:
    """Apply :func:`match_rules` and add ``risk``, which sets the verdict when no rule matches.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end of the URL, with
    ASCII letters lowercased. The path follows, up to ``?``, ``#`` or the end. Both are empty if the
    URL is null or has no ``://``. Rows are classified independently, regardless of ID or length, so
    duplicates are preserved. Extra columns are ignored, and empty input gives an empty result.
    """
    model_verdict = when(col("risk") > max_risk, BLOCK).otherwise(ALLOW)
    scored = model.with_risk(match_rules(pages, rules))
    return scored.withColumn("verdict", coalesce("verdict", model_verdict))


def lexical_features() -> dict[str, Column]:
    """Return lexical feature expressions over the ``url``, ``host`` and ``path`` columns."""
    url = coalesce("url", lit(""))
    query = regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column | str, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column | str) -> Column:
        return count_matches(text, "[0-9]") / greatest(length(text), lit(1))

    return {
        "length": length(url),
        "host_length": length("host"),
        "query_length": length(query),
        "host_depth": count_matches("host", "[^.]+"),
        "path_depth": count_matches("path", "[^/]+"),
        "host_hyphens": count_matches("host", "-"),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio("host"),
        "entropy": _entropy(url),
        "host_entropy": _entropy(col("host")),
        "parameters": count_matches(query, "[^&]+"),
    }


def _with_host_and_path(urls: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return urls.select(
        "*", evaluate_once(lower_ascii(host).alias("host"), path.alias("path"))
    )


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy in bits per character, rounded to three decimals."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = 1 - length(replace(text, char)) / length(text)
        return acc - probability * log2(probability)

    distinct_chars = array_distinct(array_remove(split(text, ""), ""))
    return F.round(aggregate(distinct_chars, lit(0.0), add_entropy_term), 3)


def _suffix_key(kind: str) -> Column:
    """Hash a suffix to a fixed-width join key, so the table's size depends only on row count."""
    return xxhash64(lit(kind), F.expr(_SUFFIXES[kind]))


def _extract_features(
    urls: DataFrame, suffix_stats: DataFrame, blocked_share: float
) -> DataFrame:
    """Return each URL's features, with its input columns nested in the ``row`` struct.

    The suffix table is safe to broadcast: it has at most three rows per ten in the bounded sample.
    """
    lexical_cols = [
        expr.cast("double").alias(name) for name, expr in lexical_features().items()
    ]
    join_keys = [_suffix_key(kind).alias(kind) for kind in _SUFFIXES]
    features_df = urls.select(
        struct("*").alias("row"), evaluate_once(*lexical_cols, *join_keys)
    )
    for kind in _SUFFIXES:
        lookup = suffix_stats.toDF(kind, f"{kind}_urls", f"{kind}_blocked")
        features_df = (
            features_df.join(broadcast(lookup), kind, "left")
            .fillna({f"{kind}_urls": 0, f"{kind}_blocked": blocked_share})
            .drop(kind)
        )
    return features_df
