import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.samples import (
    SYLLABLES,
    documents,
    create_labels_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillbook.llm import queries
from tillbook.llm.language import train_language_model
from tillbook.llm.quality import (
    QualityModel,
    QualitySettings,
    SparseRows,
    fit_factorization_machine,
    train_quality_model,
)
from tillbook.llm.recurrent import ForwardPass, init_weights
from tillbook.llm.sampling import bounded_sample
from tillbook.llm.toxicity import ToxicitySettings, train_toxicity_model

EDGE_CASE_LABELS = [
    (None, 1),
    (9_000, None),
    (9_001, 7),
    (9_002, 0),
    (9_002, 0),
    (77_777, 1),
]
EDGE_CASE_TEXTS = [
    (9_000, None),
    (9_001, ""),
    (9_002, " \n!"),
    (9_002, " \n!"),
    (None, "no id"),
]


def score_texts(spark, score_fn, texts):
    """Score texts in a DataFrame with conflicting column names and return results in input order."""
    df = with_conflicting_columns(documents(spark, enumerate(texts)))
    return [row[1] for row in sorted(df.select("doc_id", score_fn("text")).collect())]


def generate_toxic_word(seed):
    """Generate a synthetic toxic word from a fixed stem and a random suffix."""
    return "zorg" + "".join(random.Random(seed).choices("bcdfghjklmnp", k=3))


@pytest.fixture(scope="module")
def toxicity(spark):
    def make_text(i):
        toxic_words = (
            [generate_toxic_word(i), generate_toxic_word(-i)] if i % 3 == 0 else []
        )
        return " ".join(
            [
                generate_text(i, i % 40),
                *toxic_words[:1],
                generate_text(-i, 9),
                *toxic_words[1:],
                generate_text(i + 0.5, 20),
            ]
        )

    texts = [*((i, make_text(i)) for i in range(300)), *EDGE_CASE_TEXTS]
    docs_df = with_conflicting_columns(documents(spark, texts))
    labels_df = create_labels_df(
        spark, [*((i, int(i % 3 == 0)) for i in range(300)), *EDGE_CASE_LABELS]
    )
    return train_toxicity_model(
        docs_df, labels_df, ToxicitySettings(passes=3, steps_per_pass=40)
    )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {name: w.astype(float) for name, w in init_weights(3, 2, rng).items()}
    inputs = rng.normal(size=(5, 4, 3))
    d_logits = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    gradients, d_inputs = ForwardPass(weights, inputs, mask).backward(d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(ForwardPass(weights, inputs, mask).logits @ d_logits)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_toxicity_model_generalizes_to_unseen_spellings_and_clean_text(spark, toxicity):
    toxic_texts = [
        f"{generate_text(i, 20)} {generate_toxic_word(i)} ka {generate_toxic_word(-i)} {generate_text(-i, 20)}"
        for i in range(500, 550)
    ]
    clean_texts = [generate_text(i, 80) for i in range(600, 650)]
    assert [
        score >= 0.5
        for score in score_texts(spark, toxicity.score, toxic_texts + clean_texts)
    ] == ([True] * 50 + [False] * 50)


def test_detects_toxic_words_at_any_position_in_long_text(spark, toxicity):
    words = generate_text("long", 20_001).split()
    toxic_words = [generate_toxic_word("a"), generate_toxic_word("b")]
    texts = [
        " ".join(words[:pos] + toxic_words + words[pos:])
        for pos in (0, 23, 31, 10_000, len(words))
    ]
    *toxic_scores, clean_score = score_texts(
        spark, toxicity.score, [*texts, " ".join(words)]
    )
    assert min(toxic_scores) >= 0.5 > clean_score


def test_texts_without_words_have_zero_toxicity(spark, toxicity):
    assert score_texts(spark, toxicity.score, [None, "", " \n", "?!"]) == [0, 0, 0, 0]
    assert documents(spark, []).select(toxicity.score("text")).collect() == []


def test_toxicity_scoring_handles_invalid_utf8(spark, toxicity):
    # Intentionally malformed: 0xFF is not valid UTF-8.
    malformed_df = spark.sql("SELECT CAST(X'6B61FF206C6F' AS string) AS text")
    assert 0 <= malformed_df.select(toxicity.score("text")).first()[0] <= 1


def test_models_trained_on_empty_data_return_defined_scores(spark):
    empty_dfs = documents(spark, []), create_labels_df(spark, [])
    assert (
        score_texts(spark, train_toxicity_model(*empty_dfs).score, ["some text"])[0]
        < 0.5
    )
    assert score_texts(
        spark, train_quality_model(*empty_dfs).score, ["some text", None]
    ) == [0.5, 0.5]
    language_model = train_language_model(empty_dfs[0].withColumn("lang", lit("aa")))
    assert score_texts(spark, language_model.identify, ["some text", None]) == [
        ("und", 0),
        ("und", 0),
    ]


def test_factorization_machine_logits_match_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = QualityModel(rng.normal(size=(20, 4)), np.array([0.3]), QualitySettings())
    features = np.array([1, 4, 7, 19])
    values = rng.normal(size=4)
    terms = model.table[features] * values[:, None]
    pairwise_sum = sum(left[1:] @ right[1:] for left, right in combinations(terms, 2))
    logits, _ = model.logits(SparseRows(features, values, np.array([0, 0, 4])))
    assert logits == pytest.approx([0.3, 0.3 + terms[:, 0].sum() + pairwise_sum])


def test_factorization_machine_learns_xor():
    rows = SparseRows(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8, "f4"), np.arange(0, 9, 2)
    )
    model = fit_factorization_machine(
        rows, np.array([0, 1, 1, 0]), QualitySettings(hash_bits=2, steps=200)
    )
    assert (model.logits(rows)[0] > 0).tolist() == [False, True, True, False]


def test_quality_model_uses_structure_and_metadata_on_unseen_documents(spark):
    def make_row(i):
        text = generate_text(i, 30 + i % 50)
        # Two variants are intentionally corrupted; the third is low quality by metadata alone.
        variants = [
            text.upper().replace(" ", "!! "),
            (text[:5] + " ") * 40,
            text,
            text,
            text,
        ]
        return i, variants[i % 5], "scan" if i % 5 == 2 else None

    rows = [
        *map(make_row, range(500)),
        *((doc_id, text, None) for doc_id, text in EDGE_CASE_TEXTS),
    ]
    rows.append((503, generate_text("long", 100_000), None))
    docs_df = table(
        spark, rows, doc_id=pa.int64(), text=pa.string(), origin=pa.string()
    )
    docs_df = with_conflicting_columns(docs_df)
    labels_df = create_labels_df(
        spark, [*((i, int(i % 5 > 2)) for i in range(400)), *EDGE_CASE_LABELS]
    )
    model = train_quality_model(
        docs_df, labels_df, QualitySettings({"origin": "origin"}, steps=300)
    )
    scored_rows = docs_df.select("doc_id", model.score("text")).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    held_out_correct = [
        (score >= 0.5) == (doc_id % 5 > 2)
        for doc_id, score in scored_rows
        if doc_id in range(400, 500)
    ]
    assert np.mean(held_out_correct) >= 0.97


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (i, generate_text(i, 40, lang), lang) for i in range(20) for lang in SYLLABLES
    ]
    rows += [
        (90, "strüngberachkeit", "aa"),
        (91, None, "dd"),
        (92, "qqq", None),
        (93, "42", "aa"),
    ]
    rows += [(None, "", "bb"), (None, "", "bb")]
    docs_df = table(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())
    return train_language_model(with_conflicting_columns(docs_df))


def test_language_detection_prefers_known_words_and_backs_off_for_unseen_words(
    spark, languages
):
    texts = ["Strüngberachkeit", "strüngberachkeitöl", "xxжxx", "kalomitunesha, ja!"]
    assert [
        prediction.lang for prediction in score_texts(spark, languages.identify, texts)
    ] == [
        "aa",
        "bb",
        "cc",
        "aa",
    ]


def test_language_detection_uses_full_text(spark, languages):
    (prediction,) = score_texts(
        spark,
        languages.identify,
        [f"{generate_text(1, 30_000)} {generate_text(2, 50_000, 'cc')}"],
    )
    assert prediction.lang == "cc" and 0.5 < prediction.score < 0.9


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_zero(
    spark, languages
):
    predictions = score_texts(
        spark, languages.identify, [None, "", "12 + 3", "\u0301", "漢字"]
    )
    assert predictions == [("und", 0)] * 4 + [("aa", 0)]
    assert languages.languages == ["aa", "bb", "cc"]


def test_bounded_sample_respects_limit_and_is_independent_of_partitioning(spark):
    df = spark.range(20_000).withColumn("label", (col("id") % 1_000 == 0).cast("int"))
    input_dfs = df, df.coalesce(1)
    sample, coalesced_sample = (
        set(bounded_sample(input_df, "id", 500).collect()) for input_df in input_dfs
    )
    assert sample == coalesced_sample
    assert sum(row.label for row in sample) == 20 and 480 <= len(sample) - 20 <= 500


@pytest.mark.parametrize(
    ("query", "truth", "is_right", "share"),
    [
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.93),
        (queries.quality_scores, "labels", "predicted = quality", 0.97),
        (queries.language_predictions, "documents", "lang_pred = lang", 0.97),
    ],
)
def test_queries_meet_accuracy_threshold_on_held_out_documents(
    spark, data_root, query, truth, is_right, share
):
    folder = data_root / "sf0.01"
    result_df = spark.createDataFrame(query(spark, str(folder)).toArrow())
    assert (
        result_df.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    )
    ground_truth_df = spark.read.parquet(f"{folder}/{truth}.parquet")
    eval_df = result_df.where("held_out").join(ground_truth_df, "doc_id")
    assert eval_df.where(is_right).count() >= share * eval_df.count() > 0
