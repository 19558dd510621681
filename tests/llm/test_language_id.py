"""Tests for language identification, using synthetic languages built from a few syllables each."""

import math
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from sparedock.llm import (
    fit_language_model,
    identify_language,
    keep_identified,
    language_id,
    queries,
)
from sparedock.llm.language_id import FtrlOptimizer, SparsityPattern
from sparedock.llm.ngram_features import NgramCounter
from tests.builders import make_arrow_table, assert_same_rows
from tests.llm.corpus import assert_extra_columns_preserved, documents

SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": "ka ti mo ra en su",
    "bb": "ka ti sch ung en ber",
    "cc": "да не то ка ст ов",
}


def generate_language_text(lang, num_words, seed=0):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def make_labelled_docs(seeds, word_counts=(1, 2, 40)):
    return [
        (
            seed,
            generate_language_text(lang, word_counts[seed % len(word_counts)], seed),
            lang,
        )
        for seed in seeds
        for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "aa"), (1, "123", "digits"), (2, "no label", None)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_id, "_ROWS_PER_SHARD", 200)
        return fit_language_model(
            documents(spark, make_labelled_docs(range(400)) * 2 + invalid_rows, SCHEMA),
            rows_per_language=250,
        )


def test_classifies_held_out_texts_with_calibrated_scores(spark, model):
    predictions = identify_language(
        documents(spark, make_labelled_docs(range(1000, 1600)), SCHEMA), model
    ).collect()
    assert all(row.lang_pred == row.lang for row in predictions if len(row.text) > 100)
    accuracy = np.mean([row.lang_pred == row.lang for row in predictions])
    assert 0.9 < accuracy < 1
    assert np.mean([row.score for row in predictions]) == pytest.approx(
        accuracy, abs=0.03
    )


def test_model_is_sparse_and_excludes_languages_without_alphabetic_text(model):
    assert model.languages == ("aa", "bb", "cc")
    assert (
        0
        < np.count_nonzero(model.weights)
        < 0.9 * 3 * np.count_nonzero(model.idf < model.idf.max())
    )


def test_classifies_edge_case_rows_using_full_text(spark, model):
    rows = [(1, None, "aa"), (2, "", None), (3, "12 \u0301?! 😀", "bb")]
    rows += [(None, generate_language_text("cc", 9).upper(), "aa")] * 2
    rows.append((4, "0 " * 700_000 + generate_language_text("bb", 50), None))
    docs_df = documents(spark, rows, SCHEMA, replaced=["lang_pred", "score"])
    assert_extra_columns_preserved(
        predictions := identify_language(docs_df, model).collect()
    )
    expected = [
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (None, "cc", 1),
        (None, "cc", 1),
        (4, "bb", 1),
    ]
    assert_same_rows(
        [(row.doc_id, row.lang_pred, round(row.score)) for row in predictions], expected
    )
    filtered_df = keep_identified(docs_df, model, languages=["aa", "bb"])
    assert (filtered_df.columns, [row.doc_id for row in filtered_df.collect()]) == (
        docs_df.columns,
        [4],
    )


def test_filters_out_text_in_unseen_script(spark, model):
    docs_df = documents(
        spark,
        [(1, "漢字かな", None), (2, generate_language_text("aa", 30), None)],
        SCHEMA,
    )
    assert [row.doc_id for row in keep_identified(docs_df, model).collect()] == [2]


@pytest.mark.parametrize(
    ("lang", "answer"), [(None, ("und", 0.0)), ("aa", ("aa", 1.0))]
)
def test_supports_models_with_zero_or_one_language(spark, lang, answer):
    docs_df = documents(spark, [(1, "text", lang)], SCHEMA)
    model = fit_language_model(docs_df)
    assert_same_rows(
        identify_language(docs_df, model).select("lang_pred", "score"), [answer]
    )
    assert keep_identified(docs_df, model).count() == 1


def test_ngram_counts_of_long_text_equal_sum_of_per_word_counts():
    counter = NgramCounter(18)
    features, counts = counter.counts("Aß, b ".encode())
    assert counts.sum() == len(
        ["a", "ß", " a", "aß", "ß ", " aß", "aß ", " aß ", "b", " b", "b ", " b "]
    )
    long_features, long_counts = counter.counts("Aß, b ".encode() * 400_000)
    assert (long_features.tolist(), long_counts.tolist()) == (
        features.tolist(),
        (counts * 400_000).tolist(),
    )


def test_feature_vectors_match_reference_tf_idf(spark):
    def count_ngrams(text):
        spans = (
            (f" {word} ", start, n)
            for word in text.split()
            for n in range(1, 5)
            for start in range(len(word) + 3 - n)
        )
        return Counter(
            word[start : start + n]
            for word, start, n in spans
            if word[start : start + n] != " "
        )

    texts = ["ka ka mo", "ka ti", "да да не ka"]
    model = fit_language_model(
        documents(spark, [(n, text, "aa") for n, text in enumerate(texts)], SCHEMA)
    )
    for text in texts:
        doc_freqs = {
            ngram: sum(ngram in count_ngrams(other) for other in texts)
            for ngram in count_ngrams(text)
        }
        tf_idf = [
            (1 + math.log(n)) * (1 + math.log(4 / (1 + doc_freqs[ngram])))
            for ngram, n in count_ngrams(text).items()
        ]
        _, values = NgramCounter(model.feature_bits).vector(text.encode(), model.idf)
        assert sorted(values) == pytest.approx(
            sorted(value / math.hypot(*tf_idf) for value in tf_idf)
        )


def test_ftrl_update_matches_published_per_coordinate_algorithm():
    rng = random.Random(1)
    ftrl = FtrlOptimizer(l1=0.3, l2=0.2)
    labels_by_feature = [[0, 1, 2], [1], [], [0, 2]]
    coords = [
        (feature, label)
        for feature, labels in enumerate(labels_by_feature)
        for label in labels
    ]
    sparsity_pattern = SparsityPattern(
        np.array([0, 3, 4, 4, 6]), np.array([label for _, label in coords]), 3
    )
    state = np.zeros((2, len(coords)))
    z = defaultdict(float)
    n = defaultdict(float)

    def compute_weight(coord):
        soft_thresholded = (
            0
            if abs(z[coord]) <= ftrl.l1
            else math.copysign(ftrl.l1, z[coord]) - z[coord]
        )
        return soft_thresholded / (
            (ftrl.smoothing + math.sqrt(n[coord])) / ftrl.rate + ftrl.l2
        )

    for _ in range(200):
        x, true_label = {
            feature: rng.random() for feature in rng.sample(range(4), 3)
        }, rng.randrange(3)
        ftrl.learn(
            *state,
            sparsity_pattern,
            (np.array([*x]), np.array([*x.values()])),
            true_label,
        )
        weights = {coord: compute_weight(coord) for coord in coords if coord[0] in x}
        exp_logits = [
            math.exp(
                sum(
                    x[f] * w
                    for (f, weight_label), w in weights.items()
                    if weight_label == label
                )
            )
            for label in range(3)
        ]
        for (feature, label), w in weights.items():
            gradient = x[feature] * (
                exp_logits[label] / sum(exp_logits) - (label == true_label)
            )
            prev_n = n[feature, label]
            n[feature, label] += gradient**2
            z[feature, label] += (
                gradient
                - (math.sqrt(n[feature, label]) - math.sqrt(prev_n)) / ftrl.rate * w
            )
    assert ftrl.weights(*state) == pytest.approx(
        list(map(compute_weight, coords)), abs=1e-4
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    rows = [
        (n, text, lang)
        for n, (_, text, lang) in enumerate(make_labelled_docs(range(30)))
    ]
    relabelled_rows = [
        (n, text, "zz" if crc32(str(n).encode()) % 5 == 0 else lang)
        for n, text, lang in rows
    ]
    predictions = []
    for input_rows in (rows, relabelled_rows):
        pq.write_table(
            make_arrow_table(input_rows, SCHEMA), tmp_path / "documents.parquet"
        )
        predictions.append(queries.language_id(spark, str(tmp_path)).collect())
    assert rows != relabelled_rows
    assert_same_rows(*predictions)


def test_model_stays_small_and_accurate_with_200_languages(spark):
    def make_text(lang, seed):
        syllables = [
            "".join(random.Random(f"{lang} {n}").choices("abcdefghijklmnop", k=3))
            for n in range(8)
        ]
        return " ".join(random.Random(seed).choices(syllables, k=30))

    rows = [
        (seed, make_text(lang, seed), f"l{lang}")
        for seed in range(12)
        for lang in range(200)
    ]
    model = fit_language_model(documents(spark, rows[:2000], SCHEMA))
    assert len(model.languages) == 200 and model.weights.nbytes < 1 << 20
    predictions = identify_language(
        documents(spark, rows[2000:], SCHEMA), model
    ).collect()
    assert all(row.lang_pred == row.lang for row in predictions)
