import numpy as np
import pytest

from dinelens.llm import gru
from dinelens.llm import language as language_module
from dinelens.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    add_language_spans,
)
from tests.helpers import make_df, collect_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_dicts,
    documents,
    generate_text,
)

LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [
    (generate_text(seed, 30, language), language)
    for language in SYLLABLES
    for seed in range(20)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_df(
            spark,
            [*EXAMPLES, (None, "xx"), ("123", "yy"), ("words", None)],
            LABELLED_SCHEMA,
        ),
        steps=60,
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = gru.Weights(
        *(param.astype(float) for param in gru.init_weights(3, 2, rng))
    )
    symbols = rng.integers(0, 4, (6, 3))
    labels = np.array([0, 1, 1])
    symbols[4:, 1] = gru.PAD

    def compute_loss(perturbed_weights):
        probabilities = gru.predict_probabilities(perturbed_weights, symbols)[
            :, labels, np.arange(3)
        ]
        return -np.log(probabilities[symbols != gru.PAD]).mean()

    for (name, param), gradient in zip(
        weights._asdict().items(), gru.gradients(weights, symbols, labels)
    ):
        delta = 1e-6 * rng.normal(size=param.shape)
        loss_diff = compute_loss(
            weights._replace(**{name: param + delta})
        ) - compute_loss(weights._replace(**{name: param - delta}))
        assert 2 * (gradient * delta).sum() == pytest.approx(loss_diff, rel=1e-5), name


def test_predictions_use_bidirectional_context_and_ignore_padding():
    weights = gru.init_weights(8, 3, np.random.default_rng(1))

    def predict(*symbols):
        return gru.predict_probabilities(weights, np.array(symbols)[:, None])

    assert not np.allclose(predict(1, 2, 3)[1], predict(9, 2, 3)[1])
    assert not np.allclose(predict(1, 2, 3)[1], predict(1, 2, 9)[1])
    assert np.allclose(predict(1, 2, 3), predict(1, 2, 3, gru.PAD, gru.PAD)[:3])


def reference_language_prediction(weights, text):
    """Return the mean per-byte probabilities, resetting the hidden state for each 64-byte window."""

    def run_gru(window, direction):
        state = np.zeros(weights.inputs.shape[-1])
        for byte in window:
            input_proj = weights.inputs[:, 257 * direction + byte]
            hidden_proj = state @ weights.recurrent[:, direction]
            update, reset = 1 / (1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2])))
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield weights.outputs[direction] @ state

    data, probabilities = text.encode(), []
    for window in (data[start : start + 64] for start in range(0, len(data), 64)):
        for forward, backward in zip(
            run_gru(window, 0), [*run_gru(window[::-1], 1)][::-1]
        ):
            exp_logits = np.exp(forward + backward + weights.bias[:, 0])
            probabilities.append(exp_logits / exp_logits.sum())
    return np.mean(probabilities, axis=0)


def test_predictions_match_per_byte_reference(spark, model):
    texts = [
        "a",
        "é" * 32,
        "x" * 65,
        *EDGE_CASE_TEXTS[6:],
        " ".join(generate_text(0, 40, language) for language in SYLLABLES),
    ]
    for row in collect_sorted_dicts(identify_languages(documents(spark, texts), model)):
        expected_probabilities = reference_language_prediction(
            model.weights, row["text"]
        )
        assert row["lang_pred"] == model.languages[expected_probabilities.argmax()]
        assert row["score"] == pytest.approx(expected_probabilities.max(), abs=1e-4)


def test_ties_resolve_to_first_language(spark, model):
    zero_output_weights = model.weights._replace(
        outputs=0 * model.weights.outputs, bias=0 * model.weights.bias
    )
    predictions_df = identify_languages(
        documents(spark, [generate_text(0, 9, "vo")]),
        LanguageModel(model.languages, zero_output_weights),
    )
    assert collect_tuples(predictions_df, "lang_pred", "score") == [("ka", 0.333333)]


def test_each_epoch_trains_on_all_windows_without_truncation(spark, monkeypatch):
    original_gradients = gru.gradients
    seen_windows = []

    def gradients_spy(weights, symbols, labels):
        seen_windows.extend(
            bytes(window[window != gru.PAD].tolist()) for window in symbols.T
        )
        return original_gradients(weights, symbols, labels)

    monkeypatch.setattr(gru, "gradients", gradients_spy)
    monkeypatch.setattr(language_module, "_WINDOWS_PER_PARTITION", 500)
    texts = [
        " ".join(map(str, range(9000))) + " and at last some letters",
        generate_text(0, 7000),
    ]
    fitted_model = fit_language_model(
        make_df(spark, zip(texts, ["digits", "ka"]), LABELLED_SCHEMA), epochs=2, steps=1
    )
    windows = sorted(
        text.encode()[start : start + 64]
        for text in texts
        for start in range(0, len(text), 64)
    )
    first_epoch = seen_windows[: len(windows)]
    second_epoch = seen_windows[len(windows) :]
    assert fitted_model.languages == ("digits", "ka")
    assert (
        sorted(first_epoch) == sorted(second_epoch) == windows
        and first_epoch != second_epoch
    )


def test_predicts_majority_language_by_bytes_for_unseen_texts(spark, model):
    cases = [
        (generate_text(seed, 6, language), language)
        for language in SYLLABLES
        for seed in range(100, 110)
    ]
    cases.append(
        (f"{generate_text(0, 20_000, 'ka')} {generate_text(0, 60_000, 'vo')}", "vo")
    )
    rows = collect_sorted_dicts(
        identify_languages(documents(spark, [text for text, _ in cases]), model)
    )
    assert model.languages == tuple(sorted(SYLLABLES))
    assert [row["lang_pred"] for row in rows] == [language for _, language in cases]
    assert rows[-1]["score"] == pytest.approx(0.8, abs=0.05)


def test_spans_cover_mixed_language_text(spark, model):
    latin_text = generate_text(1, 100, "ka")
    cyrillic_text = generate_text(1, 100, "ру")
    mixed_row, null_row, digits_row = collect_sorted_dicts(
        add_language_spans(
            documents(spark, [latin_text + cyrillic_text, None, "123"]), model
        )
    )
    labels = [
        span["lang"]
        for span in mixed_row["lang_spans"]
        for _ in range(span["start"], span["end"])
    ]
    expected = ["ka"] * len(latin_text) + ["ру"] * len(cyrillic_text.encode())
    assert np.mean([a == b for a, b in zip(labels, expected, strict=True)]) > 0.95
    assert (null_row["lang_spans"], digits_row["lang_spans"]) == (
        [],
        [{"start": 0, "end": 3, "lang": "und"}],
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    docs = documents(spark, EDGE_CASE_TEXTS, "score", "lang_pred", "fields")
    rows = collect_sorted_dicts(identify_languages(docs.union(docs), model))
    for text, row, duplicate in zip(
        EDGE_CASE_TEXTS, rows[::2], rows[1::2], strict=True
    ):
        assert row == pytest.approx(duplicate, abs=1e-5) and row["fields"] == "extra"
        if any(map(str.isalpha, text or "")):
            assert row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)
    assert identify_languages(docs.limit(0), model).count() == 0


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    predictions_df = identify_languages(
        documents(spark, ["words"]),
        fit_language_model(make_df(spark, [], LABELLED_SCHEMA)),
    )
    assert collect_tuples(predictions_df, "lang_pred", "score") == [("und", 0)]


def test_fit_ignores_row_order_and_duplicates(spark):
    original_df = make_df(spark, EXAMPLES, LABELLED_SCHEMA)
    shuffled_df = make_df(spark, EXAMPLES[::-1] * 2, LABELLED_SCHEMA).repartition(3)
    expected, actual = (
        fit_language_model(df, steps=2).weights for df in (original_df, shuffled_df)
    )
    assert all(map(np.array_equal, expected, actual))
