"""Language identification with a sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are fitted on a bounded sample using
follow-the-regularised-leader (FTRL) with elastic-net penalties (McMahan et al., 2013): shards of the sample
are trained in parallel, and their states are averaged after every epoch. Part of the sample is held out to
calibrate the scores by temperature scaling. Each language has weights only for the features in its own
sample, so model size grows with the observed pairs rather than with the product of features and languages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_position,
    arrow_udf,
    col,
    get,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from sparedock.llm.arrays import sizes_to_offsets, concat_ranges
from sparedock.llm.frames import (
    column,
    long_array_literal,
    repartition_if_small,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from sparedock.llm.ngram_features import NgramCounter
from sparedock.runtime.scratch import materialize_with_metrics, work_folder
from sparedock.runtime.sizing import collect_bounded

UNDETERMINED = "und"

# A column with more labels than ISO 639-3 has codes cannot hold languages. This and the feature count bound model size.
MAX_LANGUAGES = 8000

_ROWS_PER_BUCKET = 25
_ROWS_PER_SHARD = 1000

# Every Nth sampled document is held out for calibration instead of training.
_CALIBRATION_INTERVAL = 5
_TEMPERATURES = np.geomspace(0.05, 20, 121)

# Byte length range of the random excerpt that augments each training document, since short texts are hardest to classify.
_EXCERPT_BYTES = (8, 80)

# A sparse feature vector as (feature indices, values).
Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class SparsityPattern:
    """CSR index of the *cells*, or (feature, language) pairs, that have a weight. ``offsets`` delimits each feature's cells."""

    offsets: np.ndarray
    labels: np.ndarray
    languages: int

    def of_example(
        self, features: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the cell indices for an example's features, with each cell's language label and feature value."""
        starts = self.offsets.take(features)
        cells = concat_ranges(starts, sizes := self.offsets[1:].take(features) - starts)
        return cells, self.labels.take(cells), values.repeat(sizes)

    def only(self, kept: np.ndarray) -> SparsityPattern:
        return SparsityPattern(
            sizes_to_offsets(kept)[self.offsets], self.labels[kept], self.languages
        )


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL hyperparameters and update rule. The optimizer state is the accumulators ``z`` and ``n`` for every weight."""

    rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights from the optimizer state. Those within the L1 threshold are exactly zero."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.smoothing + np.sqrt(n)) / self.rate + self.l2
        )

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        support: SparsityPattern,
        example: Example,
        label: int,
    ) -> None:
        """Update the state in place with one example."""
        cells, labels, values = support.of_example(*example)
        old_z, old_n = z.take(cells), n.take(cells)
        weights = self.weights(old_z, old_n)
        errors = np.exp(
            _log_softmax(np.bincount(labels, values * weights, support.languages)),
            dtype=np.float32,
        )
        errors[label] -= 1
        gradient = values * errors.take(labels)
        n[cells] = new_n = old_n + gradient * gradient
        z[cells] = (
            old_z + gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.rate * weights
        )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A sparse language classifier. ``weights`` has one value per cell in ``support``; all other weights are zero."""

    languages: tuple[str, ...]
    idf: np.ndarray
    support: SparsityPattern
    weights: np.ndarray
    temperature: float = 1.0

    @property
    def feature_bits(self) -> int:
        return len(self.idf).bit_length() - 1

    def logits(self, example: Example) -> np.ndarray:
        cells, labels, values = self.support.of_example(*example)
        return (
            np.bincount(labels, values * self.weights.take(cells), len(self.languages))
            / self.temperature
        )


def fit_language_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    rows_per_language: int = 3000,
    feature_bits: int = 18,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> LanguageModel:
    """Fit a classifier on the rows that have a language label and text containing a letter. No other column is read.

    The weights are fitted on at most ``rows_per_language`` distinct texts per language, sampled by hash,
    so neither a dominant language nor duplicate rows skew the sample. If no row qualifies, as in an empty
    DataFrame, the model has no languages. Raises ValueError if there are more than ``MAX_LANGUAGES`` labels.
    """
    labelled_df = docs.select(
        column(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
    )
    labelled_df = labelled_df.where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    labelled_df = labelled_df.withColumn("text", col("text").cast("binary"))
    lang_counts_df = labelled_df.groupBy("lang").agg(
        approx_count_distinct("text"), F.count("*")
    )
    lang_counts = sorted(collect_bounded(lang_counts_df, MAX_LANGUAGES, "languages"))

    frequencies = _count_document_frequencies(labelled_df, feature_bits)
    idf = 1 + np.log(
        (1 + sum(num_rows for _, _, num_rows in lang_counts)) / (1 + frequencies),
        dtype=np.float32,
    )
    empty_support = SparsityPattern(
        np.zeros(len(idf) + 1, np.int64), np.empty(0, np.int16), len(lang_counts)
    )
    model = LanguageModel(
        tuple(lang for lang, _, _ in lang_counts),
        idf,
        empty_support,
        np.empty(0, np.float32),
    )
    if len(lang_counts) < 2:
        return model
    with work_folder(docs.sparkSession) as folder:
        lazy_sample_df = _sample_per_language(
            labelled_df,
            {lang: distinct for lang, distinct, _ in lang_counts},
            rows_per_language,
        )
        sample_df, metrics = materialize_with_metrics(
            lazy_sample_df, "count_if(NOT calibrates) AS rows", path=f"{folder}/sample"
        )
        num_shards = -(-metrics["rows"] // _ROWS_PER_SHARD)
        model = _train(sample_df.where("NOT calibrates"), num_shards, model, optimizer)
        return replace(
            model,
            temperature=_calibrate_temperature(sample_df.where("calibrates"), model),
        )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    lang_col: str = "lang_pred",
    score_col: str = "score",
) -> DataFrame:
    """Add columns with the most probable language of each full text and its calibrated probability.

    Null texts and texts without a letter get ``und`` and 0, as do all texts if the model has no
    languages. Ties are broken alphabetically. All rows are preserved, and empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(_serialize_model(model))
    languages = model.languages
    result_type = pa.struct({"lang": pa.string(), "score": pa.float64()})

    @arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = _deserialize_model(broadcast_model.value)
        counter = NgramCounter(local_model.feature_bits)

        def classify(text: bytes) -> tuple[str, float]:
            example = counter.vector(text, local_model.idf)
            if not len(example[0]) or not languages:
                return UNDETERMINED, 0.0
            log_probs = _log_softmax(local_model.logits(example))
            return languages[log_probs.argmax()], float(np.exp(log_probs.max()))

        for texts in batches:
            yield pa.array([classify(text.as_py()) for text in texts], result_type)

    prediction_col = unique_column_name(docs, "prediction")
    predicted_df = with_struct_fields(
        docs,
        struct(predict(text_or_empty(text_col).cast("binary")).alias(prediction_col)),
        prediction_col,
    )
    output_cols = {
        lang_col: col(prediction_col)["lang"],
        score_col: col(prediction_col)["score"],
    }
    return predicted_df.withColumns(output_cols).drop(prediction_col)


def keep_identified(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.5,
    languages: Iterable[str] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, predicted to be in one of ``languages`` with a probability of at least ``min_score``.

    By default, a row is kept if one of the model's languages is at least as likely as all others combined. Texts
    without a letter are always dropped. A model with no languages cannot classify, so it keeps all other texts.
    """
    if not model.languages:
        return docs.where(text_or_empty(text_col).rlike(r"\p{L}"))
    lang_col = unique_column_name(docs, "lang_pred")
    score_col = unique_column_name(docs, "score")
    scored_df = identify_language(
        docs, model, text_col=text_col, lang_col=lang_col, score_col=score_col
    )
    is_allowed = col(lang_col).isin(
        list(model.languages if languages is None else languages)
    )
    return scored_df.where(is_allowed & (col(score_col) >= min_score)).drop(
        lang_col, score_col
    )


def _serialize_model(model: LanguageModel) -> tuple:
    """Convert the model to a plain tuple for broadcasting, since executors may not have this package's classes."""
    return (
        model.languages,
        model.idf,
        model.support.offsets,
        model.support.labels,
        model.weights,
        model.temperature,
    )


def _deserialize_model(fields: tuple) -> LanguageModel:
    languages, idf, offsets, labels, *rest = fields
    return LanguageModel(
        languages, idf, SparsityPattern(offsets, labels, len(languages)), *rest
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def _count_document_frequencies(
    labelled_df: DataFrame, feature_bits: int
) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = NgramCounter(feature_bits)
        totals = np.zeros(1 << feature_bits, np.int64)
        for batch in batches:
            for text in batch["text"]:
                totals[counter.counts(text.as_py())[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(totals), "documents": totals[totals > 0]}
        )

    partial_counts_df = repartition_if_small(labelled_df.select("text")).mapInArrow(
        count_partition, "feature long, documents long"
    )
    total_counts = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    frequencies = np.zeros(1 << feature_bits, np.int64)
    frequencies[total_counts["feature"].to_numpy()] = total_counts[
        "documents"
    ].to_numpy()
    return frequencies


def _sample_per_language(
    labelled_df: DataFrame, distinct_counts: Mapping[str, int], limit: int
) -> DataFrame:
    """Sample at most ``limit`` distinct texts per language by hash.

    A hash threshold filters the rows to slightly more than the limit before the shuffle. The exact limit is
    then enforced within small buckets, so that no task holds a whole language's sample.
    """
    lang_names = array(*map(lit, distinct_counts))
    fractions = array(
        *(lit(1.25 * limit / max(count, 1)) for count in distinct_counts.values())
    )
    num_buckets = get(
        long_array_literal(
            min(count, limit) // _ROWS_PER_BUCKET or 1
            for count in distinct_counts.values()
        ),
        "label",
    )
    candidates_df = labelled_df.select(
        (array_position(lang_names, col("lang")) - 1).cast("int").alias("label"),
        shiftrightunsigned(xxhash64("text"), 11).alias("draw"),
        "text",
    ).where(col("draw") / (1 << 53) < get(fractions, "label"))
    deduplicated_df = (
        candidates_df.groupBy("label", "draw")
        .agg(F.min("text").alias("text"))
        .withColumn("lane", col("draw") % num_buckets)
    )
    ranked_df = deduplicated_df.withColumn(
        "place", row_number().over(Window.partitionBy("label", "lane").orderBy("draw"))
    )
    sample_df = ranked_df.where(col("place") * num_buckets <= limit)
    return sample_df.withColumn("calibrates", col("place") % _CALIBRATION_INTERVAL == 0)


def _build_sparsity_pattern(
    sample_df: DataFrame, feature_bits: int, languages: int
) -> SparsityPattern:
    """Index the (feature, language) pairs that occur in the sample."""

    def find_observed_cells(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = NgramCounter(feature_bits)
        for batch in batches:
            for label in np.unique(labels := batch["label"].to_numpy()):
                feature_mask = np.zeros(1 << feature_bits, bool)
                for text in batch["text"].filter(labels == label):
                    feature_mask[counter.counts(text.as_py())[0]] = True
                yield pa.record_batch(
                    {"cell": np.flatnonzero(feature_mask) * languages + label}
                )

    cells = np.sort(
        sample_df.mapInArrow(find_observed_cells, "cell long")
        .distinct()
        .toArrow()["cell"]
        .to_numpy()
    )
    offsets = sizes_to_offsets(
        np.bincount(cells // languages, minlength=1 << feature_bits)
    )
    return SparsityPattern(offsets, (cells % languages).astype(np.int16), languages)


def _train(
    train_df: DataFrame,
    num_shards: int,
    initial_model: LanguageModel,
    optimizer: FtrlOptimizer,
) -> LanguageModel:
    sharded_df = train_df.withColumn(
        "shard", pmod(F.hash("draw"), lit(num_shards))
    ).repartitionById(num_shards, "shard")
    support = _build_sparsity_pattern(
        repartition_if_small(train_df),
        initial_model.feature_bits,
        len(initial_model.languages),
    )
    state = np.zeros((2, len(support.labels)), np.float32)
    serialized_model = _serialize_model(replace(initial_model, support=support))
    for epoch in range(optimizer.epochs):
        broadcast_state = train_df.sparkSession.sparkContext.broadcast(
            (serialized_model, state, epoch)
        )
        train_shard = _make_shard_trainer(broadcast_state, optimizer)
        deltas_df = sharded_df.groupBy("shard").applyInArrow(
            train_shard, "cell long, z float, n float"
        )
        delta_sums = (
            deltas_df.groupBy("cell")
            .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
            .toArrow()
        )
        broadcast_state.destroy()
        for accumulator, name in zip(state, "zn"):
            accumulator[delta_sums["cell"].to_numpy()] += (
                delta_sums[name].to_numpy() / num_shards
            )
    weights = optimizer.weights(*state)
    return replace(
        initial_model, support=support.only(weights != 0), weights=weights[weights != 0]
    )


def _make_shard_trainer(
    shared: Broadcast, optimizer: FtrlOptimizer
) -> Callable[[pa.Table], pa.Table]:
    def train_shard(rows: pa.Table) -> pa.Table:
        """Run one epoch over a shard and return the state deltas for the updated weights."""
        (serialized_model, state, epoch), rows = shared.value, rows.sort_by(
            [("draw", "ascending"), ("label", "ascending")]
        )
        model = _deserialize_model(serialized_model)
        counter, (z, n) = NgramCounter(model.feature_bits), state.copy()
        rng = np.random.default_rng([epoch, rows["shard"][0].as_py()])
        for row_index in rng.permutation(len(rows)):
            text = rows["text"][row_index].as_py()
            label = rows["label"][row_index].as_py()
            start = text.rfind(b" ", 0, rng.integers(len(text))) + 1
            for example in (text, text[start : start + rng.integers(*_EXCERPT_BYTES)]):
                optimizer.learn(
                    z, n, model.support, counter.vector(example, model.idf), label
                )
        z_deltas, n_deltas = z - state[0], n - state[1]
        cells = np.flatnonzero((z_deltas != 0) | (n_deltas != 0))
        return pa.table({"cell": cells, "z": z_deltas[cells], "n": n_deltas[cells]})

    return train_shard


def _calibrate_temperature(holdout_df: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimises cross-entropy on the holdout set.

    Targets are smoothed as in Platt scaling; otherwise an error-free sample would drive the temperature to zero.
    """
    broadcast_model = holdout_df.sparkSession.sparkContext.broadcast(
        _serialize_model(model)
    )
    feature_bits = model.feature_bits

    def compute_losses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = NgramCounter(feature_bits)
        local_model = _deserialize_model(broadcast_model.value)
        for batch in batches:
            label_loss, uniform_loss = np.zeros((2, len(_TEMPERATURES)))
            for text, label in zip(batch["text"], batch["label"].to_pylist()):
                log_probs = _log_softmax(
                    np.outer(
                        1 / _TEMPERATURES,
                        local_model.logits(
                            counter.vector(text.as_py(), local_model.idf)
                        ),
                    )
                )
                label_loss -= log_probs[:, label]
                uniform_loss -= log_probs.mean(axis=1)
            row_counts = np.full(len(_TEMPERATURES), len(batch))
            yield pa.record_batch(
                {
                    "temperature": _TEMPERATURES,
                    "right": label_loss,
                    "average": uniform_loss,
                    "rows": row_counts,
                }
            )

    batch_losses_df = holdout_df.mapInArrow(
        compute_losses, "temperature double, right double, average double, rows long"
    )
    loss = F.sum("rows") * F.sum("right") + len(model.languages) * F.sum("average")
    candidates = (
        batch_losses_df.groupBy("temperature").agg(loss.alias("loss")).collect()
    )
    broadcast_model.destroy()
    return min(((row.loss, row.temperature) for row in candidates), default=(0, 1.0))[1]
