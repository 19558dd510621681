"""Predict an article's product group from its descriptions, criteria and price.

The model is naive Bayes, with one weight per co-occurring feature and group. Training is a single aggregation.
During scoring, the few features with weights for many groups are broadcast and the many rare ones are joined,
so the vocabulary never has to fit on one machine and articles are never cross-joined with groups.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast

from sparedock.catalog import Catalog
from sparedock.functions.sql import literal
from sparedock.operators.articles import description_number
from sparedock.operators.joins import size_aware_join, skew_safe_join, union_all
from sparedock.operators.ordering import aggregate
from sparedock.operators.rows import newest, to_typed_rows
from sparedock.operators.search import ARTICLE_KEY
from sparedock.runtime.files import Folder
from sparedock.runtime.sizing import collect_bounded

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Smoothing pseudo-count per feature, distributed over the groups in proportion to their priors.
_SMOOTHING = 10

# Product group numbers have five digits.
_MAX_GROUPS = 200_000

# The features with the most weights are broadcast, up to this total number of weights.
MAX_BROADCAST_WEIGHTS = 2_000_000

# Weights are fixed-point integers (millionths), so their sums do not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000

_WORD_PATTERN = literal(r"\p{L}{2,}")
_WEIGHTS_SCHEMA = "feature string, groups array<int>, weights array<bigint>"


def label_articles(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the latest record for each delivered article, with a ``label`` if it has exactly one product group.

    ``subset`` is ``unlabelled``, ``test`` or ``train``. Splitting by description number keeps
    articles that share a description in the same subset.
    """
    articles = newest(
        to_typed_rows(lines, catalog["t200"]), ARTICLE_KEY, ["beznr", "price"]
    )
    label_expr = "IF(min(genartnr) = max(genartnr), min(genartnr), NULL) AS label"
    labels = aggregate(to_typed_rows(lines, catalog["t211"]), ARTICLE_KEY, label_expr)
    return size_aware_join(articles, labels, ARTICLE_KEY, "left").selectExpr(
        "*",
        "CASE WHEN label IS NULL THEN 'unlabelled' WHEN beznr % 5 = 0 THEN 'test' ELSE 'train' END AS subset",
    )


def extract_article_features(
    lines: DataFrame, articles: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return one row per article and distinct ``feature``: description words, criteria and price bucket."""
    words = to_typed_rows(lines, catalog["t030"]).selectExpr(
        "dlnr",
        f"{description_number('beznr')} AS beznr",
        f"explode(regexp_extract_all(lower(bez), {_WORD_PATTERN}, 0)) AS word",
    )
    article_words = skew_safe_join(articles, words.distinct(), ["dlnr", "beznr"])
    features = [
        article_words.selectExpr(*ARTICLE_KEY, "concat('word:', word) AS feature"),
        to_typed_rows(lines, catalog["t210"])
        .selectExpr(*ARTICLE_KEY, "concat('criterion:', kritnr) AS feature")
        .distinct(),
        articles.where("price > 0").selectExpr(
            *ARTICLE_KEY, "concat('price:', floor(2 * log2(price))) AS feature"
        ),
    ]
    return union_all(features)


@dataclass(frozen=True)
class ProductGroupModel:
    """Naive Bayes classifier whose per-feature ``weights`` refer to groups by index into ``labels`` and ``priors``."""

    weights: DataFrame
    labels: list[str]
    priors: list[int]

    @classmethod
    def train(
        cls, labelled_articles: DataFrame, features: DataFrame, path: str
    ) -> ProductGroupModel:
        """Train on the labelled articles only, and save the model to a new directory."""
        spark = labelled_articles.sparkSession
        group_sizes = dict(
            sorted(
                collect_bounded(
                    aggregate(labelled_articles, ["label"], "count(*)"),
                    _MAX_GROUPS,
                    "product groups",
                )
            )
        )
        labels = pa.array(group_sizes.keys(), pa.string())
        frequencies = np.array([*group_sizes.values()]) / (
            sum(group_sizes.values()) or 1
        )
        groups = pa.table(
            {
                "label": labels,
                "place": np.arange(len(group_sizes), dtype=np.int32),
                "share": frequencies,
            }
        )

        examples = size_aware_join(
            features, labelled_articles.selectExpr(*ARTICLE_KEY, "label"), ARTICLE_KEY
        )
        counts = aggregate(examples, ["feature", "label"], "count(*) AS together")
        # Weights are relative to a group that never had the feature, so unseen pairs need not be stored.
        weight_expr = f"CAST({_FIXED_POINT_SCALE} * ln(1 + together / (share * {_SMOOTHING})) AS bigint) AS weight"
        counts_with_priors = counts.join(
            broadcast(spark.createDataFrame(groups)), "label"
        )
        feature_weights = aggregate(
            counts_with_priors,
            ["feature"],
            f"collect_list(struct(place, {weight_expr})) AS own",
        )
        feature_weights.selectExpr(
            "feature", "own.place AS groups", "own.weight AS weights"
        ).write.parquet(f"{path}/weights")
        priors = (_FIXED_POINT_SCALE * np.log(frequencies)).astype(int).tolist()
        Folder(spark, path).create_json(
            "model.json", {"labels": list(group_sizes), "priors": priors}
        )
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ProductGroupModel:
        weights = spark.read.schema(_WEIGHTS_SCHEMA).parquet(f"{path}/weights")
        return cls(weights, **Folder(spark, path).read_json("model.json"))

    def predict(
        self,
        articles: DataFrame,
        features: DataFrame,
        max_broadcast_weights: int = MAX_BROADCAST_WEIGHTS,
    ) -> DataFrame:
        """Add the ``predicted`` group to every article. It is null only if the training set was empty."""
        if not self.labels:
            return articles.selectExpr("*", "CAST(NULL AS string) AS predicted")
        should_broadcast = (
            f"size(groups) >= {self._narrowest_broadcast(max_broadcast_weights)}"
        )
        broadcast_weights = (
            self.weights.where(should_broadcast).toArrow().combine_chunks()
        )
        broadcast_model = articles.sparkSession.sparkContext.broadcast(
            (broadcast_weights, pa.array(self.labels), np.array(self.priors))
        )

        @arrow_udf("string")
        def predict_udf(evidence: pa.Array) -> pa.Array:
            return _predict_groups(evidence, *broadcast_model.value)

        weighted_features = skew_safe_join(
            features, self.weights.where(f"NOT {should_broadcast}"), ["feature"], "left"
        )
        article_evidence = aggregate(
            weighted_features,
            ARTICLE_KEY,
            "collect_list(struct(feature, groups, weights)) AS evidence",
        )
        predictions = size_aware_join(
            articles,
            article_evidence.select(
                *ARTICLE_KEY, predict_udf("evidence").alias("best")
            ),
            ARTICLE_KEY,
            "left",
        )
        majority_label = literal(self.labels[np.argmax(self.priors)])
        return predictions.selectExpr(
            *articles.columns, f"coalesce(best, {majority_label}) AS predicted"
        )

    def _narrowest_broadcast(self, budget: int) -> int:
        weight_counts = aggregate(
            self.weights, ["size(groups)"], "sum(size(groups))"
        ).collect()
        for num_groups, num_weights in sorted(weight_counts, reverse=True):
            if (budget := budget - num_weights) < 0:
                return num_groups + 1
        return 0


def _predict_groups(
    evidence: pa.Array,
    broadcast_weights: pa.Table,
    labels: pa.Array,
    priors: np.ndarray,
) -> pa.Array:
    """Return each article's highest-scoring group, using feature weights from ``evidence`` or ``broadcast_weights``."""
    entries = evidence.flatten()
    offsets = np.cumsum([0, *evidence.value_lengths().to_numpy()])
    broadcast_indices = pc.index_in(
        entries.field("feature"), broadcast_weights["feature"]
    )
    chunk_size = (1 << 18) // len(labels) + 1
    label_indices = []
    for start in range(0, len(evidence), chunk_size):
        chunk_offsets = offsets[start : start + chunk_size + 1]
        article_indices = np.repeat(
            np.arange(len(chunk_offsets) - 1), np.diff(chunk_offsets)
        )
        entry_slice = slice(chunk_offsets[0], chunk_offsets[-1])
        scores = np.tile(priors, (len(chunk_offsets) - 1, 1))
        broadcast_rows = broadcast_weights.take(broadcast_indices[entry_slice])
        for groups, weights in (
            entries[entry_slice].flatten()[1:],
            (broadcast_rows["groups"], broadcast_rows["weights"]),
        ):
            counts = pc.list_value_length(groups).fill_null(0).to_numpy()
            score_indices = (
                np.repeat(article_indices, counts),
                pc.list_flatten(groups).to_numpy(),
            )
            np.add.at(scores, score_indices, pc.list_flatten(weights).to_numpy())
        label_indices.extend(scores.argmax(axis=1))
    return labels.take(pa.array(label_indices, pa.int64()))
