"""Naive Bayes imputation of categorical columns. Counts stay in Spark to support any cardinality.

A row's features are its other categorical values and its binned numeric values. Each label that
co-occurs with any of those features is scored against all of them. The remaining labels are scored
by their prior alone, so only the most frequent label needs to be added as a candidate.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.models.encoding import Scale
from wardledger.operators.joins import fits_broadcast, lookup_join
from wardledger.sources.scratch import materialize

# Pseudo-count that smooths each feature's label counts towards the label priors.
_PRIOR_ROWS = 20.0
_BINS_PER_UNIT = 2
# Scores are summed as fixed-point integers so that row order cannot affect tie-breaking.
_SCORE_SCALE = 2.0**44


def with_label_estimates(
    df: DataFrame,
    scales: Mapping[str, Scale],
    categorical_cols: Sequence[str],
    hints: Sequence[str] = (),
) -> DataFrame:
    """Add `<column>_guess` for each categorical column, holding the most likely label for nulls.

    The estimate is null if the value is present or the whole column is null. `hints` are extra
    categorical columns used only as features. `df` is scanned several times, so materialize it.
    """
    features = {name: F.col(name) for name in [*categorical_cols, *hints]}
    features |= {
        name: F.floor(scale.encode(F.col(name)) * _BINS_PER_UNIT)
        for name, scale in scales.items()
    }

    def encode_features(target: str) -> Column:
        """Build the feature tokens, with the target's name as a bias feature on every row."""
        feature_cols = [name for name in features if name != target]
        tokens = [
            F.concat(F.lit(f"{target}|{name}="), features[name])
            for name in feature_cols
        ]
        return F.array_compact(F.array(F.lit(target), *tokens))

    examples = [
        F.struct(encode_features(name).alias("clues"), F.col(name).alias("label"))
        for name in categorical_cols
    ]
    predictions = _predict_labels(df.select(F.inline(F.array(*examples))))
    result_df = keyed_df = df.withColumns(
        {
            f"_{name}": F.when(F.isnull(name), encode_features(name))
            for name in categorical_cols
        }
    )
    for name in categorical_cols:
        lookup_df = predictions.toDF(f"_{name}", f"{name}_guess")
        result_df = lookup_join(
            result_df, lookup_df, f"_{name}", "left", sample_from=keyed_df
        ).drop(f"_{name}")
    return result_df


def _predict_labels(examples: DataFrame) -> DataFrame:
    """Train on labelled examples and predict a `label` for each distinct unlabelled `clues` array."""
    feature = F.explode("clues").alias("clue")
    labelled_df = examples.dropna().select(
        F.col("clues")[0].alias("target"), feature, "label"
    )
    feature_scores = _compute_feature_scores(
        materialize(labelled_df.groupBy("target", "clue", "label").count())
    )

    unlabelled_df = examples.where(F.isnull("label")).select("clues").distinct()
    unlabelled_df = materialize(
        unlabelled_df.withColumn("gap", F.monotonically_increasing_id())
    )
    # The join fans out to many labels per row, so input size must not set the partition count.
    spark = examples.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    if fits_broadcast(feature_scores):
        features_df = unlabelled_df.repartition(num_partitions, "gap").select(
            "gap", feature
        )
        candidates = features_df.join(F.broadcast(feature_scores), "clue")
    else:
        # Salt by label to spread out skewed features, replicating unlabelled rows for each salt.
        join_keys = ["clue", "part"]
        salted_scores = feature_scores.withColumn(
            "part", F.pmod(F.hash("label"), F.lit(parallelism))
        )
        features_df = unlabelled_df.select("gap", feature).withColumn(
            "part", F.explode(F.lit([*range(parallelism)]))
        )
        candidates = features_df.repartition(num_partitions, *join_keys).join(
            salted_scores.repartition(num_partitions, *join_keys), join_keys
        )

    scored_df = candidates.groupBy("gap", "label").agg(
        (F.max("prior") + F.sum("gain")).alias("score")
    )
    best_label = F.min_by("label", F.struct(-F.col("score"), "label"))
    predictions = materialize(scored_df.groupBy("gap").agg(best_label.alias("label")))
    return materialize(unlabelled_df.join(predictions, "gap").select("clues", "label"))


def _compute_feature_scores(counts: DataFrame) -> DataFrame:
    """Return the log `prior` and log-likelihood `gain` for each feature (`clue`) and `label`.

    The bias feature has zero gain and is kept only for the most frequent label.
    """
    is_bias = F.col("clue") == F.col("target")
    count = F.col("count")
    prior = F.col("share")
    label_counts = counts.where(is_bias)
    mode_label = F.min_by("label", F.struct(-count, "label"))
    totals = label_counts.groupBy("target").agg(
        F.sum(count).alias("rows"), mode_label.alias("commonest")
    )
    priors_df = label_counts.join(F.broadcast(totals), "target").select(
        "target", "label", "commonest", (count / F.col("rows")).alias("share")
    )
    joined_df = lookup_join(counts, materialize(priors_df), ["target", "label"])
    gain = F.when(is_bias, 0.0).otherwise(F.log1p(count / (_PRIOR_ROWS * prior)))
    return materialize(
        joined_df.where(~is_bias | (F.col("label") == F.col("commonest"))).select(
            "clue",
            "label",
            F.floor(F.log(prior) * _SCORE_SCALE).alias("prior"),
            F.floor(gain * _SCORE_SCALE).alias("gain"),
        )
    )
