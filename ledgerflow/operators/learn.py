"""A category model trained on users' hand-corrected ledger rows.

Features are hashed tokens of the description and sub-description plus the
transaction type, account and amount sign and scale; the model is a
multinomial naive Bayes, trained in one distributed pass.  A fifth of the
labelled rows, chosen by a hash of txn_id, is held out to measure accuracy
against always answering the most common training label.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import is_label
from ledgerflow.operators.categorize import winning_corrections
from ledgerflow.schema import FALLBACK_LABEL

log = logging.getLogger("ledgerflow.learn")

_WORD_SPLIT = r"[^\p{L}\p{N}]+"


def feature_tokens() -> Column:
    words = F.split(
        F.lower(F.concat_ws(" ", F.coalesce("Description", F.lit("")), F.coalesce("SubDescription", F.lit("")))),
        _WORD_SPLIT,
    )
    words = F.filter(words, lambda w: w != "")
    sub_words = F.transform(
        F.filter(F.split(F.lower(F.coalesce("SubDescription", F.lit(""))), _WORD_SPLIT), lambda w: w != ""),
        lambda w: F.concat(F.lit("sub:"), w),
    )
    amount = F.col("Amount").cast("double")
    extras = F.array(
        F.concat(F.lit("type:"), F.coalesce(F.lower("TransactionType"), F.lit("null"))),
        F.concat(F.lit("acct:"), F.coalesce("AccountType", F.lit("null"))),
        F.concat(F.lit("name:"), F.coalesce("AccountName", F.lit("null"))),
        F.concat(F.lit("sign:"), F.coalesce(F.signum(amount).cast("int").cast("string"), F.lit("null"))),
        F.concat(
            F.lit("scale:"),
            F.coalesce(F.floor(F.log10(F.abs(amount) + F.lit(1.0))).cast("string"), F.lit("null")),
        ),
    )
    return F.concat(words, sub_words, extras)


def held_out(txn_id: Column, folds: int = 5) -> Column:
    return F.pmod(F.xxhash64(txn_id), F.lit(folds)) == 0


@dataclass
class TrainedCategorizer:
    model: PipelineModel | None
    accuracy: float | None
    baseline: float | None
    train_rows: int
    test_rows: int

    def predict(self, ledger: DataFrame) -> DataFrame:
        if self.model is None:
            return ledger.select("txn_id", F.lit(FALLBACK_LABEL).alias("Category"))
        feats = ledger.select("txn_id", feature_tokens().alias("tokens"))
        return self.model.transform(feats).select("txn_id", F.col("predicted").alias("Category"))

    def score(self, rows: DataFrame) -> DataFrame:
        """rows with the predicted label and its probability, computed row by
        row inside the model's JVM transform."""
        feats = rows.withColumn("tokens", feature_tokens())
        scored = self.model.transform(feats)
        return scored.withColumn("confidence", F.array_max(vector_to_array("probability"))).drop(
            "tokens", "features", "rawPrediction", "probability", "p"
        )


def labelled_rows(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    """Ledger rows with a winning correction that is one of the 15 labels."""
    won = winning_corrections(corrections).filter(is_label(F.col("label")))
    return ledger.join(won, "txn_id").select("txn_id", "label", feature_tokens().alias("tokens"))


def train_categorizer(ledger: DataFrame, corrections: DataFrame, seed: int = 7, num_features: int = 1 << 18) -> TrainedCategorizer:
    data = labelled_rows(ledger, corrections)
    train = data.filter(~held_out(F.col("txn_id")))
    test = data.filter(held_out(F.col("txn_id")))
    n_train = train.count()
    if n_train == 0:
        return TrainedCategorizer(None, None, None, 0, test.count())
    indexer = StringIndexer(inputCol="label", outputCol="y", stringOrderType="frequencyDesc").fit(train)
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
            NaiveBayes(featuresCol="features", labelCol="y", predictionCol="p", smoothing=0.5, modelType="multinomial"),
            IndexToString(inputCol="p", outputCol="predicted", labels=indexer.labels),
        ]
    )
    model = pipeline.fit(indexer.transform(train))
    majority = indexer.labels[0]
    scored = model.transform(test).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("predicted") == F.col("label")).alias("hit"),
        F.count_if(F.col("label") == majority).alias("base"),
    ).first()
    n = scored["n"]
    accuracy = scored["hit"] / n if n else None
    baseline = scored["base"] / n if n else None
    log.info("held-out accuracy %s against majority baseline %s on %d rows", accuracy, baseline, n)
    return TrainedCategorizer(model, accuracy, baseline, n_train, n)


def learned_categorizer(ledger: DataFrame, corrections: DataFrame, model_path: str | None = None, seed: int = 7) -> DataFrame:
    """Label every ledger row with a model trained on the corrected rows."""
    trained = train_categorizer(ledger, corrections, seed)
    if model_path and trained.model is not None:
        trained.model.write().overwrite().save(model_path)
    return trained.predict(ledger)


def correction_backlog(
    ledger: DataFrame, corrections: DataFrame, min_confidence: float = 0.9, seed: int = 7
) -> DataFrame:
    """Ledger rows nobody has corrected yet whose stored category differs from
    the learned categoriser's label while the model gives that label at least
    min_confidence: the rows most worth a person's review.  A null stored
    category counts as differing."""
    columns = ["txn_id", "MonthYear", "Description", "Category"]
    trained = train_categorizer(ledger, corrections, seed)
    reviewed = winning_corrections(corrections).select("txn_id")
    open_rows = ledger.join(reviewed, "txn_id", "left_anti")
    if trained.model is None:
        # No corrections to learn from: nothing can be suggested.
        none = open_rows.filter(F.lit(False))
        return none.select(*columns, F.lit(None).cast("string").alias("suggested"), F.lit(None).cast("double").alias("confidence"))
    scored = trained.score(open_rows)
    confident = (F.col("confidence") >= min_confidence) & ~F.col("Category").eqNullSafe(F.col("predicted"))
    return scored.filter(confident).select(*columns, F.col("predicted").alias("suggested"), "confidence")
