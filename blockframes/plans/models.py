"""Models over the decoded chain: spend propensity and transaction anomaly scores.

Both are distributed end to end: features are Spark expressions, the
propensity model is Spark ML logistic regression (fit by distributed
L-BFGS), and anomaly scores compare each transaction with medians and
median absolute deviations from ``percentile_approx``, one aggregate row.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockframes.functions.codec import hex_str
from blockframes.functions.scripts import script_type
from blockframes.operators import ledger
from blockframes.plans.chain import Chain, open_chain

FEATURES = ["log_value", "age_days", "is_coinbase", "script_type_vec"]


def outpoint_features(chain: Chain) -> DataFrame:
    """Per outpoint: value, script class, age at the end of the crawl, coinbase flag, spent."""
    first_txs = chain.transactions.where(F.col("tx_index") == 0).select("txid").distinct()
    points = ledger.with_spent_flag(ledger.outpoints(chain.outputs), chain.inputs)
    crawl_end = chain.blocks.select(F.max("time")).scalar()
    return (points.join(first_txs.withColumn("is_coinbase", F.lit(1.0)), "txid", "left")
            .select("txid", "output_index", "value",
                    script_type("script").alias("script_type"),
                    F.log1p(F.greatest(F.col("value"), F.lit(0)).cast("double")).alias("log_value"),
                    ((crawl_end - F.col("first_time")) / 86400.0).alias("age_days"),
                    F.coalesce("is_coinbase", F.lit(0.0)).alias("is_coinbase"),
                    F.col("spent").cast("double").alias("label")))


def propensity_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="script_type", outputCol="script_type_idx", handleInvalid="keep"),
        OneHotEncoder(inputCol="script_type_idx", outputCol="script_type_vec"),
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=1e-4),
    ])


def halves(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A deterministic split by outpoint hash."""
    first = F.pmod(F.xxhash64("txid", "output_index"), F.lit(2)) == 0
    return df.where(first), df.where(~first)


def spend_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Unspent outpoints scored by the learned probability that they get spent.

    Each half of the outpoints is scored by a model that has learned from the
    other half only.
    """
    feats = outpoint_features(open_chain(spark, root)).cache()
    one, two = halves(feats)
    scored = [propensity_pipeline().fit(learned).transform(other.where(F.col("label") == 0.0))
              for learned, other in ((one, two), (two, one))]
    return scored[0].unionByName(scored[1]).select(hex_str("txid").alias("txid"), "output_index", "value", "script_type",
                         "age_days", vector_to_array("probability")[1].alias("spend_probability"))


# --- Anomaly scores ----------------------------------------------------------

SHAPE = ["log_inputs", "log_outputs", "log_size", "log_fee_rate", "nonstandard_share",
         "log_max_script"]


def transaction_shapes(chain: Chain) -> DataFrame:
    """Per distinct non-first txid: log-scaled shape features."""
    fees = ledger.tx_fees(chain.transactions, chain.inputs, chain.outputs)
    kinds = (chain.outputs.where(F.col("tx_index") > 0)
             .select("txid", "output_index",
                     (script_type("script") == "nonstandard").cast("double").alias("odd"),
                     F.length("script").alias("script_len"))
             .dropDuplicates(["txid", "output_index"])
             .groupBy("txid").agg(F.avg("odd").alias("nonstandard_share"),
                                  F.max("script_len").alias("max_script")))
    return fees.join(kinds, "txid", "left").select(
        "txid", "fee",
        F.log1p(F.col("n_inputs").cast("double")).alias("log_inputs"),
        F.log1p(F.col("n_outputs").cast("double")).alias("log_outputs"),
        F.log1p(F.col("tx_size").cast("double")).alias("log_size"),
        F.log1p(F.greatest(F.col("fee_per_byte"), F.lit(0.0))).alias("log_fee_rate"),
        F.coalesce("nonstandard_share", F.lit(0.0)).alias("nonstandard_share"),
        F.log1p(F.coalesce("max_script", F.lit(0)).cast("double")).alias("log_max_script"))


def tx_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction's largest robust z-score over its shape features, and which one.

    A feature's z-score is its distance from the median in units of 1.4826
    times the median absolute deviation. Where more than half of all values are
    equal, that deviation is zero and 1.2533 times the mean absolute deviation
    takes its place; a feature that never varies scores zero. A missing fee rate (an unvalued
    input) scores as a fixed 3.5 on that feature, and a negative fee adds 10.
    """
    shapes = transaction_shapes(open_chain(spark, root)).cache()
    medians = shapes.agg(*[F.percentile_approx(c, 0.5, 10000).alias(c) for c in SHAPE]).first()
    mads = shapes.agg(*[F.percentile_approx(F.abs(F.col(c) - medians[c]), 0.5, 10000).alias(c)
                        for c in SHAPE]).first()
    means = shapes.agg(*[F.avg(F.abs(F.col(c) - medians[c])).alias(c) for c in SHAPE]).first()
    z = []
    for c in SHAPE:
        # Both factors make the deviation of a normal distribution its standard deviation.
        scale = (mads[c] or 0.0) * 1.4826 or (means[c] or 0.0) * 1.2533
        value = F.abs(F.col(c) - F.lit(medians[c] or 0.0)) / F.lit(scale) if scale else F.col(c) * 0
        z.append(F.struct(F.coalesce(value, F.lit(3.5)).alias("z"), F.lit(c).alias("feature")))
    worst = F.greatest(*z)
    penalty = F.when(F.col("fee") < 0, 10.0).otherwise(0.0)
    return shapes.select(hex_str("txid").alias("txid"),
                         (worst["z"] + penalty).alias("score"),
                         worst["feature"].alias("top_feature"),
                         *SHAPE)
