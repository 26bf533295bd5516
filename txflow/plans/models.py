"""Models trained with Spark ML: spending segments and product category inference."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txflow.plans.analytics import accepted
from txflow.plans.enrichment import product_lookup_collapse
from txflow.session import checkpoint_dir

SEGMENTS = 4
SEED = 7


def user_features(rows: DataFrame) -> DataFrame:
    """Per user: total spend, transactions, distinct categories (log-scaled where skewed)."""
    return rows.groupBy("user_id").agg(
        F.sum("transaction_amount").alias("total_amount"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("product_category").alias("categories"),
    )


def spend_segments(features: DataFrame, k: int = SEGMENTS, seed: int = SEED) -> DataFrame:
    """Fit k-means on log spend, log count and category spread (standardised) and label each user."""
    assembled = VectorAssembler(inputCols=["_log_total", "_log_count", "categories"], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="segment")
    prepared = features.withColumn("_log_total", F.log1p(F.greatest(F.col("total_amount"), F.lit(0.0)))).withColumn(
        "_log_count", F.log1p("transactions")
    )
    model = Pipeline(stages=[assembled, scaler, kmeans]).fit(prepared)
    return model.transform(prepared).select(
        "user_id", F.col("segment").cast("int").alias("segment"), "total_amount", "transactions", "categories"
    )


def spend_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Users clustered into spending segments by k-means on scaled spend, count and category spread.

    The per-user features are checkpointed to the shared checkpoint folder
    first: fitting reads them several times, and each read would otherwise
    rescan the topic.
    """
    checkpoint_dir(spark)
    return spend_segments(user_features(accepted(spark, folder)).checkpoint(eager=True))


def canonical_categories(products: DataFrame) -> DataFrame:
    """Training rows: a product name and its category, spellings folded to the most common form.

    Categories appear with stray case and trailing spaces; rows whose folded
    category matches take the most frequent spelling as their label.
    """
    labelled = products.where(F.col("product_category").isNotNull() & F.col("product_name").isNotNull())
    folded = labelled.withColumn("_fold", F.lower(F.trim("product_category")))
    spellings = folded.groupBy("_fold", "product_category").agg(F.count(F.lit(1)).alias("_n"))
    best = spellings.withColumn(
        "_r", F.row_number().over(Window.partitionBy("_fold").orderBy(F.col("_n").desc(), F.col("product_category")))
    ).where("_r = 1").select("_fold", F.col("product_category").alias("label"))
    return folded.join(best, "_fold").select("product_id", "product_name", "label")


def category_model(training: DataFrame):
    """(label indexer, fitted name-to-category pipeline).

    Names are split into letter-only words (model numbers carry no signal)
    and counted into a hashed bag of words for multinomial naive Bayes.
    """
    indexer = StringIndexer(inputCol="label", outputCol="_y", handleInvalid="skip").fit(training)
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="product_name", outputCol="_tokens", pattern=r"[^\p{L}]+", toLowercase=True),
            HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=1 << 16),
            NaiveBayes(featuresCol="_features", labelCol="_y", predictionCol="_pred", smoothing=1.0),
        ]
    ).fit(indexer.transform(training))
    return indexer, pipeline


def product_category_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted categories for products that enrichment leaves without one, from their names."""
    products = product_lookup_collapse(spark, folder)
    indexer, model = category_model(canonical_categories(products))
    missing = products.where(F.col("product_category").isNull() & F.col("product_name").isNotNull())
    scored = model.transform(missing)
    to_name = IndexToString(inputCol="_pred", outputCol="predicted_category", labels=indexer.labels)
    return to_name.transform(scored).select("product_id", "product_name", "predicted_category")
