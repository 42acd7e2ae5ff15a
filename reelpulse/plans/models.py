"""Learned models: collaborative filtering on ratings and a language
classifier on post texts, both with Spark MLlib.

ALS is trained on the current rating of each (user, movie) pair, so a
re-rating replaces the earlier one instead of counting twice.  Train/test
splits hash the row key, so they do not depend on partitioning or on a
random seed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelpulse.operators import posts as po
from reelpulse.operators.recommend import best_unrated
from reelpulse.plans.movies import latest_ratings
from reelpulse.session import checkpoint_root, scratch_path
from reelpulse.sources import tables
from reelpulse.sources.sinks import saved

HELD_OUT_PERCENT = 20


def _als(rank: int = 10, max_iter: int = 10, reg: float = 0.1, seed: int = 7) -> ALS:
    return ALS(userCol="user", itemCol="movie", ratingCol="rating", rank=rank,
               maxIter=max_iter, regParam=reg, seed=seed, coldStartStrategy="drop",
               nonnegative=False, checkpointInterval=5)


def _numbered(rows: DataFrame, column: str, name: str, buckets: int = 4096) -> DataFrame:
    """Distinct values of ``column`` with their number ``name``, from 0 without gaps.

    Values are numbered within hashed buckets, so no task sees all of them."""
    placed = rows.select(column).distinct().withColumn("bucket", F.pmod(F.xxhash64(column), F.lit(buckets)))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("bucket").count().select(
        "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(column))
    return placed.withColumn("place", place).join(offsets, "bucket").select(
        column, (F.col("offset") + F.col("place") - 1).cast("int").alias(name))


def _current_ratings(ratings: DataFrame) -> DataFrame:
    """The current rating of each user and movie, with ``user`` and ``movie``: their
    ids numbered anew, as ALS takes 32-bit ids only."""
    numbered = (latest_ratings(ratings).join(_numbered(ratings, "user_id", "user"), "user_id")
                .join(_numbered(ratings, "movie_id", "movie"), "movie_id"))
    return saved(numbered, scratch_path(ratings.sparkSession, "current_ratings"))


def rating_matrix_factorization(ratings: DataFrame, rank: int = 10, max_iter: int = 10,
                                reg: float = 0.1) -> DataFrame:
    """Learned factor vectors: kind ('user' or 'movie'), id and factors."""
    current = _current_ratings(ratings)
    model = _als(rank, max_iter, reg).fit(current)

    def factors(found: DataFrame, kind: str) -> DataFrame:
        ids = current.select(F.col(kind).alias("id"), f"{kind}_id").distinct()
        return found.join(ids, "id").select(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id"),
                                            F.col("features").alias("factors"))

    return factors(model.userFactors, "user").unionByName(factors(model.itemFactors, "movie"))


def recommend_movies_for_users(movies: DataFrame, ratings: DataFrame, k: int = 10,
                               rank: int = 10, max_iter: int = 10) -> DataFrame:
    """For each user, the k catalogue movies they have not rated with the highest
    predicted rating: user_id, rank, movie_id, title, score.

    Movies missing from the catalogue help to train the model but are not scored."""
    current = _current_ratings(ratings)
    model = _als(rank, max_iter).fit(current)
    catalogue = movies.select("movie_id", F.coalesce("title", F.lit("")).alias("title"))
    known = current.select("movie", "movie_id").distinct().join(catalogue.select("movie_id").distinct(), "movie_id")
    items = (model.itemFactors.withColumnRenamed("id", "movie").join(known, "movie")
             .select(F.col("movie").alias("item"), F.col("movie_id").alias("item_id"), "features"))
    best = best_unrated(model.userFactors.withColumnRenamed("id", "user"), items,
                        current.select("user", F.col("movie").alias("item")), k)
    return (best.withColumnRenamed("item_id", "movie_id").join(catalogue, "movie_id")
            .join(current.select("user", "user_id").distinct(), "user")
            .select("user_id", "rank", "movie_id", "title", "score"))


def _held_out(df: DataFrame, keys: list[str]) -> F.Column:
    return F.pmod(F.xxhash64(*keys), F.lit(100)) < HELD_OUT_PERCENT


def held_out_predictions(ratings: DataFrame, rank: int = 10, max_iter: int = 10,
                         reg: float = 0.1) -> DataFrame:
    """Predictions for the held-out pairs from a model trained on the rest:
    user_id, movie_id, rating, prediction.  Pairs whose user or movie never
    occurs in training are dropped (cold start)."""
    current = _current_ratings(ratings)
    test = _held_out(current, ["user_id", "movie_id"])
    train = current.where(~test)
    model = _als(rank, max_iter, reg).fit(train)
    return model.transform(current.where(test)).select(
        "user_id", "movie_id", "rating", F.col("prediction").cast("double"))


def predict_held_out_ratings(ratings: DataFrame, rank: int = 10, max_iter: int = 10,
                             reg: float = 0.1) -> DataFrame:
    """Prediction error on held-out ratings: n, rmse, mae, and the rmse of
    always predicting the training mean, for comparison."""
    current = latest_ratings(ratings)
    test = _held_out(current, ["user_id", "movie_id"])
    mean = current.where(~test).agg(F.avg("rating").alias("mu"))
    preds = held_out_predictions(ratings, rank, max_iter, reg)
    mu = mean.first()["mu"]
    return preds.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).alias("rmse"),
        F.avg(F.abs(F.col("prediction") - F.col("rating"))).alias("mae"),
        F.sqrt(F.avg(F.pow(F.lit(mu) - F.col("rating"), 2))).alias("baseline_rmse"))


# --- language from text --------------------------------------------------------------------

UNDETERMINED = "und"


def _labelled_posts(messages: DataFrame) -> DataFrame:
    """seq, text, lower-cased language label and characters of every post,
    written once to the checkpoint folder: training makes several passes, and
    none of them should parse the raw messages again."""
    checkpoint_root(messages.sparkSession)
    typed = po.parse_posts(messages, keep=["seq"])
    return typed.select("seq", "text", po.ascii_lower("language").alias("label"),
                        F.split(F.lower("text"), "").alias("chars")).checkpoint()


def language_classifier(buckets: int = 1 << 14) -> Pipeline:
    """Hashed character 1-, 2- and 3-grams and words into a multinomial naive
    Bayes classifier: training is one aggregation pass over the data."""
    indexer = StringIndexer(inputCol="label", outputCol="y", handleInvalid="keep")
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\s+", toLowercase=True)
    bigrams = NGram(n=2, inputCol="chars", outputCol="g2")
    trigrams = NGram(n=3, inputCol="chars", outputCol="g3")
    hashed = [HashingTF(inputCol=c, outputCol=f"h_{c}", numFeatures=buckets)
              for c in ("chars", "g2", "g3", "words")]
    features = VectorAssembler(inputCols=[h.getOutputCol() for h in hashed], outputCol="features")
    nb = NaiveBayes(featuresCol="features", labelCol="y", modelType="multinomial", smoothing=1.0)
    return Pipeline(stages=[indexer, words, bigrams, trigrams, *hashed, features, nb])


def _trainable(posts: DataFrame) -> DataFrame:
    return posts.where((F.col("label") != "") & (F.col("label") != UNDETERMINED)
                       & (F.length("text") > 0))


def fit_language_model(messages: DataFrame) -> PipelineModel:
    return language_classifier().fit(_trainable(_labelled_posts(messages)))


def _decode(model: PipelineModel, scored: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    return IndexToString(inputCol="prediction", outputCol="predicted_language",
                         labels=labels).transform(scored)


def language_from_text(messages: DataFrame) -> DataFrame:
    """Posts marked undetermined ('und'), labelled with the language predicted
    from their text: seq, text, predicted_language, confidence.  Posts without
    text get the language that is likeliest beforehand."""
    posts = _labelled_posts(messages)
    model = language_classifier().fit(_trainable(posts))
    und = posts.where(F.col("label") == UNDETERMINED)
    scored = _decode(model, model.transform(und))
    return scored.select("seq", "text", "predicted_language",
                         F.array_max(vector_to_array("probability")).alias("confidence"))


def language_accuracy(messages: DataFrame) -> DataFrame:
    """Held-out accuracy of the classifier: posts with a known language are
    split by hashing seq; returns n, accuracy on the held-out part, and the
    accuracy of always answering the most frequent training language."""
    posts = _trainable(_labelled_posts(messages))
    test = _held_out(posts, ["seq"])
    model = language_classifier().fit(posts.where(~test))
    scored = _decode(model, model.transform(posts.where(test)))
    majority = (posts.where(~test).groupBy("label").count()
                .orderBy(F.desc("count"), F.asc("label")).first()["label"])
    return scored.agg(F.count(F.lit(1)).alias("n"),
                      F.avg((F.col("predicted_language") == F.col("label")).cast("double"))
                      .alias("accuracy"),
                      F.avg((F.col("label") == F.lit(majority)).cast("double"))
                      .alias("majority_accuracy"))


# --- jobs over a tables folder -----------------------------------------------------------------

def run_rating_matrix_factorization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_matrix_factorization(tables.ratings(spark, tables_dir))


def run_recommend_movies_for_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend_movies_for_users(tables.movies(spark, tables_dir),
                                      tables.ratings(spark, tables_dir))


def run_predict_held_out_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predict_held_out_ratings(tables.ratings(spark, tables_dir))


def run_language_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return language_from_text(tables.posts(spark, tables_dir))
