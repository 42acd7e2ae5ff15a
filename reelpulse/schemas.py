"""Fixed schemas of the inputs and of the typed records derived from them.

Schemas are never inferred: CSV files, JSON messages and stream sources are
all read with these types.
"""

from pyspark.sql import types as T

# Catalogue file: movieId,title,genres (genres pipe-separated).
MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

# Ratings file: userId,movieId,rating,timestamp (epoch seconds).
RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

# Envelope of a delivered message or control line.
MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

CONTROL_LINES = MESSAGES

# The part of a post message that the jobs read.  `_corrupt` receives the raw
# text of values that are not JSON objects of this shape.
CORRUPT_FIELD = "_corrupt"
POST_JSON = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("delete", T.StringType()),
    T.StructField("entities", T.StructType([
        T.StructField("hashtags", T.ArrayType(T.StructType([
            T.StructField("text", T.StringType()),
        ]))),
    ])),
    T.StructField(CORRUPT_FIELD, T.StringType()),
])

POST_WITH_ID = T.StructType([*POST_JSON.fields, T.StructField("id", T.LongType())])

# A typed post.
POSTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("language", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
])

# A valid language switch entry.
SWITCH_ENTRIES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("language", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
])
