"""CSV loaders and the text export, on small files written by the tests.
All rows are made up for the tests."""

import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from reelpulse.plans import files
from reelpulse.sources.csv import read_movies_csv, read_ratings_csv

GOOD_MOVIES = (
    "movieId,title,genres\n"
    '1,"Harbour, The (1999)",Drama|Romance\n'
    '2,Café Nocturne (2004) ,Comedy|Drama|Drama\n'
    '3,"The ""Last"" Tram (2010)",Action|Crime|Drama|Thriller|IMAX\n'
    "4,,Drama\n"
    "5,No Genres,\n"
)


def _file(text: str) -> str:
    d = tempfile.mkdtemp(prefix="reelpulse-csv-")
    path = os.path.join(d, "data.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


FAILURES = (Py4JJavaError, PySparkException, Exception)


def test_movies_csv_reads_quotes_spaces_and_empty_fields(spark):
    rows = {r.movie_id: (r.title, r.genres) for r in read_movies_csv(spark, _file(GOOD_MOVIES)).collect()}
    assert rows[1] == ("Harbour, The (1999)", "Drama|Romance")
    assert rows[2] == ("Café Nocturne (2004) ", "Comedy|Drama|Drama")
    assert rows[3][0] == 'The "Last" Tram (2010)'
    assert rows[4] == ("", "Drama") and rows[5] == ("No Genres", "")


@pytest.mark.parametrize("bad_line", ["x1,Bad id,Drama", ",Missing id,Drama", "6,Short row",
                                      "7,Extra,Drama,more"])
def test_movies_csv_fails_on_bad_rows(spark, bad_line):
    path = _file(GOOD_MOVIES + bad_line + "\n")
    with pytest.raises(FAILURES):
        read_movies_csv(spark, path).select("title").collect()


def test_ratings_csv_keeps_repeats_and_null_timestamps(spark):
    path = _file("userId,movieId,rating,timestamp\n1,2,3.5,100\n1,2,3.5,100\n2,2,4.0,\n")
    rows = sorted(tuple(r) for r in read_ratings_csv(spark, path).collect())
    assert rows == [(1, 2, 3.5, 100), (1, 2, 3.5, 100), (2, 2, 4.0, None)]


@pytest.mark.parametrize("bad_line", ["1,2,,100", "1,x,3.0,100", ",2,3.0,100"])
def test_ratings_csv_fails_on_empty_or_bad_numbers(spark, bad_line):
    path = _file("userId,movieId,rating,timestamp\n1,2,3.5,100\n" + bad_line + "\n")
    with pytest.raises(FAILURES):
        read_ratings_csv(spark, path).select("movie_id").collect()


def test_export_writes_raw_lines_and_refuses_existing_output(spark):
    src = _file(GOOD_MOVIES)
    out = os.path.join(tempfile.mkdtemp(prefix="reelpulse-out-"), "lines")
    files.export_movies_by_genre(spark, src, out)
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == sorted([
        "Movie{name=Harbour, The (1999), genres=Set(Drama, Romance)}",
        "Movie{name=Café Nocturne (2004) , genres=Set(Comedy, Drama)}",
        'Movie{name=The "Last" Tram (2010), genres=Set(Action, Crime, Drama, Thriller, IMAX)}',
        "Movie{name=, genres=Set(Drama)}",
    ])
    with pytest.raises(FAILURES):
        files.export_movies_by_genre(spark, src, out)
    with pytest.raises(ValueError):
        files.export_movies_by_genre(spark, src, "")


def test_load_round_trip(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="reelpulse-out-"), "table")
    files.load_movies_csv(spark, _file(GOOD_MOVIES), out)
    assert spark.read.parquet(out).count() == 5
