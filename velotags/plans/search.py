"""An index of the words in questions and answers, to search posts for words and phrases."""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotags.plans.threads import ANSWER, QUESTION, read_whole_posts
from velotags.sources.sinks import new_run_folder

INDEX_SCHEMA = "word STRING, post_id BIGINT, positions ARRAY<INT>"

_MARKUP = r"<[^>]*>"
_REFERENCE = r"&#?[A-Za-z0-9]+;"
_WORD = r"[\p{L}\p{M}\p{N}]+"
_POSTS_AT_ONCE = 1000


def post_search_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every word of all posts with its positions, sorted by word, and return that index.

    ``out_dir`` gets ``posts`` (the parsed dump, with malformed row lines set aside), ``words`` (the
    index as found, post by post) and ``index``.
    """
    out = out_dir or new_run_folder(spark, "post_search_index")
    posts = read_whole_posts(spark, data_dir, os.path.join(out, "posts")).filter(F.col("post_type").isin(QUESTION, ANSWER))
    words, index = os.path.join(out, "words"), os.path.join(out, "index")
    words_of_posts(posts).write.mode("errorifexists").parquet(words)
    # Sorted files let a search skip all row groups but those of its words. The post id splits frequent words.
    order = ("word", "post_id")
    found = spark.read.schema(INDEX_SCHEMA).parquet(words)
    found.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(index)
    return spark.read.schema(INDEX_SCHEMA).parquet(index)


def words_of_posts(posts: DataFrame) -> DataFrame:
    """(word, post_id, positions) of posts (post_id, title, body), positions counted from 1 over title and body.

    Markup and character references separate words. Every post is indexed where it is read, without a shuffle.
    """
    body = F.regexp_replace(F.regexp_replace(F.coalesce("body", F.lit("")), _MARKUP, " "), _REFERENCE, " ")
    text = F.concat(F.coalesce("title", F.lit("")), F.lit(" "), body)
    words = F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))
    return posts.select("post_id", words.alias("words")).mapInArrow(_postings, INDEX_SCHEMA)


def fold_word(word: str) -> str:
    """The form in which words are compared: lower case, accents composed."""
    return unicodedata.normalize("NFC", word.lower())


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _POSTS_AT_ONCE):
            yield _postings_of(batch.slice(start, _POSTS_AT_ONCE))


def _postings_of(posts: pa.RecordBatch) -> pa.RecordBatch:
    lists = posts.column("words")
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    written = lists.flatten().dictionary_encode()
    # Each distinct spelling is folded once.
    folded = pa.array([fold_word(w) for w in written.dictionary.to_pylist()], pa.string()).dictionary_encode()
    word = folded.indices.to_numpy()[written.indices.to_numpy()].astype(np.int64)
    post = np.repeat(np.arange(len(posts)), lengths)
    position = np.arange(1, len(word) + 1) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    key = post * max(len(folded.dictionary), 1) + word
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.diff(key[order], prepend=-1))
    ends = pa.array(np.append(first, len(order)), pa.int32())
    return pa.RecordBatch.from_pydict({
        "word": folded.dictionary.take(pa.array(word[order][first])),
        "post_id": posts.column("post_id").take(pa.array(post[order][first])),
        "positions": pa.ListArray.from_arrays(ends, pa.array(position[order], pa.int32())),
    })


def find_phrase(index: DataFrame, words: Sequence[str]) -> DataFrame:
    """(post_id, places): posts where ``words`` follow each other, and how often they do."""
    places = [(fold_word(word), i) for i, word in enumerate(words)]
    wanted = F.broadcast(index.sparkSession.createDataFrame(places, "word STRING, place INT"))
    listed = index.filter(F.col("word").isin([word for word, _ in places])).join(wanted, "word")
    starts = listed.select("post_id", "place", F.explode("positions").alias("position"))
    starts = starts.groupBy("post_id", (F.col("position") - F.col("place")).alias("start")).agg(F.count("*").alias("n"))
    return starts.filter(F.col("n") == len(places)).groupBy("post_id").agg(F.count("*").alias("places"))
