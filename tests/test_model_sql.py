"""Each model against DuckDB SQL that states what it returns, as bags of rows."""

from __future__ import annotations

import pytest

from starloom import runs
from starloom.plans import sql as model_sql
from tests.bags import bag_of_spark, bag_of_sql, diff, duck

# Model run and the SQL file that states its result.
CASES = {
    "top_songs": runs.top_songs,
    "match_first": runs.match_first,
    "songplays_exact": runs.songplays_exact,
    "sequence_key": runs.sequence_key_run,
    "plays_with_user_state": runs.plays_with_user_state,
    "songplays_by_artist": runs.songplays_by_artist,
    "songplays_rounded": runs.songplays_rounded,
    "match_rounded": runs.match_rounded,
    "match_by_artist": runs.match_by_artist,
    "match_by_title": runs.match_by_title,
    "find_song": runs.find_song,
    "join_dimension": runs.join_dimension,
    "filter_plays": runs.filter_plays_run,
    "filter_plays_trimmed": runs.filter_plays_trimmed_run,
    "epoch_to_timestamp": runs.epoch_to_timestamp,
    "play_hash_key": runs.play_hash_key_run,
    "attribute_hash_key": runs.attribute_hash_key_run,
    "composite_hash_key": runs.composite_hash_key_run,
    "songs_dim": runs.songs_dim,
    "artists_dim": runs.artists_dim,
    "users_distinct": runs.users_distinct,
    "users_current": runs.users_current,
    "users_history": runs.users_history,
    "artist_audience": runs.artist_audience,
    "erase_users": runs.erase_users,
    "compare_stars": runs.compare_stars,
    "songs_heard_together": runs.songs_heard_together,
    "brand_ratings": runs.brand_ratings,
    "brand_fit": runs.brand_fit,
    "review_dimensions_literal": runs.review_dimensions_literal,
    "time_millis": runs.time_millis,
    "time_seconds": runs.time_seconds,
    "time_named": runs.time_named,
    "time_named_literal": runs.time_named_literal,
    "time_from_fact": runs.time_from_fact,
    "time_from_fact_literal": runs.time_from_fact_literal,
    "dim_product_literal": runs.dim_product_literal,
    "write_partitioned": runs.write_partitioned_run,
    "conform_to_schema": runs.conform_to_schema,
    "insert_if_absent": runs.insert_if_absent,
    "upsert_columns": runs.upsert_columns,
    "load_fact_append": runs.load_fact_append,
    "load_dimension": runs.load_dimension,
    "stage_interval": runs.stage_interval,
    "backfill_intervals": runs.backfill_intervals,
    "orphan_keys": runs.orphan_keys,
    "check_min_rows": runs.check_min_rows,
    "clean_reviews": runs.clean_reviews,
    "clean_reviews_literal": runs.clean_reviews_literal,
    "clean_products": runs.clean_products,
    "clean_products_literal": runs.clean_products_literal,
    "join_reviews_products": runs.join_reviews_products,
    "fact_review": runs.fact_review,
    "check_not_null": runs.check_not_null,
    "check_unique_key": runs.check_unique_key,
    "dim_user": runs.dim_user,
    "dim_brand": runs.dim_brand,
    "dim_category": runs.dim_category,
    "dim_fit": runs.dim_fit,
    "related_products": runs.related_products,
    "fit_votes": runs.fit_votes,
    "fit_vote_rejects": runs.fit_vote_rejects,
    "profile_columns": runs.profile_columns,
}


def test_lake_fact_without_ids(spark, sf_small):
    df = runs.songplays_by_title(spark, sf_small)
    cols = [c for c in df.columns if c != "songplay_id"]
    got = bag_of_spark(df, cols)
    want = bag_of_sql(duck(sf_small), model_sql.load("songplays_by_title_without_ids"), cols)
    assert got == want, diff(got, want)
    ids = [r[0] for r in df.select("songplay_id").collect()]
    assert len(ids) == len(set(ids)) and min(ids) >= 0


def test_fit_vote_map_matches_pairs(spark, sf_small):
    pairs = {(r.fit_id, r.label): r.votes for r in runs.fit_votes(spark, sf_small).collect()}
    maps = {(r.fit_id, k): v for r in runs.fit_vote_map(spark, sf_small).collect() for k, v in r.votes.items()}
    assert maps == pairs
