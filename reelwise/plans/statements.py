"""Mapping from jobs to their DuckDB reference queries, which run on views of the input tables."""

from reelwise.plans import (
    ingest,
    ingest_sql,
    neighbours,
    neighbours_sql,
    prediction,
    prediction_sql,
    publishing,
    publishing_sql,
    requests,
    requests_sql,
    scoring,
    scoring_sql,
    statistics,
    statistics_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)

SQL_BY_JOB = {
    ingest.ingest_dataset: ingest_sql.STORED_COLUMN_COUNTS,
    ingest.integrity_audit: ingest_sql.INTEGRITY_COUNTS,
    ingest.merge_catalogue_delivery: ingest_sql.MERGED_CATALOGUE,
    ingest.merge_rating_events: ingest_sql.CURRENT_RATINGS,
    ingest.read_csv_inferred: ingest_sql.INFERRED_COLUMN_RANGES,
    ingest.read_document_table: ingest_sql.TRAINING_DOCUMENTS,
    ingest.read_ratings_csv: ingest_sql.DELIVERED_RATINGS,
    ingest.read_tags_csv: ingest_sql.DELIVERED_TAGS,
    ingest.validate_rating_events: ingest_sql.EVENT_STATUSES,
    statistics.average_rating: statistics_sql.AVERAGE_RATINGS,
    statistics.find_movies: statistics_sql.MOVIES_WITH_EVENTS,
    statistics.genre_membership: statistics_sql.GENRE_MEMBERS,
    statistics.genre_monthly_trends: statistics_sql.GENRE_TRENDS,
    statistics.genre_top_k: statistics_sql.GENRE_CHARTS,
    statistics.genre_top_k_nested: statistics_sql.NESTED_GENRE_CHARTS,
    statistics.incremental_movie_stats: statistics_sql.MOVIE_TOTALS,
    statistics.monthly_rating_counts: statistics_sql.MONTHLY_COUNTS,
    statistics.monthly_top_movies: statistics_sql.MONTHLY_CHARTS,
    statistics.movie_profiles: statistics_sql.MOVIE_PROFILES,
    statistics.movies_with_average: statistics_sql.MOVIES_WITH_AVERAGE,
    statistics.named_table_statistics: statistics_sql.COMBINED_STATISTICS,
    statistics.rating_counts: statistics_sql.RATING_COUNTS,
    statistics.recent_ratings: statistics_sql.RECENT_RATINGS,
    statistics.seen_movies: statistics_sql.SEEN_MOVIES,
    statistics.split_genres: statistics_sql.GENRE_LISTS,
    statistics.user_genre_profile: statistics_sql.USER_GENRE_PROFILES,
    statistics.year_month: statistics_sql.MONTHS_BY_ZONE,
    training.rating_triples: training_sql.TRIPLES,
    training.split_ratings: training_sql.SPLIT_TRIPLES,
    prediction.observed_vs_predicted: prediction_sql.OBSERVED_AND_PREDICTED,
    prediction.predict_ratings: prediction_sql.EVENT_PREDICTIONS,
    prediction.ranking_quality: prediction_sql.LIST_QUALITY,
    prediction.recommend_for_users: prediction_sql.TOP_MOVIES,
    prediction.recommend_unseen: prediction_sql.TOP_UNSEEN_MOVIES,
    prediction.rmse: prediction_sql.OVERALL_ERROR,
    prediction.rmse_by_genre: prediction_sql.ERROR_BY_GENRE,
    prediction.rmse_by_user_activity: prediction_sql.ERROR_BY_ACTIVITY,
    neighbours.cosine_similarity: neighbours_sql.RESCORED_PAIRS,
    neighbours.item_similarity: neighbours_sql.SIMILAR_PAIRS,
    neighbours.pair_similarity: neighbours_sql.SIMILARITY_TO_RECENT,
    neighbours.refresh_similarity_table: neighbours_sql.NEIGHBOUR_CHANGES,
    neighbours.similar_movie_groups: neighbours_sql.MOVIE_GROUPS,
    neighbours.similar_movies: neighbours_sql.RANKED_NEIGHBOURS,
    scoring.candidate_evidence: scoring_sql.CANDIDATE_EVIDENCE,
    scoring.candidate_scores: scoring_sql.CANDIDATE_SCORES,
    scoring.online_recommend: scoring_sql.RANKINGS_BY_LISTS,
    scoring.online_recommend_from_factors: scoring_sql.RANKINGS_BY_VECTORS,
    scoring.online_recommend_replay: scoring_sql.REPLAYED_RANKINGS,
    scoring.unseen_candidates: scoring_sql.UNSEEN_CANDIDATES,
    publishing.compact_serving_store: publishing_sql.COMPACTED_LISTS,
    publishing.pack_recent: publishing_sql.PACKED_RECENT_RATINGS,
    publishing.publish_recent_ratings: publishing_sql.PUBLISHED_RECENT_RATINGS,
    publishing.publish_recommendations: publishing_sql.PUBLISHED_RECOMMENDATIONS,
    publishing.recommendation_lists: publishing_sql.PACKED_RECOMMENDATIONS,
    requests.lookup_serving: requests_sql.LISTS_PER_REQUEST,
    requests.movie_response: requests_sql.PREVIEWED_REPLIES,
    requests.recommendation_exposure: requests_sql.EXPOSURE,
    requests.recommendation_uptake: requests_sql.UPTAKE_BY_DAY_AND_RANK,
    requests.serve_recommendations: requests_sql.REPLIES,
    requests.serve_with_fallback: requests_sql.REPLIES_WITH_FALLBACK,
    requests.serving_hit_rate: requests_sql.HOURLY_HIT_RATE,
    requests.unpack_recent: requests_sql.RECENT_ITEMS,
    requests.unpack_recommendations: requests_sql.RECOMMENDED_ITEMS,
    streams.genre_top_k_stream: statistics_sql.GENRE_CHARTS_WITH_COUNTS,
    streams.ingest_rating_events_stream: streams_sql.ACCEPTED_EVENTS,
    streams.monthly_rating_counts_stream: statistics_sql.MONTHLY_COUNTS,
    streams.online_recommend_live_state: streams_sql.RANKINGS_BY_LIVE_LISTS,
    streams.online_recommend_stream: scoring_sql.RANKINGS_BY_HISTORY,
    streams.prediction_error_stream: streams_sql.HOURLY_ERRORS,
    streams.recent_ratings_stream: statistics_sql.RECENT_RATINGS,
    streams.serve_requests_stream: requests_sql.REPLY_LOG,
    streams.serving_store_stream: streams_sql.FINAL_LISTS,
    streams.trending_movies_stream: streams_sql.TRENDING_CHARTS,
}
