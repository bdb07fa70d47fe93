"""DuckDB reference queries for the ``publishing`` jobs that do not train a model."""

from reelwise.plans.shared_sql import (
    LIVE_LISTS_CTE,
    NOW,
    RECENT_RATINGS_CTE,
    TOP_FIVE_CTE,
)

PACKED_RECOMMENDATIONS = f"""
WITH {TOP_FIVE_CTE}
SELECT user_id, string_agg(movie_id::TEXT, ',' ORDER BY rank) AS packed FROM top_five GROUP BY ALL
"""

PACKED_RECENT_RATINGS = f"""
WITH {RECENT_RATINGS_CTE}
SELECT user_id, string_agg(movie_id || ':' || rating, ',' ORDER BY rank) AS packed
FROM recent GROUP BY ALL
"""


def _build_publish_query(list_name: str, new_lists_query: str) -> str:
    return f"""
    WITH {LIVE_LISTS_CTE}, new_lists AS ({new_lists_query})
    SELECT user_id, packed, {NOW}::BIGINT + 86400 AS expires_at FROM new_lists
    UNION ALL
    SELECT user_id, packed, expires_at FROM live_lists ANTI JOIN new_lists USING (user_id)
    WHERE list_name = '{list_name}'
    """


PUBLISHED_RECOMMENDATIONS = _build_publish_query("recs", PACKED_RECOMMENDATIONS)

PUBLISHED_RECENT_RATINGS = _build_publish_query("recent", PACKED_RECENT_RATINGS)

COMPACTED_LISTS = f"WITH {LIVE_LISTS_CTE} SELECT * FROM live_lists"
