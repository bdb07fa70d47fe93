"""DuckDB SQL reference queries for the ``training`` jobs that do not fit a model."""

from reelwise.plans.shared_sql import USABLE_RATINGS_CTE

TRIPLES = f"WITH {USABLE_RATINGS_CTE} SELECT user_id, movie_id, rating FROM usable"

SPLIT_TRIPLES = f"""
SELECT *, if(('0x' || md5('42:' || user_id || ':' || movie_id)[:8])::BIGINT / 4294967296 < 0.8,
             'train', 'test') AS side
FROM ({TRIPLES})
"""
