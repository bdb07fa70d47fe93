"""Product settings, used as default keyword arguments by the operators."""

# Genres to rank when the caller provides no labels.
GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Children's",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "Film-Noir",
    "Horror",
    "Musical",
    "Mystery",
    "Romance",
    "Sci-Fi",
    "Thriller",
    "War",
    "Western",
    "no genres listed",
)

# Rating scale bounds, and the threshold above which a rating counts as a like.
MIN_RATING = 0.5
MAX_RATING = 5.0
LIKE_THRESHOLD = 3.0

# List sizes for top-N rankings, per-user recommendations and per-user recent ratings.
NUM_TOP_MOVIES = 10
NUM_RECOMMENDATIONS = 5
NUM_RECENT_RATINGS = 5

# Matrix factorization settings: a small model for hold-out evaluation, a larger one for serving.
EVALUATION_RANK = 10
SERVING_RANK = 25
ITERATIONS = 15
REG_PARAM = 0.01
TRAIN_FRACTION = 0.8
SEED = 42

# Cosine similarity thresholds above which a movie is a neighbour of, or evidence for, another.
NEIGHBOUR_THRESHOLD = 0.6
EVIDENCE_THRESHOLD = 0.7

# Timestamps are in epoch seconds.
HOUR = 3_600
DAY = 86_400

# Names of the two per-user lists, and the TTL of a stored list.
RECOMMENDED_LIST = "recs"
RECENT_LIST = "recent"
LIST_TTL_SECONDS = DAY

# Default value of "now" (2024-07-03 00:00 UTC). Jobs never read the wall clock.
SNAPSHOT_TIME = 1_719_964_800
