"""Small edge-case input tables, skewed so one user and one movie get a third of the traffic.

All data is synthetic, including the deliberately malformed lines.
"""

import random

import numpy as np

from reelwise.defaults import DAY, GENRES, SERVING_RANK, SNAPSHOT_TIME

NAN, INF = float("nan"), float("inf")
GUEST, BLOCKBUSTER = 17, 42

USER_IDS = [*range(-2, 60), 2**32 + 17, 2**63 - 1]
MOVIE_IDS = [*range(-2, 160), 2**32 + 42, -(2**63)]

_RATING_VALUES = [half_stars / 2 for half_stars in range(1, 11)] * 4 + [
    3.7,
    0.0,
    -1.0,
    10.0,
    NAN,
    INF,
    -INF,
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    1580515199,
    1580515200,
    1719619199000,
    2**62,
    253402300799,
    253402300800,
]
_GENRE_TEXTS = [
    None,
    "",
    "|||",
    "A||B||",
    "|Drama",
    "DRAMA|drama| Comedy ",
    "Postwar",
    "Children",
    "Children's|Sci-Fi",
    "(no genres listed)",
    "Comédie|Action|\n",
]
_TAGS = [
    None,
    "",
    "  ",
    " Fun ",
    "fun",
    "FUN",
    "\tfun",
    "É",
    "e\u0301",
    "🎬",
    "\uff21",
    "a\nb",
]
_EDGE_CASE_SENT_AT = [
    "",
    " 1719666721",
    "1719666721\n",
    "1719666721.5",
    "1719666721000",
    "-5",
    "٣",
    "0",
]
_EDGE_CASE_IDS = ["", "null", " 5", "+5", "5\n", "007", "9" * 20]
_EDGE_CASE_ITEMS = [*_EDGE_CASE_IDS, "5:", "5:null", "5:1:2", "5:1e0", "5:4"]

_CSV_FILES = {
    "ratings-00000.csv": [
        "userId,movieId,rating,timestamp",
        "1,2,3.5,100",
        "1,2,3.5,100",
        "",
        '"1","3","4","200"',
        "+007,-3, 4.5 ,0",
        " 1,2 ,1e0,5",
        "guest,12.5,n/a,2021-03-04",
        "99999999999999999999,2,NaN,1",
        "1,2,4d,1",
        "1,2,Infinity,٣",
        "1,2",
        ",,,",
        "1,2,3,4,",
        "1,2,3,4,web",
        "#1,2,3,4",
        "userId,movieId,rating,timestamp",
    ],
    "ratings-00001.csv": ["userId,movieId,rating,timestamp"],
    "tags-00000.csv": [
        "userId,movieId,tag,timestamp",
        '1,2,"a, ""b""",3',
        '1,2,"back\\slash, at the end\\",3',
        "1,2,c:\\new\\,3",
        "1,2,   ,3",
        '1,2,"",3',
        '1,2," ",3',
        '1,2,"""",3',
        "1,2,\ta\u2028b\x85,3",
        "1,2,007,3",
        "1,2,null",
        "x,2,e\u0301 🎬,3,surplus",
    ],
    "movies-00000.csv": [
        "movieId,title,genres",
        "1,First,Drama",
        '2,"Second, The"',
        "3,,",
        "4,Same,War",
        "1000,New,Action,surplus",
        ",No id,Drama",
        "1,First again,Drama",
    ],
    "movies-00001.csv": [
        "movieId,title,genres",
        "0001,First at last,Comedy",
        "x,Bad id,War",
    ],
    "links-00000.csv": [
        "id,a.b,never,day,flag,huge",
        "007,1,,2020-01-01,true,1",
        "8,-0.0",
    ],
    "links-00001.csv": [
        "id,a.b,never,day,flag,huge",
        "7,0,,2020-01-02,false," + "9" * 20,
    ],
    "genome-tags-00000.csv": ["tagId,tag"],
}

_DOCUMENTS = [
    '{"_id": "a", "userId": 1, "movieId": 9007199254740993, "rating": 3}',
    '{"rating": "4.5", "movieId": "-2", "userId": "1", "_id": "b", "audit": {"edits": [1]}}',
    '{"_id": "c", "userId": 1.5, "movieId": 2.0, "rating": 4e0, "note": "\\u00e5\\n\\"x\\""}',
    '{"_id": {"$oid": "d"}, "userId": true, "movieId": [1], "rating": "good", "note": 5}',
    '{"_id": 7, "userId": " 1", "movieId": 99999999999999999999, "rating": null}',
    '{"_id": "e", "rating": true, "note": "", "USERID": 5}',
    '{"_id": "f", "audit": {"by": 1, "by": 2}, "userId": 3}',
    '{"_id": "g", "huge": 1e999, "long": 0.'
    + "1" * 60
    + ', "rating": 0.30000000000000004}',
    '{"_id": "h", "": 1, "a.b": 2, "`": 3, "userId": -9223372036854775808, "rating": -0.5}',
    "{}",
    '  {"_id": "padded"}  ',
    '[{"_id": "in an array"}]',
    '{"_id": "cut", "userId": 1, "rating": 2.',
    '{"_id": "cut", "audit": {"edits": 1}',
    '{"_id": "one"}{"_id": "two"}',
    '{"_id": "tail"} x',
    "{'_id': 'single quotes'}",
    "null",
    "5",
    "",
]


def build_tables() -> dict[str, list[tuple]]:
    """Generate the rows for every input table, keyed by table name."""
    rng = _RandomDataGenerator()
    csv_lines = [
        (file_name.rsplit("-", 1)[0], file_name, line_no, text)
        for file_name, lines in _CSV_FILES.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    events = [rng.event(event_id) for event_id in range(1_500)]
    catalogue_ids = [
        movie_id for movie_id in MOVIE_IDS if movie_id % 9 and movie_id not in (3, 4)
    ]
    tables = {
        "ratings": [rng.rating() for _ in range(3_000)]
        + [(GUEST, BLOCKBUSTER, 4.0, 5)] * 300,
        "movies": [
            *map(rng.catalogue_row, catalogue_ids),
            (3, None, None),
            (4, "Same", "War"),
        ],
        "genre_labels": [(genre,) for genre in GENRES],
        "movie_tags": [
            (*rng.rating()[:2], rng.choice(_TAGS), None) for _ in range(600)
        ],
        "csv_lines": [(line_id, *line) for line_id, line in enumerate(csv_lines)],
        "train_documents": list(enumerate(_DOCUMENTS * 2)),
        "rating_events": events + events[:40] + [events[7]] * 200,
        "user_requests": [
            (request_id, rng.user(), rng.moment()) for request_id in range(1_500)
        ],
        "list_writes": [rng.list_write(write_id) for write_id in range(400)],
        "movie_neighbours": [rng.neighbours() for _ in range(3_000)],
        "movie_factors": rng.vectors(MOVIE_IDS[20:]),
        "user_factors": rng.vectors(USER_IDS[8:]),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


class _RandomDataGenerator(random.Random):
    def __init__(self):
        super().__init__(1)

    def user(self) -> int:
        return GUEST if self.random() < 1 / 3 else self.choice(USER_IDS)

    def movie(self) -> int:
        return BLOCKBUSTER if self.random() < 1 / 3 else self.choice(MOVIE_IDS)

    def mostly(self, value, edge_cases=(None,)):
        return value if self.random() < 0.9 else self.choice(edge_cases)

    def moment(self) -> int:
        """Return a timestamp within one second of a six-hour step, to test exact boundaries."""
        return (
            SNAPSHOT_TIME
            - self.randrange(-1, 16) * DAY // 4
            + self.choice([-1, 0, 0, 1])
        )

    def rating(self) -> tuple:
        rated_at = self.mostly(
            1_575_000_000 + self.randrange(30) * 9 * DAY, _EDGE_CASE_TIMESTAMPS
        )
        return (
            *map(self.mostly, (self.user(), self.movie(), self.choice(_RATING_VALUES))),
            rated_at,
        )

    def catalogue_row(self, movie_id: int) -> tuple:
        return (
            movie_id,
            self.mostly(f" Film {movie_id % 50}"),
            self.choice(_GENRE_TEXTS),
        )

    def event(self, event_id: int) -> tuple:
        sent_at = self.mostly(str(self.moment()), _EDGE_CASE_SENT_AT)
        return (
            event_id,
            self.user(),
            self.movie(),
            self.choice(_RATING_VALUES),
            sent_at,
            self.moment(),
        )

    def list_write(self, write_id: int) -> tuple:
        list_name = self.mostly(self.choice(["recs", "recent"]), ["Recs", ""])
        items = [str(self.movie()) for _ in range(self.choice([0, 1, 5, 5, 5, 30]))]
        if list_name == "recent":
            items = [f"{item}:{self.choice(_RATING_VALUES)}" for item in items]
        packed = ",".join(self.mostly(item, _EDGE_CASE_ITEMS) for item in items)
        return write_id, self.user(), list_name, packed, self.moment()

    def neighbours(self) -> tuple:
        return (
            self.movie(),
            self.choice(MOVIE_IDS),
            self.mostly(self.uniform(0.61, 0.76), [0.7, 0.75]),
        )

    def vectors(self, ids: list[int]) -> list[tuple]:
        rng = np.random.default_rng(len(ids))
        centroids = rng.normal(size=(6, SERVING_RANK))[rng.integers(6, size=len(ids))]
        vectors = (0.4 * centroids + 0.25 * rng.normal(size=centroids.shape)).tolist()
        tail = vectors[0][1:]
        vectors[:4] = [[0.0] * SERVING_RANK, [NAN, *tail], [INF, *tail], [None, *tail]]
        vectors[4:7] = [tail, [], tail * 2]
        vectors[-7:] = [[2 * x for x in vectors[-1]]] * 7
        return list(zip(ids, vectors))
