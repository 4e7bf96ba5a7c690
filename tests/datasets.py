"""Test dataset builders. All users, email addresses, titles and malformed records are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
TIME = pa.timestamp("us")
VIEW_SCHEMA = dict(
    seq=LONG, user_id=LONG, email=TEXT, article_id=TEXT, title=TEXT, viewed_at=TIME
)
SCHEMAS = {
    "interactions": VIEW_SCHEMA,
    "view_feed": VIEW_SCHEMA,
    "export_records": dict(file_name=TEXT, record_no=LONG, csv_text=TEXT),
    "platform_articles": dict(article_id=TEXT, headline=TEXT, category=TEXT),
    "user_requests": dict(request_id=LONG, user_id=LONG, top_n=INT, requested_at=TIME),
    "article_requests": dict(request_id=LONG, article_id=TEXT, top_n=INT),
    "neighbor_probes": dict(user_id=LONG, nth=INT),
    "reading_lists": dict(list_id=LONG, article_ids=pa.list_(TEXT)),
    "stop_words": dict(word=TEXT),
    "embeddings": dict(vec_id=LONG, embedding=pa.list_(pa.float32())),
}

START = datetime(2024, 3, 1)
FEED_START = datetime(2024, 3, 30)
MAX_INT32 = 2**31 - 1
CRAWLER_USER_ID = 2**40
TOPICS = (
    "spark sql joins tuning shuffle",
    "deep learning images text größe",
    "car accident maps données 数据",
)
ODD_TITLES = {
    "7": "SPARK sql",
    "": "",
    "é": "the of a",
    "😀": "spark spark spark sql sql sql",
    "ｚ": 'why "joins",\nfail: café deep_learning 🚀',
    "long": " ".join(TOPICS) + " " + " ".join(f"word{i % 40}" for i in range(300)),
    "untitled": None,
}
EXPORTS = {
    "plain.csv": [
        "user_id,article_id,title",
        "1,7.0,a",
        '2,7,"two\nlines, ""quoted"""',
        "",
        '3,7,"cut off',
        "4,7,a,extra",
        "5",
        'NA,"N/A", null ',
        '6,8,5" nail',
        '7,8,"head"tail "x"',
        '8,8,"a\r\nb"',
    ],
    "email.csv": [
        ",Unnamed: 0,Article_ID,Title,Email",
        "0,0,7,,b@x",
        "1,1,8,NaN,a@x",
        "2,2,8,,",
    ],
    "é.csv": ['"email","article, slug"', "a@x,go-7", "A@x ,7", "b@x,"],
    "index.csv": [
        "Index,index,user_id,article_name,article_no,",
        "0,0,1,7,x,",
        "1,1,1,,y,",
    ],
    "title only on a gap.csv": ["user_id,article,title", "1,,lost", "2,9,"],
    "header only.csv": ["user_id,article_id"],
    "twice.csv": ["user_id,article_id,Title,title", "1,2,a,b", ""],
    "no user.csv": ["article_id,title", "1,a"],
    "no article.csv": ["user_id,item", "1,a"],
    "empty header.csv": ["", "1,2"],
    "open header.csv": ['user_id,"article_id', "1,2"],
}


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write `rows` to a single Parquet file using the schema of table `name`."""
    schema = pa.schema(SCHEMAS[name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_folder(folder: Path, tables: dict[str, list[tuple]]) -> Path:
    """Write all input tables to `folder`. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return folder


def odd_tables() -> dict[str, list[tuple]]:
    """Build tables with hot keys, duplicates, ties, nulls, unusual text and extreme sizes."""
    rng = random.Random(7)

    def maybe_null(value):
        return value if rng.random() > 0.07 else None

    def random_title() -> str:
        return " ".join(rng.choices(rng.choice(TOPICS).split(), k=rng.randint(1, 4)))

    titles = {
        f"{i}.0": "spark sql" if i % 3 == 0 else random_title() for i in range(5, 75)
    } | ODD_TITLES
    articles = list(titles)
    users = [-5, *range(70), CRAWLER_USER_ID]

    def make_view(seq: int, user: int, article: str, viewed_at: datetime) -> tuple:
        title = titles.get(article) and rng.choice([titles[article]] * 4 + ["rival"])
        email = rng.choice([f"u{user}@x", f"U{user}@x ", ""])
        return seq, *map(maybe_null, (user, email, article, title, viewed_at))

    def make_views(
        seqs: range, start: datetime, hours: int, user_ids: list, article_ids: list
    ) -> list[tuple]:
        return [
            make_view(
                seq,
                rng.choice([CRAWLER_USER_ID, *rng.choices(user_ids, k=2)]),
                rng.choice(["7.0", *rng.choices(article_ids, k=2)]),
                start + timedelta(minutes=30 * rng.randrange(2 * hours)),
            )
            for seq in seqs
        ]

    interactions = make_views(range(0, 1200, 2), START, 24 * 28, users, articles)
    identical_histories = [
        (user, article) for user in range(100, 140) for article in ("7.0", "8.0", "9.0")
    ]
    chain_edges = [(200 + i // 2, f"chain{(i + 1) // 2}") for i in range(9)]
    for user, article in [
        *identical_histories,
        *chain_edges,
        (300, "alone"),
        (301, None),
        (None, "nobody"),
    ]:
        interactions.append(
            (2 * len(interactions), user, None, article, titles.get(article), START)
        )

    feed = make_views(
        range(5000, 5200), FEED_START, 40, users + [301, 900, 901], articles + ["new"]
    )
    feed += interactions[:5] + [
        make_view(row[0], 902, "11.0", row[5]) for row in interactions[-4:]
    ]
    feed += [(5300, 903, None, "new", None, None), *rng.sample(feed, 20)]
    rng.shuffle(interactions)
    rng.shuffle(feed)

    top_n_values = [None, -1, 0, 1, 3, 12, 40]
    requesting_users = (
        [CRAWLER_USER_ID] * 30 + users + [None, 100, 139, 200, 300, 301, 900] * 3
    )
    user_requests = [
        (
            i,
            user,
            rng.choice(top_n_values),
            maybe_null(FEED_START + timedelta(hours=rng.randrange(40))),
        )
        for i, user in enumerate(requesting_users)
    ]
    user_requests += [
        (500, 3, MAX_INT32, FEED_START),
        (501, None, MAX_INT32, FEED_START),
    ]
    requested_articles = [*articles, None, "7.0", "x"]
    article_requests = [
        (i, article, rng.choice(top_n_values))
        for i, article in enumerate(requested_articles)
    ]
    article_requests.append((500, "8.0", MAX_INT32))
    categories = ["Data", "Data", "data ", "Models", None]
    vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(40)]
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        *([value] + [1.0] * 63 for value in (None, float("nan"), 1e999)),
    ]
    return {
        "interactions": interactions,
        "view_feed": feed,
        "export_records": [
            (name, 3 + 2 * i, text)
            for name, rows in EXPORTS.items()
            for i, text in enumerate(rows)
        ],
        "platform_articles": [
            ("5.0", "On its own shelf", "Alone"),
            *(
                (article, random_title(), rng.choice(categories))
                for article in articles[2:]
            ),
            ("new", "DEEP Learning, unheard of", "Models"),
            ("newer", "unheard of", None),
            ("newest", None, "Data"),
            ("lengthy", ODD_TITLES["long"][9:], None),
        ],
        "user_requests": user_requests + user_requests[:9],
        "article_requests": article_requests + article_requests[:9],
        "neighbor_probes": [
            (user, nth)
            for user in (None, 3, 3, 139, 300, 301, 999, CRAWLER_USER_ID)
            for nth in (None, 0, 1, 6, 45, 110, MAX_INT32)
        ],
        "reading_lists": [
            (1, None),
            (2, []),
            (3, ["7", "7.0", None, "7", "x", "untitled", ""]),
        ],
        "stop_words": [("the",), ("of",), ("why",)],
        "embeddings": list(
            enumerate(
                [*vectors, *[vectors[0]] * 20, *[[0.0] * 64] * 3, *invalid_vectors]
            )
        ),
    }


def scant_tables() -> dict[str, list[tuple]]:
    """Build a dataset too small to fit any model: one user, two articles and no titles."""
    return {
        "interactions": [(1, 1, None, "a", None, START), (2, 1, None, "b", None, None)],
        "view_feed": [(3, 2, None, "a", None, FEED_START)],
        "user_requests": [
            (1, 1, 5, FEED_START),
            (2, 2, 5, FEED_START - timedelta(hours=1)),
        ],
        "neighbor_probes": [(1, 1)],
        "embeddings": [(1, [1.0] * 64)],
    }
