"""Generate a small synthetic forum dataset with frequent data quality issues.

The data is skewed: one thread, parent, author and community each account for about a third
of the comments.
"""

import random

import pyarrow.parquet as pq

from tests.helpers import create_arrow_table, to_json_line
from threadmill.functions.epoch import year_start
from threadmill.functions.keywords import DEFAULT_KEYWORDS
from threadmill.sources.tables import SCHEMAS

AUTHORS = [
    "ann",
    "Ann",
    "ann ",
    "",
    "zoë",
    "zoe\u0308",
    "\uff5e",
    "😀",
    "hub",
    "bob",
    "cy",
    "di",
]
COMMUNITIES = [
    "cats",
    "Cats",
    "",
    "été",
    "a,b",
    "\uff5e",
    "😀",
    *(f"c{n}" for n in range(20)),
]
WORD_LISTS = [
    ("symbols", "q++"),
    ("symbols", "a|z"),
    ("symbols", "\\o/"),
    ("nested", "plain"),
    ("nested", "PLAIN"),
    ("nested", "lai"),
    ("accents", "ÖL vak"),
    ("accents", "q++"),
    ("unheard", "xyzzy"),
    ("unfinished", ""),
    ("unfinished", None),
]
_FIRST, _SECOND = DEFAULT_KEYWORDS
_BODIES = [
    *["plain", "nothing here", "a", "two\nlines"] * 5,
    *[None, "", "Q++ and \\o/", "öl VAK\n", "a|z\nplain"],
    *[f"x{_FIRST.upper()}y", f"{_SECOND}\n", f"{_SECOND}\n\n"],
    *[f"x\n{_FIRST}", f"x\r {_SECOND}"],
]
_YEAR_STARTS = [year_start(year) for year in (2006, 2007, 2015, 2016)]
_TIMESTAMPS = [
    None,
    0,
    -1,
    *(start + offset for start in _YEAR_STARTS for offset in (-1, 0, 3600)),
]
_MALFORMED_LINES = [
    "",
    " \t",
    "null",
    "[]",
    "42",
    "{}",
    '{"name":"t1_',
    '{"score":1}{"score":2}',
]


def random_parents(rng, n_comments=150):
    """Map comments to parents, forming a branching tree, a 130-comment chain, cycles with descendants, and orphans."""
    parents = {"t1_0": "t3_0"}
    for index in range(1, n_comments):
        recent_comment = f"t1_{rng.randrange(max(0, index - 6), index)}"
        candidates = [
            recent_comment,
            "t1_0",
            f"t3_{rng.randrange(12)}",
            "t1_missing",
            None,
        ]
        parents[f"t1_{index}"] = rng.choices(candidates, [50, 45, 15, 2, 2])[0]
    parents |= {f"t1_chain{n}": f"t1_chain{n - 1}" if n else "t3_1" for n in range(130)}
    parents |= {f"t1_ring{n}": f"t1_ring{(n + 1) % 5}" for n in range(5)}
    parents |= {
        f"t1_tail{n}": f"t1_tail{n - 1}" if n else "t1_ring2" for n in range(11)
    }
    parents |= {"t1_self": "t1_self", "t1_ping": "t1_pong", "t1_pong": "t1_ping"}
    return parents | {
        "t3_2": "t1_3",
        "T1_9": "t3_2",
        "t5_1": "T1_9",
        "": "t5_1",
        "t1_x": "",
    }


def write_tables(output_dir, seed=0):
    """Write all tables as Parquet and return the output directory path."""
    for table_name, rows in _tables(random.Random(seed)).items():
        pq.write_table(
            create_arrow_table(SCHEMAS[table_name], rows),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def _tables(rng):
    parents = random_parents(rng)
    comments = [
        _random_comment(rng, name, parent_id) for name, parent_id in parents.items()
    ]
    refetched_names = rng.sample([name for name in parents if "chain" not in name], 25)
    comments += [
        _random_comment(rng, name, rng.choice([*parents]), fetch=2)
        for name in refetched_names
    ]
    comments += rng.choices(comments, k=15) + [comments[7]] * 20
    submissions = [
        _random_post(rng, f"t3_{n % 30}", fetch=1 + n // 30) for n in range(1, 40)
    ]
    submissions += rng.choices(submissions, k=5)
    requests = [
        (
            request_id,
            rng.choice([*AUTHORS, *["ann"] * 6, None, "stranger"]),
            rng.choice(["a@mail.example", "b@mail.example", "no address", None]),
            rng.choice([None, -1, 0, 1, 3, 3, 12, 5000]),
            rng.randrange(1000),
        )
        for request_id in range(80)
    ]
    author_ids, author_factors = _random_ids_and_factors(
        rng, [*AUTHORS[:-2], "[deleted]", "gone"]
    )
    community_ids, community_factors = _random_ids_and_factors(
        rng, [*COMMUNITIES[:-3], "closed"]
    )
    return {
        "forum_comments": comments,
        "forum_submissions": submissions,
        "comment_lines": _make_corrupted_lines(rng, comments),
        "submission_lines": _make_corrupted_lines(rng, submissions),
        "saved_author_ids": author_ids,
        "saved_author_factors": author_factors,
        "saved_community_ids": community_ids,
        "saved_community_factors": community_factors,
        "recommendation_requests": requests,
        "keyword_lists": WORD_LISTS,
        "topical_comments": list(enumerate(_BODIES)),
    }


def _random_post(rng, name, fetch):
    return {
        "name": name,
        "author": rng.choice([*AUTHORS, None, *["[deleted]"] * 7]),
        "subreddit": rng.choice([*COMMUNITIES, None, None, *["cats"] * 14]),
        "created_utc": rng.choice(
            _TIMESTAMPS + [year_start(2006) + rng.randrange(10**8)] * 6
        ),
        "score": rng.choice([None, -5, 0, 1, 1, 2, 9, 10**6]),
        "retrieved_on": 1000 * fetch + rng.randrange(1000),
    }


def _random_comment(rng, name, parent_id, fetch=1):
    body = rng.choice(_BODIES)
    if "chain" in name:
        body = _FIRST if name in ("t1_chain129", "t1_chain120") else "nothing here"
    link_id = rng.choice(
        [None, "t3_none", *["t3_0"] * 5, *[f"t3_{rng.randrange(30)}"] * 8]
    )
    return _random_post(rng, name, fetch) | {
        "parent_id": parent_id,
        "link_id": link_id,
        "body": body,
    }


def _make_corrupted_lines(rng, posts):
    """Simulate a recrawl of the posts as deliberately corrupted JSON lines."""
    records = list(_MALFORMED_LINES)
    for post in posts:
        record = post | {"retrieved_on": post["retrieved_on"] + rng.choice([-1, 0, 1])}
        if "chain" not in post["name"]:
            record["name"] += rng.choice(["", "", "n"])
            record.pop(rng.choice([*record, *["nothing"] * 30]), None)
        for field in ("created_utc", "score"):
            if (value := record.get(field)) is not None:
                record[field] = rng.choice(
                    [*[value, str(value)] * 4, value + 0.5, "n/a", True]
                )
        records.append(
            record | {"media": {"name": "inner", "score": 3, "created_utc": 5}}
        )
    file_names = ["2006-01.jsonl", "2006-02.jsonl", "late [1] {50%}.jsonl ", "007", ""]
    return [
        (index, rng.choice(file_names), to_json_line(record))
        for index, record in enumerate(records)
    ]


def _random_ids_and_factors(rng, names):
    """Generate IDs and factors. One name has no factors, one ID has no name, and some vectors are zero or duplicated."""
    ids = [2**33 + 5 * index for index in range(len(names) + 1)]
    vectors = [[0.0] * 8]
    vectors += [
        [rng.randint(-4, 4) / 4 for _ in range(8)] for _ in range(len(names) // 2)
    ]
    factors = [
        (id_, vectors[index % len(vectors)])
        for index, id_ in enumerate(ids)
        if index != 2
    ]
    return list(zip(ids, names)), factors
