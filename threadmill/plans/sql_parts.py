"""SQL expressions and common table expressions (CTEs) shared by the DuckDB queries."""


def hour_of(epoch: str) -> str:
    """Return a SQL expression that extracts the UTC hour of day from epoch seconds."""
    return f"hour(epoch_ms({epoch} * 1000))::INTEGER"


def year_of(epoch: str) -> str:
    """Return a SQL expression that extracts the UTC calendar year from epoch seconds."""
    return f"year(epoch_ms({epoch} * 1000))::INTEGER"


def latest_fetch_sql(table: str) -> str:
    """Return a subquery that deduplicates by ``name``, keeping the most recently fetched row."""
    return f"""(
        FROM {table} QUALIFY row_number() OVER (PARTITION BY name ORDER BY retrieved_on DESC) = 1
    )"""


def _integer_field(field: str) -> str:
    number_pattern = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
    return f"""CASE WHEN regexp_full_match(doc ->> '{field}', '{number_pattern}')
        THEN try_cast(trunc(try_cast(doc ->> '{field}' AS DECIMAL(38, 18))) AS BIGINT)
    END AS {field}"""


HOUR = hour_of("created_utc")
YEAR = year_of("created_utc")
SINGLE_LINE = "NOT contains(body[:-2], chr(10))"
HAS_WORD = (
    "coalesce(contains(lower(body), 'hitler') OR contains(lower(body), 'nazi'), false)"
)
IS_MATCH = f"({HAS_WORD} AND {SINGLE_LINE})"
WEIGHT = "CASE name[:3] WHEN 't1_' THEN 1 WHEN 't3_' THEN 2 ELSE 0 END"
SCORE_TOTALS = (
    "sum(score)::BIGINT AS score_sum, count(*) AS n_posts, avg(score) AS avg_score"
)

DECODED = f"""
lines AS (
    SELECT *,
        CASE WHEN json_valid(line) THEN if(json_type(line) = 'OBJECT', line, NULL) END AS doc
    FROM (
        SELECT 'comments' AS source, * FROM comment_lines
        UNION ALL SELECT 'submissions', * FROM submission_lines
    )
),
decoded AS (
    SELECT *, doc ->> 'name' AS name, doc ->> 'parent_id' AS parent_id, doc ->> 'body' AS body,
        doc ->> 'author' AS author, doc ->> 'subreddit' AS subreddit,
        {_integer_field("created_utc")}, {_integer_field("score")}, {_integer_field("retrieved_on")}
    FROM lines
)"""

POSTS = """
posts AS (
    SELECT 'comments' AS source, name, author, subreddit, created_utc, score FROM forum_comments
    UNION ALL
    SELECT 'submissions', name, author, subreddit, created_utc, score FROM forum_submissions
)"""

RATINGS = f"""{POSTS},
ratings AS (
    SELECT author, subreddit, sum({WEIGHT})::BIGINT AS rating
    FROM posts WHERE author IS NOT NULL AND subreddit IS NOT NULL GROUP BY ALL
)"""

LINKS = f"""
links AS (
    SELECT '' AS study, name, min(parent_id) AS parent_id, bool_or({IS_MATCH}) AS is_match,
        min(subreddit) AS subreddit
    FROM forum_comments GROUP BY name
)"""

# Requires a preceding links(study, name, parent_id, is_match) CTE.
WALKS = """
paths AS (
    SELECT study, name AS seed, name, parent_id, 0 AS step FROM links WHERE is_match
    UNION ALL
    SELECT paths.study, seed, links.name, links.parent_id, step + 1
    FROM paths JOIN links ON links.study = paths.study AND links.name = paths.parent_id
    WHERE step < 100
),
trail AS (FROM paths QUALIFY step = min(step) OVER (PARTITION BY study, name)),
walks AS (
    SELECT study, seed, nullif(count(*), 101)::INTEGER AS stop_depth,
        arg_max(name, step) AS last_name
    FROM trail GROUP BY ALL
),
histogram AS (
    SELECT depth::INTEGER AS depth, count(seed) AS n
    FROM range(1, 101) AS depths(depth) LEFT JOIN walks ON stop_depth = depth
    WHERE depth <= (SELECT max(step) + 1 FROM trail) GROUP BY ALL
)"""
WALK_TOTALS = """count(seed) AS n_matches, count(seed) - count(stop_depth) AS n_truncated,
    avg(stop_depth) AS avg_depth"""

# Requires LINKS. Comments in a cycle and their descendants are never reached.
TOPS = """
tops AS (
    SELECT name, 1 AS depth, name AS top_name, parent_id AS root
    FROM links WHERE NOT EXISTS (FROM links AS parent WHERE parent.name = links.parent_id)
    UNION ALL
    SELECT links.name, depth + 1, top_name, root FROM tops JOIN links ON links.parent_id = tops.name
)"""

WORDS = """
words AS (SELECT DISTINCT list_name, lower(word) AS word FROM keyword_lists WHERE word <> '')"""

SCORES = """
authors AS (FROM saved_author_ids JOIN saved_author_factors USING (author_id)),
communities AS (FROM saved_community_ids JOIN saved_community_factors USING (subreddit_id)),
scores AS (
    SELECT author, subreddit,
        list_dot_product(authors.features::DOUBLE[], communities.features::DOUBLE[]) AS score
    FROM authors, communities
)"""

RANKED = f"""{SCORES},
ranked AS (
    SELECT *,
        (row_number() OVER (PARTITION BY author ORDER BY score DESC, subreddit) - 1)::INTEGER
            AS position
    FROM scores
),
answers AS (FROM recommendation_requests JOIN ranked USING (author) WHERE position < n)"""

BEST_HOURS = f"""
community_hours AS (
    SELECT subreddit, {HOUR} AS best_hour, {SCORE_TOTALS}
    FROM forum_submissions
    WHERE subreddit IS NOT NULL AND created_utc IS NOT NULL AND score IS NOT NULL GROUP BY ALL
),
best_hours AS (
    SELECT subreddit, best_hour, n_posts, avg_score,
        sum(score_sum) OVER community / sum(n_posts) OVER community AS community_avg
    FROM community_hours WINDOW community AS (PARTITION BY subreddit)
    QUALIFY row_number() OVER (PARTITION BY subreddit ORDER BY avg_score DESC, best_hour) = 1
)"""
